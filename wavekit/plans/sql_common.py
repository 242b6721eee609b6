"""Shared pieces of the DuckDB SQL that states what the jobs return.

Each job module keeps, next to the job, a SQL constant that computes the same
result with DuckDB over views named after the tables (``outlet_survey``,
``cell_summary``, ``code_map``, ``wave_schedule``).  The tests run both and
compare.  The pieces here are the common table expressions those statements
share: the crosswalk lookup, the standardised survey rows, the cleaned
summary and the registry.
"""

from __future__ import annotations

from wavekit.functions.scalars import WHITESPACE

# The white-space set of ``functions.WHITESPACE`` spelled as a DuckDB string.
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

# The three crosswalks unstacked; entries whose code and label are both
# missing are padding and take no part.
CROSSWALK_CTE = """
crosswalk AS (
    SELECT 'region' AS list, STD_MBD_ToolOutput AS code, STD_MBD_SF AS label FROM code_map
    UNION ALL SELECT 'urbanity', Urbanity_ToolOutput, Urbanity_SF FROM code_map
    UNION ALL SELECT 'outlet_type', Oulet_Type_Name_ToolOutput, Oulet_Type_Name_SF FROM code_map
),
xw AS (SELECT list, code, label FROM crosswalk WHERE code IS NOT NULL OR label IS NOT NULL)
"""

# Every survey row with its labels, cell name and rounded estimate.
LABELLED_CTE = CROSSWALK_CTE + """,
labelled AS (
    SELECT s.*,
           split_part(coalesce(s.PSU_STRATUM, 'nan'), '-', 1) AS urbanity_code,
           r.label AS region, u.label AS urbanity, o.label AS outlet_type,
           r.label || ' ' || u.label || ' ' || o.label AS cell,
           round_even(CASE WHEN isnan(s.UNIVERSE) THEN NULL ELSE s.UNIVERSE END, 0) AS estimate
    FROM outlet_survey s
    LEFT JOIN (SELECT code, label FROM xw WHERE list = 'region') r
           ON s.GEO_CODE IS NOT DISTINCT FROM r.code
    LEFT JOIN (SELECT code, label FROM xw WHERE list = 'urbanity') u
           ON split_part(coalesce(s.PSU_STRATUM, 'nan'), '-', 1) IS NOT DISTINCT FROM u.code
    LEFT JOIN (SELECT code, label FROM xw WHERE list = 'outlet_type') o
           ON s.OUTTYPENM IS NOT DISTINCT FROM o.code
),
standardised AS (
    SELECT RECORD_ID, PSU, cell AS CELLNAME, OUTLETTYPE, Governerate, estimate AS UNIVERSE,
           BEV_HAND, CIG_HAND, WAVE, SUBMITTED_AT
    FROM labelled
)
"""

# The same with one label a code, so that every survey row stands once.
SINGLE_LABELLED_CTE = LABELLED_CTE.replace(
    "SELECT code, label FROM xw WHERE list = 'region'", "SELECT code, min(label) AS label FROM xw WHERE list = 'region' GROUP BY code"
).replace(
    "SELECT code, label FROM xw WHERE list = 'urbanity'", "SELECT code, min(label) AS label FROM xw WHERE list = 'urbanity' GROUP BY code"
).replace(
    "SELECT code, label FROM xw WHERE list = 'outlet_type'", "SELECT code, min(label) AS label FROM xw WHERE list = 'outlet_type' GROUP BY code"
)

# Total, beverage and tobacco sums of a ``standardised``-shaped relation.
CELL_SUMS = """
    coalesce(sum(UNIVERSE), 0)::DOUBLE AS total,
    sum(CASE WHEN BEV_HAND = 1 THEN coalesce(UNIVERSE, 0) END)::DOUBLE AS bev,
    sum(CASE WHEN CIG_HAND = 1 THEN coalesce(UNIVERSE, 0) END)::DOUBLE AS tob
"""

# Summary rows that hold at least one value.
SUMMARY_ROWS_CTE = """
summary_rows AS (
    SELECT * FROM cell_summary
    EXCEPT ALL
    SELECT * FROM cell_summary WHERE COLUMNS(*) IS NULL
)
"""

# The mapping sheet's registry: stripped names, blank rows dropped.
REGISTRY_CTE = f"""
registry AS (
    SELECT ordinal, trim("Columns", {WHITESPACE_SQL}) AS measure, "Index" AS family
    FROM code_map
    WHERE "Columns" IS NOT NULL OR "Index" IS NOT NULL
)
"""

# Descriptive columns of a summary cell.
DIMENSION_LIST = ("STD_MBD, Urbanity, Oulet_Type_Name, CHAIN, FMCG_Channel, Beverage_Channel, "
                  "Tobacco_Channel, FMCG_reported, BEV_reported, Tob_reported, Food_reported, "
                  "Drug_reported, Liquor_reported, Unilever_reported")


def prepared_registry_cte(wave: str) -> str:
    """The registry with the wave's three measures appended and renumbered."""
    return REGISTRY_CTE + f""",
prepared AS (
    SELECT (row_number() OVER (ORDER BY part, pos) - 1)::INTEGER AS ordinal, measure, family
    FROM (
        SELECT 0 AS part, ordinal AS pos, measure, family FROM registry
        UNION ALL SELECT 1, 0, 'Bev_{wave}', 'BEV'
        UNION ALL SELECT 1, 1, 'Tob_{wave}', 'TOB'
        UNION ALL SELECT 1, 2, '{wave}_UE_all', 'FMCG'
    )
)
"""


def extended_summary_cte(wave: str) -> str:
    """Summary rows with the wave's cell totals as three new columns."""
    return SUMMARY_ROWS_CTE + "," + LABELLED_CTE + f""",
wave_totals AS (
    SELECT CELLNAME, {CELL_SUMS}
    FROM standardised WHERE WAVE = '{wave}' AND CELLNAME IS NOT NULL
    GROUP BY CELLNAME
),
extended AS (
    SELECT s.* RENAME (Std_Cell AS CELLNAME),
           t.total AS "{wave}_UE_all", t.bev AS "Bev_{wave}", t.tob AS "Tob_{wave}"
    FROM summary_rows s LEFT JOIN wave_totals t ON s.Std_Cell = t.CELLNAME
)
"""


def group_sums_cte(source: str, registry: str) -> str:
    """Long (STD_MBD, Urbanity, measure, family, s) sums of the registry's FMCG, BEV
    and TOB measures over ``source``, missing numbers as 0 and missing text as '0'."""
    return f"""
long_values AS (
    SELECT * FROM (SELECT * EXCLUDE (CELLNAME, {DIMENSION_LIST}),
                          coalesce(STD_MBD, '0') AS g_region,
                          coalesce(Urbanity, '0') AS g_urbanity
                   FROM {source}) AS wide
    UNPIVOT INCLUDE NULLS (v FOR measure IN (COLUMNS(* EXCLUDE (g_region, g_urbanity))))
),
group_sums AS (
    SELECT g_region AS STD_MBD, g_urbanity AS Urbanity, r.measure, r.family, r.ordinal,
           sum(coalesce(v, 0))::DOUBLE AS s
    FROM long_values l JOIN {registry} r ON l.measure = r.measure
    WHERE r.family IN ('FMCG', 'BEV', 'TOB')
    GROUP BY ALL
),
pairs AS (
    SELECT family, ordinal AS ordinal_a, measure AS a,
           lead(ordinal) OVER w AS ordinal_b, lead(measure) OVER w AS b
    FROM {registry}
    WHERE family IN ('FMCG', 'BEV', 'TOB') AND measure IS NOT NULL
    WINDOW w AS (PARTITION BY family ORDER BY ordinal)
),
pair_values AS (
    SELECT ga.STD_MBD, ga.Urbanity, p.family, p.a, p.b, ga.s AS sa, gb.s AS sb
    FROM pairs p
    JOIN group_sums ga ON ga.measure = p.a
    JOIN group_sums gb ON gb.measure = p.b AND gb.STD_MBD = ga.STD_MBD AND gb.Urbanity = ga.Urbanity
    WHERE p.b IS NOT NULL
),
shares AS (
    SELECT STD_MBD, Urbanity, measure,
           s / nullif(sum(s) OVER (PARTITION BY measure), 0) * 100 AS share
    FROM group_sums WHERE family = 'FMCG'
)
"""
