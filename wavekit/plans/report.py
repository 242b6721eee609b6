"""The wave report: registry, standardised survey, extended summary, dashboard.

Flow: the survey rows of one wave get a cell through the three crosswalks and
a rounded estimate; one aggregate totals them per cell, overall and for
beverage and tobacco handlers; the totals become three new measure columns
of the cell summary; and the extended summary feeds the four dashboard
tables.  Only the survey grows with the data; everything after the cell
aggregate is cell-sized.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.functions import col_of
from wavekit.operators.compare import (
    SHARE_FAMILY, adjacent_pairs as pair_list, family_measures as family_list,
    long_comparisons, long_shares, rollup_columns, rollup_measures, wide_comparison,
)
from wavekit.operators.reshape import unpivot_registry
from wavekit.operators.standardise import for_wave, standardise
from wavekit.operators.totals import cell_totals
from wavekit.plans.inputs import DEFAULT_WAVE, WaveInputs
from wavekit.plans.sql_common import (
    CELL_SUMS, DIMENSION_LIST, LABELLED_CTE, extended_summary_cte, group_sums_cte,
    prepared_registry_cte,
)
from wavekit.session import checkpoint_dir, work_dir
from wavekit.sources.mapping import RegistryEntry
from wavekit.sources.publish import publish_release
from wavekit.sources.summary import CELL, CELLNAME, DIMENSIONS
from wavekit.sources.survey import check_required

DASHBOARD_TABLES = ("universe_long", "wave_differences", "contributions_long", "comparison_wide")


def wave_measures(wave: str) -> tuple[str, str, str]:
    """Names of the wave's three new measures: all outlets, beverage, tobacco."""
    return (f"{wave}_UE_all", f"Bev_{wave}", f"Tob_{wave}")


def prepare_registry(entries: list[RegistryEntry], wave: str) -> list[RegistryEntry]:
    """Append the wave's measures (beverage, tobacco, all outlets) and renumber 0..n-1."""
    total, bev, tob = wave_measures(wave)
    named = [(e.measure, e.family) for e in entries] + [(bev, "BEV"), (tob, "TOB"), (total, "FMCG")]
    return [RegistryEntry(i, m, f) for i, (m, f) in enumerate(named)]


def registry_prepare(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """The cleaned registry with the wave's three measures appended, in order."""
    inputs = WaveInputs(spark, tables_dir)
    total, bev, tob = wave_measures(inputs.resolve_wave(wave))
    added = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(1).alias("part"), F.lit(i).alias("place"), F.lit(m).alias("measure"), F.lit(f).alias("family"))
        for i, (m, f) in enumerate([(bev, "BEV"), (tob, "TOB"), (total, "FMCG")])])))
    listed = inputs.sheet.registry_frame().select(F.lit(0).alias("part"), F.col("ordinal").alias("place"), "measure", "family")
    position = F.row_number().over(Window.orderBy("part", "place")) - 1
    return listed.unionByName(added).select(position.cast("int").alias("ordinal"), "measure", "family")


def pairs_frame(registry: DataFrame) -> DataFrame:
    """Each registry entry paired with its family's next entry in ordinal order."""
    w = Window.partitionBy("family").orderBy("ordinal")
    return (registry.where(F.col("family").isNotNull() & F.col("measure").isNotNull())
            .select("family", F.col("ordinal").alias("ordinal_a"), F.col("measure").alias("a"),
                    F.lead("ordinal").over(w).alias("ordinal_b"), F.lead("measure").over(w).alias("b"))
            .where(F.col("ordinal_b").isNotNull())
            .select("family", "ordinal_a", "ordinal_b", "a", "b",
                    F.concat("a", F.lit(" vs "), "b").alias("label")))


def adjacent_pairs(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """The report's comparisons: every measure against the next of its family."""
    return pairs_frame(registry_prepare(spark, tables_dir, wave))


def family_measures(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE,
                    family: str = "BEV") -> DataFrame:
    """One family's measures in registry order, current wave included."""
    return (registry_prepare(spark, tables_dir, wave)
            .where(F.col("family") == F.lit(family)).select("ordinal", "measure"))


def standardised_wave(inputs: WaveInputs, wave: str) -> DataFrame:
    return standardise(for_wave(inputs.survey, wave), inputs.sheet)


def survey_standardise(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """The wave's survey rows with rounded estimate and standard cell name."""
    inputs = WaveInputs(spark, tables_dir)
    return standardised_wave(inputs, inputs.resolve_wave(wave))


def wave_cell_totals(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """This wave's total, beverage and tobacco universe per cell."""
    inputs = WaveInputs(spark, tables_dir)
    return cell_totals(standardised_wave(inputs, inputs.resolve_wave(wave)))


def check_wave_absent(wave: str, registry: list[RegistryEntry], summary: DataFrame) -> None:
    """Refuse a wave whose measures already stand in the registry or the summary."""
    names = {e.measure for e in registry}
    clash = [m for m in wave_measures(wave) if m in names or m in summary.columns]
    if clash:
        raise ValueError(f"wave {wave!r} is already in the registry or summary: {clash}")


def check_unique_measures(registry: list[RegistryEntry]) -> None:
    counts = Counter(e.measure for e in registry if e.measure is not None)
    repeated = sorted(m for m, n in counts.items() if n > 1)
    if repeated:
        raise ValueError(f"registry names measures more than once: {repeated}")


def extend_summary(summary: DataFrame, totals: DataFrame, wave: str) -> DataFrame:
    """Attach the wave's totals to every summary cell as three new columns.

    The summary drives a left join on the exact cell name, so survey cells the
    summary lacks are not added and unmatched cells get NULLs.  The totals are
    one row per cell, which bounds that side by the number of cells.
    """
    total, bev, tob = wave_measures(wave)
    clash = [m for m in (total, bev, tob) if m in summary.columns]
    if clash:
        raise ValueError(f"summary already holds the wave's measures {clash}")
    cells = summary.withColumnRenamed(CELL, CELLNAME)
    new = totals.select(F.col("CELLNAME").alias("_cell"), F.col("total").alias(total),
                        F.col("bev").alias(bev), F.col("tob").alias(tob))
    joined = cells.join(new, cells[CELLNAME] == new["_cell"], "left")
    return joined.select(*[col_of(c) for c in cells.columns], col_of(total), col_of(bev), col_of(tob))


def extended_summary(inputs: WaveInputs, wave: str) -> DataFrame:
    return extend_summary(inputs.summary, cell_totals(standardised_wave(inputs, wave)), wave)


def summary_extend(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """The summary sheet with this wave's three cell totals added."""
    inputs = WaveInputs(spark, tables_dir)
    return extended_summary(inputs, inputs.resolve_wave(wave))


def universe_long_frame(extended: DataFrame, registry: list[RegistryEntry]) -> DataFrame:
    """Dashboard output 1 from an extended summary and a prepared registry.

    Identifier columns that are NULL on every cell are left out (judged before
    the positive filter); the other NULL identifiers become '0'.  Only values
    above 0 remain.
    """
    ids = [c for c in (CELLNAME, *DIMENSIONS) if c in extended.columns]
    counts = extended.agg(*[F.count(col_of(c)).alias(f"c{i}") for i, c in enumerate(ids)]).first()
    kept = [c for i, c in enumerate(ids) if counts[f"c{i}"] > 0]
    filled = [F.coalesce(col_of(c), F.lit("0")).alias(c) for c in kept]
    long = unpivot_registry(extended, filled, registry, "Columns", "Universe", "Index",
                            missing_family="0")
    return long.where((F.col("Universe") > 0) & ~F.isnan("Universe"))


def _groups(extended: DataFrame, registry: list[RegistryEntry]) -> DataFrame:
    return rollup_measures(extended, rollup_columns(registry))


def wave_differences_frame(extended: DataFrame, registry: list[RegistryEntry]) -> DataFrame:
    """Dashboard output 2: signed and relative change per group and adjacent pair.

    An undefined relative change (zero denominator) is shown as 0.
    """
    long = long_comparisons(_groups(extended, registry), pair_list(registry))
    return long.select(
        "STD_MBD", "Urbanity", F.col("label").alias("AD"), F.col("family").alias("AD_index"),
        F.col("relative_label").alias("RD"), F.col("family").alias("RD_index"),
        F.coalesce("absolute", F.lit(0.0)).alias("Absolute Difference value"),
        F.coalesce("relative", F.lit(0.0)).alias("Relative Difference value"))


def contributions_long_frame(extended: DataFrame, registry: list[RegistryEntry]) -> DataFrame:
    """Dashboard output 3: each group's percentage of every FMCG measure's total."""
    shares = long_shares(_groups(extended, registry), family_list(registry, SHARE_FAMILY))
    return shares.select(F.col("STD_MBD").alias("STD_MBD_contri"),
                         F.col("Urbanity").alias("Urbanity_contri"),
                         F.col("label").alias("variable_contri"),
                         F.col("value").alias("value_contri"))


def comparison_wide_frame(extended: DataFrame, registry: list[RegistryEntry]) -> DataFrame:
    """Dashboard output 4: sums, growth, differences and shares side by side."""
    measures = rollup_columns(registry)
    return wide_comparison(_groups(extended, registry), measures, pair_list(registry),
                           family_list(registry, SHARE_FAMILY))


def _report_parts(spark: SparkSession, tables_dir: str, wave: str | None):
    inputs = WaveInputs(spark, tables_dir)
    wave = inputs.resolve_wave(wave)
    registry = prepare_registry(inputs.sheet.registry(), wave)
    return inputs, wave, registry


def universe_long(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """Every positive registry measure of every cell as one long row with its family."""
    inputs, wave, registry = _report_parts(spark, tables_dir, wave)
    return universe_long_frame(extended_summary(inputs, wave), registry)


def wave_differences(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """Absolute and relative change of adjacent measures per region and urbanity."""
    inputs, wave, registry = _report_parts(spark, tables_dir, wave)
    return wave_differences_frame(extended_summary(inputs, wave), registry)


def contributions_long(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """Each region-urbanity group's share of the national total of every FMCG measure."""
    inputs, wave, registry = _report_parts(spark, tables_dir, wave)
    return contributions_long_frame(extended_summary(inputs, wave), registry)


def comparison_wide(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """One wide row per region and urbanity with every comparison of the report."""
    inputs, wave, registry = _report_parts(spark, tables_dir, wave)
    return comparison_wide_frame(extended_summary(inputs, wave), registry)


def build_dashboard(inputs: WaveInputs, wave: str) -> dict[str, DataFrame]:
    """Validate the inputs and return the four dashboard tables, unpublished.

    Checks run before anything is computed: required survey columns, a wave
    not yet in the registry or summary, and no measure named twice.  The
    extended summary is checkpointed once to reliable storage, so the four
    tables reuse it and a lost executor does not recompute the survey.
    """
    check_required(inputs.survey)
    base = inputs.sheet.registry()
    check_wave_absent(wave, base, inputs.summary)
    registry = prepare_registry(base, wave)
    check_unique_measures(registry)
    checkpoint_dir(inputs.spark)
    extended = extended_summary(inputs, wave).checkpoint(eager=True)
    return {
        "universe_long": universe_long_frame(extended, registry),
        "wave_differences": wave_differences_frame(extended, registry),
        "contributions_long": contributions_long_frame(extended, registry),
        "comparison_wide": comparison_wide_frame(extended, registry),
    }


def refresh_dashboard(inputs: WaveInputs, wave: str, out_root: str) -> DataFrame:
    """Publish the four tables under ``out_root`` as one release that replaces the last one.

    Returns one row per table: its name, row count and column count.
    """
    tables = build_dashboard(inputs, wave)
    counts = publish_release({name: tables[name] for name in DASHBOARD_TABLES}, out_root.rstrip("/"), inputs=inputs.paths)
    rows = [(name, n, len(tables[name].columns)) for name, n in counts.items()]
    return inputs.spark.createDataFrame(rows, "table string, n_rows bigint, n_columns int")


def wave_dashboard_refresh(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE,
                           out_root: str | None = None) -> DataFrame:
    """Run the whole wave report and publish its four tables.

    Without ``out_root`` the tables go to a fresh folder under the session's
    checkpoint folder.
    """
    inputs = WaveInputs(spark, tables_dir)
    wave = inputs.resolve_wave(wave)
    return refresh_dashboard(inputs, wave, out_root or work_dir(spark, "dashboard"))


# DuckDB statements of what the report's jobs return for the default wave.

_REPORT_CTES = (prepared_registry_cte(DEFAULT_WAVE) + "," + extended_summary_cte(DEFAULT_WAVE) + ","
                + group_sums_cte("extended", "prepared"))

REGISTRY_PREPARE_SQL = f"WITH {prepared_registry_cte(DEFAULT_WAVE)} SELECT * FROM prepared"

SURVEY_STANDARDISE_SQL = f"""
WITH {LABELLED_CTE}
SELECT * EXCLUDE (SUBMITTED_AT) FROM standardised WHERE WAVE = '{DEFAULT_WAVE}'
"""

WAVE_CELL_TOTALS_SQL = f"""
WITH {LABELLED_CTE}
SELECT CELLNAME, {CELL_SUMS}
FROM standardised WHERE WAVE = '{DEFAULT_WAVE}' AND CELLNAME IS NOT NULL
GROUP BY CELLNAME
"""

SUMMARY_EXTEND_SQL = f"WITH {extended_summary_cte(DEFAULT_WAVE)} SELECT * FROM extended"

UNIVERSE_LONG_SQL = f"""
WITH {prepared_registry_cte(DEFAULT_WAVE)}, {extended_summary_cte(DEFAULT_WAVE)},
long AS (
    SELECT * FROM extended
    UNPIVOT INCLUDE NULLS ("Universe" FOR "Columns" IN (COLUMNS(* EXCLUDE (CELLNAME, {DIMENSION_LIST}))))
)
SELECT coalesce(CELLNAME, '0') AS CELLNAME, coalesce(STD_MBD, '0') AS STD_MBD,
       coalesce(Urbanity, '0') AS Urbanity, coalesce(Oulet_Type_Name, '0') AS Oulet_Type_Name,
       coalesce(CHAIN, '0') AS CHAIN, coalesce(FMCG_Channel, '0') AS FMCG_Channel,
       coalesce(Beverage_Channel, '0') AS Beverage_Channel,
       coalesce(Tobacco_Channel, '0') AS Tobacco_Channel,
       coalesce(FMCG_reported, '0') AS FMCG_reported, coalesce(BEV_reported, '0') AS BEV_reported,
       coalesce(Tob_reported, '0') AS Tob_reported, coalesce(Food_reported, '0') AS Food_reported,
       coalesce(Unilever_reported, '0') AS Unilever_reported,
       l."Columns", l."Universe", coalesce(p.family, '0') AS "Index"
FROM long l JOIN prepared p ON l."Columns" = p.measure
WHERE l."Universe" > 0 AND NOT isnan(l."Universe")
"""

WAVE_DIFFERENCES_SQL = f"""
WITH {_REPORT_CTES}
SELECT STD_MBD, Urbanity, a || ' vs ' || b AS "AD", family AS "AD_index",
       '% ' || a || ' vs ' || b AS "RD", family AS "RD_index",
       coalesce(sa - sb, 0) AS "Absolute Difference value",
       coalesce((sa / nullif(sb, 0) - 1) * 100, 0) AS "Relative Difference value"
FROM pair_values
"""

CONTRIBUTIONS_LONG_SQL = f"""
WITH {_REPORT_CTES}
SELECT STD_MBD AS STD_MBD_contri, Urbanity AS Urbanity_contri,
       measure || '_UniContri' AS variable_contri, share AS value_contri
FROM shares
"""

ADJACENT_PAIRS_SQL = f"""
WITH {prepared_registry_cte(DEFAULT_WAVE)},
pairs AS (
    SELECT family, ordinal AS ordinal_a, measure AS a,
           lead(ordinal) OVER w AS ordinal_b, lead(measure) OVER w AS b
    FROM prepared WHERE family IS NOT NULL AND measure IS NOT NULL
    WINDOW w AS (PARTITION BY family ORDER BY ordinal)
)
SELECT family, ordinal_a, ordinal_b, a, b, a || ' vs ' || b AS label
FROM pairs WHERE ordinal_b IS NOT NULL
"""

FAMILY_MEASURES_SQL = f"""
WITH {prepared_registry_cte(DEFAULT_WAVE)}
SELECT ordinal, measure FROM prepared WHERE family = 'BEV'
"""
