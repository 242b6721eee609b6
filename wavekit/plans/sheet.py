"""Jobs on the summary and mapping sheets alone, without the current wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.functions import col_of, growth_ratio as growth
from wavekit.operators.compare import (
    SHARE_FAMILY, adjacent_pairs, family_measures, long_comparisons, long_shares,
    rollup_columns, rollup_measures as rollup,
)
from wavekit.operators.reshape import unpivot_registry
from wavekit.plans.inputs import WaveInputs
from wavekit.plans.sql_common import (
    DIMENSION_LIST, REGISTRY_CTE, SUMMARY_ROWS_CTE, group_sums_cte,
)
from wavekit.sources.mapping import mapping_split as split_sheet
from wavekit.sources.summary import CBA_CURR, CBA_PREV, CELL, drop_empty_columns as drop_empty, strip_column_names
from wavekit.sources.tables import MAPPING, read_table


def summary_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary sheet typed, with clean headers and without blank rows."""
    return WaveInputs(spark, tables_dir).summary


def mapping_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mapping sheet's four lists as (list, ordinal, code, label) rows."""
    return split_sheet(read_table(spark, tables_dir, MAPPING))


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary sheet without the columns that hold no value at all."""
    return drop_empty(strip_column_names(WaveInputs(spark, tables_dir).raw_summary))


def _sheet_groups(inputs: WaveInputs):
    registry = inputs.sheet.registry()
    return registry, rollup(inputs.summary, rollup_columns(registry))


def rollup_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry measures and counts summed by region and urbanity."""
    return _sheet_groups(WaveInputs(spark, tables_dir))[1]


def grand_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: each FMCG measure summed over all cells (0 when all are null)."""
    inputs = WaveInputs(spark, tables_dir)
    measures = family_measures(inputs.sheet.registry(), SHARE_FAMILY)
    return inputs.summary.agg(*[F.coalesce(F.sum(col_of(m)), F.lit(0.0)).alias(m)
                                for m in dict.fromkeys(measures)])


def absolute_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed difference of adjacent registry measures per region and urbanity."""
    registry, groups = _sheet_groups(WaveInputs(spark, tables_dir))
    return (long_comparisons(groups, adjacent_pairs(registry))
            .select("STD_MBD", "Urbanity", "label", "family", F.col("absolute").alias("value")))


def relative_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage difference of adjacent registry measures per region and urbanity."""
    registry, groups = _sheet_groups(WaveInputs(spark, tables_dir))
    return (long_comparisons(groups, adjacent_pairs(registry))
            .select("STD_MBD", "Urbanity", F.col("relative_label").alias("label"), "family",
                    F.col("relative").alias("value")))


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's percentage of the national total of every FMCG measure."""
    registry, groups = _sheet_groups(WaveInputs(spark, tables_dir))
    return long_shares(groups, family_measures(registry, SHARE_FAMILY))


def growth_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of the comparison count per summary cell, as a fraction."""
    s = WaveInputs(spark, tables_dir).summary
    return s.select(CELL, CBA_PREV, CBA_CURR, growth(CBA_CURR, CBA_PREV).alias("growth"))


def unpivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per summary row and registry measure, NULL values kept."""
    inputs = WaveInputs(spark, tables_dir)
    long = unpivot_registry(inputs.summary, [CELL], inputs.sheet.registry(),
                            "measure", "value", "family")
    return long.select(CELL, "measure", "family", "value")


# DuckDB statements of what the sheet jobs return.

_SHEET_CTES = (SUMMARY_ROWS_CTE + "," + REGISTRY_CTE + ","
               + "sheet AS (SELECT * RENAME (Std_Cell AS CELLNAME) FROM summary_rows),"
               + group_sums_cte("sheet", "registry"))

SUMMARY_LOAD_SQL = f"WITH {SUMMARY_ROWS_CTE} SELECT * FROM summary_rows"

MAPPING_SPLIT_SQL = """
SELECT * FROM (
    SELECT 'region' AS list, ordinal, STD_MBD_ToolOutput AS code, STD_MBD_SF AS label FROM code_map
    UNION ALL SELECT 'urbanity', ordinal, Urbanity_ToolOutput, Urbanity_SF FROM code_map
    UNION ALL SELECT 'outlet_type', ordinal, Oulet_Type_Name_ToolOutput, Oulet_Type_Name_SF FROM code_map
    UNION ALL SELECT 'registry', ordinal, "Columns", "Index" FROM code_map
) WHERE code IS NOT NULL OR label IS NOT NULL
"""

ABSOLUTE_DIFFERENCES_SQL = f"""
WITH {_SHEET_CTES}
SELECT STD_MBD, Urbanity, a || ' vs ' || b AS label, family, sa - sb AS value FROM pair_values
"""

RELATIVE_DIFFERENCES_SQL = f"""
WITH {_SHEET_CTES}
SELECT STD_MBD, Urbanity, '% ' || a || ' vs ' || b AS label, family,
       (sa / nullif(sb, 0) - 1) * 100 AS value
FROM pair_values
"""

SHARE_OF_TOTAL_SQL = f"""
WITH {_SHEET_CTES}
SELECT STD_MBD, Urbanity, measure || '_UniContri' AS label, share AS value FROM shares
"""

GROWTH_RATIO_SQL = f"""
WITH {SUMMARY_ROWS_CTE}
SELECT Std_Cell, CBA_PREV_COUNTS, CBA_CURR_YR,
       CBA_CURR_YR / nullif(CBA_PREV_COUNTS, 0) - 1 AS growth
FROM summary_rows
"""

UNPIVOT_MEASURES_SQL = f"""
WITH {SUMMARY_ROWS_CTE}, {REGISTRY_CTE},
long AS (
    SELECT * FROM (SELECT * EXCLUDE ({DIMENSION_LIST}) FROM summary_rows) AS wide
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (Std_Cell))))
)
SELECT l.Std_Cell, r.measure, r.family, l.value
FROM long l JOIN registry r ON l.measure = r.measure
"""
