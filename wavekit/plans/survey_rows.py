"""Row-level views of the survey: one building block of standardisation each.

Every job here is a projection or a broadcast lookup over the survey scan,
with no shuffle of survey rows, so each runs as one pipelined stage whatever
the survey's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.functions import cell_key as cell_name, nan_to_null
from wavekit.functions import round_half_even as bround_even
from wavekit.functions import stratum_prefix as prefix_of
from wavekit.operators.standardise import (
    OUTLET_LABEL, REGION_LABEL, URBANITY_LABEL, apply_crosswalk as lookup, for_wave, label_survey,
)
from wavekit.plans.inputs import DEFAULT_WAVE, WaveInputs
from wavekit.plans.sql_common import LABELLED_CTE
from wavekit.sources.mapping import REGION

HANDLER_FLAGS = ("BEV_HAND", "CIG_HAND")


def round_half_even(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each estimate and its whole-number rounding, ties to the even neighbour."""
    survey = WaveInputs(spark, tables_dir).survey
    return survey.select("RECORD_ID", nan_to_null("UNIVERSE").alias("UNIVERSE"),
                         bround_even("UNIVERSE").alias("rounded"))


def stratum_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's urbanity code: its stratum up to the first hyphen, untrimmed."""
    survey = WaveInputs(spark, tables_dir).survey
    return survey.select("RECORD_ID", "PSU_STRATUM",
                         prefix_of("PSU_STRATUM").alias("urbanity_code"))


def apply_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's standard region, looked up exactly from its governorate code."""
    inputs = WaveInputs(spark, tables_dir)
    rows = inputs.survey.select("RECORD_ID", "GEO_CODE")
    return lookup(rows, inputs.sheet.crosswalk(REGION), "GEO_CODE", "region")


def cell_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's cell name from its three standard labels; NULL if one is missing."""
    inputs = WaveInputs(spark, tables_dir)
    labelled = label_survey(inputs.survey, inputs.sheet)
    return labelled.select("RECORD_ID",
                           cell_name(REGION_LABEL, URBANITY_LABEL, OUTLET_LABEL).alias("CELLNAME"))


def filter_flag(spark: SparkSession, tables_dir: str, wave: str = DEFAULT_WAVE,
                flag: str = "BEV_HAND") -> DataFrame:
    """The wave's rows whose handler flag is exactly 1 (0, 9 and NULL are dropped).

    Both predicates reach the Parquet reader as pushed filters.
    """
    if flag not in HANDLER_FLAGS:
        raise ValueError(f"flag must be one of {HANDLER_FLAGS}, not {flag!r}")
    rows = for_wave(WaveInputs(spark, tables_dir).survey, wave).where(F.col(flag) == 1)
    return rows.select("RECORD_ID", "PSU", nan_to_null("UNIVERSE").alias("UNIVERSE"),
                       *HANDLER_FLAGS)


# DuckDB statements of what the row-level jobs return.

ROUND_HALF_EVEN_SQL = """
SELECT RECORD_ID, CASE WHEN isnan(UNIVERSE) THEN NULL ELSE UNIVERSE END AS UNIVERSE,
       round_even(CASE WHEN isnan(UNIVERSE) THEN NULL ELSE UNIVERSE END, 0) AS rounded
FROM outlet_survey
"""

STRATUM_PREFIX_SQL = """
SELECT RECORD_ID, PSU_STRATUM, split_part(coalesce(PSU_STRATUM, 'nan'), '-', 1) AS urbanity_code
FROM outlet_survey
"""

APPLY_CROSSWALK_SQL = f"WITH {LABELLED_CTE} SELECT RECORD_ID, GEO_CODE, region FROM labelled"

CELL_KEY_SQL = f"WITH {LABELLED_CTE} SELECT RECORD_ID, cell AS CELLNAME FROM labelled"

FILTER_FLAG_SQL = f"""
SELECT RECORD_ID, PSU, CASE WHEN isnan(UNIVERSE) THEN NULL ELSE UNIVERSE END AS UNIVERSE,
       BEV_HAND, CIG_HAND
FROM outlet_survey WHERE WAVE = '{DEFAULT_WAVE}' AND BEV_HAND = 1
"""
