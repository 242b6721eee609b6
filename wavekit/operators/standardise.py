"""Standardise survey rows: crosswalk lookups, cell key and rounded estimate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavekit.functions import cell_key, round_half_even, stratum_prefix
from wavekit.sources.mapping import OUTLET_TYPE, REGION, URBANITY, MappingSheet
from wavekit.sources.survey import PARTITION

REGION_LABEL = "_region"
URBANITY_CODE = "_urbanity_code"
URBANITY_LABEL = "_urbanity"
OUTLET_LABEL = "_outlet_type"

STANDARD_COLUMNS = ("RECORD_ID", "PSU", "CELLNAME", "OUTLETTYPE", "Governerate",
                    "UNIVERSE", "BEV_HAND", "CIG_HAND", "WAVE")


def apply_crosswalk(df: DataFrame, crosswalk: DataFrame, key: Column | str, out: str) -> DataFrame:
    """Add column ``out`` with the crosswalk label of ``key``.

    A left join on null-safe equality: a NULL code matches a NULL key, a code
    listed k times yields k copies of the row, and an unlisted key keeps its
    row with a NULL label.  The crosswalk side arrives broadcast-hinted when
    its size is checked small, so the survey is never shuffled for it.
    """
    tag = f"{out}__code"
    x = crosswalk.select(F.col("code").alias(tag), F.col("label").alias(out))
    k = F.col(key) if isinstance(key, str) else key
    return df.join(x, k.eqNullSafe(F.col(tag)), "left").drop(tag)


def label_survey(survey: DataFrame, sheet: MappingSheet) -> DataFrame:
    """Survey rows with their region, urbanity code, urbanity and outlet labels."""
    s = survey.withColumn(URBANITY_CODE, stratum_prefix("PSU_STRATUM"))
    s = apply_crosswalk(s, sheet.crosswalk(REGION), "GEO_CODE", REGION_LABEL)
    s = apply_crosswalk(s, sheet.crosswalk(URBANITY), URBANITY_CODE, URBANITY_LABEL)
    return apply_crosswalk(s, sheet.crosswalk(OUTLET_TYPE), "OUTTYPENM", OUTLET_LABEL)


def standardise(survey: DataFrame, sheet: MappingSheet, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give each survey row its CELLNAME and half-to-even rounded estimate.

    Returns the standard columns plus ``keep``; one row per survey row and
    crosswalk match, repeats kept.
    """
    labelled = label_survey(survey, sheet)
    cols = {
        "RECORD_ID": F.col("RECORD_ID"),
        "PSU": F.col("PSU"),
        "CELLNAME": cell_key(REGION_LABEL, URBANITY_LABEL, OUTLET_LABEL),
        "OUTLETTYPE": F.col("OUTLETTYPE"),
        "Governerate": F.col("Governerate"),
        "UNIVERSE": round_half_even("UNIVERSE"),
        "BEV_HAND": F.col("BEV_HAND"),
        "CIG_HAND": F.col("CIG_HAND"),
        "WAVE": F.col("WAVE"),
    }
    return labelled.select(*[c.alias(n) for n, c in cols.items()], *keep)


def for_wave(survey: DataFrame, wave: str) -> DataFrame:
    """Rows of one wave, matched exactly (case and blanks count).

    Of an ingested survey only the wave's own folder is read.
    """
    rows = survey.where(F.col("WAVE") == F.lit(wave))
    return rows.where(F.col(PARTITION) == F.lit(wave)) if PARTITION in survey.columns else rows
