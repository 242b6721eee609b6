"""Likely labels for survey codes that the mapping sheet lacks."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.functions import strip_whitespace, stratum_prefix
from wavekit.plans.inputs import WaveInputs
from wavekit.plans.sql_common import CROSSWALK_CTE, WHITESPACE_SQL
from wavekit.sources.mapping import OUTLET_TYPE, REGION, URBANITY

CLOSE_SHARE = 4  # a suggestion differs in at most one character of so many


def accented_letters() -> tuple[str, str]:
    """Lower-case Latin letters with accents, and the same letters without."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, 0x250) if chr(c).islower()}
    plain = {letter: p[0] for letter, p in parts.items() if len(p) > 1}
    return "".join(plain), "".join(plain.values())


def compared(text: Column | str) -> Column:
    """Text as it is compared: without surrounding white space, letter case and accents."""
    whole = F.translate(F.lower(strip_whitespace(text)), *accented_letters())
    return F.regexp_replace(whole, r"\p{Mn}+", "")


def code_label_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw code that its crosswalk lacks, how often it occurs, and the label of the nearest code.

    Rows are counted by their three codes first, so only distinct codes are
    compared, each with the list of its crosswalk's codes. Codes equally near that
    have different labels give no suggestion, nor does a code that is too far.
    """
    inputs = WaveInputs(spark, tables_dir)
    stratum = F.when(F.col("PSU_STRATUM").isNotNull(), stratum_prefix("PSU_STRATUM"))
    raw = {REGION: F.col("GEO_CODE"), URBANITY: stratum, OUTLET_TYPE: F.col("OUTTYPENM")}
    counts = inputs.survey.groupBy(*[c.alias(name) for name, c in raw.items()]).count()
    listed = F.array(*[F.struct(F.lit(name).alias("list"), F.col(name).alias("value")) for name in raw])
    values = counts.select("count", F.inline(listed)).where("value IS NOT NULL").groupBy("list", "value").agg(F.sum("count").alias("n_rows"))

    codes = None
    for name in raw:
        rows = inputs.sheet.crosswalk(name).where("code IS NOT NULL AND label IS NOT NULL").select(F.lit(name).alias("_list"), "code", "label")
        codes = rows if codes is None else codes.union(rows)
    # One row a list, with the sheet's codes.
    known = codes.groupBy("_list").agg(F.collect_set("code").alias("codes"), F.collect_set(F.struct(compared("code").alias("code"), "label")).alias("known"))
    near = values.join(F.broadcast(known), F.col("list") == F.col("_list")).where(~F.array_contains("codes", F.col("value"))).withColumn("_value", compared("value"))
    near = near.withColumn("_near", F.transform("known", lambda k: F.struct(F.levenshtein("_value", k["code"]).alias("distance"), k["label"].alias("label"))))
    near = near.withColumn("distance", F.array_min("_near")["distance"])
    labels = F.array_distinct(F.transform(F.filter("_near", lambda k: k["distance"] == F.col("distance")), lambda k: k["label"]))
    fits = (F.size(labels) == 1) & (F.col("distance") * CLOSE_SHARE <= F.length("_value"))
    return near.select("list", "value", "n_rows", "distance", F.when(fits, labels[0]).alias("suggestion"))


# DuckDB statement of the suggestions.
CODE_LABEL_SUGGESTIONS_SQL = f"""
WITH {CROSSWALK_CTE},
raw AS (
    SELECT unnest(['region', 'urbanity', 'outlet_type']) AS list, unnest([GEO_CODE, split_part(PSU_STRATUM, '-', 1), OUTTYPENM]) AS value FROM outlet_survey
),
codes AS (SELECT list, code, label, strip_accents(lower(trim(code, {WHITESPACE_SQL}))) AS c FROM xw WHERE code IS NOT NULL AND label IS NOT NULL),
odd AS (
    SELECT list, value, count(*)::BIGINT AS n_rows, strip_accents(lower(trim(value, {WHITESPACE_SQL}))) AS v
    FROM raw WHERE value IS NOT NULL AND (list, value) NOT IN (SELECT (list, code) FROM codes) GROUP BY ALL
),
pairs AS (SELECT o.*, c.label, levenshtein(o.v, c.c) AS d, min(levenshtein(o.v, c.c)) OVER (PARTITION BY o.list, o.value) AS distance FROM odd o JOIN codes c USING (list))
SELECT list, value, n_rows, distance::INTEGER AS distance,
       CASE WHEN count(DISTINCT label) = 1 AND distance * 4 <= length(v) THEN min(label) END AS suggestion
FROM pairs WHERE d = distance GROUP BY list, value, n_rows, distance, v
"""
