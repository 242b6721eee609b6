"""Putting the delivered survey right: wave labels, and what changed since the last delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.functions import nan_to_null, strip_whitespace
from wavekit.operators.records import KEY
from wavekit.plans.inputs import WaveInputs
from wavekit.plans.sql_common import WHITESPACE_SQL
from wavekit.session import work_dir
from wavekit.sources.survey import SURVEY_COLUMNS, ingest_survey

MAX_WAVES = 10_000


def likely_wave(calendar: list, label: Column, submitted: Column) -> Column:
    """Struct of the likely wave of a row and the basis for it: its label, the fieldwork period or the last one before it."""
    waves = F.array(*[F.struct(
        F.lit(w["field_start"]).alias("field_start"), F.lit(w["field_end"]).alias("field_end"),
        F.lit(w["wave_seq"]).alias("wave_seq"), F.lit(w["wave"]).alias("wave")) for w in calendar])
    meant = F.lower(strip_whitespace(label))

    def last(fits, *order: str) -> Column:
        """The fitting wave that is last by these columns."""
        found = F.transform(F.filter(waves, fits), lambda w: F.struct(*[w[c].alias(c) for c in (*order, "wave")]))
        return F.array_max(found)["wave"]

    rules = {
        "label": last(lambda w: F.lower(w["wave"]) == meant, "wave_seq"),
        "fieldwork": last(lambda w: submitted.between(w["field_start"], w["field_end"]), "wave_seq"),
        "late": last(lambda w: submitted > w["field_end"], "field_end", "wave_seq"),
    }
    found = F.coalesce(*[F.when(wave.isNotNull(), F.struct(wave.alias("wave"), F.lit(basis).alias("basis"))) for basis, wave in rules.items()])
    return F.coalesce(found, F.struct(F.lit(None).cast("string").alias("wave"), F.lit("none").alias("basis")))


def with_likely_waves(inputs: WaveInputs) -> DataFrame:
    """All survey rows, with `likely` for those whose WAVE is no label of the calendar, and null for the others."""
    calendar = inputs.schedule.limit(MAX_WAVES + 1).collect()
    if not 0 < len(calendar) <= MAX_WAVES:
        raise ValueError(f"the fieldwork calendar must hold 1 to {MAX_WAVES} waves")
    right = F.coalesce(F.col("WAVE").isin(*[w["wave"] for w in calendar]), F.lit(False))
    return inputs.survey.withColumn("likely", F.when(~right, likely_wave(calendar, F.col("WAVE"), F.col("SUBMITTED_AT"))))


def wave_label_repair(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the survey with repaired wave labels; return the rows whose label was wrong or missing, with the likely one.

    Without ``target`` the repaired survey goes to a fresh folder under the
    session's checkpoint folder. Right labels stay as they are, and rows without
    any likely wave keep theirs.
    """
    inputs = WaveInputs(spark, tables_dir)
    rows = with_likely_waves(inputs)
    repaired = rows.withColumn("WAVE", F.coalesce("likely.wave", "WAVE")).drop("likely")
    ingest_survey(repaired, target or work_dir(spark, "repaired-survey"), inputs=inputs.paths)
    return rows.where("likely IS NOT NULL").select(KEY, "WAVE", "SUBMITTED_AT", F.col("likely.wave").alias("likely_wave"), F.col("likely.basis").alias("basis"))


def changed_records(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(RECORD_ID, change, old_universe, new_universe) of the records that differ between two full deliveries.

    A record is `added`, `withdrawn` or `corrected`, the last if its distinct rows
    differ in any way. Each row is reduced to a digest before it travels, and
    equal rows are combined first, so repeats and long notes cost little.
    """
    columns = [F.coalesce(F.when(F.isnan(c), F.lit("NaN")), F.col(c).cast("string")) if c == "UNIVERSE" else F.col(c).cast("string") for c in SURVEY_COLUMNS if c != KEY]
    digest = F.md5(F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in columns])))
    version = F.struct(F.col("SUBMITTED_AT"), nan_to_null("UNIVERSE").alias("universe"))
    sides = [df.select(KEY, digest.alias("row"), version.alias("version"), F.lit(new).alias("new")) for df, new in ((earlier, False), (later, True))]
    rows = sides[0].union(sides[1]).groupBy(KEY, "row").agg(
        F.bool_or("new").alias("in_new"), F.bool_or(~F.col("new")).alias("in_old"), F.first("version").alias("version"))
    records = rows.groupBy(KEY).agg(
        F.bool_or("in_old").alias("old"), F.bool_or("in_new").alias("new"), F.bool_or(F.col("in_old") != F.col("in_new")).alias("differs"),
        F.max(F.when(F.col("in_old"), F.col("version")))["universe"].alias("old_universe"), F.max(F.when(F.col("in_new"), F.col("version")))["universe"].alias("new_universe"))
    change = F.when(~F.col("old"), "added").when(~F.col("new"), "withdrawn").otherwise("corrected")
    return records.where("differs").select(KEY, change.alias("change"), "old_universe", "new_universe")


# DuckDB statement of the repaired labels.
WAVE_LABEL_REPAIR_SQL = f"""
WITH odd AS (
    SELECT row_number() OVER () AS id, RECORD_ID, WAVE AS label, SUBMITTED_AT AS t
    FROM outlet_survey WHERE WAVE IS NULL OR WAVE NOT IN (SELECT wave FROM wave_schedule)
),
fits AS (
    SELECT o.id, w.wave, w.wave_seq, w.field_end,
           CASE WHEN lower(trim(o.label, {WHITESPACE_SQL})) = lower(w.wave) THEN 1 WHEN o.t BETWEEN w.field_start AND w.field_end THEN 2 WHEN o.t > w.field_end THEN 3 END AS rule
    FROM odd o CROSS JOIN wave_schedule w
),
best AS (
    SELECT * FROM fits WHERE rule IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY rule, CASE WHEN rule = 3 THEN field_end END DESC, wave_seq DESC) = 1
)
SELECT o.RECORD_ID, o.label AS WAVE, o.t AS SUBMITTED_AT, b.wave AS likely_wave,
       CASE b.rule WHEN 1 THEN 'label' WHEN 2 THEN 'fieldwork' WHEN 3 THEN 'late' ELSE 'none' END AS basis
FROM odd o LEFT JOIN best b USING (id)
"""
