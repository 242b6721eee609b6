"""Jobs on how the survey was carried out: precision, progress and matched growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.functions import growth_ratio, nan_to_null, round_half_even
from wavekit.operators.standardise import for_wave, standardise
from wavekit.operators.totals import total_sum
from wavekit.plans.history import history_rows
from wavekit.plans.inputs import DEFAULT_WAVE, WaveInputs
from wavekit.plans.sql_common import LABELLED_CTE

WEEK_DAYS = 7


def cell_total_precision(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """Each cell total of the wave with its sampling error, from the spread between sampling units.

    A unit without rows in a cell counts there with a sum of 0.  Such units are
    not listed: with k of a stratum's n units present, of mean m, the squared
    deviations are those of the k units plus k * m * m * (n - k) / n.  Units
    without any stratum form one stratum together.
    """
    inputs = WaveInputs(spark, tables_dir)
    rows = standardise(for_wave(inputs.survey, inputs.resolve_wave(wave)), inputs.sheet, ("PSU_STRATUM",))
    sums = rows.groupBy("PSU", "CELLNAME").agg(total_sum().alias("y"), F.max("PSU_STRATUM").alias("stratum"))
    sums = sums.withColumn("stratum", F.max("stratum").over(Window.partitionBy("PSU")))
    strata = sums.groupBy(F.col("stratum").alias("_stratum")).agg(F.count_distinct("PSU").alias("n"))
    present = sums.where(F.col("CELLNAME").isNotNull()).groupBy("CELLNAME", "stratum").agg(
        F.count("*").alias("k"), F.sum("y").alias("sum"), F.avg("y").alias("mean"), F.var_pop("y").alias("spread"))
    k, n, mean = F.col("k"), F.col("n"), F.col("mean")
    deviations = k * F.col("spread") + k * mean * mean * (n - k) / n
    variance = F.when(n > 1, deviations * n / (n - 1)).otherwise(0.0)
    cells = present.join(strata, F.col("stratum").eqNullSafe(F.col("_stratum"))).groupBy("CELLNAME").agg(
        F.sum("k").alias("n_psu"), F.sum("sum").alias("total"), F.sqrt(F.sum(variance)).alias("std_error"))
    return cells.withColumn("cv", F.try_divide("std_error", "total"))


def fieldwork_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each schedule wave's national universe as it was known at the end of every week.

    A record's latest submission of a week replaces its earlier ones, so each
    week adds only the changes it brought, and running sums over the weeks give
    what was known.  Rows without a time were known from the first week on.
    """
    inputs = WaveInputs(spark, tables_dir)
    calendar = inputs.schedule.select(F.col("wave").alias("_wave"), F.unix_micros("field_start").alias("_start"))
    since = F.unix_micros("SUBMITTED_AT") - F.col("_start")
    week = F.greatest(F.lit(1), F.floor(since / (WEEK_DAYS * 86_400_000_000)) + 1).cast("int")
    version = F.struct("SUBMITTED_AT", nan_to_null("UNIVERSE").alias("universe"))
    latest = (inputs.survey.join(calendar, F.col("WAVE") == F.col("_wave"))
              .groupBy("_wave", "RECORD_ID", week.alias("week")).agg(F.max(version).alias("version")))
    estimate = F.coalesce(round_half_even(F.col("version.universe")), F.lit(0.0))
    record = Window.partitionBy("_wave", "RECORD_ID").orderBy("week")
    before = F.lag(estimate).over(record)
    changes = latest.select("_wave", "week", before.isNull().cast("long").alias("records"),
                            (estimate - F.coalesce(before, F.lit(0.0))).alias("change"))
    first = calendar.select("_wave", F.lit(1).alias("week"), F.lit(0).cast("long").alias("records"), F.lit(0.0).alias("change"))
    weekly = changes.unionByName(first).groupBy("_wave", "week").agg(F.sum("records").alias("records"), F.sum("change").alias("change"))

    weeks = Window.partitionBy("_wave").orderBy("week")
    known = weekly.select(
        "_wave", F.sum("records").over(weeks).alias("n_records"), F.sum("change").over(weeks).alias("universe"),
        F.sum("change").over(Window.partitionBy("_wave")).alias("final"),
        "week", F.coalesce(F.lead("week").over(weeks) - 1, "week").alias("until"))
    listed = known.withColumn("week", F.explode(F.sequence("week", "until")))
    return listed.select(F.col("_wave").alias("wave"), "week", "n_records", "universe", F.try_divide("universe", "final").alias("share"))


def like_for_like_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each cell between successive schedule waves, on sampling units visited in both.

    Every unit's cell sums enter two comparisons: as the later wave and as the
    earlier one.  A unit counts when it has rows on both sides, in any cells.
    """
    inputs = WaveInputs(spark, tables_dir)
    order = Window.orderBy("wave_seq", "wave")  # the calendar holds a row a wave
    calendar = inputs.schedule.select(F.col("wave").alias("_wave"), F.lag("wave").over(order).alias("_before"), F.lead("wave").over(order).alias("_after"))
    sums = history_rows(inputs).where(F.col("CELLNAME").isNotNull()).groupBy("WAVE", "PSU", "CELLNAME").agg(total_sum().alias("total"))
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("_wave").alias("later"), F.col("_before").alias("earlier"), none.alias("previous"), F.col("total").alias("current")),
        F.struct(F.col("_after").alias("later"), F.col("_wave").alias("earlier"), F.col("total").alias("previous"), none.alias("current")))
    compared = sums.join(calendar, F.col("WAVE") == F.col("_wave")).select("PSU", "CELLNAME", F.inline(sides)).where("later IS NOT NULL AND earlier IS NOT NULL")
    units = compared.groupBy("later", "earlier", "PSU", "CELLNAME").agg(F.sum("previous").alias("previous"), F.sum("current").alias("current"))
    unit = Window.partitionBy("later", "earlier", "PSU")
    matched = units.withColumn("both", (F.count("previous").over(unit) > 0) & (F.count("current").over(unit) > 0)).where("both")
    cells = matched.groupBy(F.col("later").alias("wave"), F.col("earlier").alias("previous_wave"), "CELLNAME").agg(
        F.count("*").alias("n_psu"), total_sum("previous").alias("previous_total"), total_sum("current").alias("current_total"))
    return cells.withColumn("growth", growth_ratio("current_total", "previous_total"))


# DuckDB statements of the same results, written out unit by unit and week by week.

CELL_TOTAL_PRECISION_SQL = f"""
WITH {LABELLED_CTE},
wave_rows AS (SELECT PSU, cell, coalesce(estimate, 0) AS y, PSU_STRATUM FROM labelled WHERE WAVE = '{DEFAULT_WAVE}'),
units AS (SELECT PSU, max(PSU_STRATUM) AS stratum FROM wave_rows GROUP BY PSU),
cells AS (SELECT DISTINCT cell FROM wave_rows WHERE cell IS NOT NULL),
unit_sums AS (
    SELECT c.cell, u.PSU, u.stratum, coalesce(sum(r.y), 0) AS y, count(r.PSU) AS n
    FROM cells c CROSS JOIN units u LEFT JOIN wave_rows r ON r.cell = c.cell AND r.PSU = u.PSU
    GROUP BY ALL
),
strata AS (
    SELECT cell, stratum, count(*) FILTER (n > 0) AS n_psu, sum(y) AS total,
           CASE WHEN count(*) > 1 THEN count(*) * var_samp(y) ELSE 0 END AS variance
    FROM unit_sums GROUP BY ALL
)
SELECT cell AS CELLNAME, sum(n_psu)::BIGINT AS n_psu, sum(total)::DOUBLE AS total,
       sqrt(sum(variance)) AS std_error, sqrt(sum(variance)) / nullif(sum(total), 0) AS cv
FROM strata GROUP BY cell
"""

FIELDWORK_PROGRESS_SQL = """
WITH submissions AS (
    SELECT WAVE AS label, RECORD_ID, SUBMITTED_AT, CASE WHEN isnan(UNIVERSE) THEN NULL ELSE UNIVERSE END AS u
    FROM outlet_survey
),
spans AS (
    SELECT c.wave, c.field_start,
           greatest(1, coalesce(1 + floor((epoch_us(max(s.SUBMITTED_AT)) - epoch_us(c.field_start)) / 604800000000), 1)) AS n
    FROM wave_schedule c LEFT JOIN submissions s ON s.label = c.wave GROUP BY c.wave, c.field_start
),
weeks AS (SELECT wave, field_start, unnest(range(1, n::BIGINT + 1)) AS week FROM spans),
known AS (
    SELECT w.wave, w.week, s.RECORD_ID, s.u,
           row_number() OVER (PARTITION BY w.wave, w.week, s.RECORD_ID ORDER BY s.SUBMITTED_AT DESC NULLS LAST, s.u DESC NULLS LAST) AS place
    FROM weeks w JOIN submissions s ON s.label = w.wave
     AND (s.SUBMITTED_AT IS NULL OR epoch_us(s.SUBMITTED_AT) < epoch_us(w.field_start) + w.week * 604800000000)
),
totals AS (
    SELECT w.wave, w.week, count(k.RECORD_ID) AS n_records, coalesce(sum(round_even(k.u, 0)), 0)::DOUBLE AS universe
    FROM weeks w LEFT JOIN known k ON k.wave = w.wave AND k.week = w.week AND k.place = 1 GROUP BY ALL
)
SELECT wave, week::INTEGER AS week, n_records, universe,
       universe / nullif(last_value(universe) OVER (PARTITION BY wave ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share
FROM totals
"""

LIKE_FOR_LIKE_GROWTH_SQL = f"""
WITH {LABELLED_CTE},
visits AS (SELECT WAVE AS label, PSU, cell, estimate FROM labelled WHERE cell IS NOT NULL),
steps AS (SELECT wave AS later, lag(wave) OVER (ORDER BY wave_seq) AS earlier FROM wave_schedule),
matched AS (
    SELECT DISTINCT s.later, s.earlier, a.PSU
    FROM steps s JOIN visits a ON a.label = s.later JOIN visits b ON b.label = s.earlier AND b.PSU = a.PSU
),
sums AS (
    SELECT m.later, m.earlier, v.cell, count(DISTINCT v.PSU) AS n_psu,
           coalesce(sum(v.estimate) FILTER (v.label = m.earlier), 0)::DOUBLE AS previous_total,
           coalesce(sum(v.estimate) FILTER (v.label = m.later), 0)::DOUBLE AS current_total
    FROM matched m JOIN visits v ON v.PSU = m.PSU AND v.label IN (m.later, m.earlier) GROUP BY ALL
)
SELECT later AS wave, earlier AS previous_wave, cell AS CELLNAME, n_psu, previous_total, current_total,
       current_total / nullif(previous_total, 0) - 1 AS growth
FROM sums
"""
