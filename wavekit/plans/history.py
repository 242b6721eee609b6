"""Jobs over the whole survey history: per-wave totals, lateness, rebuilds."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.functions import growth_ratio, strip_whitespace
from wavekit.operators.reshape import unpivot_registry
from wavekit.operators.standardise import standardise
from wavekit.operators.totals import cell_totals, total_sum
from wavekit.plans.inputs import WaveInputs
from wavekit.plans.sql_common import (
    CELL_SUMS, DIMENSION_LIST, LABELLED_CTE, REGISTRY_CTE, SUMMARY_ROWS_CTE, WHITESPACE_SQL,
)
from wavekit.sources.mapping import MAX_BROADCAST_ROWS, RegistryEntry
from wavekit.sources.summary import CELL

HISTORY_FAMILIES = ("FMCG", "BEV", "TOB")
SECONDS_PER_DAY = 86_400.0


def history_rows(inputs: WaveInputs, keep: tuple[str, ...] = ()) -> DataFrame:
    """Standardised rows of every wave, rows without a WAVE left out."""
    return standardise(inputs.survey.where(F.col("WAVE").isNotNull()), inputs.sheet, keep)


def wave_history_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, beverage and tobacco universe per wave label and cell."""
    inputs = WaveInputs(spark, tables_dir)
    return cell_totals(history_rows(inputs), keys=("WAVE", "CELLNAME"))


def schedule_lookup(inputs: WaveInputs) -> DataFrame:
    """The wave calendar as (_wave, _field_start, _field_end), broadcast when small.

    The columns are renamed because Spark resolves names case-insensitively,
    and the survey's WAVE would clash with the calendar's wave.
    """
    s = inputs.schedule.select(F.col("wave").alias("_wave"), F.col("field_start").alias("_field_start"),
                               F.col("field_end").alias("_field_end"))
    small = s.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return F.broadcast(s) if small else s


def national_wave_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National universe per schedule wave, overall and for handlers."""
    inputs = WaveInputs(spark, tables_dir)
    totals = cell_totals(history_rows(inputs), keys=("WAVE", "CELLNAME"))
    per_wave = totals.groupBy(F.col("WAVE").alias("_w")).agg(F.count(F.lit(1)).alias("n_cells"),
                                         F.sum("total").alias("total"),
                                         F.sum("bev").alias("bev"), F.sum("tob").alias("tob"))
    sched = inputs.schedule.select("wave", "wave_seq")
    joined = sched.join(per_wave, sched["wave"] == per_wave["_w"], "left")
    return joined.select("wave", "wave_seq",
                         F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                         F.coalesce("total", F.lit(0.0)).alias("total"), "bev", "tob")


def summary_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary's per-wave measure columns rebuilt from the survey history.

    One wide row per cell seen in any schedule wave; the schedule's labels
    (a calendar, so small) name the columns, in time order.
    """
    inputs = WaveInputs(spark, tables_dir)
    waves = inputs.schedule_waves()
    rows = history_rows(inputs).where(F.col("WAVE").isin(*waves))
    totals = cell_totals(rows, keys=("WAVE", "CELLNAME"))
    cols = []
    for w in waves:
        hit = F.col("WAVE") == F.lit(w)
        cols += [F.max(F.when(hit, F.col("total"))).alias(f"{w}_UE_all"),
                 F.max(F.when(hit, F.col("bev"))).alias(f"Bev_{w}"),
                 F.max(F.when(hit, F.col("tob"))).alias(f"Tob_{w}")]
    return totals.groupBy("CELLNAME").agg(*cols)


def cell_wave_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell and schedule wave, the change in universe since the previous wave.

    The previous wave is the one before in calendar order (wave_seq, then
    label).  One row per cell and schedule wave that has a previous wave and
    in which the cell has rows; previous_total is NULL when the cell had no
    row in the previous wave, and growth is a fraction, NULL when the
    previous total is missing or 0.  The calendar, ordered in one pass, must
    be calendar-sized; the per-cell window holds at most one row per wave.
    """
    inputs = WaveInputs(spark, tables_dir)
    calendar = Window.orderBy("wave_seq", "wave")
    sched = F.broadcast(inputs.schedule.select(F.col("wave").alias("_wave"), "wave_seq",
                                               F.lag("wave").over(calendar).alias("previous_wave")))
    totals = cell_totals(history_rows(inputs), keys=("WAVE", "CELLNAME"))
    rows = totals.join(sched, totals["WAVE"] == sched["_wave"], "inner")
    per_cell = Window.partitionBy("CELLNAME").orderBy("wave_seq", "_wave")
    seen_before = F.lag("_wave").over(per_cell) == F.col("previous_wave")
    previous_total = F.when(seen_before, F.lag("total").over(per_cell))
    out = rows.select("CELLNAME", F.col("_wave").alias("wave"), "wave_seq", "previous_wave",
                      "total", previous_total.alias("previous_total"))
    return (out.where(F.col("previous_wave").isNotNull())
            .select("CELLNAME", "wave", "wave_seq", "previous_wave", "total", "previous_total",
                    (F.col("total") - F.col("previous_total")).alias("change"),
                    growth_ratio("total", "previous_total").alias("growth")))


_PATTERNS = ((re.compile(r"^(.+)_UE_all$"), "total"),
             (re.compile(r"^Bev_(.+)$"), "bev"),
             (re.compile(r"^Tob_(.+)$"), "tob"))


def wave_measure(name: str) -> tuple[str, str] | None:
    """(wave, metric) of a measure named <w>_UE_all, Bev_<w> or Tob_<w>."""
    for pattern, metric in _PATTERNS:
        m = pattern.match(name)
        if m:
            return m.group(1), metric
    return None


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each earlier-wave measure on the sheet against the survey's recomputation."""
    inputs = WaveInputs(spark, tables_dir)
    entries, tags = [], []
    for e in inputs.sheet.registry():
        parsed = wave_measure(e.measure) if e.measure and e.family in HISTORY_FAMILIES else None
        if parsed:
            entries.append(RegistryEntry(e.ordinal, e.measure, e.family))
            tags.append(parsed)
    tag_of = {e.measure: tag for e, tag in zip(entries, tags)}  # a measure may be listed twice
    wave_of = F.create_map(*[F.lit(x) for m, (w, _) in tag_of.items() for x in (m, w)])
    metric_of = F.create_map(*[F.lit(x) for m, (_, k) in tag_of.items() for x in (m, k)])
    sheet = (unpivot_registry(inputs.summary.where(F.col(CELL).isNotNull()), [CELL], entries,
                              "measure", "sheet_value", "family")
             .select(F.col(CELL).alias("CELLNAME"), "measure",
                     F.element_at(wave_of, F.col("measure")).alias("wave"),
                     F.element_at(metric_of, F.col("measure")).alias("_metric"), "sheet_value"))
    hist = cell_totals(history_rows(inputs), keys=("WAVE", "CELLNAME")).select(
        F.col("WAVE").alias("_wave"), F.col("CELLNAME").alias("_cell"), "total", "bev", "tob")
    joined = sheet.join(hist, (sheet["wave"] == hist["_wave"]) & (sheet["CELLNAME"] == hist["_cell"]),
                        "left")
    survey_value = (F.when(F.col("_metric") == "total", F.col("total"))
                    .when(F.col("_metric") == "bev", F.col("bev"))
                    .otherwise(F.col("tob")))
    return joined.select("CELLNAME", "measure", "wave", "sheet_value",
                         survey_value.alias("survey_value"),
                         (survey_value - F.col("sheet_value")).alias("difference"))


def late_rows_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per schedule wave: rows outside fieldwork and how late they were."""
    inputs = WaveInputs(spark, tables_dir)
    sched = schedule_lookup(inputs)
    rows = inputs.survey.select("WAVE", "SUBMITTED_AT").join(
        sched, F.col("WAVE") == sched["_wave"], "inner")
    ts, end, start = F.col("SUBMITTED_AT"), F.col("_field_end"), F.col("_field_start")
    late = ts > end
    days_late = (F.unix_micros(ts) - F.unix_micros(end)) / F.lit(SECONDS_PER_DAY * 1e6)
    per_wave = rows.groupBy(F.col("_wave").alias("_w")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.count(F.when(ts < start, 1)).alias("n_early"),
        F.count(F.when(ts.isNull(), 1)).alias("n_no_time"),
        F.max(F.when(late, days_late)).alias("max_days_late"))
    base = inputs.schedule.select("wave", "wave_seq")
    out = base.join(per_wave, base["wave"] == per_wave["_w"], "left")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    n_late = F.coalesce("n_late", F.lit(0)).cast("bigint")
    return out.select("wave", "wave_seq", n_rows.alias("n_rows"), n_late.alias("n_late"),
                      F.coalesce("n_early", F.lit(0)).cast("bigint").alias("n_early"),
                      F.coalesce("n_no_time", F.lit(0)).cast("bigint").alias("n_no_time"),
                      F.try_divide(n_late.cast("double"), n_rows.cast("double")).alias("late_share"),
                      "max_days_late")


def late_row_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much late rows change each wave's cell totals versus on-time rows."""
    inputs = WaveInputs(spark, tables_dir)
    sched = schedule_lookup(inputs).select("_wave", "_field_end")
    rows = history_rows(inputs, keep=("SUBMITTED_AT",)).where(F.col("CELLNAME").isNotNull())
    rows = rows.join(sched, F.col("WAVE") == sched["_wave"], "inner")
    late = F.coalesce(F.col("SUBMITTED_AT") > F.col("_field_end"), F.lit(False))
    agg = rows.groupBy("WAVE", "CELLNAME").agg(
        F.coalesce(F.sum(F.when(~late, F.col("UNIVERSE"))), F.lit(0.0)).alias("total_on_time"),
        total_sum().alias("total_all"),
        F.count(F.when(late, 1)).alias("n_late"))
    return agg.select("WAVE", "CELLNAME", "total_on_time", "total_all", "n_late",
                      (F.col("total_all") - F.col("total_on_time")).alias("restatement"))


def wave_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey wave labels that are not schedule labels, with their likely meaning."""
    inputs = WaveInputs(spark, tables_dir)
    labels = inputs.survey.groupBy(F.col("WAVE").alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
    sched = schedule_lookup(inputs).select("_wave")
    odd = labels.join(sched, labels["value"] == sched["_wave"], "left_anti")
    canon = inputs.schedule.select(F.col("wave").alias("canonical"),
                                   F.lower(F.col("wave")).alias("_key"))
    out = odd.join(canon, F.lower(strip_whitespace(odd["value"])) == canon["_key"], "left")
    return out.select("value", "n_rows", "canonical")


# DuckDB statements of what the history jobs return.

_HISTORY_CTE = LABELLED_CTE + f""",
history AS (
    SELECT WAVE, CELLNAME, {CELL_SUMS}
    FROM standardised WHERE WAVE IS NOT NULL AND CELLNAME IS NOT NULL
    GROUP BY WAVE, CELLNAME
)
"""

WAVE_HISTORY_TOTALS_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM history"

NATIONAL_WAVE_TOTALS_SQL = f"""
WITH {_HISTORY_CTE}
SELECT w.wave, w.wave_seq, count(h.CELLNAME)::BIGINT AS n_cells,
       coalesce(sum(h.total), 0)::DOUBLE AS total, sum(h.bev)::DOUBLE AS bev,
       sum(h.tob)::DOUBLE AS tob
FROM wave_schedule w LEFT JOIN history h ON h.WAVE = w.wave
GROUP BY w.wave, w.wave_seq
"""

SUMMARY_RECONCILIATION_SQL = f"""
WITH {SUMMARY_ROWS_CTE}, {REGISTRY_CTE}, {_HISTORY_CTE},
measures AS (
    SELECT measure,
           CASE WHEN regexp_matches(measure, '^(.+)_UE_all$')
                THEN regexp_extract(measure, '^(.+)_UE_all$', 1)
                WHEN regexp_matches(measure, '^Bev_(.+)$') THEN regexp_extract(measure, '^Bev_(.+)$', 1)
                WHEN regexp_matches(measure, '^Tob_(.+)$') THEN regexp_extract(measure, '^Tob_(.+)$', 1)
           END AS wave,
           CASE WHEN regexp_matches(measure, '^(.+)_UE_all$') THEN 'total'
                WHEN regexp_matches(measure, '^Bev_(.+)$') THEN 'bev'
                WHEN regexp_matches(measure, '^Tob_(.+)$') THEN 'tob'
           END AS metric
    FROM registry WHERE family IN ('FMCG', 'BEV', 'TOB') AND measure IS NOT NULL
),
long AS (
    SELECT * FROM (SELECT * EXCLUDE ({DIMENSION_LIST}) FROM summary_rows WHERE Std_Cell IS NOT NULL) AS wide
    UNPIVOT INCLUDE NULLS (sheet_value FOR measure IN (COLUMNS(* EXCLUDE (Std_Cell))))
),
compared AS (
    SELECT l.Std_Cell AS CELLNAME, m.measure, m.wave, l.sheet_value,
           CASE m.metric WHEN 'total' THEN h.total WHEN 'bev' THEN h.bev ELSE h.tob END AS survey_value
    FROM long l
    JOIN measures m ON l.measure = m.measure
    LEFT JOIN history h ON h.WAVE = m.wave AND h.CELLNAME = l.Std_Cell
    WHERE m.wave IS NOT NULL
)
SELECT *, survey_value - sheet_value AS difference FROM compared
"""

CELL_WAVE_GROWTH_SQL = f"""
WITH {_HISTORY_CTE},
calendar AS (
    SELECT wave, wave_seq, lag(wave) OVER (ORDER BY wave_seq, wave) AS previous_wave
    FROM wave_schedule
)
SELECT h.CELLNAME, c.wave, c.wave_seq, c.previous_wave, h.total, p.total AS previous_total,
       h.total - p.total AS change, h.total / nullif(p.total, 0) - 1 AS growth
FROM history h
JOIN calendar c ON h.WAVE = c.wave
LEFT JOIN history p ON p.WAVE = c.previous_wave AND p.CELLNAME = h.CELLNAME
WHERE c.previous_wave IS NOT NULL
"""

LATE_ROWS_BY_WAVE_SQL = """
WITH per_wave AS (
    SELECT w.wave,
           count(*) AS n_rows,
           count(*) FILTER (WHERE s.SUBMITTED_AT > w.field_end) AS n_late,
           count(*) FILTER (WHERE s.SUBMITTED_AT < w.field_start) AS n_early,
           count(*) FILTER (WHERE s.SUBMITTED_AT IS NULL) AS n_no_time,
           max((epoch_us(s.SUBMITTED_AT) - epoch_us(w.field_end)) / 86400000000.0)
               FILTER (WHERE s.SUBMITTED_AT > w.field_end) AS max_days_late
    FROM outlet_survey s JOIN wave_schedule w ON s.WAVE = w.wave
    GROUP BY w.wave
)
SELECT w.wave, w.wave_seq, coalesce(p.n_rows, 0)::BIGINT AS n_rows,
       coalesce(p.n_late, 0)::BIGINT AS n_late, coalesce(p.n_early, 0)::BIGINT AS n_early,
       coalesce(p.n_no_time, 0)::BIGINT AS n_no_time,
       coalesce(p.n_late, 0)::DOUBLE / nullif(coalesce(p.n_rows, 0), 0)::DOUBLE AS late_share,
       p.max_days_late::DOUBLE AS max_days_late
FROM wave_schedule w LEFT JOIN per_wave p ON p.wave = w.wave
"""

LATE_ROW_RESTATEMENT_SQL = f"""
WITH {LABELLED_CTE},
rows AS (
    SELECT s.WAVE, s.CELLNAME, s.UNIVERSE, coalesce(s.SUBMITTED_AT > w.field_end, false) AS late
    FROM standardised s JOIN wave_schedule w ON s.WAVE = w.wave
    WHERE s.CELLNAME IS NOT NULL
),
agg AS (
    SELECT WAVE, CELLNAME,
           coalesce(sum(UNIVERSE) FILTER (WHERE NOT late), 0)::DOUBLE AS total_on_time,
           coalesce(sum(UNIVERSE), 0)::DOUBLE AS total_all,
           count(*) FILTER (WHERE late)::BIGINT AS n_late
    FROM rows GROUP BY WAVE, CELLNAME
)
SELECT *, total_all - total_on_time AS restatement FROM agg
"""

WAVE_LABEL_AUDIT_SQL = f"""
WITH labels AS (SELECT WAVE AS value, count(*)::BIGINT AS n_rows FROM outlet_survey GROUP BY WAVE)
SELECT l.value, l.n_rows, w.wave AS canonical
FROM labels l
LEFT JOIN wave_schedule w ON lower(trim(l.value, {WHITESPACE_SQL})) = lower(w.wave)
WHERE l.value IS NULL OR l.value NOT IN (SELECT wave FROM wave_schedule)
"""
