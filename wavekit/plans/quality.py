"""Data-quality jobs: repeats, resubmissions, unmatched rows and sheet checks."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavekit.functions import col_of, nan_to_null, round_half_even, strip_whitespace
from wavekit.operators.records import distinct_rows, latest_versions
from wavekit.operators.standardise import (
    OUTLET_LABEL, REGION_LABEL, URBANITY_CODE, URBANITY_LABEL, for_wave, label_survey, standardise,
)
from wavekit.operators.totals import cell_totals, total_sum
from wavekit.plans.inputs import DEFAULT_WAVE, WaveInputs
from wavekit.plans.sql_common import (
    CROSSWALK_CTE, REGISTRY_CTE, SINGLE_LABELLED_CTE, SUMMARY_ROWS_CTE, WHITESPACE_SQL,
)
from wavekit.plans.report import wave_measures
from wavekit.session import work_dir
from wavekit.sources.mapping import CROSSWALKS, MAX_BROADCAST_ROWS, REGISTRY
from wavekit.sources.publish import check_not_input
from wavekit.sources.summary import CELL, COUNTS, numeric_columns

# Relative standard deviation asked of the distinct-count sketch; at 1% the
# 5% coverage tolerance lies five standard errors away.
PSU_SKETCH_RSD = 0.01


def survey_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wave label: repeats, resubmissions, odd estimates, flags and strata.

    Three aggregation levels, each combined map-side before its shuffle:
    distinct rows with their multiplicity, then records within a wave, then
    the wave.  A hot wave label is therefore never gathered in one task.
    """
    survey = WaveInputs(spark, tables_dir).survey
    rows = distinct_rows(survey)
    u = F.col("UNIVERSE")
    n = F.col("_n")
    bad_flag = ((F.col("BEV_HAND").isNotNull() & ~F.col("BEV_HAND").isin(0, 1))
                | (F.col("CIG_HAND").isNotNull() & ~F.col("CIG_HAND").isin(0, 1)))

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(0))

    per_record = rows.groupBy("WAVE", "RECORD_ID").agg(
        F.sum(n).alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        weighted(u.isNull()).alias("n_null_universe"),
        weighted(F.isnan(u)).alias("n_nan_universe"),
        weighted(u <= 0).alias("n_nonpositive"),
        weighted(F.abs(u) - F.floor(F.abs(u)) == 0.5).alias("n_ties"),
        weighted(bad_flag).alias("n_bad_flag"),
        weighted(F.col("PSU_STRATUM").isNull()).alias("n_null_stratum"))
    out = per_record.groupBy(F.col("WAVE").alias("wave")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_records"),
        (F.sum("n_rows") - F.sum("n_distinct")).alias("n_repeats"),
        F.count(F.when(F.col("n_distinct") >= 2, 1)).alias("n_resubmitted"),
        *[F.sum(c).alias(c) for c in ("n_null_universe", "n_nan_universe", "n_nonpositive",
                                      "n_ties", "n_bad_flag", "n_null_stratum")])
    return out.select("wave", *[F.col(c).cast("bigint").alias(c) for c in out.columns if c != "wave"])


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every RECORD_ID seen in two or more rows, with versions and ranges."""
    rows = distinct_rows(WaveInputs(spark, tables_dir).survey)
    u = nan_to_null("UNIVERSE")
    per = rows.groupBy("RECORD_ID").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.min("SUBMITTED_AT").alias("first_submitted"),
        F.max("SUBMITTED_AT").alias("last_submitted"),
        F.min(u).alias("min_universe"),
        F.max(u).alias("max_universe"))
    return per.where(F.col("n_rows") >= 2)


def cell_totals_current_records(spark: SparkSession, tables_dir: str,
                                wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """This wave's cell totals from the current version of each record only.

    The free-text note takes no part in the totals, so it is dropped before
    the versions are reduced: the shuffle by RECORD_ID then carries no note
    text, and versions that differ only in their note give the same totals.
    """
    inputs = WaveInputs(spark, tables_dir)
    wave = inputs.resolve_wave(wave)
    survey = inputs.survey.drop("INTERVIEWER_NOTE")
    current = for_wave(latest_versions(survey), wave)
    return cell_totals(standardise(current, inputs.sheet))


def psu_coverage_approx(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE,
                        rsd: float = PSU_SKETCH_RSD) -> DataFrame:
    """Rows and an approximate distinct count of sampling units per cell.

    A HyperLogLog++ sketch per cell is merged across partitions, so the
    estimate needs no shuffle of PSU values and stays cheap for hot cells.
    """
    inputs = WaveInputs(spark, tables_dir)
    rows = standardise(for_wave(inputs.survey, inputs.resolve_wave(wave)), inputs.sheet)
    return (rows.where(F.col("CELLNAME").isNotNull()).groupBy("CELLNAME")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("PSU", rsd).cast("double").alias("psu_estimate")))


def quarantine_rows(inputs: WaveInputs, wave: str) -> DataFrame:
    """The wave's rows that reach no summary cell, with the first failed check.

    Each row keeps its raw survey columns and gains reason, value and its
    rounded estimate.  A survey row counts once, even if the mapping sheet
    lists its code several times.
    """
    labelled = label_survey(for_wave(inputs.survey, wave), inputs.sheet.with_single_labels())
    cells = inputs.summary.select(F.col(CELL).alias("_cell")).where(F.col("_cell").isNotNull()).distinct()
    small = cells.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    cells = F.broadcast(cells) if small else cells
    cellname = F.concat(col_of(REGION_LABEL), F.lit(" "), col_of(URBANITY_LABEL), F.lit(" "),
                        col_of(OUTLET_LABEL))
    with_cell = labelled.withColumn("_cellname", cellname)
    joined = with_cell.join(cells, with_cell["_cellname"] == cells["_cell"], "left")
    reason = (F.when(col_of(REGION_LABEL).isNull(), F.lit("region"))
              .when(col_of(URBANITY_LABEL).isNull(), F.lit("urbanity"))
              .when(col_of(OUTLET_LABEL).isNull(), F.lit("outlet_type"))
              .when(F.col("_cell").isNull(), F.lit("not_in_summary")))
    value = (F.when(col_of(REGION_LABEL).isNull(), F.col("GEO_CODE"))
             .when(col_of(URBANITY_LABEL).isNull(),
                   F.when(F.col("PSU_STRATUM").isNotNull(), col_of(URBANITY_CODE)))
             .when(col_of(OUTLET_LABEL).isNull(), F.col("OUTTYPENM"))
             .otherwise(F.col("_cellname")))
    return (joined.select(reason.alias("reason"), value.alias("value"),
                          round_half_even("UNIVERSE").alias("estimate"),
                          *[col_of(c) for c in inputs.survey.columns])
            .where(F.col("reason").isNotNull()))


def unmatched_rows_report(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE,
                          quarantine_path: str | None = None) -> DataFrame:
    """Count the wave's rows that reach no summary cell, by reason and raw value.

    The quarantined rows, with their reason and rounded estimate, are first
    written to a side table partitioned by reason; the counts are taken from
    that table, which also cuts the lineage back to the survey.
    """
    inputs = WaveInputs(spark, tables_dir)
    wave = inputs.resolve_wave(wave)
    target = quarantine_path or work_dir(spark, "quarantine")
    check_not_input(target, inputs.paths)
    quarantine_rows(inputs, wave).write.mode("overwrite").partitionBy("reason").parquet(target)
    side = spark.read.parquet(target)
    return (side.groupBy("reason", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"), total_sum("estimate").alias("universe")))


FINDINGS_SCHEMA = T.StructType([
    T.StructField("list", T.StringType()), T.StructField("issue", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("n", T.LongType())])


def mapping_validation(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """Problems in the mapping sheet and registry that would distort the report.

    Crosswalk checks run as Spark aggregates over the split sheet; registry
    and header checks compare schema-sized name lists on the driver.
    """
    inputs = WaveInputs(spark, tables_dir)
    wave = inputs.resolve_wave(wave)
    lists = inputs.sheet.lists
    per_code = (lists.where(F.col("list").isin(*CROSSWALKS))
                .groupBy("list", "code")
                .agg(F.count(F.lit(1)).alias("n_entries"),
                     F.countDistinct("label").alias("n_labels")))
    repeated = per_code.where(F.col("n_entries") > 1)
    dup = repeated.select("list", F.lit("duplicate_code").alias("issue"),
                          F.col("code").alias("value"), F.col("n_entries").cast("bigint").alias("n"))
    conflict = (repeated.where(F.col("n_labels") > 1)
                .select("list", F.lit("conflicting_code").alias("issue"),
                        F.col("code").alias("value"), F.col("n_labels").cast("bigint").alias("n")))

    padded = (lists.where((F.col("list") == REGISTRY) & (strip_whitespace("code") != F.col("code")))
              .select("list", F.lit("padded_measure").alias("issue"), F.col("code").alias("value"),
                      F.lit(1).cast("bigint").alias("n")))
    registry = inputs.sheet.registry()
    names = [e.measure for e in registry if e.measure is not None]
    summary_cols = inputs.summary.columns
    found = []
    counts = Counter(names)
    found += [("registry", "duplicate_measure", m, n) for m, n in counts.items() if n > 1]
    found += [("registry", "measure_not_in_summary", m, n) for m, n in counts.items()
              if m not in summary_cols]
    found += [("summary", "summary_measure_not_in_registry", c, 1)
              for c in numeric_columns(inputs.summary) if c not in COUNTS and c not in counts]
    for m in wave_measures(wave):
        if m in counts:
            found.append(("registry", "wave_present", m, counts[m]))
        if m in summary_cols:
            found.append(("summary", "wave_present", m, summary_cols.count(m)))
    driver_side = spark.createDataFrame(found, FINDINGS_SCHEMA)
    return dup.unionByName(conflict).unionByName(padded).unionByName(driver_side)


# DuckDB statements of what the quality jobs return.

SURVEY_QUALITY_PROFILE_SQL = """
WITH distinct_rows AS (SELECT WAVE, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM outlet_survey)
                       GROUP BY WAVE),
resubmitted AS (
    SELECT WAVE, count(*) FILTER (WHERE n >= 2) AS n_resubmitted
    FROM (SELECT WAVE, RECORD_ID, count(*) AS n FROM (SELECT DISTINCT * FROM outlet_survey)
          GROUP BY WAVE, RECORD_ID)
    GROUP BY WAVE
),
per_wave AS (
    SELECT WAVE,
           count(*) AS n_rows,
           count(DISTINCT RECORD_ID) AS n_records,
           count(*) FILTER (WHERE UNIVERSE IS NULL) AS n_null_universe,
           count(*) FILTER (WHERE isnan(UNIVERSE)) AS n_nan_universe,
           count(*) FILTER (WHERE UNIVERSE <= 0) AS n_nonpositive,
           count(*) FILTER (WHERE abs(UNIVERSE) - floor(abs(UNIVERSE)) = 0.5) AS n_ties,
           count(*) FILTER (WHERE (BEV_HAND IS NOT NULL AND BEV_HAND NOT IN (0, 1))
                               OR (CIG_HAND IS NOT NULL AND CIG_HAND NOT IN (0, 1))) AS n_bad_flag,
           count(*) FILTER (WHERE PSU_STRATUM IS NULL) AS n_null_stratum
    FROM outlet_survey GROUP BY WAVE
)
SELECT p.WAVE AS wave, p.n_rows::BIGINT AS n_rows, p.n_records::BIGINT AS n_records,
       (p.n_rows - d.n_distinct)::BIGINT AS n_repeats, r.n_resubmitted::BIGINT AS n_resubmitted,
       p.n_null_universe::BIGINT AS n_null_universe, p.n_nan_universe::BIGINT AS n_nan_universe,
       p.n_nonpositive::BIGINT AS n_nonpositive, p.n_ties::BIGINT AS n_ties,
       p.n_bad_flag::BIGINT AS n_bad_flag, p.n_null_stratum::BIGINT AS n_null_stratum
FROM per_wave p
JOIN distinct_rows d ON d.WAVE IS NOT DISTINCT FROM p.WAVE
JOIN resubmitted r ON r.WAVE IS NOT DISTINCT FROM p.WAVE
"""

DUPLICATE_RECORDS_REPORT_SQL = """
WITH versions AS (SELECT RECORD_ID, count(*) AS n_versions
                  FROM (SELECT DISTINCT * FROM outlet_survey) GROUP BY RECORD_ID),
per AS (
    SELECT RECORD_ID, count(*) AS n_rows,
           min(SUBMITTED_AT) AS first_submitted, max(SUBMITTED_AT) AS last_submitted,
           min(CASE WHEN isnan(UNIVERSE) THEN NULL ELSE UNIVERSE END) AS min_universe,
           max(CASE WHEN isnan(UNIVERSE) THEN NULL ELSE UNIVERSE END) AS max_universe
    FROM outlet_survey GROUP BY RECORD_ID HAVING count(*) >= 2
)
SELECT p.RECORD_ID, p.n_rows::BIGINT AS n_rows, v.n_versions::BIGINT AS n_versions,
       p.first_submitted, p.last_submitted, p.min_universe, p.max_universe
FROM per p JOIN versions v USING (RECORD_ID)
"""

UNMATCHED_ROWS_REPORT_SQL = f"""
WITH {SUMMARY_ROWS_CTE}, {SINGLE_LABELLED_CTE},
cells AS (SELECT DISTINCT Std_Cell FROM summary_rows WHERE Std_Cell IS NOT NULL),
checked AS (
    SELECT CASE WHEN region IS NULL THEN 'region'
                WHEN urbanity IS NULL THEN 'urbanity'
                WHEN outlet_type IS NULL THEN 'outlet_type'
                WHEN c.Std_Cell IS NULL THEN 'not_in_summary' END AS reason,
           CASE WHEN region IS NULL THEN GEO_CODE
                WHEN urbanity IS NULL THEN CASE WHEN PSU_STRATUM IS NOT NULL THEN urbanity_code END
                WHEN outlet_type IS NULL THEN OUTTYPENM
                ELSE cell END AS value,
           estimate
    FROM labelled l LEFT JOIN cells c ON l.cell = c.Std_Cell
    WHERE l.WAVE = '{DEFAULT_WAVE}'
)
SELECT reason, value, count(*)::BIGINT AS n_rows, coalesce(sum(estimate), 0)::DOUBLE AS universe
FROM checked WHERE reason IS NOT NULL
GROUP BY reason, value
"""

MAPPING_VALIDATION_SQL = f"""
WITH {CROSSWALK_CTE}, {REGISTRY_CTE},
per_code AS (
    SELECT list, code, count(*) AS n_entries, count(DISTINCT label) AS n_labels
    FROM xw GROUP BY list, code HAVING count(*) > 1
),
names AS (SELECT measure, count(*) AS n FROM registry WHERE measure IS NOT NULL GROUP BY measure),
headers AS (SELECT trim(column_name, {WHITESPACE_SQL}) AS name, column_type FROM (DESCRIBE cell_summary)),
wave_measures AS (
    SELECT * FROM (VALUES ('{DEFAULT_WAVE}_UE_all'), ('Bev_{DEFAULT_WAVE}'), ('Tob_{DEFAULT_WAVE}')) AS t(m)
)
SELECT list, 'duplicate_code' AS issue, code AS value, n_entries::BIGINT AS n FROM per_code
UNION ALL
SELECT list, 'conflicting_code', code, n_labels::BIGINT FROM per_code WHERE n_labels > 1
UNION ALL
SELECT 'registry', 'padded_measure', "Columns", 1 FROM code_map
WHERE "Columns" IS NOT NULL AND trim("Columns", {WHITESPACE_SQL}) <> "Columns"
UNION ALL
SELECT 'registry', 'duplicate_measure', measure, n FROM names WHERE n > 1
UNION ALL
SELECT 'registry', 'measure_not_in_summary', measure, n FROM names
WHERE measure NOT IN (SELECT name FROM headers)
UNION ALL
SELECT 'summary', 'summary_measure_not_in_registry', name, 1 FROM headers
WHERE column_type IN ('DOUBLE', 'FLOAT', 'BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT')
  AND name NOT IN ('CBA_PREV_COUNTS', 'CBA_CURR_YR') AND name NOT IN (SELECT measure FROM names)
UNION ALL
SELECT 'registry', 'wave_present', m, n FROM wave_measures JOIN names ON names.measure = m
UNION ALL
SELECT 'summary', 'wave_present', m, count(*) FROM wave_measures JOIN headers ON headers.name = m
GROUP BY m
"""
