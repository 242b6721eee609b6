"""Jobs that write: typed survey ingest and the dashboard CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavekit.plans.inputs import DEFAULT_WAVE, WaveInputs
from wavekit.plans.report import contributions_long
from wavekit.session import work_dir
from wavekit.sources.publish import export_csv_with_header, read_csv_text
from wavekit.sources.survey import ingest_survey, read_ingested


def survey_ingest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Validate the raw survey, write it typed and partitioned by WAVE, read it back."""
    inputs = WaveInputs(spark, tables_dir)
    target = target or work_dir(spark, "survey")
    ingest_survey(inputs.survey, target, inputs=inputs.paths)
    return read_ingested(spark, target)


def dashboard_csv_export(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE,
                         target: str | None = None) -> DataFrame:
    """Export the contributions table as CSV with one header, and read its lines back as text."""
    inputs = WaveInputs(spark, tables_dir)
    table = contributions_long(spark, tables_dir, wave)
    target = target or work_dir(spark, "contributions-csv")
    export_csv_with_header(table, target, inputs=inputs.paths)
    return read_csv_text(spark, target, table.columns)


# DuckDB statement of the typed survey: every column as delivered, NaN estimates as NULL.
TYPED_SURVEY_SQL = """
SELECT * REPLACE (CASE WHEN isnan(UNIVERSE) THEN NULL ELSE UNIVERSE END AS UNIVERSE)
FROM outlet_survey
"""
