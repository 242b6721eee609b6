"""Streaming versions of the history totals and of the curated-survey upsert.

Both read survey drops as a file stream and record their progress in a
checkpoint folder, so a restarted query resumes after the last committed
micro-batch: no file is skipped and none is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.operators.standardise import standardise
from wavekit.operators.totals import cell_totals
from wavekit.plans.curation import DEFAULT_BUCKETS, merge_into_curated, read_curated
from wavekit.plans.inputs import WaveInputs
from wavekit.session import work_dir
from wavekit.sources.mapping import MappingSheet
from wavekit.sources.publish import check_not_input
from wavekit.sources.tables import SURVEY, table_path


def survey_stream(spark: SparkSession, folder: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Survey drops landing in ``folder``, a path or a pattern of paths, as a stream of rows."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_pattern(tables_dir: str) -> str:
    """A pattern for the survey's path: a file stream takes a folder as it is, but a single file only by pattern."""
    path = table_path(tables_dir, SURVEY)
    return f"{path[:-1]}[{path[-1]}]"


def start_cell_totals(stream: DataFrame, sheet: MappingSheet, totals_path: str,
                      checkpoint: str, available_now: bool = True):
    """Start the running (WAVE, CELLNAME) totals query.

    The aggregate state holds one row per wave and cell, a number fixed by
    the crosswalks rather than by the data volume, so every micro-batch
    replaces the totals table with the complete, current result.  No
    watermark is set: late rows still count in their own wave.
    """
    rows = standardise(stream.where(F.col("WAVE").isNotNull()), sheet)
    totals = cell_totals(rows, keys=("WAVE", "CELLNAME"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_survey_upsert(stream: DataFrame, curated_path: str, checkpoint: str,
                        n_buckets: int = DEFAULT_BUCKETS, available_now: bool = True):
    """Start the query that upserts every micro-batch into the curated table.

    A micro-batch replayed after a failure is merged again with the same
    result, since the merge keeps the greatest version and is idempotent.
    """
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_into_curated(batch, curated_path, n_buckets=n_buckets)

    writer = (stream.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cell_totals_stream(spark: SparkSession, tables_dir: str, totals_path: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Consume the survey as a stream and return the totals table it maintains."""
    inputs = WaveInputs(spark, tables_dir)
    root = work_dir(spark, "cell-totals-stream")
    totals_path = totals_path or f"{root}/totals"
    check_not_input(totals_path, inputs.paths)
    stream = survey_stream(spark, table_pattern(tables_dir), inputs.survey.schema)
    query = start_cell_totals(stream, inputs.sheet, totals_path, checkpoint or f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(totals_path)


def survey_upsert_stream(spark: SparkSession, tables_dir: str, curated_path: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Consume the survey as a stream, upserting the curated table; return it."""
    inputs = WaveInputs(spark, tables_dir)
    root = work_dir(spark, "survey-upsert-stream")
    curated_path = curated_path or f"{root}/curated"
    check_not_input(curated_path, inputs.paths)
    stream = survey_stream(spark, table_pattern(tables_dir), inputs.survey.schema)
    query = start_survey_upsert(stream, curated_path, checkpoint or f"{root}/checkpoint")
    query.awaitTermination()
    return read_curated(spark, curated_path)
