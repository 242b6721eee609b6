"""Cell totals that stay right while corrections stream in.

A record counts only with its current version, so a correction has to take the
older version out of its totals. The stream keeps the current version of every
record in hash buckets of its key, with the totals of each bucket beside it. A
micro-batch rewrites the buckets it touches and their totals, and one list makes
both current. So a stop never leaves one without the other, and a batch that
is replayed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.operators.standardise import standardise
from wavekit.operators.totals import cell_totals
from wavekit.plans.curation import BUCKET, DEFAULT_BUCKETS, merge_into_curated, read_beside
from wavekit.plans.inputs import WaveInputs
from wavekit.session import work_dir
from wavekit.sources.mapping import MappingSheet
from wavekit.sources.publish import check_not_input
from wavekit.streaming.jobs import survey_stream, table_pattern

TOTALS = "totals"
TOTALS_SCHEMA = f"WAVE string, CELLNAME string, total double, bev double, tob double, {BUCKET} int"
# Free text and codes that the totals never use are not kept.
UNUSED = ("Governerate", "OUTLETTYPE", "INTERVIEWER_NOTE")


def update_current_totals(updates: DataFrame, sheet: MappingSheet, path: str, n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Take submissions into the records at ``path`` and renew the totals of the buckets that they touch."""

    def totals(records: DataFrame) -> DataFrame:
        rows = standardise(records.where(F.col("WAVE").isNotNull()), sheet, (BUCKET,))
        return cell_totals(rows, keys=("WAVE", "CELLNAME", BUCKET))

    merge_into_curated(updates.drop(*UNUSED), path, n_buckets=n_buckets, beside={TOTALS: totals})


def read_current_totals(spark: SparkSession, path: str) -> DataFrame:
    """(WAVE, CELLNAME, total, bev, tob) of all current record versions; a cell without records has no row."""
    parts = read_beside(spark, path, TOTALS, TOTALS_SCHEMA)
    return parts.groupBy("WAVE", "CELLNAME").agg(*[F.sum(c).alias(c) for c in ("total", "bev", "tob")])


def start_current_totals(stream: DataFrame, sheet: MappingSheet, path: str, checkpoint: str,
                         n_buckets: int = DEFAULT_BUCKETS, available_now: bool = True):
    """Start the query that keeps the totals at ``path``; no row is dropped for being late."""

    def update(batch: DataFrame, epoch_id: int) -> None:
        update_current_totals(batch, sheet, path, n_buckets)

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals_stream(spark: SparkSession, tables_dir: str, path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Consume the survey as a stream and return the totals of its current record versions."""
    inputs = WaveInputs(spark, tables_dir)
    root = work_dir(spark, "current-totals-stream")
    path = path or f"{root}/records"
    check_not_input(path, inputs.paths)
    stream = survey_stream(spark, table_pattern(tables_dir), inputs.survey.schema)
    start_current_totals(stream, inputs.sheet, path, checkpoint or f"{root}/checkpoint").awaitTermination()
    return read_current_totals(spark, path)
