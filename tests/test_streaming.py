"""Streaming upkeep: drops arriving in turns give the batch result, also across a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import spark_rows
from wavekit.operators.standardise import standardise
from wavekit.operators.totals import cell_totals
from wavekit.plans.curation import merge_into_curated, read_curated
from wavekit.sources.mapping import MappingSheet
from wavekit.streaming.jobs import start_cell_totals, start_survey_upsert, survey_stream

DROPS = 3


def drop(survey, i):
    """The i-th of DROPS disjoint slices of the survey, split by whole row.

    Versions of one record usually land in different drops.
    """
    return survey.where(F.pmod(F.xxhash64(*survey.columns), F.lit(DROPS)) == i)


def test_cell_totals_stream_resumes_without_double_counting(spark, tiny):
    survey = spark.read.parquet(f"{tiny}/outlet_survey.parquet")
    sheet = MappingSheet(spark.read.parquet(f"{tiny}/code_map.parquet"))
    root = tempfile.mkdtemp(prefix="wavekit-stream-")
    landing, totals, checkpoint = f"{root}/landing", f"{root}/totals", f"{root}/checkpoint"
    for i in range(DROPS - 1):
        drop(survey, i).coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = survey_stream(spark, landing, survey.schema, max_files_per_trigger=1)
        start_cell_totals(stream, sheet, totals, checkpoint).awaitTermination()

    run()
    # A restart with the same checkpoint picks up only the new drop.
    drop(survey, DROPS - 1).coalesce(1).write.mode("append").parquet(landing)
    run()
    run()
    expected = cell_totals(standardise(survey.where(F.col("WAVE").isNotNull()), sheet),
                           keys=("WAVE", "CELLNAME"))
    assert spark_rows(spark.read.parquet(totals)) == spark_rows(expected)


def test_registered_streams_read_a_survey_of_one_or_many_files(spark, tiny, scratch):
    from wavekit.streaming.jobs import cell_totals_stream, survey_upsert_stream

    for name in ("cell_summary", "code_map", "wave_schedule"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{scratch}/many/{name}.parquet")
    spark.read.parquet(f"{tiny}/outlet_survey.parquet").repartition(3).write.parquet(f"{scratch}/many/outlet_survey.parquet")
    for job in (cell_totals_stream, survey_upsert_stream):
        one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (tiny, f"{scratch}/many"))
        assert one and one == many


def test_upsert_stream_equals_one_batch_merge(spark, tiny):
    survey = spark.read.parquet(f"{tiny}/outlet_survey.parquet")
    root = tempfile.mkdtemp(prefix="wavekit-stream-")
    landing, curated, checkpoint = f"{root}/landing", f"{root}/curated", f"{root}/checkpoint"
    # Later drops first, so that older versions can arrive after newer ones.
    for i in reversed(range(DROPS)):
        drop(survey, i).coalesce(1).write.mode("append").parquet(landing)
    stream = survey_stream(spark, landing, survey.schema, max_files_per_trigger=1)
    start_survey_upsert(stream, curated, checkpoint, n_buckets=8).awaitTermination()

    batch = f"{root}/batch"
    merge_into_curated(survey, batch, n_buckets=8)
    got, want = read_curated(spark, curated), read_curated(spark, batch)
    assert got.count() == survey.select("RECORD_ID").distinct().count()
    assert spark_rows(got) == spark_rows(want)


def test_current_totals_follow_corrections_across_a_restart(spark, tiny):
    from wavekit.operators.records import latest_versions
    from wavekit.streaming.current_totals import read_current_totals, start_current_totals

    survey = spark.read.parquet(f"{tiny}/outlet_survey.parquet")
    # A record that moves to another wave, and one that leaves its cell, the only one there.
    moved = survey.where("WAVE = 'W1516' AND UNIVERSE > 0").limit(50).withColumn("SUBMITTED_AT", F.lit("2030-01-01").cast("timestamp")).withColumn("WAVE", F.lit("W1314"))
    survey = survey.union(moved)
    sheet = MappingSheet(spark.read.parquet(f"{tiny}/code_map.parquet"))
    root = tempfile.mkdtemp(prefix="wavekit-stream-")

    def run():
        stream = survey_stream(spark, f"{root}/landing", survey.schema, max_files_per_trigger=1)
        start_current_totals(stream, sheet, f"{root}/records", f"{root}/checkpoint", n_buckets=4).awaitTermination()

    for i in reversed(range(DROPS)):
        drop(survey, i).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        run()
    run()
    current = standardise(latest_versions(survey).where(F.col("WAVE").isNotNull()), sheet)
    assert spark_rows(read_current_totals(spark, f"{root}/records")) == spark_rows(cell_totals(current, keys=("WAVE", "CELLNAME")))
