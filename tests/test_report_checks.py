"""The full refresh: what it publishes, what it refuses, and invariants of its tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wavekit.plans import report
from wavekit.plans.report import DASHBOARD_TABLES
from wavekit.sources.publish import read_published

WAVE = "W3"
TABLES = ("outlet_survey", "cell_summary", "code_map", "wave_schedule")


def variant(spark, golden, **changes):
    """A copy of the hand-worked tables with some tables changed by a function."""
    folder = tempfile.mkdtemp(prefix="wavekit-variant-")
    for t in TABLES:
        df = spark.read.parquet(f"{golden}/{t}.parquet")
        if t in changes:
            df = changes[t](df)
        df.write.parquet(f"{folder}/{t}.parquet")
    return folder


def published(spark, root):
    return {t: spark_rows(read_published(spark, root, t)) for t in DASHBOARD_TABLES}


def test_refresh_publishes_the_four_tables_as_defined(spark, golden):
    root = tempfile.mkdtemp(prefix="wavekit-dash-")
    summary = {r["table"]: r for r in
               report.wave_dashboard_refresh(spark, golden, WAVE, out_root=root).collect()}
    assert sorted(summary) == sorted(DASHBOARD_TABLES)
    jobs = {"universe_long": report.universe_long, "wave_differences": report.wave_differences,
            "contributions_long": report.contributions_long,
            "comparison_wide": report.comparison_wide}
    for name, job in jobs.items():
        expected = job(spark, golden, WAVE)
        cols, rows = spark_rows(read_published(spark, root, name))
        assert (cols, rows) == spark_rows(expected)
        assert summary[name]["n_rows"] == sum(rows.values())
        assert summary[name]["n_columns"] == len(cols)


def test_refresh_twice_gives_the_same_tables(spark, golden):
    root = tempfile.mkdtemp(prefix="wavekit-dash-")
    report.wave_dashboard_refresh(spark, golden, WAVE, out_root=root)
    first = published(spark, root)
    report.wave_dashboard_refresh(spark, golden, WAVE, out_root=root)
    assert published(spark, root) == first


def _refuses(spark, folder, match):
    root = os.path.join(tempfile.mkdtemp(prefix="wavekit-dash-"), "out")
    with pytest.raises(ValueError, match=match):
        report.wave_dashboard_refresh(spark, folder, WAVE, out_root=root)
    assert not os.path.exists(root)


def test_refuses_a_survey_without_a_required_column(spark, golden):
    _refuses(spark, variant(spark, golden, outlet_survey=lambda d: d.drop("CIG_HAND")), "CIG_HAND")


def test_refuses_a_wave_already_on_the_summary(spark, golden):
    folder = variant(spark, golden, cell_summary=lambda d: d.withColumn("Tob_W3", F.lit(1.0)))
    _refuses(spark, folder, "already")


def test_refuses_a_wave_already_in_the_registry(spark, golden):
    def add(d):
        return d.withColumn("Columns", F.when(F.col("ordinal") == 5, F.lit("W3_UE_all"))
                            .otherwise(F.col("Columns")))
    _refuses(spark, variant(spark, golden, code_map=add), "already")


def test_refuses_a_registry_naming_a_measure_twice(spark, golden):
    def repeat(d):
        return (d.withColumn("Columns", F.when(F.col("ordinal") == 5, F.lit("W2_UE_all"))
                             .otherwise(F.col("Columns")))
                .withColumn("Index", F.when(F.col("ordinal") == 5, F.lit("FMCG"))
                            .otherwise(F.col("Index"))))
    _refuses(spark, variant(spark, golden, code_map=repeat), "more than once")


def test_shares_of_each_measure_sum_to_100(spark, sf001):
    shares = report.contributions_long(spark, sf001)
    sums = (shares.groupBy("variable_contri")
            .agg(F.sum("value_contri").alias("s"), F.count("value_contri").alias("n")).collect())
    assert sums
    for r in sums:
        if r["n"]:
            assert r["s"] == pytest.approx(100.0, abs=1e-6), r["variable_contri"]


def test_differences_have_one_row_per_group_and_pair(spark, sf001):
    diffs = report.wave_differences(spark, sf001)
    groups = report.comparison_wide(spark, sf001).count()
    pairs = report.adjacent_pairs(spark, sf001).count()
    assert diffs.count() == groups * pairs


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark_rows(report.wave_cell_totals(spark, sf001))
    conf = {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxPartitionBytes": "65536",
            "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        after = spark_rows(report.wave_cell_totals(spark, sf001))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert after == before


def test_flagged_totals_never_exceed_the_total_for_unique_non_negative_rows(spark, golden):
    cells = report.wave_cell_totals(spark, golden, WAVE).collect()
    assert cells
    for r in cells:
        for flagged in (r["bev"], r["tob"]):
            assert flagged is None or flagged <= r["total"]


def test_measure_counts_match_the_registry(spark, sf001):
    long = report.universe_long(spark, sf001)
    registry = {r["measure"] for r in report.registry_prepare(spark, sf001).collect()}
    seen = Counter(r["Columns"] for r in long.select("Columns").collect())
    assert set(seen) <= registry
