"""Releases of several tables: all or none of them change for readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wavekit.plans import report
from wavekit.plans.report import DASHBOARD_TABLES
from wavekit.sources.publish import publish_overwrite, publish_release, read_published, read_release
from wavekit.sources.versions import current_folders, unused_folders


def tables(spark, value: int) -> dict:
    return {name: spark.range(value).withColumn("value", F.lit(value)) for name in ("a", "b", "c", "d")}


def values(spark, root: str) -> list:
    return [df.agg(F.max("value"), F.count("*")).first() for df in read_release(spark, root)[1].values()]


def test_readers_see_one_release_at_any_moment(spark, scratch, monkeypatch):
    publish_release(tables(spark, 1), scratch)
    opened = read_release(spark, scratch)[1]
    seen = []

    class Looking(dict):
        """Tables that look at what a reader would see before each of them is written."""

        def items(self):
            for item in super().items():
                seen.append(values(spark, scratch))
                yield item

    assert publish_release(Looking(tables(spark, 2)), scratch) == {"a": 2, "b": 2, "c": 2, "d": 2}
    assert seen == [[(1, 1)] * 4] * 4 and values(spark, scratch) == [(2, 2)] * 4
    assert [df.count() for df in opened.values()] == [1] * 4


def test_a_stop_between_two_tables_keeps_the_old_release(spark, golden, scratch):
    report.wave_dashboard_refresh(spark, golden, "W3", scratch)
    before = {t: spark_rows(read_published(spark, scratch, t)) for t in DASHBOARD_TABLES}
    fresh = tables(spark, 3)
    fresh["c"] = fresh["c"].where(F.raise_error(F.lit("stopped")).isNull())
    with pytest.raises(Exception, match="stopped"):
        publish_release(fresh, scratch)
    assert {t: spark_rows(read_published(spark, scratch, t)) for t in DASHBOARD_TABLES} == before
    publish_release(tables(spark, 3), scratch)
    assert read_release(spark, scratch)[0] == 2 and values(spark, scratch) == [(3, 3)] * 4


def test_replaced_folders_are_named_but_stay(spark, scratch):
    for value in (1, 2, 3):
        publish_overwrite(spark.range(value), scratch)
    assert len(unused_folders(spark, scratch)) == 2 and len(unused_folders(spark, scratch, keep_versions=2)) == 1
    assert not set(unused_folders(spark, scratch)) & set(current_folders(spark, scratch)[1].values())
    assert read_published(spark, scratch).count() == 3
    assert read_release(spark, f"{scratch}/none") == (0, {}) and unused_folders(spark, f"{scratch}/none") == []
