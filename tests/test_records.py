"""Record versions: the curated merge, current-version totals and the PSU sketch."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

import brute
from wavekit.plans import curation, quality
from wavekit.plans.curation import bucket_folders, merge_into_curated, read_curated


@pytest.fixture(scope="module")
def survey_pd(spark, sf001):
    return spark.read.parquet(f"{sf001}/outlet_survey.parquet").toPandas()


@pytest.fixture(scope="module")
def code_map_pd(spark, sf001):
    return spark.read.parquet(f"{sf001}/code_map.parquet").toPandas()


def fixed_part(df):
    """(RECORD_ID, SUBMITTED_AT, UNIVERSE): the part of a merge result that is always fixed."""
    return {(r[0], r[1], None if r[2] is None or math.isnan(r[2]) else r[2])
            for r in df.select("RECORD_ID", "SUBMITTED_AT", "UNIVERSE").collect()}


def test_merge_latest_matches_brute_force(spark, sf001, survey_pd):
    merged = curation.survey_merge_latest(spark, sf001)
    best, _ = brute.latest_versions(survey_pd)
    expected = {(k, r["SUBMITTED_AT"].to_pydatetime() if r["SUBMITTED_AT"] is not None
                 and str(r["SUBMITTED_AT"]) != "NaT" else None, brute._none(r["UNIVERSE"]))
                for k, r in best.items()}
    assert merged.count() == len(best)
    assert fixed_part(merged) == expected


def test_merge_is_idempotent_and_order_free(spark, sf001, scratch):
    survey = spark.read.parquet(f"{sf001}/outlet_survey.parquet")
    once = f"{scratch}/once"
    merge_into_curated(survey, once)
    first = sorted(read_curated(spark, once).collect())
    merge_into_curated(survey, once)
    assert sorted(read_curated(spark, once).collect()) == first

    late, early = survey.where(F.col("SUBMITTED_AT") >= "2023-03-20"), survey.where(
        (F.col("SUBMITTED_AT") < "2023-03-20") | F.col("SUBMITTED_AT").isNull())
    split = f"{scratch}/split"
    merge_into_curated(late, split)
    merge_into_curated(early, split)
    assert sorted(read_curated(spark, split).collect()) == first


def test_older_version_never_replaces_newer(spark, scratch):
    from conftest import SURVEY_DDL, survey_row, T0
    import datetime as dt
    newer = survey_row(1, 1, "1-01", "GV01", "GROCERY", 30.0, 1, 0, wave="W1516",
                       submitted=T0 + dt.timedelta(days=2))
    older = survey_row(1, 1, "1-01", "GV01", "GROCERY", 10.0, 1, 0, wave="W1516", submitted=T0)
    path = f"{scratch}/curated"
    merge_into_curated(spark.createDataFrame([newer], SURVEY_DDL), path)
    merge_into_curated(spark.createDataFrame([older], SURVEY_DDL), path)
    assert [r["UNIVERSE"] for r in read_curated(spark, path).collect()] == [30.0]


def test_current_record_totals_match_brute_force(spark, sf001, survey_pd, code_map_pd):
    best, tied = brute.latest_versions(survey_pd)
    current = [r for r in best.values() if r["WAVE"] == "W1516"]
    import pandas as pd
    rows = brute.standardised_rows(pd.DataFrame(current), code_map_pd)
    expected = brute.cell_totals(rows)
    unsettled = {r["CELLNAME"] for r in rows if r["RECORD_ID"] in tied}
    got = {r["CELLNAME"]: (r["total"], r["bev"], r["tob"])
           for r in quality.cell_totals_current_records(spark, sf001).collect()}
    assert set(got) - unsettled == set(expected) - unsettled
    for cell in set(expected) - unsettled:
        assert got[cell] == pytest.approx(expected[cell], nan_ok=True), cell


def test_psu_sketch_within_five_percent(spark, sf001):
    from wavekit.plans.report import survey_standardise
    exact = {r["CELLNAME"]: (r["n"], r["psus"]) for r in
             survey_standardise(spark, sf001).where(F.col("CELLNAME").isNotNull())
             .groupBy("CELLNAME").agg(F.count(F.lit(1)).alias("n"),
                                      F.countDistinct("PSU").alias("psus")).collect()}
    got = quality.psu_coverage_approx(spark, sf001).collect()
    assert {r["CELLNAME"] for r in got} == set(exact)
    for r in got:
        n, psus = exact[r["CELLNAME"]]
        assert r["n_rows"] == n
        assert abs(r["psu_estimate"] - psus) <= 0.05 * psus


def test_a_merge_that_stops_before_its_list_changes_nothing(spark, sf001, scratch, monkeypatch):
    survey = spark.read.parquet(f"{sf001}/outlet_survey.parquet")
    early, late = survey.where("RECORD_ID % 2 = 0"), survey.where("RECORD_ID % 2 = 1 OR RECORD_ID % 10 = 0")
    path = f"{scratch}/stopped"
    merge_into_curated(early, path, n_buckets=4)
    before = fixed_part(read_curated(spark, path))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge_into_curated(late, path, n_buckets=4)
    assert fixed_part(read_curated(spark, path)) == before
    merge_into_curated(late, path, n_buckets=4)
    merge_into_curated(survey, f"{scratch}/whole", n_buckets=4)
    assert fixed_part(read_curated(spark, path)) == fixed_part(read_curated(spark, f"{scratch}/whole"))


def test_a_merge_reads_only_the_buckets_it_touches(spark, sf001, scratch):
    survey = spark.read.parquet(f"{sf001}/outlet_survey.parquet")
    path = f"{scratch}/touched"
    merge_into_curated(survey, path, n_buckets=8)
    _, before = bucket_folders(spark, path)
    merge_into_curated(survey.limit(1), path, n_buckets=8)
    _, after = bucket_folders(spark, path)
    assert sum(before[b] != after[b] for b in before) == 1


def test_a_merge_with_another_number_of_buckets_loses_nothing(spark, sf001, scratch):
    survey = spark.read.parquet(f"{sf001}/outlet_survey.parquet")
    merge_into_curated(survey, f"{scratch}/eight", n_buckets=8)
    before = fixed_part(read_curated(spark, f"{scratch}/eight"))
    for other in (64, 3):
        merge_into_curated(survey.limit(40), f"{scratch}/eight", n_buckets=other)
        assert fixed_part(read_curated(spark, f"{scratch}/eight")) == before
