"""Sheet results against values worked out here from the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from wavekit.plans import quality, sheet


def test_drop_empty_columns_keeps_every_row(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/cell_summary.parquet")
    found = sheet.drop_empty_columns(spark, sf001)
    assert found.count() == raw.count()
    assert set(raw.columns) - set(found.columns) == {"Drug_reported", "Liquor_reported"}


def test_totals_equal_plain_sums(spark, sf001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf001}/cell_summary.parquet").collect()]
    total = sheet.grand_totals(spark, sf001).first().asDict()
    assert total and all(abs(v - sum(r[m] or 0 for r in rows)) < 1e-6 for m, v in total.items())
    groups = sheet.rollup_measures(spark, sf001)
    measure = next(iter(total))
    assert abs(groups.agg(F.sum(measure)).first()[0] - total[measure]) < 1e-6


def test_a_row_whose_code_is_listed_twice_counts_once(spark, sf001):
    survey = spark.read.parquet(f"{sf001}/outlet_survey.parquet").where("WAVE = 'W1516'")
    report = quality.unmatched_rows_report(spark, sf001)
    mapped = [r[0] for r in spark.read.parquet(f"{sf001}/code_map.parquet").select("STD_MBD_ToolOutput").collect()]
    strata = {r[0] for r in spark.read.parquet(f"{sf001}/code_map.parquet").select("Urbanity_ToolOutput").collect()}
    rows = survey.select("GEO_CODE", "PSU_STRATUM").collect()
    expected = sum(r[0] in mapped and r[1] is not None and r[1].split("-")[0] not in strata for r in rows)
    assert report.where("reason = 'urbanity' AND value IS NOT NULL").agg(F.sum("n_rows")).first()[0] == expected
