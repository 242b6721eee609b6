"""Column helpers on small rows, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wavekit.functions import (
    cell_key, decimal_text, growth_ratio, nan_to_null, relative_difference, round_half_even,
    share_percent, strip_whitespace, stratum_prefix,
)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_round_half_even_ties(spark):
    got = one_column(spark, [10.5, 11.5, -2.5, 0.5, 1.49, 2.51, None, float("nan"), -0.0],
                     "double", round_half_even)
    assert got[:6] == [10.0, 12.0, -2.0, 0.0, 1.0, 3.0]
    assert got[6] is None and got[7] is None
    assert got[8] == 0.0


def test_stratum_prefix(spark):
    got = one_column(spark, ["2-07-B", "3", " 1-04", "-x", "U - 1", None, ""], "string",
                     stratum_prefix)
    assert got == ["2", "3", " 1", "", "U ", "nan", ""]


def test_strip_whitespace_any_kind(spark):
    got = one_column(spark, ["\tBev_W789", "Tob_W1314 ", " W456_UE_all ", "a b", None],
                     "string", strip_whitespace)
    assert got == ["Bev_W789", "Tob_W1314", "W456_UE_all", "a b", None]


def test_cell_key_null_when_a_part_is_missing(spark):
    df = spark.createDataFrame([("North", "Urban", "Café"), ("North", None, "Kiosk")],
                               "a string, b string, c string")
    assert [r[0] for r in df.select(cell_key("a", "b", "c")).collect()] == ["North Urban Café", None]


def test_ratios_are_null_on_zero_denominators(spark):
    df = spark.createDataFrame([(5.0, 4.0), (3.0, 0.0), (0.0, 4.0), (None, 2.0)], "c double, p double")
    rows = df.select(growth_ratio("c", "p").alias("g"), relative_difference("c", "p").alias("r"),
                     share_percent("c", "p").alias("s")).collect()
    assert rows[0]["g"] == pytest.approx(0.25) and rows[0]["r"] == pytest.approx(25.0)
    assert rows[1]["g"] is None and rows[1]["r"] is None and rows[1]["s"] is None
    assert rows[2]["r"] == pytest.approx(-100.0)
    assert rows[3]["g"] is None


def test_nan_to_null(spark):
    assert one_column(spark, [1.0, float("nan"), None], "double", nan_to_null) == [1.0, None, None]


def test_decimal_text_parses_back(spark):
    values = [0.0005, 12345678901.5, 1.0, -3.25, 1e-7, 33.333333333333336]
    texts = one_column(spark, values, "double", decimal_text)
    assert all("E" not in t for t in texts)
    for v, t in zip(values, texts):
        assert math.isclose(float(t), v, rel_tol=1e-12)
