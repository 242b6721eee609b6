"""The report from delivered CSV files to published CSV files, and further handler families."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from wavekit.plans import report
from wavekit.plans.delivered import report_from_files
from wavekit.plans.families import HANDLER_FAMILIES, compare_families
from wavekit.plans.inputs import WaveInputs

WAVE = "W3"


@pytest.fixture
def delivered(spark, golden, scratch):
    """The hand-worked example saved as a survey export and two sheets."""
    inputs = WaveInputs(spark, golden)
    mapping = inputs.sheet.code_map.repartition(1).sortWithinPartitions("ordinal").drop("ordinal")
    files = {"survey": (inputs.survey, "ISO-8859-1"), "summary": (inputs.raw_summary.repartition(1), "UTF-8"), "mapping": (mapping, "UTF-8")}
    for name, (df, encoding) in files.items():
        df.write.csv(f"{scratch}/{name}", header=True, encoding=encoding, escape='"', timestampFormat="yyyy-MM-dd HH:mm:ss")
    return [f"{scratch}/{name}" for name in files]


def lines(folder: str) -> list[str]:
    (path,) = glob.glob(f"{folder}/part-*")
    with open(path, encoding="utf-8") as f:
        return f.read().splitlines()


def test_all_four_tables_are_ordered_files_with_one_header(spark, golden, delivered, scratch):
    out = f"{scratch}/dashboard"
    back = report_from_files(spark, *delivered, out, WAVE)
    assert spark_rows(back.drop("line"))[1] == spark_rows(report.universe_long(spark, golden, WAVE))[1]
    rows = back.orderBy("line").collect()
    assert [r["line"] for r in rows] == list(range(1, 18))
    order = ["W1_UE_all", "W2_UE_all", "Bev_W2", "Tob_W2", "Food_W2", "Bev_W3", "Tob_W3", "W3_UE_all"]
    places = [(order.index(r["Columns"]), r["CELLNAME"]) for r in rows]
    assert places == sorted(places)

    differences = lines(f"{out}/wave_differences")
    assert len(differences) == 13 and differences[0].startswith("STD_MBD,Urbanity,AD,")
    assert [line.split(",")[2] for line in differences[1:5]] == [
        "W1_UE_all vs W2_UE_all", "W2_UE_all vs W3_UE_all", "Bev_W2 vs Bev_W3", "Tob_W2 vs Tob_W3"]
    assert [line.split(",")[0] for line in lines(f"{out}/comparison_wide")[1:]] == ["0", "North", "South"]
    assert len(lines(f"{out}/contributions_long")) == 10


def test_a_wave_already_reported_publishes_nothing(spark, delivered, scratch):
    with pytest.raises(ValueError, match="already"):
        report_from_files(spark, *delivered, f"{scratch}/refused", "W2")
    assert not glob.glob(f"{scratch}/refused*")


def test_a_third_family_needs_only_its_flag(spark, golden):
    inputs = WaveInputs(spark, golden)
    survey = inputs.survey.withColumn("FOOD_HAND", F.col("CIG_HAND"))
    three = compare_families(inputs, survey, WAVE)
    food = {(r["STD_MBD"], r["Urbanity"]): tuple(r)[3:] for r in three.where("family = 'FOOD'").collect()}
    assert food[("North", "Urban")] == ("Food_W2", "Food_W3", 5.0, 20.0, -15.0, -75.0)
    assert food[("South", "Rural")] == ("Food_W2", "Food_W3", 0.0, 0.0, 0.0, None)
    two = compare_families(inputs, inputs.survey, WAVE, HANDLER_FAMILIES[:2])
    assert spark_rows(two)[1] == spark_rows(three.where("family <> 'FOOD'"))[1]
