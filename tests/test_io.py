"""Sources and sinks: the tool's CSV export, the dashboard CSV, publishing and ingest."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from conftest import SURVEY_DDL, survey_row
from wavekit.sources.publish import (
    check_not_input, export_csv_with_header, publish_overwrite, read_csv_text, read_published,
)
from wavekit.sources.survey import SURVEY_COLUMNS, ingest_survey, read_ingested, scan_survey_csv

HEADER = ",".join(SURVEY_COLUMNS)


def test_scan_survey_csv_latin1_tokens_and_quotes(spark, scratch):
    # Made-up export lines: accented bytes, missing-value tokens, doubled quotes, a line break.
    lines = [
        HEADER,
        '1,10, 1-04,GV01,Caf\xe9 town,GROCERY,01,10.5,1,0,W1516,2023-03-02 10:00:00,"a ""q"" b"',
        '2,11,2-07-B,GV02,NA,KIOSK ,02,NaN,NULL,9,W1516,,"two\nlines, and a comma"',
        '3,12,#N/A,N/A,nan,,03,,1,1,,2023-03-03 00:00:01,  padded  ',
    ]
    path = f"{scratch}/export.csv"
    with open(path, "wb") as f:
        f.write(("\n".join(lines) + "\n").encode("latin-1"))
    rows = {r["RECORD_ID"]: r for r in scan_survey_csv(spark, path).collect()}
    assert len(rows) == 3
    assert rows[1]["Governerate"] == "Café town"
    assert rows[1]["PSU_STRATUM"] == " 1-04"
    assert rows[1]["INTERVIEWER_NOTE"] == 'a "q" b'
    assert rows[1]["UNIVERSE"] == 10.5
    assert str(rows[1]["SUBMITTED_AT"]) == "2023-03-02 10:00:00"
    assert rows[2]["Governerate"] is None and rows[2]["UNIVERSE"] is None
    assert rows[2]["BEV_HAND"] is None and rows[2]["CIG_HAND"] == 9
    assert rows[2]["OUTTYPENM"] == "KIOSK "
    assert rows[2]["INTERVIEWER_NOTE"] == "two\nlines, and a comma"
    assert rows[3]["PSU_STRATUM"] is None and rows[3]["GEO_CODE"] is None
    assert rows[3]["WAVE"] is None and rows[3]["INTERVIEWER_NOTE"] == "  padded  "


def test_csv_export_has_one_header_and_empty_nulls(spark, scratch):
    df = spark.createDataFrame([("a, b", ' q"x ', 1.5), ("c", None, None), ("line\nbreak", "z", 0.0005)],
                               "k string, t string, v double")
    target = f"{scratch}/export"
    export_csv_with_header(df, target)
    parts = glob.glob(f"{target}/part-*.csv")
    assert len(parts) == 1
    text = open(parts[0], encoding="utf-8").read()
    assert text.startswith("k,t,v\n") and text.count("k,t,v") == 1
    assert '"c",,' in text or "c,,\n" in text
    back = {r["k"]: r for r in read_csv_text(spark, target, df.columns).collect()}
    assert back["a, b"]["t"] == ' q"x '
    assert back["c"]["t"] == "" and back["c"]["v"] == ""
    assert float(back["line\nbreak"]["v"]) == 0.0005 and "E" not in back["line\nbreak"]["v"]


def test_publish_replaces_in_full_and_twice_equals_once(spark, scratch):
    target = f"{scratch}/published"
    stale = spark.createDataFrame([(1, "old", "x"), (2, "old", "y")], "a int, b string, extra string")
    stale.write.parquet(target)
    fresh = spark.createDataFrame([(3, "new")], "a int, b string")
    assert publish_overwrite(fresh, target) == 1
    once = read_published(spark, target)
    assert once.columns == ["a", "b"] and [tuple(r) for r in once.collect()] == [(3, "new")]
    publish_overwrite(fresh, target)
    assert [tuple(r) for r in read_published(spark, target).collect()] == [(3, "new")]


def test_never_writes_over_an_input():
    with pytest.raises(ValueError):
        check_not_input("/data/in/outlet_survey.parquet", ("/data/in/outlet_survey.parquet",))
    with pytest.raises(ValueError):
        check_not_input("/data/in", ("/data/in/outlet_survey.parquet",))
    check_not_input("/data/out", ("/data/in/outlet_survey.parquet",))


def test_ingest_refuses_missing_or_mistyped_columns(spark, scratch):
    good = spark.createDataFrame([survey_row(1, 1, "1-01", "GV01", "GROCERY", 1.0, 1, 0)], SURVEY_DDL)
    target = f"{scratch}/missing"
    with pytest.raises(ValueError, match="UNIVERSE"):
        ingest_survey(good.drop("UNIVERSE"), target)
    assert not os.path.exists(target)
    bad = good.withColumn("UNIVERSE", F.lit("not a number"))
    with pytest.raises(ValueError, match="UNIVERSE"):
        ingest_survey(bad, target)
    assert not os.path.exists(target)


def test_ingest_round_trip_keeps_rows_and_text(spark, scratch):
    rows = [survey_row(1, 1, " 1-04", "GV07 ", "Café", float("nan"), 9, None, note="é\n  x"),
            survey_row(1, 1, " 1-04", "GV07 ", "Café", float("nan"), 9, None, note="é\n  x"),
            survey_row(2, 2, "5-xx", "gv05", "KIOSK ", -3.0, 1, 1, wave=None),
            survey_row(3, 2, "5-xx", "gv05", "KIOSK ", -3.0, 1, 1, wave="")]
    df = spark.createDataFrame(rows, SURVEY_DDL).withColumnRenamed("PSU", " PSU ")
    target = f"{scratch}/typed"
    assert ingest_survey(df, target) == 4
    assert os.path.isdir(f"{target}/wave_folder=W3")
    back = sorted(read_ingested(spark, target).collect(), key=lambda r: r["RECORD_ID"])
    assert len(back) == 4 and back[3]["WAVE"] == ""
    assert back[0]["UNIVERSE"] is None and back[0]["INTERVIEWER_NOTE"] == "é\n  x"
    assert back[0]["GEO_CODE"] == "GV07 " and back[0]["PSU_STRATUM"] == " 1-04"
    assert back[2]["WAVE"] is None and back[2]["UNIVERSE"] == -3.0


def test_ingest_refuses_a_fractional_flag_and_a_filled_target(spark, scratch):
    rows = spark.createDataFrame([survey_row(1, 1, "1-04", "GV07", "KIOSK", 2.0, 1, 1)], SURVEY_DDL)
    with pytest.raises(ValueError, match="BEV_HAND"):
        ingest_survey(rows.withColumn("BEV_HAND", F.lit(1.9)), f"{scratch}/fraction")
    assert ingest_survey(rows.withColumn("BEV_HAND", F.lit(1.0)), f"{scratch}/filled") == 1
    with pytest.raises(ValueError, match="already holds"):
        ingest_survey(rows, f"{scratch}/filled")


def test_csv_export_is_one_ordered_file_that_keeps_every_digit(spark, scratch):
    values = [1.2345678901234567e-15, -3.5e26, 1.25e7, 0.1, None]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v double").repartition(4)
    export_csv_with_header(table, f"{scratch}/digits")
    lines = "".join(open(f"{scratch}/digits/{f}").read() for f in os.listdir(f"{scratch}/digits") if f.endswith(".csv")).splitlines()
    assert lines[0] == "k,v" and [x.split(",")[0] for x in lines[1:]] == ["0", "1", "2", "3", "4"]
    assert [float(x.split(",")[1]) for x in lines[1:5]] == values[:4] and not any("E" in x for x in lines)


def _write_csv(df, target):
    (df.coalesce(1).write.option("header", True).option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').csv(target))


def test_summary_loads_from_a_csv_export(spark, tiny, scratch):
    from compare import spark_rows
    from wavekit.sources.summary import scan_summary

    parquet = scan_summary(spark, f"{tiny}/cell_summary.parquet")
    _write_csv(spark.read.parquet(f"{tiny}/cell_summary.parquet"), f"{scratch}/summary")
    csv = scan_summary(spark, f"{scratch}/summary", fmt="csv")
    assert csv.schema == parquet.schema
    assert spark_rows(csv) == spark_rows(parquet)


def test_mapping_csv_without_ordinal_numbers_rows_in_file_order(spark, tiny, scratch):
    from compare import spark_rows
    from wavekit.sources.mapping import scan_mapping

    sheet = spark.read.parquet(f"{tiny}/code_map.parquet")
    _write_csv(sheet.orderBy("ordinal").drop("ordinal"), f"{scratch}/mapping")
    got = scan_mapping(spark, f"{scratch}/mapping", fmt="csv")
    want = scan_mapping(spark, f"{tiny}/code_map.parquet")
    assert got.columns == want.columns
    assert spark_rows(got) == spark_rows(want)


def test_one_large_csv_is_read_by_many_tasks(spark, scratch):
    # Made-up notes with line breaks, doubled quotes and accents, some longer than a whole file block.
    notes = {i: "\n".join([f'é "{i}" x,'] * (i % 7)) + "\n" * (i % 3) for i in range(1500)} | {700: 'a "b"\r\nc\n' * 3000, 701: ",\n\n" * 6000}
    lines = [HEADER, *(f'{i},1,1-04,GV01,x,KIOSK,01,1.5,1,0,W1516,,"{n.replace(chr(34), chr(34) * 2)}"' for i, n in notes.items()), ""]
    with open(f"{scratch}/large.csv", "wb") as f:
        f.write("\n".join(lines).encode("latin-1"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        survey = scan_survey_csv(spark, f"{scratch}/large.csv")
        assert survey.rdd.getNumPartitions() > 10
        rows = survey.select("RECORD_ID", "INTERVIEWER_NOTE", "UNIVERSE").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == len(notes) and {r[2] for r in rows} == {1.5}
    assert {r[0]: r[1] or "" for r in rows} == notes


def test_a_wave_report_reads_only_its_folder_of_an_ingested_survey(spark, golden, scratch):
    from wavekit.operators.standardise import for_wave

    survey = spark.read.parquet(f"{golden}/outlet_survey.parquet")
    ingest_survey(survey.union(survey.withColumn("WAVE", F.lit("W2"))), f"{scratch}/typed")
    rows = for_wave(spark.read.parquet(f"{scratch}/typed"), "W3")
    assert rows.count() == survey.where("WAVE = 'W3'").count()
    filters = rows._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("PushedFilters")[0]
    assert "wave_folder" in filters and "= W3" in filters
