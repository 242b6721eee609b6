"""Shared fixtures: one local Spark session, the test-data folders, small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="wavekit-test-checkpoints-")
    session = (SparkSession.builder.master("local[4]").appName("wavekit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="wavekit-test-")


SURVEY_DDL = ("RECORD_ID bigint, PSU bigint, PSU_STRATUM string, GEO_CODE string, Governerate string, "
              "OUTTYPENM string, OUTLETTYPE string, UNIVERSE double, BEV_HAND int, CIG_HAND int, "
              "WAVE string, SUBMITTED_AT timestamp, INTERVIEWER_NOTE string")
MAP_DDL = ("STD_MBD_ToolOutput string, STD_MBD_SF string, Urbanity_ToolOutput string, Urbanity_SF string, "
           "Oulet_Type_Name_ToolOutput string, Oulet_Type_Name_SF string, Columns string, Index string, "
           "ordinal int")
DIMS = ("Std_Cell", "STD_MBD", "Urbanity", "Oulet_Type_Name", "CHAIN", "FMCG_Channel", "Beverage_Channel",
        "Tobacco_Channel", "FMCG_reported", "BEV_reported", "Tob_reported", "Food_reported",
        "Drug_reported", "Liquor_reported", "Unilever_reported")
GOLDEN_MEASURES = ("W1_UE_all", "W2_UE_all", "Bev_W2", "Tob_W2", "Food_W2", "CBA_PREV_COUNTS", "CBA_CURR_YR")
SCHEDULE_DDL = "wave string, wave_seq int, field_start timestamp, field_end timestamp"

T0 = dt.datetime(2023, 1, 10, 12, 0, 0)


def survey_row(record_id, psu, stratum, geo, outlet, universe, bev, cig, wave="W3",
               submitted=T0, note=None):
    return (record_id, psu, stratum, geo, "Gov", outlet, "01", universe, bev, cig, wave, submitted, note)


def golden_tables(spark, folder: str) -> str:
    """Write the hand-worked report example as the four project tables under ``folder``.

    Values are made up for the test; the expected results were worked out by hand.
    """
    survey = [
        survey_row(1, 1, "U-1", "N", "GRO", 10.5, 1, 0),
        survey_row(2, 2, "U-2-b", "N", "GRO", 11.5, 1, 1),
        survey_row(3, 3, "U", "N", "CAF", 7.6, 0, 1),
        survey_row(4, 4, "R-1", "S", "KIO", 20.0, None, 0),
        survey_row(5, 5, "R-1", "S", "KIO", None, 1, 0),
        survey_row(6, 6, "U-1", "X", "GRO", 99.0, 1, 1),
        survey_row(7, 7, None, "N", "GRO", 50.0, 1, 1),
        survey_row(8, 8, "R-1", "W", "GRO", 40.0, 1, 1),
    ]
    code_map = [
        ("N", "North", "U", "Urban", "GRO", "Grocery", "W1_UE_all ", "FMCG", 0),
        ("S", "South", "R", "Rural", "KIO", "Kiosk", "W2_UE_all", "FMCG", 1),
        ("W", "West", None, None, "CAF", "Café", "Bev_W2", "BEV", 2),
        (None, None, None, None, None, None, "Tob_W2", "TOB", 3),
        (None, None, None, None, None, None, "Food_W2", "FOOD", 4),
        (None, None, None, None, None, None, None, None, 5),
    ]

    def cell(key, region, urbanity, chain, *measures):
        return (key, region, urbanity, "Y", chain, "Y", "Y", "Y", "Y", "Y", "Y", "Y", None, None, "Y",
                *[None if m is None else float(m) for m in measures])

    summary = [
        cell("North Urban Grocery", "North", "Urban", "Indep", 20, 30, 11, 10, 5, 4, 5),
        cell("North Urban Café", "North", "Urban", None, 10, 15, None, 5, None, 4, 5),
        cell("South Rural Kiosk", "South", "Rural", "Indep", 0, 5, 4, 0, None, 0, 3),
        cell("East Urban Kiosk", None, "Urban", "Indep", 10, None, None, None, None, 2, 1),
    ]
    summary_ddl = ", ".join([f"{d} string" for d in DIMS] + [f"{m} double" for m in GOLDEN_MEASURES])
    schedule = [("W3", 1, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 31, 23, 59, 59))]
    spark.createDataFrame(survey, SURVEY_DDL).write.parquet(f"{folder}/outlet_survey.parquet")
    spark.createDataFrame(code_map, MAP_DDL).write.parquet(f"{folder}/code_map.parquet")
    spark.createDataFrame(summary, summary_ddl).write.parquet(f"{folder}/cell_summary.parquet")
    spark.createDataFrame(schedule, SCHEDULE_DDL).write.parquet(f"{folder}/wave_schedule.parquet")
    return folder


@pytest.fixture(scope="session")
def golden(spark) -> str:
    return golden_tables(spark, tempfile.mkdtemp(prefix="wavekit-golden-"))
