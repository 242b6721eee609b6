"""Load the cell summary sheet: one row per cell with earlier waves' measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavekit.functions import col_of
from wavekit.functions.scalars import strip_header
from wavekit.sources.tables import read_sheet_csv

CELL = "Std_Cell"
CELLNAME = "CELLNAME"

# Descriptive columns of a summary cell, in sheet order; every other column is
# a numeric measure or count.
DIMENSIONS = (
    "STD_MBD", "Urbanity", "Oulet_Type_Name", "CHAIN", "FMCG_Channel",
    "Beverage_Channel", "Tobacco_Channel", "FMCG_reported", "BEV_reported",
    "Tob_reported", "Food_reported", "Drug_reported", "Liquor_reported",
    "Unilever_reported",
)
REQUIRED = (CELL, "STD_MBD", "Urbanity")
CBA_PREV = "CBA_PREV_COUNTS"
CBA_CURR = "CBA_CURR_YR"
COUNTS = (CBA_PREV, CBA_CURR)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Remove surrounding white space from every header; fail on a clash.

    Only headers that change are renamed: re-aliasing unchanged columns would
    make the optimizer's inferred constraints grow with every alias.
    """
    names = [strip_header(c) for c in df.columns]
    if len({n.lower() for n in names}) != len(names):
        raise ValueError(f"headers collide after stripping: {names}")
    changed = {old: new for old, new in zip(df.columns, names) if old != new}
    return df.withColumnsRenamed(changed) if changed else df


def summary_frame(raw: DataFrame) -> DataFrame:
    """Typed summary: clean headers, no all-empty sheet rows.

    Dimension columns become strings and all other columns doubles; text
    values are kept as they are.
    """
    df = strip_column_names(raw)
    missing = [c for c in REQUIRED if c not in df.columns]
    if missing:
        raise ValueError(f"summary lacks required columns {missing}")
    text = {CELL, *DIMENSIONS}
    typed = []
    for field in df.schema.fields:
        c = col_of(field.name)
        target = T.StringType() if field.name in text else T.DoubleType()
        # Re-aliasing an unchanged column would multiply the optimizer's
        # inferred constraints, so only converted columns get a new alias.
        typed.append(c if field.dataType == target else c.cast(target).alias(field.name))
    return df.select(*typed).na.drop(how="all")


def scan_summary(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load the cell summary sheet from Parquet or a CSV export, typed and cleaned."""
    if fmt == "csv":
        raw = read_sheet_csv(spark, path)
    else:
        raw = spark.read.format(fmt).load(path)
    return summary_frame(raw)


def numeric_columns(summary: DataFrame) -> list[str]:
    """Names of the summary's numeric columns, in sheet order."""
    return [f.name for f in summary.schema.fields if isinstance(f.dataType, T.NumericType)]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop every column that is NULL in all rows; keep the rest in order.

    One aggregate counts the non-null values of every column; its single row
    decides the projection.
    """
    counts = df.agg(*[F.count(col_of(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    keep = [c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0]
    return df.select(*[col_of(c) for c in keep])


def fill_zero(df: DataFrame) -> DataFrame:
    """Replace missing numbers with 0 and missing text with '0'."""
    return df.na.fill(0).na.fill("0")
