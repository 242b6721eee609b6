"""Read the project's tables from a folder holding one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SURVEY = "outlet_survey"
SUMMARY = "cell_summary"
MAPPING = "code_map"
SCHEDULE = "wave_schedule"


def table_file(name: str) -> str:
    """File name of table ``name`` inside its folder."""
    return f"{name}.parquet"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{table_file(name)}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table lazily; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


# Field texts a spreadsheet export uses for an empty cell.
SHEET_MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan", "#N/A")


def read_sheet_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a sheet exported as CSV: header row, every field as text.

    Types are left to the caller, which casts under its declared schema, so
    every missing-value token becomes NULL first whatever the column's type.
    The read is multi-line, which also keeps each file in one task and its
    rows in file order.
    """
    from pyspark.sql import functions as F

    raw = (spark.read
           .option("header", True)
           .option("encoding", encoding)
           .option("quote", '"')
           .option("escape", '"')
           .option("multiLine", True)
           .option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False)
           .option("mode", "FAILFAST")
           .csv(path))
    return raw.select(*[F.when(~F.col(f"`{c}`").isin(*SHEET_MISSING_TOKENS), F.col(f"`{c}`")).alias(c)
                        for c in raw.columns])
