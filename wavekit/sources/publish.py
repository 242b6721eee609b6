"""Publishing dashboard tables and exporting them as CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavekit.functions import col_of, decimal_text
from wavekit.sources.versions import commit_folders, current_folders, new_folder


def _norm(path: str) -> str:
    return path.rstrip("/") + "/"


def check_not_input(target: str, inputs: tuple[str, ...] | list[str]) -> None:
    """Refuse a target that is, contains or lies inside an input path."""
    t = _norm(target)
    for p in inputs:
        s = _norm(p)
        if t.startswith(s) or s.startswith(t):
            raise ValueError(f"refusing to write {target!r}: it overlaps input {p!r}")


def publish_release(tables: dict[str, DataFrame], root: str, *, inputs: tuple[str, ...] = ()) -> dict[str, int]:
    """Publish several tables under ``root`` as one release; return their row counts.

    Every table is written in full to a new folder. Only when all of them stand
    does one list make them the current release, so readers see all tables of
    the old release or all of the new one, and a run that stops between two
    tables leaves the old release in place. Tables of the old release that are
    not among ``tables`` are no longer part of it. Row counts are observed during the writes.
    """
    check_not_input(root, inputs)
    spark = next(iter(tables.values())).sparkSession
    release = current_folders(spark, root)[0] + 1
    folder = new_folder(release)
    counts = {}
    for name, df in tables.items():
        seen = Observation(f"publish {name}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{root}/{folder}/{name}")
        counts[name] = int(seen.get["rows"])
    commit_folders(spark, root, release, {name: f"{folder}/{name}" for name in tables})
    return counts


def read_release(spark: SparkSession, root: str) -> tuple[int, dict[str, DataFrame]]:
    """Number and tables of the current release; 0 and none before the first.

    The tables stay those of one release even if a new one is published while they are read.
    """
    release, folders = current_folders(spark, root)
    return release, {name: spark.read.parquet(f"{root}/{folder}") for name, folder in folders.items()}


ONLY_TABLE = "table"


def publish_overwrite(df: DataFrame, target: str, *, inputs: tuple[str, ...] = ()) -> int:
    """Replace the table published at ``target`` in full with ``df``; return its row count.

    No earlier row or column survives for readers, and publishing the same table
    again gives the same content.
    """
    return publish_release({ONLY_TABLE: df}, target, inputs=inputs)[ONLY_TABLE]


def read_published(spark: SparkSession, target: str, table: str = ONLY_TABLE) -> DataFrame:
    """Read a published table back; ``table`` names it in a release of several."""
    return read_release(spark, target)[1][table]


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = col_of(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = decimal_text(c)
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def export_csv_with_header(df: DataFrame, target: str, *, inputs: tuple[str, ...] = (),
                           leading: list[Column] | None = None) -> str:
    """Write ``df`` as UTF-8 CSV under ``target`` with one header line.

    Nulls are empty fields; fields with a comma, quote or line break are
    quoted with doubled inner quotes; blanks around values are kept; numbers
    are written as plain decimal text.  Rows are ordered by the ``leading``
    expressions, if any, and then by their columns from left to right.  One task writes the one file, so this is for dashboard
    tables, whose size the sheets fix, and not for survey rows.
    """
    check_not_input(target, inputs)
    ordered = df.repartition(1).sortWithinPartitions(*(leading or []), *[col_of(c) for c in df.columns])
    (_as_text(ordered).write.mode("overwrite")
     .option("header", True)
     .option("encoding", "UTF-8")
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(target))
    return target


def read_csv_text(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """Read an exported CSV back with every field as text ('' for empty)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    df = (spark.read.schema(schema)
          .option("header", True)
          .option("quote", '"')
          .option("escape", '"')
          .option("multiLine", True)
          .option("ignoreLeadingWhiteSpace", False)
          .option("ignoreTrailingWhiteSpace", False)
          .option("mode", "FAILFAST")
          .csv(target))
    return df.select(*[F.coalesce(col_of(c), F.lit("")).alias(c) for c in columns])
