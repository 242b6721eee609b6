"""The curated survey: one current version per RECORD_ID, kept by upserts.

The table is dealt into hash buckets of RECORD_ID.  An upsert reads only the
buckets that the incoming rows fall into, keeps the newer version of every
record, and writes these buckets into a new folder.  A list then says which
folder holds each bucket, so readers see the table before or after an upsert and
never in between, and an upsert that stops halfway changes nothing.  Applying the same rows again, or
in any split and order, gives the same table.

Replaced bucket folders stay until the owner of the table removes them;
``wavekit.sources.versions.unused_folders`` names them.  Only one writer may
work on a table at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavekit.operators.records import KEY, latest_versions
from wavekit.plans.inputs import WaveInputs
from wavekit.session import work_dir
from wavekit.sources.publish import check_not_input
from wavekit.sources.survey import SURVEY_SCHEMA, check_required, typed_survey
from wavekit.sources.versions import commit_folders, current_folders, new_folder

BUCKET = "_bucket"
DEFAULT_BUCKETS = 64


def bucket_of(n_buckets: int):
    return F.pmod(F.xxhash64(F.col(KEY)), F.lit(n_buckets)).cast("int")


def bucket_name(bucket: int, n_buckets: int) -> str:
    """A bucket's name in the lists, which thereby hold the number of buckets too."""
    return f"{bucket}/{n_buckets}"


def bucket_folders(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest version and the folder of each bucket; 0 and none before the first upsert."""
    return current_folders(spark, path)


def read_buckets(spark: SparkSession, path: str, folders: dict[str, str]) -> DataFrame:
    """Rows of the given buckets; a bucket without rows has no folder and is not listed."""
    paths = [f"{path}/{folder}/{BUCKET}={name.partition('/')[0]}" for name, folder in sorted(folders.items())]
    return spark.read.schema(SURVEY_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SURVEY_SCHEMA)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated table; empty before the first upsert."""
    return read_buckets(spark, path, bucket_folders(spark, path)[1])


def read_beside(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """The table ``name`` that upserts keep beside the buckets, with the bucket of each row; empty before the first."""
    buckets: dict[str, list[int]] = {}
    for bucket, folder in bucket_folders(spark, path)[1].items():
        buckets.setdefault(folder, []).append(int(bucket.partition("/")[0]))
    parts = [spark.read.schema(schema).parquet(f"{path}/{folder}-{name}").where(F.col(BUCKET).isin(listed)) for folder, listed in buckets.items()]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def merge_into_curated(updates: DataFrame, path: str, *, n_buckets: int = DEFAULT_BUCKETS, inputs: tuple[str, ...] = (),
                       beside: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Upsert survey rows into the curated table at ``path`` by RECORD_ID.

    An older version never replaces a newer one: the kept row is always the
    greatest under the version order (latest SUBMITTED_AT, then greatest
    UNIVERSE, then the whole row).  ``n_buckets`` counts for a new table only; an
    existing one keeps the number that it began with.  ``beside`` names tables
    worked out from the rewritten buckets' rows, by functions that keep the
    bucket column; they become current together with the rows.  Only bucket
    numbers and folder names reach the driver.
    """
    check_not_input(path, inputs)
    check_required(updates, (KEY,))
    spark = updates.sparkSession
    version, folders = bucket_folders(spark, path)
    if folders:
        n_buckets = int(next(iter(folders)).partition("/")[2])
    new = typed_survey(updates)
    touched = [bucket_name(r[0], n_buckets) for r in new.select(bucket_of(n_buckets)).distinct().collect()]
    if not touched:
        return
    old = read_buckets(spark, path, {b: folders[b] for b in touched if b in folders})
    merged = latest_versions(old.unionByName(new)).withColumn(BUCKET, bucket_of(n_buckets))
    folder = new_folder(version + 1)
    merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{path}/{folder}")
    rows = spark.read.schema(T.StructType([*SURVEY_SCHEMA, T.StructField(BUCKET, T.IntegerType())])).parquet(f"{path}/{folder}")
    for name, make in (beside or {}).items():
        make(rows).write.partitionBy(BUCKET).parquet(f"{path}/{folder}-{name}")
    commit_folders(spark, path, version + 1, folders | dict.fromkeys(touched, folder))


def survey_merge_latest(spark: SparkSession, tables_dir: str, curated_path: str | None = None,
                        n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Upsert every survey row into a curated table and return the table.

    Without ``curated_path`` the table goes to a fresh folder under the
    session's checkpoint folder.
    """
    inputs = WaveInputs(spark, tables_dir)
    path = curated_path or work_dir(spark, "curated")
    merge_into_curated(inputs.survey, path, n_buckets=n_buckets, inputs=inputs.paths)
    return read_curated(spark, path)
