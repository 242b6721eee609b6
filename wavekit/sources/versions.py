"""Lists that say which folders make up the current version of a table, or of several tables.

Data goes to new folders first. Then one small file lists all folders of the new
version, and readers follow the newest list. They see the old version or the
new one whole, at any moment, and a writer that stops halfway changes nothing.

Folders that no list of the current version names stay on storage, because
readers may still use them; ``unused_folders`` names them for whoever owns it.
One writer at a time may work on a path. If two do, the version of one of them
counts, whole.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTS = "lists"
LIST_SCHEMA = "version long, writer string, name string, folder string"


def _lists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LIST_SCHEMA).parquet(f"{path}/{LISTS}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_folders(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest version and its folders by name; 0 and none before the first."""
    lists = _lists(spark, path)
    newest = lists and lists.agg(F.max(F.struct("version", "writer")).alias("at")).first()["at"]
    if not newest:
        return 0, {}
    rows = lists.where((F.col("version") == newest["version"]) & (F.col("writer") == newest["writer"])).collect()
    return newest["version"], {r["name"]: r["folder"] for r in rows}


def new_folder(version: int) -> str:
    """Name of a folder for rows of a version that is being written."""
    return f"rows-{version}-{uuid.uuid4().hex[:8]}"


def commit_folders(spark: SparkSession, path: str, version: int, folders: dict[str, str]) -> None:
    """Make these folders the current version, all at once: the list is a single file."""
    writer = uuid.uuid4().hex
    rows = [(version, writer, name, folder) for name, folder in folders.items()]
    spark.createDataFrame(rows, LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/{LISTS}")


def unused_folders(spark: SparkSession, path: str, keep_versions: int = 1) -> list[str]:
    """Listed folders that none of the newest ``keep_versions`` versions uses, oldest first.

    They may be deleted once no reader that opened an older version is still at work.
    """
    lists = _lists(spark, path)
    if lists is None:
        return []
    newest = current_folders(spark, path)[0]
    used = lists.groupBy("folder").agg(F.max("version").alias("last")).where(F.col("last") <= newest - keep_versions)
    return [r["folder"] for r in used.orderBy("last", "folder").collect()]
