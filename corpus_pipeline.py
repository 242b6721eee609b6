"""From raw documents to packed training sequences, in five stages.

Each stage works on what its predecessor kept, written as Parquet and read
again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.contamination import without_items
from wavekit.llm.line_duplicates import drop_repeated_lines
from wavekit.llm.lineage import broadcast_if_small, saved
from wavekit.llm.near_duplicates import near_duplicate_groups
from wavekit.llm.packing import pack
from wavekit.llm.quality_votes import KEEP_SCORE, fit_on_labels, vote
from wavekit.llm.token_counts import tokenizer_file
from wavekit.session import work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the nearest labelled documents vote down."""
    return docs.where(vote(F.col("text"), fit_on_labels(spark, sf_dir), spark) >= KEEP_SCORE)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones; n_chars, where there is one, follows the text."""
    cleaned = drop_repeated_lines(docs, "doc_id", "text", count="_lines_dropped")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_lines_dropped") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one of lowest doc_id, of each group of near duplicates."""
    groups = near_duplicate_groups(docs, "doc_id", "text")
    copies = saved(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_copy")))
    return docs.join(broadcast_if_small(copies), F.col("doc_id") == F.col("_copy"), "left_anti")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "doc_id", "text", "item_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of what is left in sequences of 1024."""
    return pack(docs, "doc_id", "text", tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_copies),
    ("benchmarks", drop_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
