"""Benchmark items inside documents, by a size-partitioned containment search.

Items are partitioned by their number of distinct word shingles, in powers of
two. Each partition has its own number of minimum hashes by which its items are
looked up, and its own number of hits that makes a document a candidate. A
candidate is confirmed by the exact share of the item's shingles that it holds.
All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.lineage import broadcast_if_small, saved

WIDTH = 5
CONTAINED = 0.8
MIN_HASHES = 16


def shingle_hashes(text: Column, width: int) -> Column:
    """Hashes of all runs of `width` words; words are runs of letters and digits, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= width,
        F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])),
    ))[0]


def contained_items(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str, width: int = WIDTH, contained: float = CONTAINED) -> DataFrame:
    """(key, item_key, shared, shingles, containment) for each item of which a document holds the share `contained`.

    A null text or one of fewer than `width` words matches nothing: such a short
    item can't be told from a common phrase. Rows with null keys are left out.
    """
    sets = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).alias("item"), F.array_sort(F.array_distinct(shingle_hashes(F.col(item_text), width))).alias("hashes")).where("size(hashes) > 0")
    sets = saved(sets.select("item", "hashes", F.size("hashes").alias("shingles"), F.floor(F.log2(F.size("hashes"))).cast("int").alias("part")))
    # Larger items get as many lookups as reach the same certainty; small ones use every shingle.
    lookups = sets.select("item", "part", F.explode(F.slice("hashes", 1, MIN_HASHES)).alias("hash"))
    needed = F.greatest(F.lit(1), F.floor(F.least(F.pow(F.lit(2), F.col("part")), F.lit(MIN_HASHES)) / 4))

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    found = rows.select("doc", F.explode(shingle_hashes(F.col("text"), width)).alias("hash")).join(broadcast_if_small(lookups), "hash")
    candidates = saved(found.groupBy("doc", "item", "part").agg(F.count_distinct("hash").alias("hits")).where(F.col("hits") >= needed).select("doc", "item"))

    held = rows.join(broadcast_if_small(candidates.select("doc").distinct()), "doc").select("doc", shingle_hashes(F.col("text"), width).alias("all"))
    pairs = candidates.join(held, "doc").join(broadcast_if_small(sets.drop("part")), "item")
    shared = pairs.select("doc", "item", F.size(F.array_intersect("hashes", "all")).alias("shared"), "shingles")
    return shared.withColumn("containment", F.col("shared") / F.col("shingles")).where(F.col("containment") >= contained).distinct().withColumnsRenamed({"doc": key, "item": item_key})


def without_items(docs: DataFrame, items: DataFrame, key: str, text: str, item_key: str, item_text: str) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    hits = saved(contained_items(docs, items, key, text, item_key, item_text).select(F.col(key).alias("_hit")).distinct())
    return docs.join(broadcast_if_small(hits), F.col(key) == F.col("_hit"), "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return contained_items(docs, items, "doc_id", "text", "item_id", "text")
