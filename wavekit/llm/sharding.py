"""Even shards of a corpus from a consistent-hash ring with bounded loads."""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RING_BITS = 40


def ring_points(n_shards: int, points_per_shard: int) -> list[tuple[int, int]]:
    """(position, shard) of every virtual node, in ring order.

    A point depends on its shard and number alone, so a further shard adds
    points and moves none.
    """
    points = {}
    for shard in range(n_shards):
        for k in range(points_per_shard):
            high, low = crc32(f"{shard}/{k}".encode()), crc32(f"{k}:{shard}".encode())
            points.setdefault((high << 32 | low) >> (64 - RING_BITS), shard)
    return sorted(points.items())


def spread_arcs(counts: list[int], owners: list[int], n_shards: int) -> list[tuple[int, int, int, int]]:
    """Give the keys of each arc to shards of equal size: (arc, first key, shard, first slot).

    counts[i] keys lie on arc i, whose clockwise end is a point of owners[i].
    Every shard first takes keys of its own arcs, up to its capacity. What
    overflows goes on clockwise to the next point whose shard has room. The
    capacities differ by one at most and add up to the number of keys, so every
    shard ends full.
    """
    total, n = sum(counts), len(counts)
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    used = [0] * n_shards
    parts, overflow = [], []
    for arc, (count, shard) in enumerate(zip(counts, owners)):
        take = min(count, room[shard] - used[shard])
        if take:
            parts.append((arc, 0, shard, used[shard]))
            used[shard] += take
        if count > take:
            overflow.append((arc, take, count - take))
    for arc, first, left in overflow:
        at = arc
        while left:
            at = (at + 1) % n
            shard = owners[at]
            if take := min(left, room[shard] - used[shard]):
                parts.append((arc, first, shard, used[shard]))
                used[shard] += take
                first, left = first + take, left - take
    return parts


def assign_shards(rows: DataFrame, key: str, n_shards: int, points_per_shard: int = 128) -> DataFrame:
    """Add `shard` (0 .. n_shards - 1) and `slot` (gapless from 0 in each shard).

    Row counts of shards differ by one at most. Only the counts per arc of the
    ring, at most n_shards * points_per_shard numbers, reach the driver. The
    keys of one arc are ranked together, so choose points_per_shard for arcs
    that one task can sort. Rows with a null or a repeated key are spread by
    their other columns; equal rows take neighbouring slots.
    """
    points = ring_points(n_shards, points_per_shard)
    ends = [p for p, _ in points]
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - RING_BITS)
    # Equal slices of the ring, cut finer than its points: a slice lookup leaves few points to count.
    fine = 1 << 12
    first = [bisect_left(ends, i << (RING_BITS - 12)) for i in range(fine)]
    widest = max(b - a for a, b in zip(first, [*first[1:], len(ends)]))
    cell = F.shiftrightunsigned(hashed, RING_BITS - 12).cast("int")
    point = F.lit(ends + [1 << RING_BITS] * (widest + 1))
    start = F.element_at(F.lit(first), cell + 1)
    arc = start
    for k in range(widest):
        arc = arc + F.when(F.element_at(point, start + k + 1) < hashed, 1).otherwise(0)
    placed = rows.withColumn("_arc", (arc % len(ends)).cast("int"))
    found = {r["_arc"]: r["count"] for r in placed.groupBy("_arc").count().collect()}
    parts: dict[int, list] = {}
    for a, begin, shard, slot in spread_arcs([found.get(i, 0) for i in range(len(ends))], [s for _, s in points], n_shards):
        parts.setdefault(a, []).append((begin, shard, slot))
    plan = rows.sparkSession.sql(
        "SELECT inline(from_json('"
        + str([{"_arc": a, "_parts": [list(p) for p in reversed(ps)]} for a, ps in parts.items()]).replace("'", '"')
        + "', 'array<struct<_arc: int, _parts: array<array<bigint>>>>'))"
    )
    order = Window.partitionBy("_arc").orderBy(F.xxhash64(F.col(key)), *[F.col(c) for c in rows.columns])
    part = F.filter("_parts", lambda p: p[0] <= F.col("_rank"))[0]
    return (
        placed.withColumn("_rank", F.row_number().over(order) - 1)
        .join(F.broadcast(plan), "_arc")
        .withColumn("_part", part)
        .select(*rows.columns, F.col("_part")[1].cast("int").alias("shard"), (F.col("_part")[2] + F.col("_rank") - F.col("_part")[0]).alias("slot"))
    )


def document_shards(spark: SparkSession, sf_dir: str, n_shards: int = 24) -> DataFrame:
    """Put every document into one of 24 shards of equal row counts.

    Shards follow doc_id, so a hot source or a group of copies spreads over all
    of them. `size` is the text's UTF-8 bytes plus 8 (null text: 8).
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(docs, "doc_id", n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
