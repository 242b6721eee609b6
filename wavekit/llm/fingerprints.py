"""Compression-like fingerprints of documents from their Lempel-Ziv phrases.

A text is parsed into the shortest phrases not seen before in it, as a
dictionary compressor would. Two texts that compress well together share many
phrases. The phrase set is hashed and kept as a signature of minimum hashes;
the share of equal minima estimates the overlap of two phrase sets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wavekit.llm.lineage import broadcast_if_small, saved
from wavekit.llm.spans import SpanHasher, mix, slices

HASHES = 64
DIGITS = 4
LEAP = 4
BUCKET_ROWS = 4096


def phrase_ends(text: bytes, known: list[int] | None = None) -> list[int]:
    """End of each phrase; the last one may have been seen before.

    `known` are the first phrase ends, if a text with the same beginning has
    been parsed already.

    All beginnings of a phrase are phrases too, so a known start of LEAP bytes
    saves looking up the shorter ones.
    """
    ends = list(known or [])
    seen = {text[a:b] for a, b in zip([0, *ends], ends)}
    add, start, size = seen.add, ends[-1] if ends else 0, len(text)
    while start < size:
        end = start + LEAP
        if end >= size or text[start:end] not in seen:
            end = start
        end += 1
        while (phrase := text[start:end]) in seen and end < size:
            end += 1
        add(phrase)
        ends.append(end)
        start = end
    return ends


def signatures(texts: list[bytes], ends: list[list[int]]) -> list[str]:
    """HASHES minimum hashes of the phrase set of each text, parsed at `ends`, with DIGITS hexadecimal digits each.

    One hash deals the phrases into HASHES bins and also orders each bin. An
    empty bin takes the value of the next filled one, changed by its distance.
    A text without phrases has zeros.
    """
    counts = np.array([len(e) for e in ends])
    begin = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    owner = np.repeat(np.arange(len(texts)), counts)
    end = np.concatenate([np.zeros(0, np.int64), *(np.array(e, np.int64) for e in ends)]) + begin[owner]
    start = np.concatenate([[0], end[:-1]]).astype(np.int64)
    hashes = SpanHasher(np.frombuffer(b"".join(texts), np.uint8))(start, end)
    empty = np.iinfo(np.uint64).max
    minima = np.full(len(texts) * HASHES, empty)
    np.minimum.at(minima, owner * HASHES + (hashes % np.uint64(HASHES)).astype(np.int64), hashes >> np.uint64(8))
    minima = minima.reshape(-1, HASHES)
    filled = minima != empty
    out = np.where(filled, minima, 0)
    for distance in range(1, HASHES):
        ahead = np.roll(filled, -distance, axis=1) & ~filled
        if filled.all() or not filled.any():
            break
        todo = ahead & (out == 0)
        out[todo] = (np.roll(np.where(filled, minima, 0), -distance, axis=1) + np.uint64(distance))[todo]
    spread = (mix(out) >> np.uint64(64 - 4 * DIGITS)).astype(">u2")
    return [row.tobytes().hex() for row in spread]


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint column of a text column; equal texts have equal ones, and null counts as empty."""
    parts = (part.fill_null("").cast(pa.binary()).to_pylist() for part in slices(texts))
    return pa.array([s for part in parts for s in signatures(part, [phrase_ends(t) for t in part])], pa.string())


def likeness(a: Column, b: Column) -> Column:
    """Share of equal minimum hashes of two fingerprints, from 0 to 1."""
    places = F.sequence(F.lit(0), F.lit(HASHES - 1))
    same = F.filter(places, lambda i: F.substr(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(HASHES))


def following(rows: DataFrame, key: str) -> DataFrame:
    """(key, next) for every distinct key in ascending order; the last is followed by the first.

    Keys are dealt into ranges of about BUCKET_ROWS by their quantiles, so that
    no task orders them all; the ends of the ranges are joined up afterwards.
    """
    keys = saved(rows.select(key).where(F.col(key).isNotNull()).distinct())
    buckets = min(keys.count() // BUCKET_ROWS + 1, 10_000)
    cuts = sorted(set(keys.approxQuantile(key, [i / buckets for i in range(1, buckets)], 0.2 / buckets))) if buckets > 1 else []
    bucket = F.size(F.filter(F.lit(cuts), lambda c: c <= F.col(key))) if cuts else F.lit(0)
    placed = keys.withColumn("_bucket", bucket)
    firsts = placed.groupBy("_bucket").agg(F.min(key).alias("_first"))
    ring = Window.orderBy("_bucket")
    after = firsts.select("_bucket", F.coalesce(F.lead("_first").over(ring), F.min("_first").over(Window.partitionBy())).alias("_after"))
    return placed.join(F.broadcast(after), "_bucket").select(
        key, F.coalesce(F.lead(key).over(Window.partitionBy("_bucket").orderBy(key)), "_after").alias("next")
    )


DIGESTS = pa.schema({"id": pa.int64(), "after": pa.int64(), "n_chars": pa.int64()} | dict.fromkeys(["edited_sha256", "fingerprint", "edited_fingerprint"], pa.string()))
DIGEST_COLUMNS = "id long, after long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string"


def edit_digests(rows: list[tuple]) -> pa.RecordBatch:
    """DIGESTS of rows (id, text, after, head): of each text, and of it with its last quarter replaced by `head`.

    The beginning that both share is parsed once.
    """
    if not rows:
        return pa.RecordBatch.from_pylist([], schema=DIGESTS)
    ids, texts, after, heads = zip(*rows)
    whole = [t.encode() for t in texts]
    kept = [t[: len(t) - len(t) // 4].encode() for t in texts]
    edited = [start + head.encode() for start, head in zip(kept, heads)]
    ends = [phrase_ends(t) for t in whole]
    edited_ends = [phrase_ends(t, e[: bisect_right(e, len(start))]) for t, e, start in zip(edited, ends, kept)]
    columns = [ids, after, [len(t) for t in texts], [sha256(t).hexdigest() for t in edited], signatures(whole, ends), signatures(edited, edited_ends)]
    return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(columns, DIGESTS)], schema=DIGESTS)


def digests_with_row_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """DIGESTS of rows (id, text), edited with the first quarter of the row that follows in storage, whose key is `after`.

    That quarter is as long as a quarter of the row's own text, in code points.
    """
    held: list[tuple] = []
    for batch in batches:
        done = 0
        for part in slices(batch["text"]):
            rows = held + list(zip(batch["id"].slice(done, len(part)).to_pylist(), part.to_pylist()))
            done += len(part)
            yield edit_digests([(i, t, j, u[: len(t) // 4]) for (i, t), (j, u) in zip(rows, rows[1:])])
            held = rows[-1:]
    yield edit_digests([(i, t, None, "") for i, t in held])


def digests_with_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """DIGESTS of rows (id, text, after, head)."""
    for batch in batches:
        done = 0
        for part in slices(batch["text"]):
            yield edit_digests(list(zip(*(column.to_pylist() for column in batch.slice(done, len(part)).columns))))
            done += len(part)


def edit_likeness(docs: DataFrame, key: str, text: str) -> DataFrame:
    """How alike each text's fingerprint is to that of an edit of the text, and to that of the next document.

    The edit replaces the last quarter of the code points by the first ones of
    the next document in key order (of the first, after the last). Where that
    document lies next in storage, as in sorted tables, no text is shuffled. The
    other rows fetch it by a join. Rows with a null key are left out; a null
    text is empty. Keys are expected to be unique.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    order = saved(following(rows, "id"))
    beside = saved(rows.mapInArrow(digests_with_row_below, DIGEST_COLUMNS)).join(order, "id")
    apart = saved(beside.where("NOT after <=> next").select("id", "next", (F.expr("n_chars div 4")).cast("int").alias("quarter")))
    heads = saved(rows.withColumnRenamed("id", "next").join(broadcast_if_small(apart), "next").select("id", F.col("next").alias("after"), F.expr("substr(text, 1, quarter)").alias("head")))
    headed = rows.join(F.broadcast(heads) if heads.count() <= BUCKET_ROWS else heads, "id").select("id", "text", "after", "head")
    fetched = headed.mapInArrow(digests_with_heads, DIGEST_COLUMNS).withColumnRenamed("after", "next")
    found = saved(beside.where("after <=> next").drop("after").unionByName(fetched))
    others = found.select(F.col("id").alias("next"), F.col("fingerprint").alias("next_fingerprint"))
    return found.join(others, "next").select(
        F.col("id").alias(key), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return edit_likeness(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
