"""Pack tokenized documents into training sequences of one window with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.llm.bpe_transducer import transducer
from wavekit.llm.lineage import saved
from wavekit.llm.spans import slices
from wavekit.llm.token_counts import tokenizer_file
from wavekit.llm.window_plan import plan_with_cuts

WINDOW_TOKENS = 1024
END_ID = 0
RANKED_ROWS = 1_000_000
PIECE_NAMES = ["id", "start", "length", "ids_crc32", "doc_tokens", "head_crc32", "tail_crc32"]


def pieces_of(tokenizer: str, window: int, end_id: int):
    """Rows of PIECE_COLUMNS: full windows of each text, then the rest.

    A rest over half a window also has the checksums of its first half window and
    of what follows, in case it is cut there; other pieces have zeros.
    """
    half = window // 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                texts = part.fill_null("").cast(pa.binary()).to_pylist()
                owner, rows = [], []
                for i, ids in enumerate(transducer(tokenizer).encode(texts), done):
                    data = np.append(ids, end_id).astype("<u4").tobytes()
                    for at in range(0, len(data), 4 * window):
                        piece = data[at : at + 4 * window]
                        owner.append(i)
                        cuttable = 4 * half < len(piece) < 4 * window
                        ends = (crc32(piece[: 4 * half]), crc32(piece[4 * half :])) if cuttable else (0, 0)
                        rows.append((at // 4, len(piece) // 4, crc32(piece), len(data) // 4, *ends))
                done += len(part)
                columns = np.array(rows, np.int64).reshape(-1, 6).T
                yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owner, pa.int64())), *map(pa.array, columns)], PIECE_NAMES)

    return cut


def ranked(rows: DataFrame, group: str, order: list[str], total: int) -> DataFrame:
    """Add `rank`, gapless from 0 within each group, without gathering a group in one task."""
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(total // RANKED_ROWS * 8 + 8)))
    counts = salted.groupBy(group, "_salt").count()
    before = Window.partitionBy(group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order)) - 1
    return salted.withColumn("_local", local).join(offsets, [group, "_salt"]).withColumn("rank", F.col("_before") + F.col("_local")).drop("_salt", "_local", "_before")


def cut_in_two(placed: DataFrame, histogram: np.ndarray, cuts: np.ndarray, half: int) -> DataFrame:
    """The pieces with the last cuts[n] of each length n cut at `half`, both parts ranked behind the pieces of their length."""
    whole = histogram - cuts
    ranks, rows = whole.copy(), []
    for n in np.flatnonzero(cuts).tolist():
        rows.append((n, int(whole[n]), int(ranks[half]), int(ranks[n - half])))
        ranks[[half, n - half]] += cuts[n]
    if not rows:
        return placed
    table = placed.sparkSession.createDataFrame(rows, "_n long, _whole long, _head long, _tail long")
    joined = placed.join(F.broadcast(table), (F.col("length") == F.col("_n")) & (F.col("rank") >= F.col("_whole")), "left")
    at = F.col("rank") - F.col("_whole")
    names = ["start", "length", "ids_crc32", "rank"]

    def part(*values):
        return F.struct(*[v.cast("long").alias(name) for v, name in zip(values, names)])

    head = part(F.col("start"), F.lit(half), F.col("head_crc32"), F.col("_head") + at)
    tail = part(F.col("start") + half, F.col("length") - half, F.col("tail_crc32"), F.col("_tail") + at)
    parts = F.when(F.col("_n").isNull(), F.array(part(*map(F.col, names)))).otherwise(F.array(head, tail))
    return joined.select("id", "doc_tokens", F.inline(parts))


def pack(docs: DataFrame, key: str, text: str, tokenizer: str, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Place every token of every document in a sequence of at most `window` tokens.

    A document is its tokens and then `end_id`; a null or empty text is `end_id`
    alone. It is cut at full windows, and its rest at half a window if no other
    pieces would fill the window beside it. Repeated rows and rows with a null
    key are packed like any other, and texts of any length whole. Returns one row a piece:
    key, start (tokens of the document before it), length, ids_crc32 (of its ids
    as little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset
    (tokens of the sequence before it). Only the histogram of piece lengths, one
    count for each length up to the window, goes to the driver.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = saved(rows.mapInArrow(pieces_of(tokenizer, window, end_id), ", ".join(f"{name} long" for name in PIECE_NAMES)))
    histogram = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        histogram[row["length"]] = row["count"]
    plan_, cuts = plan_with_cuts(histogram, window)
    places, used, sequence = [], np.zeros(window + 1, np.int64), 0
    for lengths, repeats in plan_:
        offset = 0
        for n in lengths:
            places.append((n, int(used[n]), int(used[n]) + repeats, sequence, offset))
            used[n] += repeats
            offset += n
        sequence += repeats
    plan = docs.sparkSession.createDataFrame(places, "n long, first long, beyond long, sequence long, offset long")
    placed = cut_in_two(ranked(pieces, "length", ["id", "start", "ids_crc32"], int(histogram.sum())), histogram, cuts, window // 2)
    match = (F.col("length") == F.col("n")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("beyond"))
    return placed.join(F.broadcast(plan), match).select(
        F.col("id").alias(key), "start", "length", "ids_crc32", "doc_tokens", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into windows of 1024 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", tokenizer_file())
