"""Pack whole tokenized documents into as few training sequences as possible.

Best fit runs in a hierarchy. Every partition first packs its own pieces, and
sequences that are full, or nearly so, are done. The underfull ones are items
of the next round: many partitions' leftovers come together in one node of a
tree, are opened and packed again. Only leftovers travel, and a node's size is
bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.bpe_transducer import transducer
from wavekit.llm.lineage import saved
from wavekit.llm.spans import slices
from wavekit.llm.token_counts import tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 0
FAN_IN = 16
NODE_PIECES = 500_000
NEARLY_FULL = 1  # token of room that is not worth another round

PIECE_COLUMNS = "id long, piece int, start long, length long, ids_crc32 long"
PLACED_COLUMNS = PIECE_COLUMNS + ", sequence_id long, offset long, load long"


def whole_pieces(tokenizer: str, window: int, end_id: int):
    """Rows of PIECE_COLUMNS: each document in one piece, or in full windows behind a first piece with the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                owner, rows = [], []
                for i, ids in enumerate(transducer(tokenizer).encode(part.fill_null("").cast(pa.binary()).to_pylist()), done):
                    data = np.append(ids, end_id).astype("<u4")
                    edges = [0, *range(len(data) % window or window, len(data) + 1, window)]
                    if edges[-1] < len(data):
                        edges.append(len(data))
                    owner += [i] * (len(edges) - 1)
                    rows += [(k, a, b - a, crc32(data[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                done += len(part)
                piece, *numbers = np.array(rows, np.int64).reshape(-1, 4).T
                columns = [batch["id"].take(pa.array(owner, pa.int64())), pa.array(piece.astype(np.int32)), *map(pa.array, numbers)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    return cut


def best_fit(sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each item: the longest first, each where the least room is left that holds it."""
    placed, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(window + 1)]
    rooms = 0  # bit r is set if some sequence has r tokens of room
    count = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, count = window, count, count + 1
        placed[i], offset[i] = at, window - room
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return placed, offset


def _placed(pieces: pa.Table, placed: np.ndarray, offset: np.ndarray, first_id: int) -> pa.Table:
    load = np.bincount(placed, pieces["length"].to_numpy()).astype(np.int64)[placed]
    columns = [*(pieces[c] for c in ("id", "piece", "start", "length", "ids_crc32")), *map(pa.array, (placed + first_id, offset, load))]
    return pa.table(columns, ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "load"])


def packed_locally(window: int, node_pieces: int):
    """Best fit of a partition's pieces, in runs of about `node_pieces`."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal first_id
            pieces = pa.Table.from_batches(held)
            held.clear()
            placed, offset = best_fit(pieces["length"].to_numpy(), window)
            yield from _placed(pieces, placed, offset, first_id).to_batches()
            first_id += int(placed.max()) + 1

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= node_pieces:
                yield from flush()
        if held:
            yield from flush()

    return packed


def merged(window: int, round_: int):
    """Open the underfull sequences of one node and pack their pieces again.

    Two sequences over half full never fit together, so whole ones would have
    nothing to trade.
    """

    def merge(rows: pa.Table) -> pa.Table:
        return _placed(rows, *best_fit(rows["length"].to_numpy(), window), (round_ << 56) + (rows["node"][0].as_py() << 32))

    return merge


def pack_whole(
    docs: DataFrame, key: str, text: str, tokenizer: str, window: int = SEQUENCE_TOKENS, end_id: int = END_ID, node_pieces: int = NODE_PIECES, fan_in: int = FAN_IN
) -> DataFrame:
    """Place every document in a sequence of at most `window` tokens, whole if it fits into one.

    A document is its tokens and then `end_id`; a null or empty text is `end_id`
    alone. A longer one, however long, is cut into full windows behind a first
    piece with what is left over. Repeated rows and rows with a null key are
    packed like any other. Returns one row a piece: key, piece (from 0), start
    (tokens of the document before it), length, ids_crc32 (of its ids as
    little-endian unsigned 32-bit numbers), sequence_id and offset (tokens of the
    sequence before it). Rounds go on until one node holds all that is left, or
    until fewer nodes would each hold more than `node_pieces`; their pieces are
    dealt at random, so by then all nodes look alike and have little to trade.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pieces = saved(rows.mapInArrow(whole_pieces(tokenizer, window, end_id), PIECE_COLUMNS))
    packed = saved(pieces.mapInArrow(packed_locally(window, node_pieces), PLACED_COLUMNS))
    nodes = packed.select(F.spark_partition_id()).distinct().count()
    finished, round_ = [], 0
    while nodes > 1:
        left = packed.where(F.col("load") < window - NEARLY_FULL)
        fewer = max(-(-left.count() // node_pieces), -(-nodes // fan_in))
        if fewer >= nodes:
            break
        finished.append(packed.where(F.col("load") >= window - NEARLY_FULL))
        nodes, round_ = fewer, round_ + 1
        dealt = left.withColumn("node", F.pmod(F.xxhash64("sequence_id"), F.lit(nodes)))
        packed = saved(dealt.groupBy("node").applyInArrow(merged(window, round_), PLACED_COLUMNS))
    for part in finished:
        packed = packed.union(part)
    return packed.select(F.col("id").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whole_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, cutting only longer ones."""
    return pack_whole(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", tokenizer_file())
