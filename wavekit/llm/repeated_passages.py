"""Passages that recur across documents, by compact windows of minimum hashes.

For one hash function, the smallest shingle hash of a stretch of text stays the
same while the stretch grows up to the next smaller one. These maximal windows
are the nodes of the Cartesian tree over the hashes, and the nodes as wide as a
passage are the runs of the sliding minimum. Each of several hash functions has
windows of its own. Where windows of different documents share a minimum, the
stretches around them are aligned on its shingle and compared word by word, each
with every earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.lineage import broadcast_if_small, saved
from wavekit.llm.near_duplicates import whole_groups
from wavekit.llm.spans import BASE, mix, ragged_index, slices, text_bytes, words

PASSAGE_WORDS = 50
SHINGLE = 5
HASHES = 2  # functions; one shared minimum is enough, so few near-equal passages escape both
MARGIN = 32  # words compared beyond a window, since a passage may reach out of it
MISMATCH_COST = 4  # a mismatched word cancels four matches: near passages agree in four fifths of their words
NODE_WINDOWS = 8192  # windows of one key that are compared in one task
GRID_WORDS = 1 << 22  # words laid side by side at once


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` values, from running minima of blocks in both directions."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    blocks[: len(values)] = values
    grid = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(grid, axis=1).ravel()
    backward = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


POSITION = np.uint64((1 << 24) - 1)


def compact_windows(hashes: np.ndarray, first: np.ndarray, passage: int) -> tuple[np.ndarray, ...]:
    """Key, text, first word, end and anchor (the lowest shingle) of each hash function's windows of `passage` words or more."""
    width = passage - SHINGLE + 1
    n = len(hashes) - SHINGLE + 1
    if n < width:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, *[np.int64] * 4))
    shingle = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        shingle = shingle * np.uint64(BASE) + hashes[k : k + n]
    place = np.arange(n, dtype=np.uint64) & POSITION
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = n - width + 1
    inside = np.append(owner[:starts] == owner[passage - 1 : passage - 1 + starts], False)
    found = []
    for k in range(HASHES):
        low = sliding_minima(mix(shingle + np.uint64(k)) & ~POSITION | place, width)
        new = np.ones(starts + 1, bool)
        new[1:-1] = (low[1:] != low[:-1]) | (owner[1:starts] != owner[: starts - 1]) | ~inside[:-2]
        begins = np.flatnonzero(new & inside)
        stops = np.flatnonzero(inside[:-1] & (new[1:] | ~inside[1:])) + passage
        anchor = begins + ((low[begins] - begins.astype(np.uint64)) & POSITION).astype(np.int64)
        key = mix((low[begins] & ~POSITION) + np.uint64(k))
        # In a word or short phrase said over and over the minimum moves along. A few places align all of it: the first, one in each `width` words, the last.
        count = len(begins)
        fresh = np.append(True, (key[1:] != key[:-1]) | (owner[begins[1:]] != owner[begins[:-1]]) | (np.diff(anchor) > SHINGLE))[:count]
        run = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
        turn = (anchor - anchor[run]) // width
        head = np.flatnonzero(fresh | np.append(True, turn[1:] != turn[:-1])[:count])
        tail = np.flatnonzero(np.append(fresh[1:], True)[:count])
        tail = tail[run[tail] < tail]
        at = np.append(head, tail)
        begin = np.append(begins[head], np.maximum(begins[run[tail]], begins[tail] - width))
        stop = np.append(stops[np.append(head[1:], count)[: len(head)] - 1], stops[tail])
        found.append((key[at], owner[begins[at]], begin, stop, anchor[at]))
    return tuple(map(np.concatenate, zip(*found)))


WINDOW_COLUMNS = "key long, id long, begin int, stop int, anchor int"


def windows_of(passage: int, with_words: bool):
    """Rows of WINDOW_COLUMNS, counted in words of the text; with `words`, only for the texts' `wanted` keys."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                data, edges = text_bytes(part)
                _, _, hashes, first = words(data, edges)
                key, owner, begin, stop, anchor = compact_windows(hashes, first, passage)
                begin, stop = np.maximum(begin - MARGIN, first[owner]), np.minimum(stop + MARGIN, first[owner + 1])
                if with_words:
                    wanted = batch["wanted"].slice(done, len(part))
                    pairs = set(zip(pa.compute.list_parent_indices(wanted).to_pylist(), wanted.flatten().to_pylist()))
                    keep = np.array([pair in pairs for pair in zip(owner.tolist(), key.view(np.int64).tolist())], bool)
                    key, owner, begin, stop, anchor = (x[keep] for x in (key, owner, begin, stop, anchor))
                ids = batch["id"].slice(done, len(part)).take(pa.array(owner))
                done += len(part)
                places = [pa.array((x - first[owner]).astype(np.int32)) for x in (begin, stop, anchor)]
                columns, names = [pa.array(key.view(np.int64)), ids, *places], ["key", "id", "begin", "stop", "anchor"]
                if with_words:
                    short = (hashes >> np.uint64(48)).astype(np.uint16)
                    columns.append(pa.array([short[a:b].tobytes() for a, b in zip(begin, stop)], pa.binary()))
                    names.append("words")
                yield pa.RecordBatch.from_arrays(columns, names)

    return listed


def best_stretches(equal: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the best stretch of each column of `equal` within its rows `low` to `high`."""
    row = np.arange(len(equal))[:, None]
    steps = np.where(equal, np.int32(1), np.int32(-MISMATCH_COST))
    steps[(row < low) | (row >= high)] = -MISMATCH_COST * 2
    score = np.zeros((len(equal) + 1, equal.shape[1]), np.int32)
    np.cumsum(steps, axis=0, out=score[1:])
    least = np.minimum.accumulate(score, axis=0)
    end = (score - least).argmax(axis=0)
    return (score == least[end, np.arange(len(end))]).argmax(axis=0), end


def aligned(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, int]:
    """Words of each window as a column, all anchors in one row, and the number of that row."""
    top = int(at.max())
    grid = np.zeros((top + int((sizes - at).max()), len(at)), np.uint16)
    column = np.repeat(np.arange(len(at)), sizes)
    grid[ragged_index(top - at, sizes), column] = data[ragged_index(starts, sizes)]
    return grid, top


def stretches_in_earlier(passage: int, ids: np.ndarray, at: np.ndarray, starts: np.ndarray, data: np.ndarray, tells: np.ndarray, asks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Asking window, telling window of an earlier document, and the ends from the anchor on of what they share.

    The windows have one key and are sorted by document. Each asking one is
    compared with every telling one before it. What reaches less than a shingle
    beyond what was found before is not listed again.
    """
    sizes, least = np.diff(starts), passage * MISMATCH_COST // (MISMATCH_COST + 1)
    grid, top = aligned(data, starts[asks], sizes[asks], at[asks])
    low, high = top - at[asks], top - at[asks] + sizes[asks]
    begin, end = np.zeros(len(asks), np.int64), np.zeros(len(asks), np.int64)
    later = np.searchsorted(ids[asks], ids[tells], side="right")
    for teller, first in zip(tells[later < len(asks)], later[later < len(asks)]):
        skip = max(0, at[teller] - top)
        a = top - at[teller] + skip
        words_ = data[starts[teller] + skip : starts[teller + 1]][: max(0, len(grid) - a)]
        equal = grid[a : a + len(words_), first:] == words_[:, None]
        near = np.flatnonzero(equal.view(np.uint8).sum(axis=0, dtype=np.uint8 if len(equal) < 256 else np.int32) > least)
        if not len(near):
            continue
        equal, near = equal[:, near], near + first
        row = np.arange(a, a + len(equal))[:, None]
        beyond = np.maximum((equal & (row >= end[near])).sum(axis=0), (equal & (row < begin[near])).sum(axis=0)) >= SHINGLE
        equal, near = equal[:, beyond], near[beyond]
        if not len(near):
            continue
        x, y = (edge + a for edge in best_stretches(equal, low[near] - a, high[near] - a))
        new = (y - x >= passage) & ((end[near] == 0) | (x <= begin[near] - SHINGLE) | (y >= end[near] + SHINGLE))
        near, x, y = near[new], x[new], y[new]
        yield asks[near], np.full(len(near), teller), x - top, y - top
        joined = (end[near] == 0) | (x <= end[near]) & (y >= begin[near])
        near, x, y = near[joined], x[joined], y[joined]
        begin[near] = np.where(end[near] == 0, x, np.minimum(x, begin[near]))
        end[near] = np.maximum(y, end[near])


FOUND_COLUMNS = "id long, start int, end int, first long, first_start int"


def found_in_earlier(passage: int):
    """Rows of FOUND_COLUMNS for the windows of each node."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, ids, begin, anchor, tells, asks = (table[c].to_numpy() for c in ("node", "id", "begin", "anchor", "tells", "asks"))
            data, starts = text_bytes(table["words"].combine_chunks())
            data, starts = data.view(np.uint16), starts // 2
            edges = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
            rows = [np.zeros((5, 0), np.int64)]
            for a, b in zip(edges[:-1], edges[1:]):
                if ids[a] == ids[b - 1]:
                    continue
                telling, asking = np.flatnonzero(tells[a:b]), np.flatnonzero(asks[a:b])
                widest = int(np.diff(starts[a : b + 1]).max()) * 2
                for part in np.array_split(asking, len(asking) * widest // GRID_WORDS + 1):
                    if len(part) and len(telling):
                        for i, j, x, y in stretches_in_earlier(passage, ids[a:b], (anchor - begin)[a:b], starts[a : b + 1], data, telling, part):
                            rows.append(np.stack([ids[a + i], anchor[a + i] + x, anchor[a + i] + y, ids[a + j], anchor[a + j] + x]))
            columns = np.concatenate(rows, axis=1)
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c).cast(kind) for c, kind in zip(columns, kinds)], ["id", "start", "end", "first", "first_start"])

    return found


def dealt_by_key(windows: DataFrame) -> DataFrame:
    """Windows in whole, sorted nodes: one for each key, or blocks in which all windows of a crowded key meet."""
    crowded = saved(windows.groupBy("key").agg(F.ceil(F.count("*") / NODE_WINDOWS).alias("parts")).where("parts > 1"))
    dealt = windows.select("*", F.col("key").alias("node"), F.lit(True).alias("tells"), F.lit(True).alias("asks"))
    if not crowded.isEmpty():
        crowded = broadcast_if_small(crowded)
        many = windows.join(crowded, "key").withColumn("part", F.expr("pmod(xxhash64(id, anchor), parts)"))
        many = many.select("*", F.explode(F.expr("sequence(0, parts - 1)")).alias("other"))
        dealt = dealt.join(crowded, "key", "left_anti")
        for role, cell in (("tells", ("part", "other")), ("asks", ("other", "part"))):
            roles = [F.lit(role == name).alias(name) for name in ("tells", "asks")]
            dealt = dealt.union(many.select(*windows.columns, F.xxhash64("key", *cell).alias("node"), *roles))
    return dealt.drop("key").repartition("node").sortWithinPartitions("node", "id", "anchor")


def repeated_passages(docs: DataFrame, key: str, text: str, passage: int = PASSAGE_WORDS) -> DataFrame:
    """(key, start_word, end_word, first_key, first_start_word) of passages that an earlier document has too.

    A passage has at least `passage` words, counted by white space and compared
    without regard to the case of A-Z. Of equal texts only the one of the lowest
    key is searched; the others are passages as a whole. Null, empty and shorter
    texts have no passages, and rows with a null key are left out. Windows that
    share a minimum are all compared with each other, so a passage is found
    whichever earlier document has it. It is listed with the first of them, and
    again with a later one only where that one has a shingle's length more. The
    work grows with the square of the windows around one common phrase.
    Words travel as two bytes of their hash each, so in one case of 65,536 a
    passage seems to reach a word further than it does.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sizes = saved(rows.select("id", F.xxhash64("text").alias("same"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n")).where(F.col("n") >= passage))
    firsts = sizes.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = saved(sizes.join(firsts, "same").where("id <> first").select("id", F.lit(0).alias("start"), F.col("n").alias("end"), "first", F.lit(0).alias("first_start")))
    single = rows.join(broadcast_if_small(copies.select("id")), "id", "left_anti")

    windows = single.mapInArrow(windows_of(passage, False), WINDOW_COLUMNS)
    shared = windows.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    members = windows.select("key", "id").join(shared, "key", "left_semi")
    wanted = saved(members.groupBy("id").agg(F.collect_set("key").alias("wanted")))
    texts = single.join(broadcast_if_small(wanted), "id")
    left = saved(texts.mapInArrow(windows_of(passage, True), WINDOW_COLUMNS + ", words binary"))

    found = copies.union(dealt_by_key(left).mapInArrow(found_in_earlier(passage), FOUND_COLUMNS))
    merged = found.groupBy("id", "first", F.expr("start - first_start").alias("shift")).agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
    return merged.select(F.col("id").alias(key), "start_word", "end_word", F.col("first").alias(f"first_{key}"), (F.col("start_word") - F.col("shift")).alias("first_start_word"))


def passages_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more that recur across all documents."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text")
