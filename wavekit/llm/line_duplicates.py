"""Repeated lines across documents, by a segment-partition edit-distance join.

A line within `edits` byte edits of another shares at least one of that line's
edits + 1 equal segments with it, at nearly the same place. Each line is filed
under its own segments and under the substrings at which it could meet the
segments of lines of its length or slightly less. Lines filed together are
verified by a banded bit-parallel edit distance. Where too many lines share a
segment, what they hold beside it is cut into segments in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.llm.bpe_transducer import forget_tokenizers
from wavekit.llm.graph import components
from wavekit.llm.lineage import broadcast_if_small, saved
from wavekit.llm.near_duplicates import lowest_labels, whole_groups
from wavekit.llm.spans import SpanHasher, mix, ragged_index, slices, text_bytes

MIN_BYTES = 40
MAX_EDITS = 2
NOTICE_BYTES = 16
NOTICE_DOCUMENTS = 4
SAMPLE = 64
CROWDED_LINES = 8192
COMPARED_PAIRS = 1 << 17
LONG_LINE = 2048


def line_spans(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line; a text has one line more than line feeds."""
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([edges[:-1], feeds + 1]), kind="stable")
    ends = np.sort(np.concatenate([feeds, edges[1:]]), kind="stable")
    owner = np.sort(np.concatenate([np.arange(len(edges) - 1), np.searchsorted(edges, feeds, side="right") - 1]), kind="stable")
    return starts, ends, owner


def filing_spans(length: np.ndarray, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Kind, start and size of each part of a line under which it is filed, for each length, segment and shift."""
    for less in range(edits + 1):
        short = length - less  # of the lines whose segments are looked for
        for i in range(edits + 1):
            a, b = i * short // (edits + 1), (i + 1) * short // (edits + 1)
            for shift in range(max(-i, less - edits + i), min(i, less + edits - i) + 1):
                kind = mix(short.astype(np.uint64) * np.uint64(edits + 1) + np.uint64(i))
                yield kind, np.clip(a + shift, 0, length - (b - a)), b - a


def filing_keys(hashed: SpanHasher, starts: np.ndarray, ends: np.ndarray, edits: int) -> np.ndarray:
    """Hashes under which each line is filed, one column for each of its filing_spans; 0 where one repeats."""
    keys: list[np.ndarray] = []
    for kind, at, size in filing_spans(ends - starts, edits):
        key = mix(hashed(starts + at, starts + at + size) + kind)
        for earlier in keys:
            key[key == earlier] = 0
        keys.append(key)
    return np.stack(keys, axis=1)


def without_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The lines without one of their filing_spans each, as data, starts and ends."""
    spans = [(at, size) for _, at, size in filing_spans(ends - starts, edits)]
    at, size = (np.stack(x)[which, np.arange(len(which))] for x in zip(*spans))
    pieces = np.stack([starts, starts + at + size], axis=1)
    sizes = np.stack([at, ends - starts - at - size], axis=1)
    edges = np.append(0, np.cumsum(sizes.sum(axis=1)))
    return data[ragged_index(pieces.ravel(), sizes.ravel())], edges[:-1], edges[1:]


def refiled(edits: int):
    """File the lines of crowded nodes again, by what they hold beside the part that they share.

    `which` is that part's place among the line's filing_spans. Two lines within
    `edits` edits agree in one such part without edits, so what is left of them
    is within `edits` edits too, and meets again under one of the new nodes.
    """

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch["text"], 1 << 20):
                line, node, which = (batch[c].slice(done, len(part)).to_numpy() for c in ("line", "node", "which"))
                done += len(part)
                data, edges = text_bytes(part)
                data, starts, ends = without_spans(data, edges[:-1], edges[1:], which, edits)
                keys = filing_keys(SpanHasher(data), starts, ends, edits)
                found = mix(keys + mix(node.view(np.uint64))[:, None]).view(np.int64)
                row, column = np.nonzero(keys)
                yield pa.RecordBatch.from_arrays([pa.array(line[row]), pa.array(found[row, column])], ["line", "node"])

    return filed


def notices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each line could be a notice: NOTICE_BYTES or more, three words or more, a capital or non-ASCII start and no signs of code."""
    blanks, signs = (np.append(0, np.cumsum(np.isin(data, np.frombuffer(of, np.uint8)))) for of in (b" ", b"(){}[]<>=;*|\\\t"))
    first = np.append(data, 0)[starts]
    opens = (first >= 65) & (first <= 90) | (first >= 128)
    return opens & (ends - starts >= NOTICE_BYTES) & (blanks[ends] - blanks[starts] >= 2) & (signs[ends] == signs[starts])


LINE_COLUMNS = "line long, id long, number int, size int"


def lines_of(min_bytes: int, edits: int | None = None):
    """Rows of LINE_COLUMNS for the lines of at least min_bytes, with their filing keys if `edits` is given, else with shorter notices too."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_tokenizers()
        for batch in batches:
            done = 0
            for part in slices(batch["text"]):
                data, edges = text_bytes(part)
                starts, ends, owner = line_spans(data, edges)
                number = np.arange(len(starts)) - np.searchsorted(owner, owner)
                wanted = ends - starts >= min_bytes
                if edits is None:
                    wanted |= notices(data, starts, ends)
                starts, ends, owner, number = starts[wanted], ends[wanted], owner[wanted], number[wanted]
                ids = batch["id"].slice(done, len(part)).take(pa.array(owner))
                done += len(part)
                hashed = SpanHasher(data)
                columns = [pa.array(hashed(starts, ends).view(np.int64)), ids, pa.array(number.astype(np.int32)), pa.array((ends - starts).astype(np.int32))]
                names = ["line", "id", "number", "size"]
                if edits is not None:
                    keys = filing_keys(hashed, starts, ends, edits).view(np.int64)
                    offsets = np.arange(len(starts) + 1, dtype=np.int32) * keys.shape[1]
                    columns.append(pa.ListArray.from_arrays(offsets, keys.ravel()))
                    names.append("keys")
                yield pa.RecordBatch.from_arrays(columns, names)

    return listed


def long_within_edits(a: np.ndarray, b: np.ndarray, edits: int) -> bool:
    """Whether two byte arrays are within `edits` edits: skip what is equal, then try each edit at the first difference."""
    n = min(len(a), len(b))
    differs = np.flatnonzero(a[:n] != b[:n])
    at = int(differs[0]) if len(differs) else n
    a, b = a[at:], b[at:]
    if not len(a) or not len(b):
        return len(a) + len(b) <= edits
    return edits > 0 and any(long_within_edits(a[i:], b[j:], edits - 1) for i, j in ((1, 1), (0, 1), (1, 0)))


def within_edits(texts: list[bytes], a: np.ndarray, b: np.ndarray, edits: int) -> np.ndarray:
    """Whether texts[a] and texts[b] are within `edits` edits, in bounded memory whatever their lengths."""
    size = np.array([len(t) for t in texts], np.int64)
    longer = np.maximum(size[a], size[b])
    near = np.zeros(len(a), bool)
    for i in np.flatnonzero(longer > LONG_LINE).tolist():
        near[i] = long_within_edits(*(np.frombuffer(texts[x[i]], np.uint8) for x in (a, b)), edits)
    order = np.argsort(longer, kind="stable")[: int((longer <= LONG_LINE).sum())]
    for part in np.array_split(order, len(order) // 16384 + 1):
        used, index = np.unique(np.concatenate([a[part], b[part]]), return_inverse=True)
        near[part] = short_within_edits([texts[i] for i in used], index[: len(part)], index[len(part) :], edits)
    return near


def short_within_edits(texts: list[bytes], a: np.ndarray, b: np.ndarray, edits: int) -> np.ndarray:
    """Whether texts[a] and texts[b] are within `edits` edits, for all pairs at once.

    Only the band of 2 * edits + 1 diagonals around the main one can matter. For
    each number of edits, one word a pair has a bit for each diagonal that can
    be reached; a step reads one more byte of the shorter text.
    """
    size = np.array([len(t) for t in texts], np.int64)
    swap = size[a] < size[b]
    long, short = np.where(swap, b, a), np.where(swap, a, b)
    width = 2 * edits + 1
    longest = int(size.max(initial=0))
    grid = np.full((len(texts), longest + 2 * width), -1, np.int16)
    for i, t in enumerate(texts):
        grid[i, edits : edits + len(t)] = np.frombuffer(t, np.uint8)
    band = (1 << width) - 1
    reached = [np.full(len(a), ((2 << e) - 1) << edits) for e in range(edits + 1)]
    for j in range(longest):
        going = j < size[short]
        if not going.any():
            break
        char = grid[short, edits + j]
        equal = np.zeros(len(a), np.int64)
        for k in range(width):
            equal |= (grid[long, j + k] == char).astype(np.int64) << k
        fewer_before = fewer = np.zeros(len(a), np.int64)
        for e in range(edits + 1):
            before = reached[e]
            now = (before & equal | fewer_before | fewer_before >> 1 | fewer << 1) & band
            reached[e] = np.where(going, now, before)
            fewer_before, fewer = before, now
    return (reached[edits] >> (size[long] - size[short] + edits) & 1).astype(bool)


def alike_lines(edits: int):
    """Links between near-equal lines of a group, as one star each."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, ids, texts = table["node"].to_numpy(), table["line"].to_numpy(), table["text"].cast(pa.binary()).to_pylist()
            size = np.array([len(t) for t in texts])
            letters = np.stack([np.bincount(np.frombuffer(t, np.uint8) & 63, minlength=64) for t in texts]).astype(np.int16)
            rows = np.arange(len(node))
            label = rows
            held: list[tuple[np.ndarray, np.ndarray]] = []
            at, shift = rows, 1
            while len(at):
                at = at[at + shift < len(node)]
                at = at[node[at] == node[at + shift]]
                near = at[(np.abs(size[at] - size[at + shift]) <= edits) & (label[at] != label[at + shift])]
                near = near[np.abs(letters[near] - letters[near + shift]).sum(axis=1) <= 2 * edits]
                held.append((near, near + shift))
                shift += 1
                # Pairs that are linked already need no look, so a large class costs few comparisons.
                if not len(at) or sum(len(a) for a, _ in held) >= COMPARED_PAIRS:
                    a, b = map(np.concatenate, zip(*held))
                    held = []
                    good = within_edits(texts, a, b, edits)
                    label = lowest_labels(len(node), np.append(rows, a[good]), np.append(label, b[good]))
            member = np.flatnonzero(label != rows)
            yield pa.RecordBatch.from_arrays([pa.array(ids[member]), pa.array(ids[label[member]])], ["a", "b"])

    return linked


def texts_of(lines: DataFrame, rows: DataFrame, places: DataFrame) -> DataFrame:
    """(line, text) of these lines, from the first place of each."""
    wanted = saved(places.join(lines, "line", "left_semi").select("line", "at.*"))
    return saved(rows.join(broadcast_if_small(wanted), "id").select("line", F.split("text", "\n")[F.col("number")].alias("text")).dropDuplicates(["line"]))


def crowded_nodes(nodes: DataFrame) -> DataFrame:
    """(node, lines) of the nodes with about CROWDED_LINES or more, judged by one line in SAMPLE.

    The sample decides how lines are compared, not which: all pairs of a node meet either way.
    """
    sampled = nodes.where(F.pmod(F.xxhash64("line"), F.lit(SAMPLE)) == 0)
    counts = sampled.groupBy("node").agg((F.count("*") * SAMPLE).alias("lines"))
    return broadcast_if_small(saved(counts.where(F.col("lines") >= CROWDED_LINES)))


def settled_nodes(nodes: DataFrame, rows: DataFrame, places: DataFrame, edits: int) -> DataFrame:
    """(line, node) of bounded nodes such that every near-equal pair of (line, node, which) still shares one.

    Lines of crowded nodes are filed again. Nodes that are crowded even then are
    dealt into blocks, and each pair of blocks becomes a node.
    """
    crowded = crowded_nodes(nodes)
    if crowded.isEmpty():
        return nodes.select("line", "node")
    crowd = nodes.join(crowded, "node")
    texts = texts_of(crowd.select("line").distinct(), rows, places)
    again = saved(crowd.join(texts, "line").select("line", "node", "which", "text").mapInArrow(refiled(edits), "line long, node long"))
    packed = crowded_nodes(again)
    blocks = F.ceil(F.col("lines") / CROWDED_LINES).cast("int")
    own = F.pmod(F.xxhash64("line", "node"), blocks)
    dealt = again.join(packed, "node").select("line", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select("line", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"))
    quiet = [df.join(of, "node", "left_anti").select("line", "node") for df, of in ((nodes, crowded), (again, packed))]
    return quiet[0].union(quiet[1]).union(dealt)


def repeated_lines(docs: DataFrame, key: str, text: str, edits: int = MAX_EDITS, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(key, number, size, first_key, first_number) of every line that repeats an earlier one, exactly or within `edits` byte edits.

    Lines are numbered from 0 in their document, and the first of a class of
    lines, by key and number, is not listed. Lines under `min_bytes` are only
    compared exactly, and are listed if they read like a notice (`notices`) and
    stand in NOTICE_DOCUMENTS documents or more: ordinary short lines recur by
    chance, and in code they carry meaning.
    However many lines share a segment, all pairs of them are looked at. Lines of
    any length are compared whole.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    filed = rows.mapInArrow(lines_of(min_bytes, edits), LINE_COLUMNS + ", keys array<long>")
    places = saved(filed.groupBy("line").agg(F.min(F.struct("id", "number")).alias("at"), F.count("*").alias("n"), F.first("keys").alias("keys")))
    nodes = places.select("line", F.posexplode("keys").alias("which", "node")).where("node <> 0")
    nodes = settled_nodes(nodes, rows, places, edits)
    shared = nodes.select("node", "line", F.count("*").over(Window.partitionBy("node")).alias("n")).where("n > 1")
    shared = saved(shared.select("line", "node"))
    texts = texts_of(shared.select("line").distinct(), rows, places)
    grouped = shared.join(texts, "line").repartition("node").sortWithinPartitions("node")
    near = components(grouped.mapInArrow(alike_lines(edits), "a long, b long"))

    first = near.join(places, near.node == places.line).groupBy("component").agg(F.min("at").alias("first"))
    classes = places.join(near.join(first, "component").select(F.col("node").alias("line"), "first"), "line", "left")
    repeats = classes.where("n > 1 OR first <> at").select("line", F.coalesce("first", "at").alias("first"))
    listed = rows.mapInArrow(lines_of(min_bytes), LINE_COLUMNS)
    short = listed.where(F.col("size") < min_bytes).groupBy("line", "id").agg(F.min("number").alias("number"))
    short = short.groupBy("line").agg(F.min(F.struct("id", "number")).alias("first"), F.count("*").alias("documents"))
    repeats = saved(repeats.union(short.where(F.col("documents") >= NOTICE_DOCUMENTS).select("line", "first")))
    found = listed.join(broadcast_if_small(repeats), "line").where("struct(id, number) <> first")
    return found.select(F.col("id").alias(key), "number", "size", F.col("first.id").alias("first_key"), F.col("first.number").alias("first_number"))


def whole_copies(docs: DataFrame, found: DataFrame, key: str, text: str, copy_share: float) -> DataFrame:
    """(copy, original) of the documents that are a copy of one earlier document.

    Lines that first stand in the original make up `copy_share` of both, counted
    without the lines that either repeats from elsewhere.
    """
    repeated = found.groupBy(key).agg(F.sum("size").alias("repeated"))
    sizes = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias(key), F.octet_length(text).alias("bytes"))
    own = saved(sizes.join(broadcast_if_small(saved(repeated)), key, "left").select(key, (F.col("bytes") - F.coalesce("repeated", F.lit(0))).alias("own")))
    held = found.where(~F.col("again")).groupBy(key, "first_key").agg(F.sum("size").alias("held"))
    most = held.groupBy(key).agg(F.max_by(F.struct("first_key", "held"), F.struct("held", "first_key")).alias("most")).select(key, "most.*")
    pairs = most.join(own, key).select(F.col(key).alias("copy"), F.col("first_key").alias("original"), "held", F.col("own").alias("copy_own"))
    pairs = pairs.join(broadcast_if_small(own.withColumnRenamed(key, "original")), "original")
    return pairs.where((F.col("held") >= copy_share * (F.col("held") + F.col("copy_own"))) & (F.col("held") >= copy_share * F.col("own"))).select("copy", "original")


def drop_repeated_lines(docs: DataFrame, key: str, text: str, copy_share: float = 0.5, count: str = "lines_dropped", **options) -> DataFrame:
    """The same rows and columns, with repeated lines taken out of the text, and their number as column `count`, which replaces one of that name.

    A document that is a copy of one earlier document as a whole (`whole_copies`)
    keeps the lines it has from there, so that document-level deduplication can
    still recognise it. Its lines from elsewhere, and repeats within it, go as
    in any other document. Rows with a null key or text stay as they are.
    """
    found = repeated_lines(docs, key, text, **options).distinct()
    line = Window.partitionBy(key, "first_key", "first_number")
    again = (F.col("first_key") == F.col(key)) | (F.col("number") > F.min("number").over(line))
    found = saved(found.withColumn("again", again))
    copies = saved(whole_copies(docs, found, key, text, copy_share))
    found = found.join(broadcast_if_small(copies), F.col(key) == F.col("copy"), "left").where("again OR original IS NULL OR original <> first_key")
    dropped = saved(found.groupBy(key).agg(F.collect_set("number").alias("_numbers")).withColumnRenamed(key, "_key"))
    joined = docs.join(broadcast_if_small(dropped), F.col(key) == F.col("_key"), "left")
    takes = F.col("_numbers").isNotNull() & F.col(text).isNotNull()
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_numbers", i))
    return joined.select(
        *[F.when(takes, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns if c != count],
        F.when(takes, F.size("_numbers")).otherwise(0).alias(count),
    )


def line_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many those were."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, "doc_id", "text")
