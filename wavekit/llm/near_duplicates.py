"""Near-duplicate documents by a chosen-path set-similarity join.

A document is the set of its word shingles. Each of several independent trees
branches the documents by a minwise token: a node's own random choice picks
which minimum hash of a document decides its branch, so similar documents tend
to stay together and others part. Branching stops at nodes small enough to
compare all their sketches. What it has parted is compared across the branches
of each first node, so branching saves work and loses no pair. Documents whose
sketches look alike form candidate groups, and within each group the full sets
decide the links.

Two documents of similarity 0.8 miss each other in one tree's first level with
probability 0.2, and in all eight with less than 0.00001.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.bpe_transducer import forget_tokenizers
from wavekit.llm.graph import components
from wavekit.llm.lineage import broadcast_if_small, saved
from wavekit.llm.spans import BASE, mix, shingles, slices, text_bytes, words

TREES = 8
LEVELS = 4
HASHES = 128
NODE_ROWS = 256
NODE_SHINGLES = 1 << 20
BLOCK_SKETCHES = 8192
# Sketches estimate similarity with a deviation of 0.035 at 0.8.
SKETCH_MARGIN = 0.14
MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; empty without words."""
    for part in slices(texts):
        data, edges = text_bytes(part)
        _, _, hashes, first = words(data, edges)
        found, owner, _ = shingles(hashes, first, width)
        ends = np.searchsorted(owner, np.arange(len(part) + 1))
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(found[a:b])


def tree_paths(minima: np.ndarray) -> np.ndarray:
    """Node keys of each document, TREES rows of LEVELS keys, deeper keys implying the shallower ones."""
    key = np.broadcast_to(mix(np.arange(1, TREES + 1, dtype=np.uint64)), (len(minima), TREES))
    keys = []
    for _ in range(LEVELS):
        chosen = (mix(key) % np.uint64(HASHES)).astype(np.intp)
        key = mix(key * np.uint64(BASE) + np.take_along_axis(minima, chosen, axis=1))
        keys.append(key)
    return np.stack(keys, axis=2).reshape(len(minima), -1).view(np.int64)


SKETCH_TYPE = pa.struct({"n_shingles": pa.int64(), "set_hash": pa.int64(), "sketch": pa.binary(), "paths": pa.list_(pa.int64())})


def sketch(text, width: int):
    """Set size, set hash, one byte of each minimum hash, and the tree paths of a text column."""

    @F.arrow_udf("n_shingles long, set_hash long, sketch binary, paths array<long>")
    def sketched(texts: pa.Array) -> pa.Array:
        forget_tokenizers()
        sizes, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64)
        minima = np.zeros((len(texts), HASHES), np.uint64)
        for i, found in enumerate(shingle_sets(texts, width)):
            sizes[i], sums[i] = len(found), mix(found).sum(dtype=np.uint64)
            for at in range(0, len(found), 4096):
                part = (found[at : at + 4096, None] * MULTIPLIERS).min(axis=0)
                minima[i] = np.minimum(minima[i], part) if at else part
        paths = tree_paths(minima)
        ends = np.arange(len(texts) + 1, dtype=np.int32) * paths.shape[1]
        bytes_ = [row.tobytes() for row in (mix(minima) & np.uint64(255)).astype(np.uint8)]
        columns = [sizes, sums.view(np.int64), pa.array(bytes_, pa.binary()), pa.ListArray.from_arrays(ends, paths.ravel())]
        return pa.StructArray.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], fields=list(SKETCH_TYPE))

    return sketched(text)


def lowest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index connected to each of n rows by the pairs (a, b)."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` so that no group is cut; groups are bounded by the caller."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        start = int(np.searchsorted(keys, keys[-1])) if keys[0] != keys[-1] else 0
        if keys[0] == keys[-1] and (not held or held[-1][key][-1].as_py() == keys[0]):
            held.append(batch)
            continue
        cut = start if keys[0] != keys[-1] else 0
        held.append(batch.slice(0, cut))
        yield pa.Table.from_batches([b for b in held if b.num_rows]).combine_chunks()
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def alike_in_nodes(least: float):
    """Links between rows of a node whose sketches agree in at least `least` of their bytes, as one star each."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, ids = table["node"].to_numpy(), table["id"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
            left, right = [], []
            at, shift = np.arange(len(node)), 1
            while len(at):
                at = at[at + shift < len(node)]
                at = at[node[at] == node[at + shift]]
                for part in np.array_split(at, len(at) // 65536 + 1):
                    near = (sketches[part] == sketches[part + shift]).mean(axis=1) >= least
                    left.append(part[near])
                    right.append(part[near] + shift)
                shift += 1
            label = lowest_labels(len(node), np.concatenate(left), np.concatenate(right))
            member = np.flatnonzero(label != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[member]), pa.array(ids[label[member]])], ["a", "b"])

    return linked


def alike_across(similarity: float):
    """Links (a, b) between the leaders of a node's asking rows and of its other rows, from sketches."""
    least = (similarity - SKETCH_MARGIN) * HASHES

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, leaders, asks, sizes = (table[c].to_numpy() for c in ("node", "leader", "asks", "n_shingles"))
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
            edges = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
            links = set()
            for a, b in zip(edges[:-1], edges[1:]):
                asking, told = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
                told = told[np.argsort(sizes[told])]
                others, leader = sketches[told], leaders[told]
                # Sets of more unequal sizes cannot be similar enough.
                low = np.searchsorted(sizes[told], np.floor(sizes[asking] * similarity))
                high = np.searchsorted(sizes[told], np.ceil(sizes[asking] / similarity), side="right")
                for i, x, y in zip(asking, low, high):
                    near = ((others[x:y] == sketches[i]).sum(axis=1, dtype=np.uint8) >= least) & (leader[x:y] != leaders[i])
                    links.update((int(leaders[i]), int(other)) for other in np.unique(leader[x:y][near]))
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return linked


def dealt_to_meet(rows: DataFrame, split: DataFrame, *columns: str) -> DataFrame:
    """Blocks in which all rows of a group outside its main cluster, the asking ones, meet all rows of the group.

    `split` has each group's main cluster and into how many parts its rows, `told`,
    and those outside that cluster, `asking`, are dealt. Blocks come whole and sorted.
    """
    rows = rows.join(broadcast_if_small(split), "group")
    told = rows.select("*", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), "told").alias("x"), F.explode(F.expr("sequence(0, asking - 1)")).alias("y"))
    asking = rows.where("leader <> main").select("*", F.lit(True).alias("asks"), F.explode(F.expr("sequence(0, told - 1)")).alias("x"), F.pmod(F.xxhash64("id"), "asking").alias("y"))
    dealt = told.unionByName(asking).select(F.xxhash64("group", "x", "y").alias("node"), "leader", "asks", *columns)
    return dealt.repartition("node").sortWithinPartitions("node")


def candidate_links(sketches: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame | None]:
    """Links (a, b) between documents with sketches alike, found in the nodes of all trees, and the rows of first nodes that branch.

    A node of more than NODE_ROWS documents branches on. Where even the deepest
    node is larger, its documents are near copies of each other: they are dealt
    into blocks, differently in each tree, and the trees together connect most of
    them. Similar documents may part on the way, so the first nodes that branch
    are returned too (None if there are none), for `links_across_branches`.
    """
    trees = F.sequence(F.lit(0), F.lit(TREES - 1))
    rows = sketches.select("id", "n_shingles", "sketch", "paths", F.explode(trees).alias("tree"))
    rows = rows.select("id", "n_shingles", "sketch", "tree", *[F.element_at("paths", F.col("tree") * LEVELS + k + 1).alias(f"k{k}") for k in range(LEVELS)])
    rows = saved(rows.withColumn("node", F.col("k0")))
    small, crowded = [], None
    for k in range(1, LEVELS + 1):
        large = saved(rows.groupBy("node").count().where(F.col("count") > NODE_ROWS).withColumnRenamed("node", "large"))
        if large.isEmpty():
            break
        blocks = F.ceil(F.col("count") / NODE_ROWS * 2)
        deeper = F.col(f"k{k}") if k < LEVELS else F.xxhash64("node", F.pmod(F.xxhash64("id", "tree"), blocks))
        large = broadcast_if_small(large)
        small.append(rows.join(large, F.col("node") == F.col("large"), "left_anti"))
        rows = saved(rows.join(large, F.col("node") == F.col("large")).withColumn("node", deeper).drop("large", "count"))
        crowded = rows if crowded is None else crowded
    for done in small:
        rows = rows.unionByName(done)
    near = rows.select("node", "id", "sketch").repartition("node").sortWithinPartitions("node").mapInArrow(alike_in_nodes(similarity - SKETCH_MARGIN), "a long, b long")
    return near, None if crowded is None else crowded.select(F.col("k0").alias("group"), "id", "n_shingles", "sketch")


def links_across_branches(crowded: DataFrame, found: DataFrame, similarity: float) -> DataFrame | None:
    """Links between the clusters (id, leader) that share a first node but parted in it; None if each such node is one cluster.

    All documents outside a node's largest cluster are compared with all of the
    node, in blocks. That grows with the square of a node only where many of its
    documents are unlike.
    """
    rows = crowded.join(found, "id", "left").withColumn("leader", F.coalesce("leader", "id"))
    clusters = rows.groupBy("group", "leader").count()
    blocks = [F.ceil(part / BLOCK_SKETCHES).alias(name) for name, part in (("told", F.sum("count")), ("asking", F.sum("count") - F.max("count")))]
    split = saved(clusters.groupBy("group").agg(F.max_by("leader", F.struct("count", "leader")).alias("main"), *blocks).where("asking > 0"))
    if split.isEmpty():
        return None
    return dealt_to_meet(rows, split, "n_shingles", "sketch").mapInArrow(alike_across(similarity), "a long, b long")


def candidate_groups(sketches: DataFrame, similarity: float) -> DataFrame:
    """(id, group) of all documents that sketches alike connect to others; the group is its smallest id."""
    near, crowded = candidate_links(sketches, similarity)
    found = components(near).withColumnsRenamed({"node": "id", "component": "leader"})
    links = None if crowded is None else links_across_branches(crowded, found, similarity)
    if links is not None:
        onward = saved(components(links))
        alone = onward.select(F.col("node").alias("id"), F.col("component").alias("leader"))
        found = renamed(found, onward.withColumnsRenamed({"node": "leader", "component": "next"})).union(alone).distinct()
    return found.withColumnRenamed("leader", "group")


def linked_in_groups(width: int, percent: int):
    """The smallest id that full-set links connect each row of a group to."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, ids = table["node"].to_numpy(), table["id"].to_numpy()
            leader = ids.copy()
            edges = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
            for a, b in zip(edges[:-1], edges[1:]):
                sets = list(shingle_sets(table["text"].slice(a, b - a).combine_chunks(), width))
                sizes = np.array([len(s) for s in sets])
                values, index = np.unique(np.concatenate(sets), return_inverse=True)
                begins = np.cumsum(sizes) - sizes
                left, right = [], []
                for i in range(b - a - 1):
                    mine = np.zeros(len(values), np.int32)
                    mine[index[begins[i] : begins[i] + sizes[i]]] = 1
                    shared = np.add.reduceat(mine[index[begins[i + 1] :]], begins[i + 1 :] - begins[i + 1])
                    near = np.flatnonzero(100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared))
                    left.append(np.full(len(near), i))
                    right.append(near + i + 1)
                if left:
                    label = lowest_labels(b - a, np.concatenate(left), np.concatenate(right))
                    lowest = np.full(b - a, np.iinfo(np.int64).max)
                    np.minimum.at(lowest, label, ids[a:b])
                    leader[a:b] = lowest[label]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(leader)], ["id", "leader"])

    return linked


def linked_across(width: int, percent: int):
    """Links (a, b) between the leaders of a node's asking rows and of its other rows, from full sets."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, leaders, asks = (table[c].to_numpy() for c in ("node", "leader", "asks"))
            edges = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1], [True]]))
            links = set()
            for a, b in zip(edges[:-1], edges[1:]):
                order = a + np.argsort(asks[a:b], kind="stable")
                told = int((~asks[a:b]).sum())
                if told in (0, b - a):
                    continue
                sets = list(shingle_sets(table["text"].take(pa.array(order)).combine_chunks(), width))
                sizes, leader = np.array([len(s) for s in sets]), leaders[order]
                values, index = np.unique(np.concatenate(sets), return_inverse=True)
                begins = np.cumsum(sizes) - sizes
                others = index[: begins[told]]
                for i in range(told, b - a):
                    mine = np.zeros(len(values), np.int32)
                    mine[index[begins[i] : begins[i] + sizes[i]]] = 1
                    shared = np.add.reduceat(mine[others], begins[:told])
                    near = (100 * shared >= percent * (sizes[i] + sizes[:told] - shared)) & (leader[:told] != leader[i])
                    links.update((int(leader[i]), int(other)) for other in np.unique(leader[:told][near]))
            yield pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return linked


def links_across(texts: DataFrame, found: DataFrame, parted: DataFrame, width: int, percent: int) -> DataFrame | None:
    """Links between the clusters that a group dealt into blocks is left with; None if each such group is one cluster.

    Two clusters may be linked by members that never shared a block. All
    documents outside a group's largest cluster ask all documents of the group,
    in blocks of bounded size.
    """
    members = texts.select("id", "group", "n_shingles").join(broadcast_if_small(parted.select("group")), "group").join(found, "id")
    load = F.greatest(F.sum("n_shingles"), F.count("*") * (NODE_SHINGLES // NODE_ROWS))
    clusters = saved(members.groupBy("group", "leader").agg(load.alias("load")))
    blocks = [F.ceil(part * 2 / NODE_SHINGLES).alias(name) for name, part in (("told", F.sum("load")), ("asking", F.sum("load") - F.max("load")))]
    split = saved(clusters.groupBy("group").agg(F.max_by("leader", F.struct("load", "leader")).alias("main"), *blocks).where("asking > 0"))
    if split.isEmpty():
        return None
    rows = texts.select("id", "group", "text").join(found, "id")
    return dealt_to_meet(rows, split, "text").mapInArrow(linked_across(width, percent), "a long, b long")


def renamed(found: DataFrame, onward: DataFrame) -> DataFrame:
    """(id, leader) after the leaders in (leader, next) have found a smaller one."""
    return found.join(onward, "leader", "left").select("id", F.coalesce("next", "leader").alias("leader"))


def confirmed_groups(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, leader) from full-set links within each candidate group of (id, group, n_shingles, text).

    A group too large for one task is dealt into blocks. Each block names the
    smallest id of each linked cluster, and these meet again in the next round,
    as long as each round leaves half of them or fewer. What is still apart then
    is compared across blocks, so no link is lost.
    """
    found, first, todo, before = None, None, texts, None
    while True:
        load = F.greatest(F.sum("n_shingles"), F.count("*") * (NODE_SHINGLES // NODE_ROWS))
        parted = saved(todo.groupBy("group").agg(F.ceil(load / NODE_SHINGLES).alias("blocks")).where("blocks > 1"))
        first = parted if first is None else first
        block = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1)))
        dealt = todo.join(broadcast_if_small(parted), "group", "left").select(F.xxhash64("group", block).alias("node"), "id", "text")
        dealt = dealt.repartition("node").sortWithinPartitions("node")
        step = saved(dealt.mapInArrow(linked_in_groups(width, percent), "id long, leader long").distinct())
        found = step if found is None else renamed(found, step.select(F.col("id").alias("leader"), F.col("leader").alias("next")))
        if parted.isEmpty():
            break
        leaders = step.where("id = leader").select("id")
        todo = saved(todo.join(broadcast_if_small(parted.select("group")), "group", "left_semi").join(broadcast_if_small(leaders), "id", "left_semi"))
        left = todo.count()
        if before is not None and left * 2 > before:
            break
        before = left
    if first.isEmpty():
        return found
    found = saved(found)
    links = links_across(texts, found, first, width, percent)
    return found if links is None else renamed(found, components(links).withColumnsRenamed({"node": "leader", "component": "next"}))


def near_duplicate_groups(docs: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) for every document with a key.

    Documents are linked if `percent` of their joint distinct shingles of
    `width` words are common to both. The component is the smallest key that
    links lead to. A text of fewer words is one shingle; an empty or null text
    has no shingle, no links and its own component. Documents with equal sets
    are compared once, whatever their number.
    """
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = saved(rows.select("id", sketch(F.col("text"), width).alias("s")).select("id", "s.*"))
    same = sketches.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("id").alias("lowest"))
    distinct = sketches.join(same.select(F.col("lowest").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    sized = saved(candidate_groups(distinct, percent / 100).join(distinct.select("id", "n_shingles"), "id"))
    texts = saved(rows.join(broadcast_if_small(sized), "id"))
    leaders = confirmed_groups(texts, width, percent)
    classes = same.join(leaders, same.lowest == leaders.id, "left").select("set_hash", "n_shingles", F.coalesce("leader", "lowest").alias("component_id"))
    return sketches.join(classes, ["set_hash", "n_shingles"], "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of every document under links of four-word shingles; one document of each is kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs, "doc_id", "text", width=4).withColumn("kept", F.col("doc_id") == F.col("component_id"))
