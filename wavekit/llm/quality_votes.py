"""Document quality by the votes of the nearest labelled documents.

A document's terms are pairs of neighbouring character classes (letters by
case, digits, blanks, each punctuation mark) and steps of its repetition, so a
score rests on how a text is written and not on its language or topic. A
truncated singular value decomposition of the labelled documents' weighted
terms gives latent-semantic vectors. The labelled vectors are broadcast, and
each document is scored by exact cosines with all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.bpe_transducer import forget_tokenizers
from wavekit.llm.spans import slices, text_bytes, words

MAX_LABELLED = 8192
DIMENSIONS = 48
NEIGHBOURS = 25
KEEP_SCORE = 0.3

MARKS = "\n.,;:!?'\"-_|#$%&*/@=<>()[]{}\\+~^`"
N_CLASSES = 6 + len(MARKS)
STEPS = 12


def _byte_classes() -> np.ndarray:
    """0 other, 1 lower case, 2 upper case, 3 digit, 4 blank, 5 beyond ASCII, then each mark."""
    table = np.zeros(256, np.int64)
    for i, chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\f\v"], 1):
        table[[ord(c) for c in chars]] = i
    table[128:] = 5
    for i, c in enumerate(MARKS, 6):
        table[ord(c)] = i
    return table


BYTE_CLASSES = _byte_classes()
N_TERMS = N_CLASSES**2 + 2 * (STEPS + 1)


def term_matrix(texts: pa.Array) -> np.ndarray:
    """Weights of the N_TERMS terms, one row a text; an empty text has none but those of repetition."""
    data, edges = text_bytes(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(edges))
    pair = BYTE_CLASSES[data] * N_CLASSES
    pair[:-1] += BYTE_CLASSES[data[1:]]
    pairs = np.bincount(owner * N_CLASSES**2 + pair, minlength=n * N_CLASSES**2).reshape(n, -1)
    share = np.sqrt(pairs / np.maximum(np.diff(edges), 1)[:, None])

    _, _, hashes, first = words(data, edges)
    counts = np.diff(first)
    of = np.repeat(np.arange(n), counts)
    order = np.lexsort((hashes, of))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
    twice = np.zeros(len(hashes), bool)
    twice[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    steps = np.zeros((n, 2 * (STEPS + 1)))
    for i, repeated in enumerate((np.bincount(of, again, n), np.bincount(of, twice, n))):
        level = np.rint(STEPS * repeated / np.maximum(counts, 1)).astype(int)
        steps[np.arange(n), i * (STEPS + 1) + level] = 0.5
    return np.hstack([share, steps]).astype(np.float32)


class VotingModel:
    """Labelled latent vectors and the projection that makes them."""

    def __init__(self, terms: np.ndarray, labels: np.ndarray):
        """Fit on the rows of `terms`, which are overwritten to save memory."""
        self.weights = np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0))).astype(np.float32) + 1
        terms *= self.weights
        _, axes = np.linalg.eigh(terms.T @ terms)
        self.axes = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS])
        self.labels = labels.astype(np.float32)
        self.vectors = self.project(terms)

    def project(self, weighted: np.ndarray) -> np.ndarray:
        vectors = weighted @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, nearer ones counting more."""
        near = self.project(terms * self.weights) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.exp(20 * (np.take_along_axis(near, top, axis=1) - 1))
        return (weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1)


def fit(labelled: DataFrame, text: str, label: str, key: str, max_rows: int = MAX_LABELLED) -> VotingModel | None:
    """Fit on at most `max_rows` labelled rows, chosen by the hash of `key`; None if there are none.

    The bound keeps the broadcast vectors under 2 MB at any corpus size. Only
    the terms that a text has travel to the driver, about a tenth of all.
    """

    @F.arrow_udf("terms array<short>, shares array<float>")
    def sparse(texts: pa.Array) -> pa.Array:
        rows = [pa.array([], pa.struct({"terms": pa.list_(pa.int16()), "shares": pa.list_(pa.float32())}))]
        for part in slices(texts):
            matrix = term_matrix(part)
            row, term = np.nonzero(matrix)
            ends = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (term.astype(np.int16), matrix[row, term])]
            rows.append(pa.StructArray.from_arrays(lists, fields=list(rows[0].type)))
        return pa.concat_arrays(rows)

    rows = labelled.select(sparse(F.col(text)).alias("s"), F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("at"))
    found = rows.select("s.*", "label", "at").toArrow().sort_by("at")[:max_rows].combine_chunks()
    if not len(found):
        return None
    matrix = np.zeros((len(found), N_TERMS), np.float32)
    row = pa.compute.list_parent_indices(found["terms"]).to_numpy()
    matrix[row, pa.compute.list_flatten(found["terms"]).to_numpy()] = pa.compute.list_flatten(found["shares"]).to_numpy()
    return VotingModel(matrix, found["label"].to_numpy())


def vote(text: Column, model: VotingModel | None, spark: SparkSession) -> Column:
    """Quality score from 0 to 1 of a text column; 0.5 without a model. A null text counts as empty."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        forget_tokenizers()
        parts = [shared.value.scores(term_matrix(part)) for part in slices(texts)]
        return pa.array(np.clip(np.concatenate([np.zeros(0), *parts]), 0, 1).astype(float))

    return scored(text)


def held_out(key: Column) -> Column:
    """A fifth of the keys, never learnt from."""
    return F.crc32(key.cast("string")) % 5 == 0


def fit_on_labels(spark: SparkSession, sf_dir: str) -> VotingModel | None:
    """Fit on the labelled documents that are not held out; rows without a label are left out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality IS NOT NULL AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
    chosen = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return fit(docs.join(F.broadcast(chosen), "doc_id"), "text", "quality", "doc_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document: `score` near 1 means good, `predicted` is 1 from KEEP_SCORE on."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        vote(F.col("text"), fit_on_labels(spark, sf_dir), spark).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
