"""Phrases whose words stand together far more often than by chance.

Each shard of the corpus gets an FM-index over word numbers: the order of all
its word positions by the words that follow, and the word before each of them
(the Burrows-Wheeler transform). The positions of a phrase are one interval of
that order. Extending all intervals by one word to the left lists every phrase
of the next length with its count, and an interval only grows if the phrases at
both its ends are frequent in the whole corpus. Counts of all shards are summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.llm.lineage import saved
from wavekit.llm.spans import BASE, mix, ragged_index, slices, span_hashes, text_bytes

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
SHARD_BYTES = 1 << 22
HASHED_BYTES = 1 << 20
FILTER_BITS = 1 << 27  # fixed size; a fuller filter lets more rare phrases through to the exact count
BUCKET_BITS = 13  # of a key; 32 more tell the phrases of a bucket apart
MOST_COUNTED = 32_767
WORD, BLANK, BREAK = range(3)
KINDS = np.zeros(256, np.uint8)  # of bytes
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def stable_order(values: np.ndarray) -> np.ndarray:
    """Positions of the values in rising order, equal ones as they come: sorted as one number with their position if that fits."""
    bits = len(values).bit_length()
    if int(values.max(initial=0)) >> (63 - bits):
        return np.argsort(values, kind="stable")
    packed = values.astype(np.int64) << bits | np.arange(len(values))
    packed.sort()
    return packed & ((1 << bits) - 1)


class PhraseIndex:
    """FM-index of word numbers; number 0 stands between pieces and belongs to no phrase."""

    def __init__(self, symbols: np.ndarray, max_words: int):
        n = len(symbols)
        rank = symbols.astype(np.int64)
        width = 1
        self.rows = stable_order(rank) if max_words == 1 else rank
        while width < max_words:  # each pass doubles the number of words that the order looks at
            pair = rank * (rank.max() + 1) + np.roll(rank, -width)
            self.rows = stable_order(pair)
            ordered = pair[self.rows]
            rank[self.rows] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
            width *= 2
        self.before = symbols[self.rows - 1]
        self.source = stable_order(self.before)  # the row whose word before opens each row
        self.first = symbols[self.rows]
        self.interval = np.zeros(n, np.int64)
        self.alive = np.ones(n, bool)

    def extend(self) -> tuple[np.ndarray, np.ndarray]:
        """First row and size of the interval of every phrase that is one word longer than before.

        A row stays alive if both the phrase without its first word and the one
        without its last were.
        """
        tail = self.interval[self.source]
        new = np.ones(len(tail), bool)
        new[1:] = (self.first[1:] != self.first[:-1]) | (tail[1:] != tail[:-1])
        self.alive = self.alive & self.alive[self.source] & (self.first != 0)
        self.interval = np.cumsum(new) - 1
        begin = np.flatnonzero(new)
        size = np.diff(np.append(begin, len(tail)))
        wanted = self.alive[begin]
        return begin[wanted], size[wanted]

    def keep(self, begin: np.ndarray, size: np.ndarray) -> None:
        """Go on with these intervals only."""
        self.alive = np.zeros(len(self.alive), bool)
        self.alive[ragged_index(begin, size)] = True


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the words, a stretch of about HASHED_BYTES at a time, because a stretch takes many times its size."""
    cuts = np.searchsorted(starts, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES))
    parts = [(starts[a:b], ends[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
    return np.concatenate([np.zeros(0, np.uint64), *(span_hashes(data[s[0] : e[-1]], s - s[0], e - s[0]) for s, e in parts)])


def shard_words(texts: pa.Array, langs: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Word numbers with 0 between pieces, the hash and string of each number, and the text of each position.

    Words are what blanks and punctuation leave, with A-Z in lower case. A word
    has a number for each language.
    """
    data, edges = text_bytes(texts)
    kinds = KINDS[data]
    word = kinds == WORD
    inner = edges[(edges > 0) & (edges < len(data))]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    begins[inner], ends[inner - 1] = word[inner], word[inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    owner = np.searchsorted(edges, starts, side="right") - 1
    lower = LOWER[data]
    joined = np.frombuffer("".join(langs).encode(), np.uint8)
    lang_ends = np.cumsum([len(lang.encode()) for lang in langs])
    lang_hash = span_hashes(joined, np.append(0, lang_ends[:-1]), lang_ends) if len(langs) else np.zeros(0, np.uint64)
    hashes = mix(word_hashes(lower, starts, ends) * np.uint64(BASE) + lang_hash[owner])
    values, example, number = np.unique(hashes, return_index=True, return_inverse=True)

    piece = np.searchsorted(np.flatnonzero(kinds == BREAK), starts)
    new = np.append(True, (piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1]))[: len(starts)]
    at = np.arange(len(starts)) + np.cumsum(new)
    symbols = np.zeros(len(starts) + int(new.sum()) + 1, np.int32)
    symbols[at] = number + 1
    texts_at = np.zeros(len(symbols), np.int32)
    texts_at[at] = owner

    sizes = ends[example] - starts[example]
    letters = lower[ragged_index(starts[example], sizes)].tobytes()
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
    strings = pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return symbols, np.append(np.uint64(0), values), strings, texts_at


def phrase_keys(hashes: np.ndarray, symbols: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """64-bit keys of the phrases of `words` words at these positions."""
    key = np.zeros(len(at), np.uint64)
    for k in range(words):
        key = mix(key * np.uint64(BASE) + hashes[symbols[at + k]])
    return key


def _frequent(bits: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    slot = (keys >> np.uint64(32 - BUCKET_BITS)) % np.uint64(FILTER_BITS)
    return np.ones(len(keys), bool) if bits is None else (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def bucketed(keys: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket of keys: 32 bits of every key, and the counts up to MOST_COUNTED."""
    order = np.argsort(keys)
    keys, counts = keys[order], np.minimum(sizes[order], MOST_COUNTED).astype(np.int16)
    bucket = (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))[: len(keys)]
    short = (keys >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32).view(np.int32)
    offsets = pa.array(np.append(begins, len(keys)).astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(bucket[begins]), pa.ListArray.from_arrays(offsets, short), pa.ListArray.from_arrays(offsets, counts)], ["bucket", "keys", "counts"])


def phrases_of(max_words: int, known, known_words: int, spelled: bool):
    """Counts per shard of the phrases of up to `max_words` words.

    `known` is a broadcast filter of the frequent phrases of up to `known_words`
    words. Without `spelled`, rows are those of `bucketed` for longer phrases. With it they are (lang,
    words, phrase, n), and the number of all words as a phrase of 0.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else known.value
        for batch in batches:
            done = 0
            for part in slices(batch["text"], SHARD_BYTES):
                langs = batch["lang"].slice(done, len(part)).to_pylist()
                done += len(part)
                symbols, hashes, strings, owner = shard_words(part, langs)
                if spelled:
                    totals = {}
                    for lang, n in zip(langs, np.bincount(owner[symbols > 0], minlength=len(langs)).tolist()):
                        totals[lang] = totals.get(lang, 0) + n
                    columns = [pa.array(totals, pa.string()), pa.array([0] * len(totals), pa.int32()), pa.array([""] * len(totals)), pa.array(totals.values(), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])
                if len(symbols) == 1:
                    continue
                index, listed = PhraseIndex(symbols, max_words), []
                for words in range(1, max_words + 1):
                    begin, size = index.extend()
                    at = index.rows[begin]
                    keys = phrase_keys(hashes, symbols, at, words)
                    if words <= known_words:
                        wanted = _frequent(bits, keys)
                        begin, size, at, keys = begin[wanted], size[wanted], at[wanted], keys[wanted]
                        index.keep(begin, size)
                    if spelled:
                        parts = [strings.take(pa.array(symbols[at + k] - 1)) for k in range(words)]
                        phrase = pc.binary_join_element_wise(*parts, b" ").cast(pa.string())
                        lang = pa.array(langs, pa.string()).take(pa.array(owner[at]))
                        columns = [lang, pa.array(np.full(len(at), words, np.int32)), phrase, pa.array(size)]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])
                    elif words > known_words:
                        listed.append((keys, size))
                if listed:
                    yield bucketed(*map(np.concatenate, zip(*listed)))

    return counted


def frequent_filter(counts: DataFrame, min_count: int, known):
    """`known` and the keys that occur `min_count` times or more, as a broadcast bit table of FILTER_BITS bits at any corpus size.

    Phrases whose keys agree in the bits that are kept are counted together, so
    the filter may let a rare phrase through but never stops a frequent one.
    """
    keys = counts.repartition("bucket").select("bucket", F.inline(F.arrays_zip("keys", "counts")))
    often = keys.groupBy("bucket", "keys").agg(F.sum("counts").alias("n")).where(F.col("n") >= min(min_count, MOST_COUNTED))
    slot = F.col("keys").bitwiseAND(FILTER_BITS - 1)
    bits = often.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, keys & 63)")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    table = table.view(np.uint64)
    return counts.sparkSession.sparkContext.broadcast(table if known is None else table | known.value)


def frequent_phrases(docs: DataFrame, text: str, lang: str, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, words, phrase, n) of all phrases of 1 to `max_words` words that occur `min_count` times or more in a language.

    Phrases lie within a piece between punctuation or line ends; overlapping
    occurrences all count, of repeated rows too. Also one row of 0 words a
    language, with its number of words. Null texts are empty and a null language
    is `und`. Any length of text is indexed whole.
    """
    rows = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    known, known_words = None, 0
    for words in range(2, max_words + 1):
        counts = rows.mapInArrow(phrases_of(words, known, known_words, False), "bucket int, keys array<int>, counts array<smallint>")
        known, known_words = frequent_filter(counts, min_count, known), words
    found = rows.mapInArrow(phrases_of(max_words, known, known_words, True), "lang string, words int, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def extensions(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, left, right): the count of each phrase's most frequent extension by one word to either side."""
    longer = phrases.where("words > 2")
    tail, head = (F.regexp_extract("phrase", pattern, 1) for pattern in ("^[^ ]+ (.*)$", "^(.*) [^ ]+$"))
    none = F.lit(None).cast("long")
    sides = longer.select("lang", tail.alias("phrase"), F.col("n").alias("left"), none.alias("right")).union(longer.select("lang", head, none, "n"))
    return sides.groupBy("lang", "phrase").agg(F.max("left").alias("left"), F.max("right").alias("right"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) on exact decimals, which hold counts up to 10 ** 15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(docs: DataFrame, text: str, lang: str, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The `top` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of 2 to `max_words` words is cut in two at its weakest place: the
    score is the lowest of 1000000 * a * a / (l * r) over all cuts, with a, l and
    r the counts of the phrase and of both parts; the first of equal cuts counts.
    A phrase goes if a longer frequent one around it has half its count or more.
    Returns lang, rank (from 1, ties by count and then by phrase), phrase, a, l,
    r, n (words of the language), score, and left and right (count of its most
    frequent extension to either side, null below `min_count`).
    """
    counts = saved(frequent_phrases(docs, text, lang, max_words, min_count))
    part = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    candidates = counts.where("words > 1").withColumnRenamed("n", "a")
    word = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("words") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(word, F.lit(1), k), " ").alias("head"), F.array_join(F.slice(word, k + 1, F.col("words") - k), " ").alias("tail")))
    cut = candidates.select("lang", "phrase", "a", F.inline(cuts))
    cut = cut.join(part.select("lang", F.col("part").alias("head"), F.col("part_n").alias("l")), ["lang", "head"])
    cut = cut.join(part.select("lang", F.col("part").alias("tail"), F.col("part_n").alias("r")), ["lang", "tail"])
    cut = cut.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))
    scored = scored.join(extensions(counts), ["lang", "phrase"], "left").where("100 * greatest(coalesce(left, 0), coalesce(right, 0)) < 50 * a")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    flat = scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score", "left", "right").withColumn("_deal", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    best = flat.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_deal").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "left", "right")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"), "text", "lang")
