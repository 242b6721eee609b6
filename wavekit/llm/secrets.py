"""Secrets in documents: broad candidate search, then a random forest against false positives.

Any long run of key characters is a candidate. The forest sees its length, the
changes between kinds of characters, how much of it the corpus's common words
and common letter groups cover, whether it looks like a path or an address, and
the words before and after it. It learns from labelled findings. All steps are
built-in Spark functions and Spark's own random forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavekit.session import work_dir

MIN_CHARS = 20
MAX_LABELLED = 50_000
COMMON_WORDS = 2000
KEY_RUN = r"[A-Za-z0-9_+/=.@:~-]{20,}"
# A name with = or : before the candidate, an opening quote, and the candidate itself.
CANDIDATE = r"""(?:[A-Za-z_]\w*\s{0,3}[=:]\s{0,3})?["']?[A-Za-z0-9_+/=.@:~-]{20,}["']?"""
# The same with up to three words before it, and a look at two words after it.
BEFORE, AFTER = r"((?:\b(?:\w{1,40}+[^\w\n]{1,3}){1,3}?)??)", r"(?=((?:[^\w\n]{1,3}\w{1,40}){0,2}))"
KEY_PART = r"""["']?([A-Za-z0-9_+/=.@:~-]{20,})["']?$"""
NAMES = "token|secret|passw|pwd|api_?key|credential|auth|private"
PLACEHOLDERS = "example|sample|test|dummy|placeholder|changeme|your|xxxx|1234567|abcdef"
COMMON_PARTS = "the|and|ing|ion|ent|her|for|tha|nth|int|ere|tio|ter|est|ers|ati|hat|ate|all|eth|ver|his|oft|ith|que|les|ment|der|ein|sch|ich|und|del|con|ado|com|www|http|mail|html|index|image|page"
FEATURES = ["length", "changes", "digits", "uppers", "variety", "covered", "placeholder", "path", "address", "named", "assigned", "quoted", "words", "named_before", "named_after"]


def share(value: Column, pattern: str) -> Column:
    """Share of the characters of `value` that matches of `pattern` cover."""
    return 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)


def common_words(docs: DataFrame, text: str, count: int = COMMON_WORDS) -> list[str]:
    """The `count` most frequent words of 3 to 20 letters in all documents, in lower case."""
    words = docs.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(3, 20))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(count).collect()]


def candidates(docs: DataFrame, key: str, text: str, words: list[str] | None = None) -> DataFrame:
    """(key, finding, context) and FEATURES of every distinct candidate of each document; null texts have none.

    The context is the candidate with its quotes and the name that it is assigned
    to. The words around it are those of its first place. `words` are the words
    that count as common ones.
    """
    # The costly pattern only sees texts with a candidate, wherever Spark moves it in the plan.
    held = F.when(F.col(text).rlike(KEY_RUN), F.col(text))
    names = ("context", "before", "after")
    found = [F.regexp_extract_all(held, F.lit(f"{BEFORE}({CANDIDATE}){AFTER}"), F.lit(group)).alias(name) for name, group in zip(names, (2, 1, 3))]
    found = docs.select(F.col(key), *found).select(key, "context", F.arrays_zip(*names).alias("places"))
    first = F.filter("places", lambda place, i: F.array_position("context", place["context"]) == i + 1)
    found = found.select(key, F.inline(first))
    found = found.withColumn("finding", F.regexp_extract("context", KEY_PART, 1)).where(F.length("finding") >= MIN_CHARS)
    known = F.split(F.lit(" ".join(words or [])), " ")
    parts = F.filter(F.regexp_extract_all("finding", F.lit("[A-Z]?[a-z]+|[A-Z]+"), F.lit(0)), lambda part: F.array_contains(known, F.lower(part)))
    value, context = F.col("finding"), F.col("context")
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "\u0001"), "[A-Z]+", "\u0002"), "[0-9]+", "\u0003"), " ", "")
    flags = {
        "length": F.length(value).cast("double"),
        "changes": F.length(kinds) / F.length(value),
        "digits": share(value, "[0-9]"),
        "uppers": share(value, "[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.length(value),
        "covered": share(F.lower(value), COMMON_PARTS),
        "placeholder": F.lower(value).rlike(PLACEHOLDERS),
        "path": value.rlike(r"/[^/]+/|^\.{0,2}/|\.[a-z]{2,4}$"),
        "address": value.rlike("@|://"),
        "named": F.lower(F.regexp_extract(context, r"^\w+", 0)).rlike(NAMES),
        "assigned": context.rlike(r"^\w+\s*[=:]"),
        "quoted": context.rlike("[\"']$"),
        "words": F.length(F.array_join(parts, "")) / F.length(value),
        "named_before": F.lower("before").rlike(NAMES),
        "named_after": F.lower("after").rlike(NAMES),
    }
    return found.select(key, "finding", "context", *[c.cast("double").alias(name) for name, c in flags.items()])


def _vectors(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(found)


def fit(labelled: DataFrame, label: str, max_rows: int = MAX_LABELLED) -> RandomForestClassificationModel | None:
    """Fit on labelled candidates, at most `max_rows` of them by hash; None unless both labels occur."""
    rows = labelled.where(F.col(label).isNotNull()).select(*FEATURES, F.col(label).cast("double").alias("_label"), F.xxhash64("finding").alias("_at"))
    rows = rows.orderBy("_at").limit(max_rows)
    if rows.select("_label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_features", numTrees=30, maxDepth=6, seed=5).fit(_vectors(rows))
    # A fitted model holds on to its training session, which can't be sent to executors; a loaded one doesn't.
    path = work_dir(labelled.sparkSession, "forest")
    forest.save(path)
    return RandomForestClassificationModel.load(path)


def scan(docs: DataFrame, key: str, text: str, model: RandomForestClassificationModel | None, words: list[str] | None = None, least: float = 0.5) -> DataFrame:
    """(key, finding, context, probability, is_secret) for every candidate; without a model all count as secrets."""
    found = candidates(docs, key, text, words)
    if model is None:
        scored = found.withColumn("probability", F.lit(1.0))
    else:
        scored = model.transform(_vectors(found)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select(key, "finding", "context", "probability", (F.col("probability") >= least).alias("is_secret"))
