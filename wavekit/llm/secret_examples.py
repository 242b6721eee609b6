"""Labelled findings from which the secret scan learns, where nobody has labelled any.

A corpus holds few kinds of secrets, so the forest learns from made-up
credentials and harmless strings of many kinds too. Candidates of the documents
are labelled where their kind is clear; the doubtful ones stay null and teach
nothing.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm import secrets
from wavekit.llm.lineage import saved

MADE = 300  # texts of each kind
LEARNED_DOCUMENTS = 50_000  # about so many are searched for examples
FROM_DOCUMENTS = 10_000  # candidates of these that teach at most
WORDS = "river market winter garden letter orange window silver people history project simple travel reader number system config backup report public".split()

# {h}: hexadecimal digits, {m}: letters and digits, {b}: base 64, {u}: capitals and digits, {w}, {v}, {x}: words; the number is the length.
CREDENTIALS = [
    'token = "{h40}"', "api_key: '{h32}'", 'secret="{h64}"', "password={m24}", "DB_PASSWORD={m20}", 'client_secret: "{m32}"', "AUTH_TOKEN={b44}",
    "aws_secret_access_key = {b40}", 'aws_secret_access_key="{b40}"', "the key AKIA{u16} works", "aws_access_key_id=AKIA{u16}",
    "with ghp_{m36} as user", "GITHUB_TOKEN=ghp_{m36}", '"private_key": "{b64}"', "Bearer {m20}.{m40}.{m43}",
]
HARMLESS = [
    "/usr/{w}/{v}/{x}/readme.txt", "path = ./{w}/{v}2/{x}_{w}.py", "secret_file=/etc/{w}/{v}/{x}.json", "{w}/{v}/{x}/{w}_{v}",
    "https://www.{w}.com/{v}/{x}.html", 'url = "https://{w}.org/{v}/2024/{x}"', "{w}.{v}19@mail5.{x}.org", "auth_url: http://{w}.{v}.com/{x}/login",
    'token = "your-{w}-token-goes-here"', "password=changeme_{w}_{v}_1234567", "api_key=xxxxxxxxxxxxxxxxxxxxxxxx", "secret: <example_{w}_{v}_{x}_key>",
    "{w}{v}{x}{w}", "{w}-{v}-{x}-{w}", "get_{w}_from_{v}_{x}", "token = read_{w}_{v}_{x}_token", "{w}====================={v}", "private = {w}.{v}.{x}.{w}",
]

KNOWN_KEY = r"^(?:A[KS]IA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36})$"
RANDOM = r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=~-]{20,}$"
PATH = r"^(?:\.{0,2}/)?(?:[a-z_.-]+[0-9]{0,4}/)+[a-z_.-]*[0-9]{0,4}[a-z_.-]*$"
ADDRESS = r"^(?:[a-z]+:)?//[^@:]+$|^[\w.+-]+@[\w-]+(?:\.[\w-]+)+$"
PROSE = r"^(?:[A-Z]?[a-z]+[-_.=~:/]*)+$"


def made(spark: SparkSession, kinds: list[str], count: int = MADE) -> DataFrame:
    """(id, text): `count` invented texts of each kind."""
    texts = []
    for at, kind in enumerate(kinds):
        seed = F.concat(F.lit(f"{at} "), F.col("id").cast("string"))
        packed = F.translate(F.base64(F.unhex(F.sha2(seed, 512))), "\r\n=", "")
        mixed = F.translate(packed, "+/", "xY")
        pools = {"h": F.sha2(seed, 256), "m": mixed, "b": packed, "u": F.upper(mixed)}
        parts: list[Column] = []
        for piece in kind.split("{"):
            field, closed, rest = piece.partition("}")
            if not closed:
                parts.append(F.lit(piece))
                continue
            word = F.element_at(F.array(*map(F.lit, WORDS)), (F.pmod(F.xxhash64(seed, F.lit(field)), F.lit(len(WORDS))) + 1).cast("int"))
            parts += [F.substring(pools[field[0]], 1, int(field[1:])) if field[1:] else word, F.lit(rest)]
        texts.append(F.concat(*parts))
    return spark.range(count).select("id", F.explode(F.array(*texts)).alias("text"))


def clear_label() -> Column:
    """True for candidates that are clearly secrets, false for clear paths, addresses, placeholders and prose, else null."""
    value = F.col("finding")
    harmless = (F.col("placeholder") == 1) | value.rlike(PATH) | value.rlike(ADDRESS) | value.rlike(PROSE)
    return F.when(value.rlike(KNOWN_KEY), True).when(harmless, False).when((F.col("named") == 1) & value.rlike(RANDOM), True)


def fitted(spark: SparkSession, docs: DataFrame, words: list[str]) -> RandomForestClassificationModel | None:
    """The forest, from made-up texts and the clear candidates of a bounded number of documents."""
    share = LEARNED_DOCUMENTS / max(docs.count(), LEARNED_DOCUMENTS)
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    clear = secrets.candidates(some, "doc_id", "text", words).withColumn("label", clear_label()).where("label IS NOT NULL")
    labelled = clear.orderBy(F.xxhash64("finding", "doc_id")).limit(FROM_DOCUMENTS)
    for kinds, label in ((CREDENTIALS, True), (HARMLESS, False)):
        labelled = labelled.union(secrets.candidates(made(spark, kinds), "id", "text", words).withColumn("label", F.lit(label)))
    return secrets.fit(saved(labelled), "label")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan all documents with a forest fitted on made-up and clearly labelled findings."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    words = secrets.common_words(docs, "text")
    return secrets.scan(docs, "doc_id", "text", fitted(spark, docs, words), words)
