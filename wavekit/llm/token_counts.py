"""Token counts of whole documents, for budgets and context limits."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.bpe_transducer import transducer
from wavekit.llm.spans import slices

CONTEXT_TOKENS = 1024


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_tokens(text, tokenizer: str):
    """Column with the number of tokens of `text` under a tokenizer file; null counts as empty.

    No begin, end or padding tokens are added and nothing is cut off.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        parts = [transducer(tokenizer).counts(part.fill_null("").cast(pa.binary()).to_pylist()) for part in slices(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return counted(text)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """UTF-8 size and token count per document, and whether it exceeds the context.

    One row per row of `documents`, repeated rows included; a null text has no
    bytes and no tokens.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_file()).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
