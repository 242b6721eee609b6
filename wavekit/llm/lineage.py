"""Cutting long lineages on storage that outlives an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from wavekit.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and read back from the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


BROADCAST_BYTES = 64 << 20


def stored_bytes(df: DataFrame) -> int:
    """About how many bytes the rows take as a broadcast table."""
    sizes = [F.lit(16)]
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, ArrayType):
            sizes.append(16 + 8 * F.coalesce(F.size(value), F.lit(0)))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(16 + F.coalesce(F.octet_length(value), F.lit(0)))
        else:
            sizes.append(F.lit(24 if isinstance(field.dataType, StructType) else 8))
    return df.agg(F.sum(sum(sizes[1:], sizes[0]))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """A saved table: broadcast up to `max_bytes`, else left to a shuffle join."""
    return F.broadcast(df) if stored_bytes(df) <= max_bytes else df
