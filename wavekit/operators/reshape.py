"""Wide-to-long reshaping of measure columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavekit.functions import col_of
from wavekit.sources.mapping import RegistryEntry


def unpivot_registry(df: DataFrame, ids: list[str | Column], registry: list[RegistryEntry],
                     name_col: str, value_col: str, family_col: str,
                     missing_family: str | None = None) -> DataFrame:
    """One row per input row and registry entry, tagged with the entry's family.

    Each entry carries its own family, so no join back to the registry is
    needed; a measure listed twice gives its rows twice.  NULL values are
    kept; an entry without a family gets ``missing_family``.  ``ids`` may be
    names or Column expressions.  The expansion happens inside one projection,
    without a shuffle.
    """
    id_cols = [col_of(i) if isinstance(i, str) else i for i in ids]
    entries = [e for e in registry if e.measure is not None]
    missing = sorted({e.measure for e in entries if e.measure not in df.columns})
    if missing:
        raise ValueError(f"no column for registry measures {missing}")
    if not entries:
        empty = F.array().cast(f"array<struct<{name_col}:string,{value_col}:double,"
                               f"{family_col}:string>>")
        return df.select(*id_cols, F.inline(empty))
    rows = F.array(*[
        F.struct(F.lit(e.measure).alias(name_col),
                 col_of(e.measure).cast("double").alias(value_col),
                 F.lit(e.family if e.family is not None else missing_family)
                 .cast("string").alias(family_col))
        for e in entries])
    return df.select(*id_cols, F.inline(rows))
