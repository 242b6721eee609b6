"""Record versions: exact repeats, resubmissions and the current version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavekit.functions import col_of, nan_to_null

KEY = "RECORD_ID"
NOTE = "INTERVIEWER_NOTE"


def version_order(df: DataFrame) -> Column:
    """Sort key of a record's versions, greatest wins.

    Latest SUBMITTED_AT first (NULL is oldest), then greatest UNIVERSE (NULL
    and NaN lowest); the whole row breaks remaining ties, so the winner is the
    same whatever the input order or split.
    """
    row = F.struct(*[col_of(c) for c in df.columns if c not in (KEY,)])
    return F.struct(F.col("SUBMITTED_AT").alias("_ts"),
                    nan_to_null("UNIVERSE").alias("_universe"),
                    row.alias("_row"))


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per RECORD_ID: its current version, values unchanged, NaN as NULL.

    A max over a struct sort key is an ordinary aggregate, so Spark combines
    versions map-side before the shuffle and a record with very many versions
    never gathers in one task.  The operation is idempotent: reducing its own
    output, or any union of partial results, gives the same table.
    """
    cols = df.columns
    best = df.groupBy(KEY).agg(F.max(version_order(df)).alias("_best"))
    out = [F.col(KEY)] + [F.col(f"_best._row.{c}").alias(c) for c in cols if c != KEY]
    return best.select(*out).withColumn("UNIVERSE", nan_to_null("UNIVERSE")).select(*cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity ``_n`` (NULL equals NULL, NaN equals NaN).

    A free-text note is replaced by its digest, so that no long text is shuffled.
    """
    if NOTE in df.columns:
        df = df.withColumn(NOTE, F.sha2(NOTE, 256))
    return df.groupBy(*[col_of(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
