"""Cell totals of rounded estimates, overall and for handler flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flagged_sum(flag: str, value: str = "UNIVERSE") -> Column:
    """Sum over rows whose flag is exactly 1, a NULL estimate counting 0.

    NULL when no row of the group carries the flag.
    """
    return F.sum(F.when(F.col(flag) == 1, F.coalesce(F.col(value), F.lit(0.0))))


def total_sum(value: str = "UNIVERSE") -> Column:
    """Sum skipping NULL estimates; 0 when every estimate is NULL."""
    return F.coalesce(F.sum(F.col(value)), F.lit(0.0))


def cell_totals(standardised: DataFrame, keys: tuple[str, ...] = ("CELLNAME",)) -> DataFrame:
    """One row per key with total, bev and tob, from standardised rows.

    Rows with a NULL CELLNAME are left out.  All three sums come from a single
    aggregate, so the survey is scanned and shuffled once; the partial
    aggregation before the shuffle keeps a hot cell from landing whole in one
    task.
    """
    return (standardised.where(F.col("CELLNAME").isNotNull())
            .groupBy(*keys)
            .agg(total_sum().alias("total"),
                 flagged_sum("BEV_HAND").alias("bev"),
                 flagged_sum("CIG_HAND").alias("tob")))
