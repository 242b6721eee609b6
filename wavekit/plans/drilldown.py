"""Dashboard totals at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.plans.inputs import DEFAULT_WAVE
from wavekit.plans.report import UNIVERSE_LONG_SQL, universe_long

CHANNELS = {"BEV": "Beverage_Channel", "TOB": "Tobacco_Channel"}
OTHER_CHANNEL = "FMCG_Channel"
MISSING = "0"  # the long table's own group for a missing identifier


def universe_subtotals(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """Each dashboard measure by region, urbanity and channel, with all subtotals.

    A null means all values of that column. A missing value is a group of its
    own, '0', so the two never mix. One pass over the long table yields the eight levels.
    """
    long = universe_long(spark, tables_dir, wave)

    def channel(column: str):
        return F.col(column) if column in long.columns else F.lit(MISSING)

    of = channel(OTHER_CHANNEL)
    for family, column in CHANNELS.items():
        of = F.when(F.col("Index") == family, channel(column)).otherwise(of)
    levels = ["STD_MBD", "Urbanity", "channel"]
    rows = long.select("Columns", "Index", "Universe", *[F.coalesce(channel(c), F.lit(MISSING)).alias(c) for c in levels[:2]], of.alias("channel"))
    # Both names of a measure stand in every grouping set; the other three in each selection.
    sets = [["Columns", "Index", *[c for i, c in enumerate(levels) if chosen >> i & 1]] for chosen in range(8)]
    totals = rows.groupingSets([[F.col(c) for c in s] for s in sets], "Columns", "Index", *levels)
    return totals.agg(F.count("*").alias("n_cells"), F.sum("Universe").alias("universe"))


# DuckDB statement of the same totals.
UNIVERSE_SUBTOTALS_SQL = f"""
SELECT "Columns", "Index", STD_MBD, Urbanity, channel, count(*)::BIGINT AS n_cells, sum("Universe")::DOUBLE AS universe
FROM (SELECT *, CASE "Index" WHEN 'BEV' THEN Beverage_Channel WHEN 'TOB' THEN Tobacco_Channel ELSE FMCG_Channel END AS channel FROM ({UNIVERSE_LONG_SQL}))
GROUP BY "Columns", "Index", CUBE (STD_MBD, Urbanity, channel)
"""
