"""Region x urbanity roll-ups and the comparisons derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavekit.functions import (
    col_of, comparison_label, relative_difference, relative_label, share_percent,
)
from wavekit.sources.mapping import RegistryEntry
from wavekit.sources.summary import COUNTS, fill_zero

GROUP_KEYS = ("STD_MBD", "Urbanity")
FAMILIES = ("FMCG", "BEV", "TOB")
SHARE_FAMILY = "FMCG"
SHARE_SUFFIX = "_UniContri"


@dataclass(frozen=True)
class Pair:
    """Adjacent measures a and b of one family, compared as a against b."""

    family: str
    ordinal_a: int
    ordinal_b: int
    a: str
    b: str

    @property
    def label(self) -> str:
        return comparison_label(self.a, self.b)

    @property
    def relative(self) -> str:
        return relative_label(self.a, self.b)


def family_measures(registry: list[RegistryEntry], family: str) -> list[str]:
    """Measures of one family in registry order (exact, case-sensitive match)."""
    return [e.measure for e in registry if e.family == family and e.measure is not None]


def adjacent_pairs(registry: list[RegistryEntry], families=FAMILIES) -> list[Pair]:
    """Each measure paired with the next one of its family, families in order."""
    pairs = []
    for fam in families:
        entries = [e for e in registry if e.family == fam and e.measure is not None]
        pairs += [Pair(fam, x.ordinal, y.ordinal, x.measure, y.measure)
                  for x, y in zip(entries, entries[1:])]
    return pairs


def rollup_columns(registry: list[RegistryEntry], families=FAMILIES) -> list[str]:
    """Measures summed by the roll-up: families in order, then the two counts."""
    names: list[str] = []
    for fam in families:
        for m in family_measures(registry, fam):
            if m not in names:
                names.append(m)
    return names + [c for c in COUNTS if c not in names]


def check_measures_present(df: DataFrame, measures: list[str]) -> None:
    missing = [m for m in measures if m not in df.columns]
    if missing:
        raise ValueError(f"summary has no column for registry measures {missing}")


def rollup_measures(summary: DataFrame, measures: list[str], keys=GROUP_KEYS) -> DataFrame:
    """Sum measures by region and urbanity after filling nulls (0 and '0').

    One grouping level, no subtotals; a NULL region becomes the group '0'.
    """
    check_measures_present(summary, measures)
    filled = fill_zero(summary)
    return filled.groupBy(*keys).agg(*[F.sum(col_of(m)).cast("double").alias(m) for m in measures])


def _difference(p: Pair) -> Column:
    return col_of(p.a) - col_of(p.b)


def _relative(p: Pair) -> Column:
    return relative_difference(col_of(p.a), col_of(p.b))


def share_columns(measures: list[str]) -> list[Column]:
    """Each group's percentage of every measure's grand total.

    The totals are taken over the grouped rows, one for each region and
    urbanity, so the survey behind them is read once.
    """
    everything = Window.partitionBy()
    return [share_percent(col_of(m), F.sum(col_of(m)).over(everything)).alias(m + SHARE_SUFFIX)
            for m in measures]


def long_comparisons(groups: DataFrame, pairs: list[Pair], keys=GROUP_KEYS) -> DataFrame:
    """One row per group and pair with the signed and relative difference.

    The pairs are expanded with ``inline`` inside one projection, so no join
    and no shuffle is needed.  Columns: keys, label, relative_label, family,
    absolute, relative.
    """
    if not pairs:
        empty = F.array().cast(
            "array<struct<label:string,relative_label:string,family:string,"
            "absolute:double,relative:double>>")
        return groups.select(*keys, F.inline(empty))
    rows = F.array(*[
        F.struct(F.lit(p.label).alias("label"), F.lit(p.relative).alias("relative_label"),
                 F.lit(p.family).alias("family"), _difference(p).cast("double").alias("absolute"),
                 _relative(p).cast("double").alias("relative"))
        for p in pairs])
    return groups.select(*keys, F.inline(rows))


def long_shares(groups: DataFrame, measures: list[str], keys=GROUP_KEYS) -> DataFrame:
    """One row per group and measure: (keys, label, value) with the share."""
    if not measures:
        empty = F.array().cast("array<struct<label:string,value:double>>")
        return groups.select(*keys, F.inline(empty))
    shares = groups.select(*keys, *share_columns(measures))
    rows = F.array(*[F.struct(F.lit(m + SHARE_SUFFIX).alias("label"),
                              col_of(m + SHARE_SUFFIX).alias("value")) for m in measures])
    return shares.select(*keys, F.inline(rows))


def wide_comparison(groups: DataFrame, measures: list[str], pairs: list[Pair],
                    share_measures: list[str], keys=GROUP_KEYS) -> DataFrame:
    """Sums, count growth, differences and shares side by side, in one select."""
    from wavekit.functions import growth_ratio
    from wavekit.sources.summary import CBA_CURR, CBA_PREV

    cols = [*[col_of(k) for k in keys], *[col_of(m) for m in measures]]
    cols.append(growth_ratio(col_of(CBA_CURR), col_of(CBA_PREV)).alias("% CBA Growth"))
    cols += [_difference(p).cast("double").alias(p.label) for p in pairs]
    cols += [_relative(p).cast("double").alias(p.relative) for p in pairs]
    cols += share_columns(share_measures)
    return groups.select(*cols)
