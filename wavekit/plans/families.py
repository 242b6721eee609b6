"""Comparisons of successive waves for any set of handler families."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.functions import col_of, relative_difference
from wavekit.operators.compare import GROUP_KEYS, SHARE_FAMILY, adjacent_pairs, rollup_columns, rollup_measures
from wavekit.operators.standardise import STANDARD_COLUMNS, for_wave, standardise
from wavekit.operators.totals import flagged_sum, total_sum
from wavekit.plans.inputs import DEFAULT_WAVE, WaveInputs
from wavekit.plans.report import check_unique_measures
from wavekit.sources.mapping import RegistryEntry
from wavekit.sources.summary import CELL


@dataclass(frozen=True)
class HandlerFamily:
    """Outlets that handle a product group: their survey flag, measure prefix and family name."""

    flag: str
    prefix: str
    family: str


HANDLER_FAMILIES = (
    HandlerFamily("BEV_HAND", "Bev_", "BEV"),
    HandlerFamily("CIG_HAND", "Tob_", "TOB"),
    HandlerFamily("FOOD_HAND", "Food_", "FOOD"),
)


def compare_families(inputs: WaveInputs, survey: DataFrame, wave: str = DEFAULT_WAVE,
                     families: tuple[HandlerFamily, ...] = HANDLER_FAMILIES) -> DataFrame:
    """Group sums and differences of successive measures, for all outlets and each family.

    ``survey`` holds the families' flag columns.  Each family gains one measure,
    the wave's cell total over rows whose flag is 1; one aggregate computes them
    all, so a further family costs no further pass over the survey.
    """
    total = f"{wave}_UE_all"
    added = [(f.prefix + wave, f.family) for f in families] + [(total, SHARE_FAMILY)]
    registry = [(e.measure, e.family) for e in inputs.sheet.registry()] + added
    registry = [RegistryEntry(i, m, f) for i, (m, f) in enumerate(registry)]
    check_unique_measures(registry)
    clash = [m for m, _ in added if m in inputs.summary.columns]
    if clash:
        raise ValueError(f"summary already holds the wave's measures {clash}")

    further = tuple(dict.fromkeys(f.flag for f in families if f.flag not in STANDARD_COLUMNS))
    rows = standardise(for_wave(survey, wave), inputs.sheet, further).where(F.col("CELLNAME").isNotNull())
    totals = rows.groupBy(F.col("CELLNAME").alias("_cell")).agg(
        total_sum().alias(total), *[flagged_sum(f.flag).alias(f.prefix + wave) for f in families])
    extended = inputs.summary.join(totals, F.col(CELL) == F.col("_cell"), "left").drop("_cell")

    names = tuple(dict.fromkeys([SHARE_FAMILY, *[f.family for f in families]]))
    groups = rollup_measures(extended, rollup_columns(registry, names))
    pairs = F.array(*[
        F.struct(F.lit(p.family).alias("family"), F.lit(p.a).alias("a"), F.lit(p.b).alias("b"),
                 col_of(p.a).alias("sum_a"), col_of(p.b).alias("sum_b"))
        for p in adjacent_pairs(registry, names)])
    compared = groups.select(*GROUP_KEYS, F.inline(pairs))
    return compared.select("*", (F.col("sum_a") - F.col("sum_b")).alias("difference"),
                           relative_difference("sum_a", "sum_b").alias("pct"))
