"""Jobs on how far the estimates can be trusted, and on fitting them to known counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.functions import nan_to_null
from wavekit.operators.standardise import REGION_LABEL, URBANITY_LABEL, for_wave, standardise
from wavekit.operators.totals import cell_totals
from wavekit.plans.inputs import DEFAULT_WAVE, WaveInputs
from wavekit.plans.sql_common import LABELLED_CTE
from wavekit.sources.mapping import MAX_BROADCAST_ROWS
from wavekit.sources.summary import CELL

REPLICATES = 40
CONFIDENCE_FACTOR = 1.96  # standard errors around a value that hold 95 % of cases
OUTLIER_REACH = 3

FIT_WITHIN = 1e-9
FIT_ROUNDS = 100_000


def proportional_factors(totals: np.ndarray, row_sums: np.ndarray, column_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factors r and c such that r[i] * totals[i, j] * c[j] has these sums, by iterative proportional fitting.

    Rows and columns are scaled to their sums in turn until both fit within
    FIT_WITHIN of their size. Sums that no factors can reach are an error.
    """
    rows, columns = np.ones(len(row_sums)), np.ones(len(column_sums))
    for _ in range(FIT_ROUNDS):
        off = [np.abs(rows * (totals @ columns) / row_sums - 1), np.abs(columns * (rows @ totals) / column_sums - 1)]
        if max(o.max(initial=0) for o in off) <= FIT_WITHIN:
            return rows, columns
        rows = row_sums / (totals @ columns)
        columns = column_sums / (rows @ totals)
    raise ValueError("no factors fit the known counts")


def calibrate(cells: DataFrame, first: str, second: str, total: str, known: str) -> DataFrame:
    """Add `fitted`: `total` times a factor for each value of `first` and of `second`, adding up to `known` in each of them.

    The factors depend only on the sums for each pair of values, so these alone
    reach the driver; they are as many as the labels allow, which is checked.
    """
    pairs = cells.groupBy(first, second).agg(F.sum(total).alias("total"), F.sum(known).alias("known")).limit(MAX_BROADCAST_ROWS + 1).collect()
    if len(pairs) > MAX_BROADCAST_ROWS:
        raise ValueError(f"more than {MAX_BROADCAST_ROWS} pairs of {first} and {second}")
    places = [{v: i for i, v in enumerate(sorted({p[c] for p in pairs}))} for c in (first, second)]
    totals, counts = np.zeros((2, len(places[0]), len(places[1])))
    for p in pairs:
        at = places[0][p[first]], places[1][p[second]]
        totals[at], counts[at] = p["total"], p["known"]
    factors = proportional_factors(totals, counts.sum(axis=1), counts.sum(axis=0))
    spark = cells.sparkSession
    for column, place, values in zip((first, second), places, factors):
        rows = [(label, float(values[i])) for label, i in place.items()]
        lookup = spark.createDataFrame(rows, f"`_{column}` string, `_{column}_factor` double")
        cells = cells.join(F.broadcast(lookup), F.col(column) == F.col(f"_{column}"))
    fitted = F.col(total) * F.col(f"_{first}_factor") * F.col(f"_{second}_factor")
    return cells.withColumn("fitted", fitted).drop(*[f"_{c}{end}" for c in (first, second) for end in ("", "_factor")])


def calibrated_cell_totals(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """The wave's cell totals fitted to the summary sheet's current counts by region and by outlet type.

    A cell takes part if the sheet has a positive count for it and the survey a
    positive total. Its weight is what each of its estimates is multiplied by.
    """
    inputs = WaveInputs(spark, tables_dir)
    totals = cell_totals(standardise(for_wave(inputs.survey, inputs.resolve_wave(wave)), inputs.sheet)).select("CELLNAME", "total").where("total > 0")
    known = F.col("known_count")
    cells = inputs.summary.select(CELL, "STD_MBD", "Oulet_Type_Name", nan_to_null("CBA_CURR_YR").alias("known_count"))
    cells = cells.where(F.col("STD_MBD").isNotNull() & F.col("Oulet_Type_Name").isNotNull() & (known > 0) & (known < float("inf")))
    cells = cells.join(totals, F.col(CELL) == F.col("CELLNAME")).select(CELL, "STD_MBD", "Oulet_Type_Name", "total", "known_count")
    return calibrate(cells, "STD_MBD", "Oulet_Type_Name", "total", "known_count").withColumn("weight", F.col("fitted") / F.col("total"))


def wave_difference_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wave-to-wave difference per region and urbanity with its 95 % range, from a jackknife over sampling units.

    Sampling units form REPLICATES groups. The difference is worked out again
    without each group in turn, and the spread of these values gives its error.
    One aggregate over the survey yields all groups' sums.
    """
    inputs = WaveInputs(spark, tables_dir)
    order = Window.orderBy("wave_seq", "wave")  # the calendar holds a row a wave
    calendar = inputs.schedule.select(F.col("wave").alias("_wave"), F.lag("wave").over(order).alias("_before"), F.lead("wave").over(order).alias("_after"))
    rows = standardise(inputs.survey, inputs.sheet, (REGION_LABEL, URBANITY_LABEL)).where(F.col("CELLNAME").isNotNull())
    estimate = F.coalesce("UNIVERSE", F.lit(0.0))
    families = {"FMCG": F.lit(True), "BEV": F.col("BEV_HAND") == 1, "TOB": F.col("CIG_HAND") == 1}
    sums = rows.groupBy("WAVE", REGION_LABEL, URBANITY_LABEL, F.pmod("PSU", F.lit(REPLICATES)).alias("replicate")).agg(
        *[F.sum(F.when(member, estimate)).alias(family) for family, member in families.items()])
    # A family without rows here has no sum.
    long = sums.unpivot(["WAVE", REGION_LABEL, URBANITY_LABEL, "replicate"], list(families), "family", "total").where("total IS NOT NULL")
    none = F.lit(0.0)
    sides = F.array(
        F.struct(F.col("_wave").alias("later"), F.col("_before").alias("earlier"), none.alias("previous"), F.col("total").alias("current")),
        F.struct(F.col("_after").alias("later"), F.col("_wave").alias("earlier"), F.col("total").alias("previous"), none.alias("current")))
    compared = long.join(calendar, F.col("WAVE") == F.col("_wave")).select("family", REGION_LABEL, URBANITY_LABEL, "replicate", F.inline(sides))
    keys = ["later", "earlier", "family", REGION_LABEL, URBANITY_LABEL]
    groups = compared.where("later IS NOT NULL AND earlier IS NOT NULL").groupBy(*keys, "replicate").agg(F.sum("previous").alias("previous"), F.sum("current").alias("current"))
    whole = groups.groupBy(*keys).agg(
        F.sum("previous").alias("previous_total"), F.sum("current").alias("current_total"), F.collect_list(F.col("previous") - F.col("current")).alias("parts"))
    whole = whole.withColumn("difference", F.col("previous_total") - F.col("current_total"))
    # Without a part p, scaled up again, the difference d becomes (d - p) * n / (n - 1), which is (d - n * p) / (n - 1) off.
    absent = (REPLICATES - F.size("parts")) * F.pow(F.col("difference") / (REPLICATES - 1), 2)
    squares = F.aggregate("parts", F.lit(0.0), lambda acc, part: acc + F.pow((F.col("difference") - REPLICATES * part) / (REPLICATES - 1), 2))
    error = F.sqrt((squares + absent) * (REPLICATES - 1) / REPLICATES)
    reach = CONFIDENCE_FACTOR * F.col("std_error")
    return whole.withColumn("std_error", error).select(
        F.col("later").alias("wave"), F.col("earlier").alias("previous_wave"), "family", F.col(REGION_LABEL).alias("STD_MBD"), F.col(URBANITY_LABEL).alias("Urbanity"),
        "previous_total", "current_total", "difference", "std_error", (F.col("difference") - reach).alias("low"), (F.col("difference") + reach).alias("high"))


# DuckDB statement of the difference ranges, with every replicate written out.
WAVE_DIFFERENCE_RANGES_SQL = f"""
WITH {LABELLED_CTE},
visits AS (
    SELECT WAVE AS label, region, urbanity, PSU % 40 AS g, coalesce(estimate, 0) AS y, unnest(
        ['FMCG', CASE WHEN BEV_HAND = 1 THEN 'BEV' END, CASE WHEN CIG_HAND = 1 THEN 'TOB' END]) AS family
    FROM labelled WHERE cell IS NOT NULL
),
steps AS (SELECT wave AS later, lag(wave) OVER (ORDER BY wave_seq) AS earlier FROM wave_schedule),
pairs AS (
    SELECT s.later, s.earlier, v.family, v.region, v.urbanity, v.g,
           CASE WHEN v.label = s.earlier THEN v.y ELSE 0 END AS before, CASE WHEN v.label = s.later THEN v.y ELSE 0 END AS after
    FROM steps s JOIN visits v ON v.label IN (s.later, s.earlier) WHERE s.earlier IS NOT NULL AND v.family IS NOT NULL
),
whole AS (
    SELECT later, earlier, family, region, urbanity, sum(before)::DOUBLE AS previous_total, sum(after)::DOUBLE AS current_total, sum(before - after) AS d
    FROM pairs GROUP BY ALL
),
replicates AS (
    SELECT w.later, w.family, w.region, w.urbanity, r.g,
           (w.d - coalesce(sum(p.before - p.after), 0)) * 40.0 / 39 - w.d AS off
    FROM whole w CROSS JOIN range(40) r(g)
    LEFT JOIN pairs p ON p.later = w.later AND p.family = w.family AND p.region = w.region AND p.urbanity = w.urbanity AND p.g = r.g
    GROUP BY w.later, w.family, w.region, w.urbanity, r.g, w.d
),
errors AS (SELECT later, family, region, urbanity, sqrt(39 / 40.0 * sum(off * off)) AS e FROM replicates GROUP BY ALL)
SELECT later AS wave, earlier AS previous_wave, family, region AS STD_MBD, urbanity AS Urbanity,
       previous_total, current_total, d::DOUBLE AS difference, e AS std_error, d - 1.96 * e AS low, d + 1.96 * e AS high
FROM whole JOIN errors USING (later, family, region, urbanity)
"""


def estimate_outliers(spark: SparkSession, tables_dir: str, wave: str | None = DEFAULT_WAVE) -> DataFrame:
    """The wave's survey rows whose estimate lies far outside the middle half of their cell.

    Far is more than OUTLIER_REACH times the distance between the quartiles.
    Estimates are whole numbers, so a cell's rows are first counted by estimate,
    and the exact quartiles come from these counts, however large the cell.
    """
    inputs = WaveInputs(spark, tables_dir)
    rows = standardise(for_wave(inputs.survey, inputs.resolve_wave(wave)), inputs.sheet).where("CELLNAME IS NOT NULL AND UNIVERSE IS NOT NULL")
    counts = rows.groupBy("CELLNAME", "UNIVERSE").count()
    cell = Window.partitionBy("CELLNAME")
    upto = F.sum("count").over(cell.orderBy("UNIVERSE").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.select("CELLNAME", "UNIVERSE", upto.alias("upto"), F.sum("count").over(cell).alias("n"))
    quartiles = placed.groupBy(F.col("CELLNAME").alias("_cell")).agg(
        F.min(F.when(F.col("upto") * 4 >= F.col("n"), F.col("UNIVERSE"))).alias("q1"), F.min(F.when(F.col("upto") * 4 >= 3 * F.col("n"), F.col("UNIVERSE"))).alias("q3"))
    reach = OUTLIER_REACH * (F.col("q3") - F.col("q1"))
    far = (F.col("UNIVERSE") > F.col("q3") + reach) | (F.col("UNIVERSE") < F.col("q1") - reach)
    # The quartiles are one row a cell, and the cells are those of the mapping sheet.
    return rows.join(quartiles, F.col("CELLNAME") == F.col("_cell")).where(far).select("RECORD_ID", "PSU", "CELLNAME", "UNIVERSE", "q1", "q3")


# DuckDB statement of the outliers.
ESTIMATE_OUTLIERS_SQL = f"""
WITH {LABELLED_CTE},
wave_rows AS (SELECT * FROM standardised WHERE WAVE = '{DEFAULT_WAVE}' AND CELLNAME IS NOT NULL AND UNIVERSE IS NOT NULL),
quartiles AS (SELECT CELLNAME, quantile_disc(UNIVERSE, 0.25) AS q1, quantile_disc(UNIVERSE, 0.75) AS q3 FROM wave_rows GROUP BY CELLNAME)
SELECT RECORD_ID, PSU, CELLNAME, UNIVERSE, q1, q3 FROM wave_rows JOIN quartiles USING (CELLNAME)
WHERE UNIVERSE > q3 + 3 * (q3 - q1) OR UNIVERSE < q1 - 3 * (q3 - q1)
"""
