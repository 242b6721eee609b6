"""The wave report from delivered files to published files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.functions import col_of
from wavekit.operators.compare import SHARE_SUFFIX, adjacent_pairs
from wavekit.plans.inputs import DEFAULT_WAVE, FileInputs
from wavekit.plans.report import DASHBOARD_TABLES, build_dashboard, prepare_registry
from wavekit.sources.publish import export_csv_with_header, read_csv_text


def _place(column: str, names: list[str]) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in names]), col_of(column))


def report_from_files(spark: SparkSession, survey_csv: str, summary_csv: str, mapping_csv: str, out_root: str,
                      wave: str = DEFAULT_WAVE) -> DataFrame:
    """Run the report on a survey CSV and two sheets and publish its four tables as CSV.

    Each table becomes one file with a header line below ``out_root``, in the
    order of the registry's measures or of the groups.  All checks come before
    the first file is written.  Returns the published long universe table as
    read back, with ``line`` numbering its rows from 1.
    """
    inputs = FileInputs(spark, survey_csv, summary_csv, mapping_csv)
    tables = build_dashboard(inputs, wave)
    registry = prepare_registry(inputs.sheet.registry(), wave)
    measures = [e.measure for e in registry if e.measure is not None]
    leading = {
        "universe_long": [_place("Columns", measures)],
        "wave_differences": [F.col("STD_MBD"), F.col("Urbanity"), _place("AD", [p.label for p in adjacent_pairs(registry)])],
        "contributions_long": [_place("variable_contri", [m + SHARE_SUFFIX for m in measures])],
        "comparison_wide": [],
    }
    for name in DASHBOARD_TABLES:
        export_csv_with_header(tables[name], f"{out_root.rstrip('/')}/{name}", inputs=inputs.paths, leading=leading[name])
    columns = tables["universe_long"].columns
    published = read_csv_text(spark, f"{out_root.rstrip('/')}/universe_long", columns)
    # The one file is read by one task in file order, so the ids count its lines.
    return published.select((F.monotonically_increasing_id() + 1).alias("line"), *[
        col_of(c).cast("double").alias(c) if c == "Universe" else col_of(c) for c in columns])
