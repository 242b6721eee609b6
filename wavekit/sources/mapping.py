"""The mapping sheet: three crosswalks and the measure registry side by side.

The sheet holds four unrelated two-column lists next to each other, each
starting at the top and padded with empty rows below.  The lists are taken by
position, as the sheet is laid out, and a row where both cells of a list are
empty is padding for that list.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.functions import col_of, strip_whitespace
from wavekit.sources.tables import read_sheet_csv

REGION = "region"
URBANITY = "urbanity"
OUTLET_TYPE = "outlet_type"
REGISTRY = "registry"
LISTS = (REGION, URBANITY, OUTLET_TYPE, REGISTRY)
CROSSWALKS = (REGION, URBANITY, OUTLET_TYPE)

# A mapping sheet is a hand-kept lookup; anything larger is not one, and the
# lookups are broadcast only below this many rows.
MAX_BROADCAST_ROWS = 200_000


def list_columns(code_map: DataFrame) -> dict[str, tuple[str, str]]:
    """Column pair of each list, by position in the sheet."""
    cols = [c for c in code_map.columns if c != "ordinal"]
    if len(cols) < 8:
        raise ValueError(f"mapping sheet needs 8 list columns, found {len(cols)}: {cols}")
    return {name: (cols[2 * i], cols[2 * i + 1]) for i, name in enumerate(LISTS)}


def mapping_split(code_map: DataFrame) -> DataFrame:
    """Unstack the four lists into (list, ordinal, code, label) rows.

    One scan of the sheet; padding rows of each list give nothing, values are
    kept unchanged and a code listed twice gives two rows.
    """
    if "ordinal" not in code_map.columns:
        raise ValueError("mapping sheet needs an 'ordinal' column holding its row order")
    pairs = list_columns(code_map)
    entries = F.array(*[
        F.struct(F.lit(name).alias("list"),
                 F.col(code).cast("string").alias("code"),
                 F.col(label).cast("string").alias("label"))
        for name, (code, label) in pairs.items()])
    return (code_map
            .select(F.col("ordinal").cast("int").alias("ordinal"), F.inline(entries))
            .where(F.col("code").isNotNull() | F.col("label").isNotNull())
            .select("list", "ordinal", "code", "label"))


def scan_mapping(spark: SparkSession, path: str, fmt: str = "parquet",
                 max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Load the mapping sheet from Parquet or a CSV export, with its row order.

    The eight list columns are read as text.  A sheet without an ``ordinal``
    column gets one from file order: a multi-line CSV read keeps each file
    whole in one task, so the position within the task is the sheet row.
    Numbering needs one ordered pass, which is only taken for sheet-sized
    input of at most ``max_rows`` rows.
    """
    raw = read_sheet_csv(spark, path) if fmt == "csv" else spark.read.format(fmt).load(path)
    lists = [c for c in raw.columns if c != "ordinal"]
    text = [col_of(c).cast("string").alias(c) for c in lists]
    if "ordinal" in raw.columns:
        return raw.select(*text, F.col("ordinal").cast("int").alias("ordinal"))
    if raw.limit(max_rows + 1).count() > max_rows:
        raise ValueError(f"mapping sheet has more than {max_rows} rows and no ordinal column")
    placed = raw.select(*text, F.input_file_name().alias("_file"),
                        F.monotonically_increasing_id().alias("_pos"))
    order = Window.orderBy("_file", "_pos")
    return placed.select(*[col_of(c) for c in lists], (F.row_number().over(order) - 1).cast("int").alias("ordinal"))


@dataclass(frozen=True)
class RegistryEntry:
    """One measure of the registry: its position, name and family."""

    ordinal: int
    measure: str | None
    family: str | None


class MappingSheet:
    """The split mapping sheet, with size-checked broadcast lookups."""

    def __init__(self, code_map: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.code_map = code_map
        self.single_labels = False
        self.lists = mapping_split(code_map)
        rows = code_map.limit(max_broadcast_rows + 1).count()
        self.broadcastable = rows <= max_broadcast_rows

    def with_single_labels(self) -> MappingSheet:
        """The same sheet with one label for each code, the first in text order."""
        sheet = copy(self)
        sheet.single_labels = True
        return sheet

    def crosswalk(self, name: str) -> DataFrame:
        """(code, label) rows of one crosswalk, broadcast when the sheet is small."""
        if name not in CROSSWALKS:
            raise ValueError(f"unknown crosswalk {name!r}")
        x = self.lists.where(F.col("list") == name).select("code", "label")
        if self.single_labels:
            x = x.groupBy("code").agg(F.min("label").alias("label"))
        return F.broadcast(x) if self.broadcastable else x

    def registry_frame(self) -> DataFrame:
        """Registry rows (ordinal, measure, family), names stripped, padding dropped."""
        return (self.lists.where(F.col("list") == REGISTRY)
                .select("ordinal",
                        strip_whitespace("code").alias("measure"),
                        F.col("label").alias("family")))

    def registry(self, max_entries: int = 10_000) -> list[RegistryEntry]:
        """The cleaned registry in sheet order.

        The registry names columns of the summary, so it is schema-sized; it is
        brought to the driver to build the column expressions of the report.
        """
        rows = self.registry_frame().limit(max_entries + 1).collect()
        if len(rows) > max_entries:
            raise ValueError(f"registry has more than {max_entries} entries")
        rows.sort(key=lambda r: r["ordinal"])
        return [RegistryEntry(r["ordinal"], r["measure"], r["family"]) for r in rows]
