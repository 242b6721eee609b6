"""Large CSV files with line breaks inside quoted fields, read by many tasks.

A task that starts in the middle of a file can't tell by itself whether it is
inside a quoted field. So a first pass counts the quotes of each file block,
which gives the state at every block's start. With it, each block cuts its own
lines into records, and only a record that crosses into the next block is put
together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHOLE, TAIL, HEAD = range(3)  # a record; the end of one from an earlier block; the beginning of one that goes on


def _joined(lines: pa.Array, begins: np.ndarray) -> pa.Array:
    """The lines from each begin to the next as one value, with the line breaks between them."""
    offsets = pa.array(np.append(begins, len(lines)).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")


class BlockCutter:
    """Cuts the lines of one file block, fed in order, into records."""

    def __init__(self, file: str, block: int, inside: bool):
        self.file, self.block = file, block
        self.inside = inside  # whether the next line continues a quoted field
        self.part = TAIL if inside else WHOLE  # of the next record to end
        self.header = block == 0  # still to come
        self.held = pa.array([], pa.binary())  # lines of a record without its end

    def rows(self, records: pa.Array, last_part: int | None = None) -> pa.RecordBatch:
        parts = np.full(len(records), WHOLE, np.int32)
        if len(parts):
            parts[0] = self.part if last_part is None else last_part
            self.part = WHOLE
            if self.header:
                records, parts, self.header = records[1:], parts[1:], False
        columns = [pa.array([self.file] * len(parts), pa.string()), pa.array([self.block] * len(parts), pa.int64()), pa.array(parts), records]
        return pa.RecordBatch.from_arrays(columns, ["file", "block", "part", "record"])

    def feed(self, lines: pa.Array) -> pa.RecordBatch:
        quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) + self.inside
        begins = np.flatnonzero(np.append(self.inside, quotes[:-1]) % 2 == 0) + len(self.held)
        if self.inside:
            begins = np.append(0, begins)
        lines = pa.concat_arrays([self.held, lines])
        self.inside = bool(quotes[-1] % 2)
        end = int(begins[-1]) if self.inside else len(lines)
        self.held = lines[end:]
        return self.rows(_joined(lines[:end], begins[begins < end]))

    def finish(self) -> pa.RecordBatch:
        last = _joined(self.held, np.zeros(min(len(self.held), 1)))
        return self.rows(last, TAIL if self.part == TAIL else HEAD)


def records_of(inside: set[tuple[str, int]]):
    """Rows (file, block, part, record) without the files' headers; ``inside`` names the blocks that start within quotes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = None
        for batch in batches:
            files, blocks = batch["file"].to_pylist(), batch["block"].to_pylist()
            places = list(zip(files, blocks))
            edges = [0, *(i for i in range(1, len(places)) if places[i] != places[i - 1]), len(places)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if cutter is None or (cutter.file, cutter.block) != places[a]:
                    if cutter:
                        yield cutter.finish()
                    cutter = BlockCutter(*places[a], places[a] in inside)
                yield cutter.feed(batch["line"].slice(a, b - a))
        if cutter:
            yield cutter.finish()

    return cut


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(record) of every CSV record below ``path``, as bytes, without headers and blank lines.

    Each file starts with a header. Quotes inside fields must be doubled. One row
    for each file block reaches the driver.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    per_block = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd")).collect()
    inside, odd = set(), {}
    for row in sorted(per_block):
        if odd.get(row["file"]):
            inside.add((row["file"], row["block"]))
        odd[row["file"]] = (odd.get(row["file"], 0) + row["odd"]) % 2
    cut = lines.select("file", "block", F.col("value").cast("binary").alias("line"))
    parts = cut.mapInArrow(records_of(inside), "file string, block long, part int, record binary")
    whole = parts.where(F.col("part") == WHOLE).select("record")
    if inside:
        # At most two parts a block: the end of an earlier record, then the beginning of the next.
        order = Window.partitionBy("file").orderBy("block", "part")
        crossing = parts.where(F.col("part") != WHOLE).withColumn("group", F.count_if(F.col("part") == HEAD).over(order))
        pieces = F.array_sort(F.collect_list(F.struct("block", "part", F.hex("record").alias("digits"))))
        joined = crossing.groupBy("file", "group").agg(F.unhex(F.array_join(pieces["digits"], "0A")).alias("record"))
        whole = whole.union(joined.select("record"))
    return whole.where(~F.col("record").isin(b"", b"\r"))


def csv_fields(record: Column, encoding: str, columns: int) -> Column:
    """Struct of a record's fields as text, named _0, _1 and so on; a record with another number of fields fails."""
    text = F.decode(record, encoding)
    text = F.when(F.endswith(text, F.lit("\r")), F.left(text, F.length(text) - 1)).otherwise(text)
    options = {"quote": '"', "escape": '"', "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return F.from_csv(text, ", ".join(f"_{i} string" for i in range(columns)), options)
