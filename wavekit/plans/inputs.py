"""Lazily loaded inputs of the wave report, shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.session import work_dir
from wavekit.sources.mapping import MappingSheet, scan_mapping
from wavekit.sources.summary import summary_frame
from wavekit.sources.survey import scan_survey_csv
from wavekit.sources.tables import MAPPING, SCHEDULE, SUMMARY, SURVEY, read_sheet_csv, read_table, table_path

# The wave the report runs for unless a caller names another; passing None
# instead picks the latest wave of the fieldwork calendar.
DEFAULT_WAVE = "W1516"


class WaveInputs:
    """The four project tables under one folder, read once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    @property
    def paths(self) -> tuple[str, ...]:
        """Input paths, which no job may write over."""
        return tuple(table_path(self.tables_dir, t) for t in (SURVEY, SUMMARY, MAPPING, SCHEDULE))

    @cached_property
    def survey(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, SURVEY)

    @cached_property
    def raw_summary(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, SUMMARY)

    @cached_property
    def summary(self) -> DataFrame:
        return summary_frame(self.raw_summary)

    @cached_property
    def sheet(self) -> MappingSheet:
        return MappingSheet(read_table(self.spark, self.tables_dir, MAPPING))

    @cached_property
    def schedule(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, SCHEDULE)

    def schedule_waves(self, max_waves: int = 10_000) -> list[str]:
        """Schedule labels in time order (the calendar is small by nature)."""
        rows = (self.schedule.select("wave", "wave_seq").limit(max_waves + 1).collect())
        if len(rows) > max_waves:
            raise ValueError(f"wave schedule has more than {max_waves} waves")
        return [r["wave"] for r in sorted(rows, key=lambda r: r["wave_seq"])]

    def resolve_wave(self, wave: str | None) -> str:
        """The given wave, or the latest wave of the schedule when none is given."""
        if wave is not None:
            return wave
        latest = self.schedule.orderBy(F.col("wave_seq").desc()).select("wave").first()
        if latest is None:
            raise ValueError("no wave given and the wave schedule is empty")
        return latest["wave"]


class FileInputs(WaveInputs):
    """The report's inputs as delivered: the survey tool's CSV export and two sheets saved as CSV.

    There is no fieldwork calendar among them, so the wave must be named.
    """

    def __init__(self, spark: SparkSession, survey_csv: str, summary_csv: str, mapping_csv: str):
        self.spark = spark
        self.survey_csv, self.summary_csv, self.mapping_csv = survey_csv, summary_csv, mapping_csv

    @property
    def paths(self) -> tuple[str, ...]:
        return (self.survey_csv, self.summary_csv, self.mapping_csv)

    @cached_property
    def survey(self) -> DataFrame:
        return self._typed(scan_survey_csv(self.spark, self.survey_csv).drop("INTERVIEWER_NOTE"))

    @cached_property
    def raw_summary(self) -> DataFrame:
        return read_sheet_csv(self.spark, self.summary_csv)

    @cached_property
    def summary(self) -> DataFrame:
        return self._typed(summary_frame(self.raw_summary))

    @cached_property
    def sheet(self) -> MappingSheet:
        return MappingSheet(self._typed(scan_mapping(self.spark, self.mapping_csv, "csv")))

    def _typed(self, df: DataFrame) -> DataFrame:
        """The rows saved as Parquet, so that text is parsed once and later plans start from plain columns."""
        path = work_dir(self.spark, "typed")
        df.write.parquet(path)
        return self.spark.read.parquet(path)
