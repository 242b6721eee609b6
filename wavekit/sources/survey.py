"""The raw survey: declared schema, CSV export reader and typed ingest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavekit.functions import col_of, nan_to_null
from wavekit.sources.csv_records import csv_fields, csv_records
from wavekit.sources.summary import strip_column_names

SURVEY_SCHEMA = T.StructType([
    T.StructField("RECORD_ID", T.LongType()),
    T.StructField("PSU", T.LongType()),
    T.StructField("PSU_STRATUM", T.StringType()),
    T.StructField("GEO_CODE", T.StringType()),
    T.StructField("Governerate", T.StringType()),
    T.StructField("OUTTYPENM", T.StringType()),
    T.StructField("OUTLETTYPE", T.StringType()),
    T.StructField("UNIVERSE", T.DoubleType()),
    T.StructField("BEV_HAND", T.IntegerType()),
    T.StructField("CIG_HAND", T.IntegerType()),
    T.StructField("WAVE", T.StringType()),
    T.StructField("SUBMITTED_AT", T.TimestampType()),
    T.StructField("INTERVIEWER_NOTE", T.StringType()),
])
SURVEY_COLUMNS = tuple(f.name for f in SURVEY_SCHEMA.fields)

# Columns the wave report cannot run without.
REQUIRED = ("PSU", "PSU_STRATUM", "GEO_CODE", "OUTTYPENM", "UNIVERSE", "BEV_HAND", "CIG_HAND", "WAVE")

# Field texts the survey tool's CSV export uses for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan", "#N/A")

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_ENCODING = "ISO-8859-1"


def check_required(df: DataFrame, required=REQUIRED) -> None:
    """Fail with the list of missing required columns, before any work."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"survey lacks required columns {missing}")


def scan_survey_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the tool's Latin-1 CSV export under the declared survey types.

    Fields are read as text first, so that every missing-value token becomes
    NULL whatever the column type, and only then cast.  Quoted fields may hold
    commas, doubled quotes and line breaks; blanks inside fields are kept.
    Timestamps are wall-clock UTC.  A value that cannot take its type fails the
    read rather than turning silently into NULL.  A large file is read by many
    tasks, wherever its quoted line breaks fall.
    """
    names = spark.read.option("header", True).option("encoding", CSV_ENCODING).csv(path).columns
    fields = csv_records(spark, path).select(csv_fields(F.col("record"), CSV_ENCODING, len(names)).alias("_fields"))
    raw = fields.select(*[F.col(f"_fields._{i}").alias(name) for i, name in enumerate(names)])
    raw = strip_column_names(raw)
    check_required(raw, SURVEY_COLUMNS)
    out = []
    for field in SURVEY_SCHEMA.fields:
        text = col_of(field.name)
        value = F.when(~text.isin(*MISSING_TOKENS), text)
        if isinstance(field.dataType, T.TimestampType):
            value = F.to_timestamp(F.concat(value, F.lit("Z")), CSV_TIMESTAMP_FORMAT + "X")
        elif not isinstance(field.dataType, T.StringType):
            value = value.cast(field.dataType)
        out.append(value.alias(field.name))
    return raw.select(*out)


def _converts(field: T.StructField) -> Column:
    """Whether a value keeps its meaning in the declared type: 1.9 is no flag."""
    value = col_of(field.name).try_cast(field.dataType)
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        exact = col_of(field.name).try_cast("decimal(38,10)")
        return F.coalesce(exact == value, F.lit(False))
    return value.isNotNull()


def typed_survey(df: DataFrame) -> DataFrame:
    """Validate a survey drop against the declared schema and cast it.

    Headers are stripped; required columns must exist, and a column whose
    type differs from the declared one must convert without loss of any
    non-null value.  Missing optional columns are added as NULL.  NaN
    estimates become NULL; text is left byte for byte.
    """
    df = strip_column_names(df)
    check_required(df)
    present = {f.name: f.dataType for f in df.schema.fields}
    mismatched = [f for f in SURVEY_SCHEMA.fields
                  if f.name in present and present[f.name] != f.dataType]
    if mismatched:
        bad = df.agg(*[
            F.count_if(col_of(f.name).isNotNull() & ~_converts(f))
            .alias(f.name) for f in mismatched]).first()
        failing = [f.name for f in mismatched if bad[f.name]]
        if failing:
            raise ValueError(f"survey columns cannot take their declared types: {failing}")
    out = []
    for f in SURVEY_SCHEMA.fields:
        if f.name not in present:
            value = F.lit(None).cast(f.dataType).alias(f.name)
        elif present[f.name] == f.dataType:
            value = col_of(f.name)
        else:
            value = col_of(f.name).cast(f.dataType).alias(f.name)
        if f.name == "UNIVERSE":
            value = nan_to_null(value).alias(f.name)
        out.append(value)
    return df.select(*out)


PARTITION = "wave_folder"


def ingest_survey(df: DataFrame, target: str, *, inputs: tuple[str, ...] = ()) -> int:
    """Write a validated survey drop as a typed table partitioned by WAVE.

    All checks run before the write starts, so an invalid drop writes nothing.
    The number of rows written is observed during the write itself and
    compared with the rows found in the written table.  WAVE stays in the files
    beside the partition folders, which can't tell an empty label from none.  A
    target that already holds rows is refused; what a stopped run left without
    committing does not count.  Returns the number of rows.
    """
    from wavekit.sources.publish import check_not_input

    check_not_input(target, inputs)
    typed = typed_survey(df)
    try:
        held = not read_ingested(df.sparkSession, target).isEmpty()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        held = False
    if held:
        raise ValueError(f"{target!r} already holds a survey table")
    seen = Observation("survey_ingest")
    (typed.observe(seen, F.count(F.lit(1)).alias("rows"))
     .withColumn(PARTITION, F.col("WAVE")).hint("rebalance", PARTITION)
     .write.mode("append").partitionBy(PARTITION).parquet(target))
    written = seen.get["rows"]
    stored = read_ingested(df.sparkSession, target).count()
    if stored != written:
        raise RuntimeError(f"ingest wrote {written} rows but the table holds {stored}")
    return written


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Read an ingested survey table back under the declared schema."""
    return spark.read.schema(SURVEY_SCHEMA).parquet(path).select(*SURVEY_COLUMNS)
