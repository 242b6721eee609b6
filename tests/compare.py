"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("outlet_survey", "cell_summary", "code_map", "wave_schedule")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same columns and rows, else a short report."""
    scols, srows = spark_rows(df)
    dcols, drows = sql_rows(con, sql)
    if scols != dcols:
        return f"columns differ:\n spark  {scols}\n duckdb {dcols}"
    if srows == drows:
        return None
    only_s = list((srows - drows).elements())[:limit]
    only_d = list((drows - srows).elements())[:limit]
    return (f"rows differ: spark {sum(srows.values())}, duckdb {sum(drows.values())}\n"
            f" only in spark:  {only_s}\n only in duckdb: {only_d}")
