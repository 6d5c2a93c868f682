"""Compare a job's Spark result with the rows of its DuckDB SQL, as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duckdb_rows(sql: str, source_dir: str, tables=("flights", "tickets", "airports", "column_types", "leg_times")):
    """Rows and column names of ``sql`` run in DuckDB over views of the landed Parquet tables."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cur.fetchall(), cols


def diff(df: DataFrame, sql: str, source_dir: str, digits: int = 6) -> dict:
    """Differences between a Spark result and SQL rows (columns matched by name)."""
    expected, cols = duckdb_rows(sql, source_dir)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    e, g = normalize_rows(expected, digits), normalize_rows(got, digits)
    return {"columns": cols, "missing": list((e - g).elements())[:5], "extra": list((g - e).elements())[:5],
            "n_expected": sum(e.values()), "n_got": sum(g.values()), "equal": e == g}
