"""Comparison helpers for tests."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``data_dir`` registered as a view by name."""
    con = duckdb.connect()
    for f in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _cell(x):
    if x is None:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return "NaN"
        return round(x, 6)
    if hasattr(x, "tolist"):
        x = x.tolist()
    if isinstance(x, (list, tuple)):
        return tuple(_cell(v) for v in x)
    if isinstance(x, dict):
        return tuple(sorted((k, _cell(v)) for k, v in x.items()))
    return x if isinstance(x, (int, str, bool)) else str(x)


def rows_of(records, columns) -> Counter:
    return Counter(tuple(_cell(r[c]) for c in columns) for r in records)


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql: str, columns=None) -> Counter:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    recs = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(recs, columns or names)


def sql_file(module_file: str, name: str) -> str:
    return open(os.path.join(os.path.dirname(module_file), f"{name}.sql")).read()
