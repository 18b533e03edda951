"""Compare a Spark job with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from importlib import resources

import duckdb
import pandas as pd

SQL_PACKAGE = "cohortflow.plans.sql"


def reference_sql(name: str) -> str:
    return resources.files(SQL_PACKAGE).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files(SQL_PACKAGE)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def run_duckdb(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(sdf, columns=None):
    columns = columns or sdf.columns
    pdf = pd.DataFrame([r.asDict() for r in sdf.select(*columns).collect()], columns=columns)
    return rows_of(pdf, columns)


def compare(sdf, sql: str, root: str):
    """Return (spark_rows, duckdb_rows) over the Spark job's columns."""
    expected = run_duckdb(sql, root)
    columns = list(sdf.columns)
    return spark_rows(sdf, columns), rows_of(expected, columns)
