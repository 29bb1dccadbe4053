"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ["trip_records", "trip_csv_lines", "landed_files", "load_log", "zones", "vendor_attributes"]

DUCK_TO_SPARK = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "DECIMAL(18,2)": "decimal(18,2)",
}


def data_root(sf: str) -> str:
    """The folder of one scale factor under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / sf)


def duck(root: str, sql: str):
    """Run ``sql`` with every input table registered as a view; return (columns, types, rows)."""
    con = duckdb.connect()
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    types = [DUCK_TO_SPARK.get(str(t), str(t)) for t in rel.types]
    return cols, types, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((v is None, str(type(_norm(v))), _norm(v) if v is not None else 0) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(df, root: str, sql: str, check_types: bool = True) -> None:
    """Assert that ``df`` and ``sql`` return the same columns, types and bag of rows."""
    cols, types, expected = duck(root, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    if check_types:
        spark_types = [f.dataType.simpleString() for f in df.schema.fields]
        assert spark_types == types, f"types {spark_types} != {types}"
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row {g} != {e}"
