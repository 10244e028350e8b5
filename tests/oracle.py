"""Compare a Spark DataFrame with the rows a SQL statement gives in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    rows = [tuple(_normalise(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _equal(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) <= 10 or len(str(b)) <= 10 else a == b
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal).

    Columns are matched by name, rows as bags after sorting, numbers with a
    tolerance.
    """
    expected = con.execute(sql).fetchdf()
    got = spark_df.toPandas()
    cols = list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return [f"missing columns {missing}"]
    e_rows = rows_of(expected, cols)
    g_rows = rows_of(got, cols)
    problems = []
    if len(e_rows) != len(g_rows):
        problems.append(f"row count {len(g_rows)} != expected {len(e_rows)}")
    for i, (g, e) in enumerate(zip(g_rows, e_rows)):
        for c, a, b in zip(cols, g, e):
            if not _equal(a, b, rel, abs_):
                problems.append(f"row {i} column {c}: {a!r} != {b!r}")
                break
        if len(problems) > 10:
            break
    return problems
