"""Comparing a Spark result with a reference result, row for row.

Used by the test suite and the command-line check. Rows are compared as
multisets (order-insensitive) and, where the query defines an order, also in
order; doubles match to nine significant digits, since sums of doubles
depend on summation order.
"""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

from haulstar.sources.schemas import ALL_SCHEMAS


def duckdb_connection(folder: str, tables: list[str] | None = None) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each raw Parquet table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or list(ALL_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder.rstrip('/')}/{name}.parquet')")
    return con


def _is_float(v) -> bool:
    return isinstance(v, (float, Decimal))


def _key(row: tuple) -> tuple:
    """A sort key that is stable under last-digit float noise: floats rounded to five digits."""
    out = []
    for v in row:
        if v is None or (_is_float(v) and math.isnan(float(v))):
            out.append((0, ""))
        elif _is_float(v):
            out.append((1, f"{float(v):.5g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def same_value(a, b, rel: float = 1e-9) -> bool:
    a_null = a is None or (_is_float(a) and math.isnan(float(a)))
    b_null = b is None or (_is_float(b) and math.isnan(float(b)))
    if a_null or b_null:
        return a_null and b_null
    if _is_float(a) or _is_float(b):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def same_row(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def reference_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare_rows(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]],
                 ordered: bool = False) -> list[str]:
    """Differences between two results: column names, row counts and rows (doubles to 1e-9 relative)."""
    (gcols, grows), (wcols, wrows) = got, want
    if list(gcols) != list(wcols):
        return [f"columns differ: {gcols} vs {wcols}"]
    if len(grows) != len(wrows):
        return [f"row counts differ: {len(grows)} vs {len(wrows)}"]
    a, b = sorted(grows, key=_key), sorted(wrows, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if not same_row(x, y)]
    if bad:
        return [f"{len(bad)} rows differ, e.g. spark {bad[0][0]} vs reference {bad[0][1]}"]
    if ordered and not all(same_row(x, y) for x, y in zip(grows, wrows)):
        return ["same rows in a different order"]
    return []
