"""Building blocks for the reference SQL that tests compare the Spark plans with.

The reference SQL is written independently of the DataFrame code, in the
DuckDB dialect, over the raw tables registered as views under their own
names. Each model is a named SELECT; a query's full text is the chain of
models it needs as common table expressions followed by its final SELECT.
"""

from __future__ import annotations


def div(a: str, b: str) -> str:
    """a ÷ b as a double, NULL when b is 0 or NULL."""
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def detention(minutes: str) -> str:
    """1.25 per minute beyond the 120-minute grace; NULL minutes cost 0."""
    return f"(CAST(greatest(coalesce({minutes}, 0) - 120, 0) AS DOUBLE) * 1.25)"


def month(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


def compose(views: list[tuple[str, str]], final: str) -> str:
    """``WITH v1 AS (...), v2 AS (...) <final>``."""
    if not views:
        return final.strip()
    ctes = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in views)
    return f"WITH {ctes}\n{final.strip()}"
