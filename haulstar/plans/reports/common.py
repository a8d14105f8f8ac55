"""Helpers shared by the report queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value(v: str | Column) -> Column:
    """A parameter as a Column: text becomes a literal, a Column (e.g. a scalar subquery) passes through."""
    return v if isinstance(v, Column) else F.lit(v)


def first_id(ordered: DataFrame, id_col: str) -> Column:
    """The id on the first row of an ordered list, as a scalar subquery.

    Used as the default entity of the single-entity pages, so the choice is
    made by Spark from the data rather than fixed in code.
    """
    return ordered.select(id_col).limit(1).scalar()


def beside_mean(rows: DataFrame, key: str, measures: list[str], own_label: str, mean_label: str) -> DataFrame:
    """Two rows for each key: its own measures, and their plain mean over all rows."""
    means = rows.agg(F.struct(F.lit(mean_label).alias("label"), *[mean_of(m).alias(m) for m in measures]).alias("m")).scalar()
    own = F.struct(F.lit(own_label).alias("label"), *[F.col(m).cast("double").alias(m) for m in measures])
    return rows.select(key, F.inline(F.array(own, means)))


def top(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first n rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def mean_of(c: str) -> Column:
    """Unweighted mean skipping NULLs."""
    return F.avg(F.col(c))
