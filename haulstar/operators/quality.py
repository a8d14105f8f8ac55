"""Data checks of many tables in one pass over each, reported instead of raised.

All checked columns are turned into (domain, value) pairs and counted in one
aggregation. A domain is the set of values that one key column defines: the key
itself and the foreign keys that refer to it are counted side by side, so a value
that no parent row has shows by its count, without a join. A column that only has
to be filled counts its NULLs and the rest. Counts are combined before the
shuffle, so a value that many rows hold never meets in one task.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIQUE, NOT_NULL, ACCEPTED_VALUES, RELATIONSHIP = "unique", "not_null", "accepted_values", "relationship"


@dataclass(frozen=True)
class Check:
    """One check of a column. ``accepted`` lists allowed values; ``parent`` is the (table, column) a key refers to."""

    kind: str
    table: str
    column: str
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def _domains(checks: Sequence[Check]) -> dict[tuple[str, str], tuple[str, int]]:
    """The domain of every column that is checked or referred to, and the column's place among those of its domain."""
    parents = {(c.table, c.column): c.parent for c in checks if c.parent}
    columns = dict.fromkeys([(c.table, c.column) for c in checks] + list(parents.values()))
    members = defaultdict(list)
    for column in columns:
        home = parents.get(column, column)
        members[home] += [home] * (home not in members[home]) + [column] * (column not in members[home] and column != home)
    return {column: (".".join(home), place) for home, found in members.items() for place, column in enumerate(found)}


def _value_counts(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Rows of each value of each domain: ``_0`` those of its key column, ``_1`` and on those of columns that refer to it."""
    domains = _domains(checks)
    only_filled = set(domains) - {(c.table, c.column) for c in checks if c.kind != NOT_NULL} - {c.parent for c in checks}
    pairs = []
    for name in dict.fromkeys(table for table, _ in domains):
        values = [
            F.struct(F.lit(domain).alias("domain"), F.lit(place).alias("place"),
                     (F.when(F.col(column).isNotNull(), "") if (table, column) in only_filled
                      else F.col(column).cast("string")).alias("value"))
            for (table, column), (domain, place) in domains.items() if table == name]
        pairs.append(tables[name].select(F.inline(F.array(*values))))
    places = range(1 + max(place for _, place in domains.values()))
    return reduce(DataFrame.unionByName, pairs).groupBy("domain", "value").agg(
        *[F.count_if(F.col("place") == place).alias(f"_{place}") for place in places])


def _outcomes(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check and value: the rows that hold the value, and whether it fails the check."""
    domains = _domains(checks)

    def outcome(number: int, check: Check) -> Column:
        domain, place = domains[check.table, check.column]
        rows, filled = F.col(f"_{place}"), F.col("value").isNotNull()
        fails = {UNIQUE: filled & (rows > 1), NOT_NULL: ~filled, RELATIONSHIP: filled & (F.col("_0") == 0),
                 ACCEPTED_VALUES: filled & ~F.coalesce(F.col("value").isin(*check.accepted), F.lit(False))}[check.kind]
        return F.when((F.col("domain") == domain) & (rows > 0),
                      F.struct(F.lit(number).alias("number"), rows.alias("row_count"), fails.alias("fails")))

    found = F.filter(F.array(*[outcome(i, c) for i, c in enumerate(checks)]), lambda o: o.isNotNull())
    return _value_counts(tables, checks).select("value", F.explode(found).alias("found")).select("value", "found.*")


def _described(spark, checks: Sequence[Check]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(i, c.kind, c.table, c.column) for i, c in enumerate(checks)],
                                             "number int, check string, table_name string, column_name string"))


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check, passing or failing: all rows of the table, and how many violate it (for ``unique``: how many values).

    Values are compared exactly. An empty table has no violations.
    """
    outcomes = _outcomes(tables, checks)
    totals = outcomes.groupBy("number").agg(
        F.sum("row_count").alias("rows"), F.count_if("fails").alias("values"),
        F.sum(F.when(F.col("fails"), F.col("row_count")).otherwise(0)).alias("failing"))
    violations = F.when(F.col("check") == UNIQUE, F.col("values")).otherwise(F.col("failing"))
    return _described(outcomes.sparkSession, checks).join(totals, "number", "left").select(
        "check", "table_name", "column_name", F.coalesce("rows", F.lit(0).cast("long")).alias("checked_rows"),
        F.coalesce(violations, F.lit(0).cast("long")).alias("violations"))


def list_offenders(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Every value that fails a check, with the number of rows that hold it; a missing value is NULL."""
    outcomes = _outcomes(tables, checks)
    return outcomes.where("fails").join(_described(outcomes.sparkSession, checks), "number").select(
        "check", "table_name", "column_name", "value", "row_count")
