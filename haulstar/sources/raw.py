"""Reading the carrier's raw sources with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulstar.sources.schemas import ALL_SCHEMAS, RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored source does not have the columns and types it is declared with."""


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(name: str, found: StructType, declared: StructType) -> None:
    """Raise when a source's stored columns differ from its declaration.

    Column names and types must match exactly, in any order; a silent cast
    would hide an upstream change.
    """
    have = dict(_describe(found))
    want = dict(_describe(declared))
    if have != want:
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        changed = sorted(c for c in set(want) & set(have) if want[c] != have[c])
        raise SchemaMismatch(
            f"source {name!r} does not match its declared schema: "
            f"missing={missing} extra={extra} changed={[(c, have[c], want[c]) for c in changed]}"
        )


def read_parquet_source(spark: SparkSession, path: str, name: str, validate: bool = True) -> DataFrame:
    """Read one Parquet source with its declared schema (checked against the file footer)."""
    declared = ALL_SCHEMAS[name]
    if validate:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def read_csv_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one CSV source (header row) with its declared schema; bad rows fail the read."""
    declared = ALL_SCHEMAS[name]
    header = spark.read.option("header", True).csv(path).columns
    if sorted(header) != sorted(declared.fieldNames()):
        raise SchemaMismatch(f"source {name!r}: CSV header {header} differs from {declared.fieldNames()}")
    ordered = StructType([declared[c] for c in header])
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .schema(ordered)
        .csv(path)
        .select(*declared.fieldNames())
    )


class RawSources:
    """The twelve raw tables of one snapshot, read lazily from a folder.

    ``fmt`` is ``"parquet"`` (one ``<name>.parquet`` per table) or ``"csv"``
    (one ``<name>.csv`` per table). Tables can also be supplied directly as
    DataFrames, which is how tests and incremental refreshes pass modified
    snapshots.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 tables: dict[str, DataFrame] | None = None, validate: bool = True):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self.validate = validate
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no folder given and table {name!r} not supplied")
        return f"{self.root}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.fmt == "parquet":
                self._tables[name] = read_parquet_source(self.spark, self.path(name), name, self.validate)
            elif self.fmt == "csv":
                self._tables[name] = read_csv_source(self.spark, self.path(name), name)
            else:
                raise ValueError(f"unknown source format {self.fmt!r}")
        return self._tables[name]

    def with_tables(self, **tables: DataFrame) -> "RawSources":
        """A copy of this snapshot with some tables replaced."""
        merged = dict(self._tables)
        merged.update(tables)
        return RawSources(self.spark, self.root, self.fmt, merged, self.validate)

    def names(self) -> Iterable[str]:
        return RAW_SCHEMAS.keys()

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
