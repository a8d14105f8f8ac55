"""Stored tables in builds that are published as a whole.

A build writes its tables into a new run folder under the store root and, only
after every table is written, a manifest. The manifest names the folders that
hold each table. They may belong to earlier runs: a build that changes a few months of
a table writes these months and names the earlier folders of the others.

Readers open the newest build that has all tables they need, so they never mix
tables of two builds. A build that stops halfway leaves a folder without a
manifest, which nobody reads; a rerun writes a new run. Nothing is overwritten or
deleted: earlier runs stay until an operator's retention policy removes those
that no manifest in use names.

The root should be a shared folder of the cluster (by default a
``haulstar`` folder inside ``spark.sql.warehouse.dir``).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulstar.session import warehouse_dir

T, R = TypeVar("T"), TypeVar("R")
_MANIFEST = "table_name string, run_id string, schema string, parts array<struct<folder: string, row_count: long>>"


def default_root(spark: SparkSession, name: str = "haulstar") -> str:
    return f"{warehouse_dir(spark)}/{name}"


def together(task: Callable[[T], R], items: Iterable[T]) -> list[R]:
    """The results of ``task`` for each item, several at a time, so that small jobs don't wait for each other."""
    with ThreadPoolExecutor(8) as pool:
        return list(pool.map(task, items))


@dataclass(frozen=True)
class StoredTable:
    """Where a build's table lies: its columns, and the rows in each folder (``<run>/<table>`` or one partition of it)."""

    schema: StructType
    parts: dict[str, int]

    @property
    def row_count(self) -> int:
        return sum(self.parts.values())

    def without(self, column: str, values: Iterable) -> dict[str, int]:
        """The folders of all partitions but those of the given values."""
        gone = {_partition(column, v) for v in values}
        return {folder: n for folder, n in self.parts.items() if folder.rsplit("/", 1)[1] not in gone}


def _partition(column: str, value) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


class Build:
    """The tables of one committed run."""

    def __init__(self, store: "TableStore", run_id: str, tables: dict[str, StoredTable]):
        self.store = store
        self.run_id = run_id
        self.tables = tables

    def read(self, name: str) -> DataFrame:
        """A table with its columns in their written order."""
        table, spark = self.tables[name], self.store.spark
        by_run = defaultdict(list)
        for folder in table.parts:
            by_run["/".join(folder.split("/")[:2])].append(f"{self.store.root}/runs/{folder}")
        if not by_run:
            return spark.createDataFrame([], table.schema)
        frames = [spark.read.schema(table.schema).option("basePath", f"{self.store.root}/runs/{run}").parquet(*folders)
                  .select(*table.schema.names) for run, folders in by_run.items()]
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out

    def row_counts(self) -> DataFrame:
        return self.store.spark.createDataFrame(
            [(name, table.row_count) for name, table in self.tables.items()], "table_name string, row_count long")


class Run(Build):
    """A build in progress: tables written under ``<root>/runs/<run_id>/<table>``."""

    def __init__(self, store: "TableStore", run_id: str):
        super().__init__(store, run_id, {})

    def path(self, name: str) -> str:
        return f"{self.store.root}/runs/{self.run_id}/{name}"

    @property
    def counts(self) -> dict[str, int]:
        return {name: table.row_count for name, table in self.tables.items()}

    def write(self, name: str, df: DataFrame, partition_by: str | None = None,
              kept: dict[str, int] | None = None, rows_of: str | None = None) -> DataFrame:
        """Write one table of this run (the folder is new, so nothing is replaced) and read it back.

        ``kept`` names folders of earlier runs that belong to the table too.
        Rows of one partition meet before they are written, else every task
        writes a file for each. ``rows_of`` names a table of this run, stored by the
        same column, of which these are the rows in other columns, read without a
        shuffle; so they are together already, and each partition holds as many.
        Rows are counted as they are written; those of other partitions are counted from the files.
        """
        folder, counted = f"{self.run_id}/{name}", Observation()
        frame = df.hint("rebalance", partition_by) if partition_by and not rows_of else df.observe(
            counted, F.count(F.lit(1)).alias("rows"))
        writer = frame.write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(self.path(name))
        if not partition_by:
            parts = {folder: counted.get["rows"]}
        else:
            source = f"{self.run_id}/{rows_of}/"
            parts = {f.replace(source, f"{folder}/"): n for f, n in self.tables[rows_of].parts.items() if f.startswith(source)} if rows_of else {}
            if not rows_of or sum(parts.values()) != counted.get["rows"]:  # else no row of that table was left out
                parts = self._count_partitions(name, df.schema, partition_by)
        self.tables[name] = StoredTable(df.schema, {**(kept or {}), **parts})
        return self.read(name)

    def _count_partitions(self, name: str, schema: StructType, column: str) -> dict[str, int]:
        folder = f"{self.run_id}/{name}"
        self.tables[name] = StoredTable(schema, {folder: 0})
        try:
            found = self.read(name).groupBy(column).count().collect()
        except AnalysisException:  # no rows, so no partition
            found = []
        return {f"{folder}/{_partition(column, value)}": n for value, n in found}

    def commit(self) -> DataFrame:
        """Publish the run: write its manifest, making its tables the current ones."""
        rows = [(name, self.run_id, table.schema.json(), list(table.parts.items())) for name, table in self.tables.items()]
        manifest = self.store.spark.createDataFrame(rows, _MANIFEST)
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{self.store.root}/manifests/{self.run_id}")
        return self.row_counts()


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    def new_run(self) -> Run:
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return Run(self, f"{stamp}-{uuid.uuid4().hex[:8]}")

    def runs(self) -> list[str]:
        """Committed runs, newest first. Only the folder is listed; no manifest is read."""
        try:
            files = self.spark.read.format("binaryFile").load(f"{self.root}/manifests/*/part-*").select("path")
        except AnalysisException:
            return []
        return sorted({r["path"].rsplit("/", 2)[1] for r in files.collect()}, reverse=True)

    def newest(self, names: Iterable[str]) -> Build | None:
        """The newest build that holds all the given tables, or none."""
        wanted = set(names)
        for run_id in self.runs():
            rows = self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/manifests/{run_id}").collect()
            if wanted <= {r["table_name"] for r in rows}:
                return Build(self, run_id, {r["table_name"]: StoredTable(
                    StructType.fromJson(json.loads(r["schema"])), {p["folder"]: p["row_count"] for p in r["parts"]}) for r in rows})
        return None

    def build(self, names: Iterable[str]) -> Build:
        """As ``newest``, but a KeyError if there is none."""
        names = list(names)
        found = self.newest(names)
        if found is None:
            raise KeyError(f"no committed build under {self.root} holds {names}")
        return found

    def read(self, name: str) -> DataFrame:
        """The newest committed copy of one table. Take tables that must fit together from one ``build``."""
        return self.build([name]).read(name)
