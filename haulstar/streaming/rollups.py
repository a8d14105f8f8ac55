"""Streaming rollups: per-trip fuel and per-facility detention kept current as rows arrive.

Each job reads a source as a Structured Streaming file stream with the
source's declared schema. Every micro-batch is summed per key on its own and
stored as one more set of changes. Readers add up the sets, so the stream holds no
state and a batch never touches the rows of keys stored long ago.

Sets are merged now and then: before a batch is stored, the newest sets are
joined into one as long as the next older set has less than twice their rows.
About log2(rows) sets remain, and each row is written again about as often,
however many keys the table holds.

Exactly once: the checkpoint records which files each batch read, and each set
bears the number of the last batch in it. A restart runs an unfinished
batch again on the same input; if its changes were already published, they are
skipped. A batch that stops halfway publishes nothing. No watermark is set, so
late rows count in full.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType, TimestampType

from haulstar.functions.measures import detention_cost
from haulstar.sources.schemas import RAW_SCHEMAS
from haulstar.sources.store import Build, TableStore

BATCH_BYTES = 1 << 30
CHANGES = "changes_to_"


def read_stream(spark: SparkSession, folder: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A file stream of one raw table, oldest files first, about ``batch_bytes`` bytes to a batch.

    The table is every ``<table>*.parquet`` in ``folder``, each a file or a folder of part files.
    """
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder}/{table}*.parquet")
    )


def fuel_totals(purchases: DataFrame) -> DataFrame:
    """Per-trip purchase count, fuel cost and price sums (for the mean) of some purchases."""
    return purchases.filter(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("fuel_stops"),
        F.sum("total_cost").alias("fuel_cost_total"),
        F.sum("price_per_gallon").alias("price_sum"),
        F.count("price_per_gallon").alias("price_count"),
    )


def detention_totals(events: DataFrame) -> DataFrame:
    """Per-facility event counts, detention and latest event time of some events."""
    return events.filter(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(F.col("event_type") == F.lit("Pickup")).alias("total_pickups"),
        F.count_if(F.col("event_type") == F.lit("Delivery")).alias("total_deliveries"),
        F.sum("detention_minutes").alias("total_detention_minutes"),
        F.sum(detention_cost("detention_minutes")).alias("estimated_detention_cost"),
        F.max("actual_datetime").alias("last_event_time"),
    )


def _add_up(sets: list[DataFrame]) -> DataFrame:
    """One row per key (the first column) from several sets of totals: the latest of times, the sum of all else."""
    key, *values = sets[0].schema.fields
    totals = [(F.max if isinstance(f.dataType, (TimestampType, TimestampNTZType)) else F.sum)(f.name).alias(f.name) for f in values]
    return reduce(DataFrame.unionByName, sets).groupBy(key.name).agg(*totals)


def _last_batch(set_name: str) -> int:
    return int(set_name.removeprefix(CHANGES))


def _sets(build: Build | None) -> list[str]:
    """The sets of changes of a build, oldest first."""
    return sorted(build.tables, key=_last_batch) if build else []


def sets_to_merge(rows: list[int]) -> int:
    """How many of the newest sets (row counts, oldest first) to merge, so that each left has twice the rows of all newer ones."""
    merged, total = 0, 0
    for n in reversed(rows):
        if merged and n >= 2 * total:
            break
        merged, total = merged + 1, total + n
    return merged if merged > 1 else 0


def _store_batch(root: str, totals: Callable[[DataFrame], DataFrame]):
    def store_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, root)
        earlier = store.newest([])
        names = _sets(earlier)
        if names and _last_batch(names[-1]) >= batch_id:
            return  # published before the stream could note it
        run = store.new_run()
        merged = sets_to_merge([earlier.tables[name].row_count for name in names])
        kept, newest = names[:len(names) - merged], names[len(names) - merged:]
        run.tables.update({name: earlier.tables[name] for name in kept})
        if newest:
            run.write(newest[-1], _add_up([earlier.read(name) for name in newest]))
        run.write(f"{CHANGES}{batch_id}", totals(batch))
        run.commit()
    return store_batch


def start_rollup(rows: DataFrame, totals: Callable[[DataFrame], DataFrame], root: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that stores the totals of each batch of ``rows`` under ``root``."""
    writer = rows.writeStream.foreachBatch(_store_batch(f"{root}/table", totals)).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _stored_totals(spark: SparkSession, root: str) -> DataFrame:
    build = TableStore(spark, f"{root}/table").build([])
    return _add_up([build.read(name) for name in _sets(build)])


def trip_fuel_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-trip fuel rollup: stops, total cost and plain mean price per gallon."""
    return _stored_totals(spark, root).select(
        "trip_id", "fuel_stops", "fuel_cost_total",
        F.try_divide(F.col("price_sum"), F.col("price_count").cast("double")).alias("fuel_cost_per_gallon_avg"))


def facility_detention_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored per-facility event and detention totals."""
    return _stored_totals(spark, root)


def run_trip_fuel_rollup(spark: SparkSession, folder: str, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process every fuel-purchase file not yet seen under ``root`` and return the stored rollup."""
    start_rollup(read_stream(spark, folder, "fuel_purchases", batch_bytes), fuel_totals, root).awaitTermination()
    return trip_fuel_table(spark, root)


def run_facility_detention(spark: SparkSession, folder: str, root: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Process every delivery-event file not yet seen under ``root`` and return the stored totals."""
    start_rollup(read_stream(spark, folder, "delivery_events", batch_bytes), detention_totals, root).awaitTermination()
    return facility_detention_table(spark, root)
