"""Refresh of the stored marts after any source changed.

Every build stores a digest of each trip's inputs: the trip itself, its load,
route, lane, driver, truck and customer, and the sums of its fuel purchases and
delivery events. The next refresh digests the current sources again, which
shuffles only ids, hashes and sums, and compares. Only trips whose digest differs
are joined anew, with the sums stored beside the digests, so purchases and events
are summed by trip once in a build. Only the months in which they run or ran are written again, in the
trip base, the trip facts and the monthly rollups; all other months keep their
files. Lifetime summaries are sums over the refreshed facts, and dimensions are
small, so those are made anew.

All tables of a refresh are published together in one build. What was stored
before doesn't matter: without an earlier build, or with one of other sources,
the result is the same. An interrupted refresh leaves the earlier build in
place. Trip ids are never null.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.functions.measures import month_start
from haulstar.plans.spine import DELIVERY_ROLLUP_COLUMNS, FUEL_ROLLUP_COLUMNS, fuel_rollup, trips_enriched
from haulstar.plans.warehouse import MARTS, SHARED, Warehouse
from haulstar.sources.raw import RawSources
from haulstar.sources.store import Build, Run, TableStore, together

log = logging.getLogger("haulstar.refresh")

MONTH = "dispatch_month"
#: What a trip's delivery events and fuel purchases add up to.
TRIP_SUMS = DELIVERY_ROLLUP_COLUMNS + FUEL_ROLLUP_COLUMNS
#: Facts whose rows are rows of the trip base, in other columns.
TRIP_FACTS = ["fct_driver_trips", "fct_route_trips", "fct_fleet_trips", "fct_customer_trips"]
#: Tables that hold the rows of a month in a folder of its own. Each is derived month by month from those of earlier steps.
BY_MONTH = [
    ["trip_base"],
    TRIP_FACTS,
    ["route_activity", "fct_driver_monthly", "fct_customer_monthly"],
    ["fct_lane_monthly"],
]
#: Marts that need other marts which aren't stored by month, in this order.
LAST = ["fct_truck_maintenance", "fct_fleet_monthly"]


def _hash(*columns: str) -> Column:
    """64 bits of a row; NULLs are told apart by their place."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _sum_of_hashes(hashed: Column) -> Column:
    """A digest of many rows that doesn't depend on their order, in which repeats count."""
    low, high = hashed.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(hashed, 32)
    return F.xxhash64(F.sum(low), F.sum(high), F.count(F.lit(1)))


def trip_digests(wh: Warehouse) -> DataFrame:
    """Per trip: its months of dispatch, its ``TRIP_SUMS``, and a digest of all that its rows in the marts derive from.

    Fuel is digested by purchase, since the last digits of a sum of doubles depend on the order of its rows.
    """
    s = wh.sources

    def keyed(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, _hash(*table.columns).alias(f"_{key}"))

    routes = wh.stg_routes.join(wh.lanes, "lane_id", "left")
    loads = s.loads.select("load_id", "route_id", "customer_id", _hash(*s.loads.columns).alias("_load_id"))
    rows = (
        s.trips.select("trip_id", "load_id", "driver_id", "truck_id", month_start("dispatch_date").alias(MONTH),
                       _hash(*s.trips.columns).alias("_trip"))
        .join(loads, "load_id", "left").join(keyed(routes, "route_id"), "route_id", "left")
        .join(keyed(s.drivers, "driver_id"), "driver_id", "left").join(keyed(s.trucks, "truck_id"), "truck_id", "left")
        .join(keyed(s.customers, "customer_id"), "customer_id", "left")
    )
    parts = ["_trip", "_load_id", "_route_id", "_driver_id", "_truck_id", "_customer_id"]
    trips = rows.groupBy("trip_id").agg(F.collect_set(MONTH).alias("months"), _sum_of_hashes(_hash(*parts)).alias("_rows"))
    fuel = fuel_rollup(s.fuel_purchases, _sum_of_hashes(_hash("total_cost", "price_per_gallon")).alias("_fuel"))
    return (trips.join(fuel, "trip_id", "left").join(wh.delivery_rollup, "trip_id", "left")
            .select("trip_id", "months", *TRIP_SUMS, _hash("_rows", "_fuel", *DELIVERY_ROLLUP_COLUMNS).alias("digest")))


def changed_trips(old: DataFrame, new: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Trips that are new, gone or changed between two tables of digests, with all their months and the ``carried`` columns of ``new``."""
    before = old.select("trip_id", F.col("months").alias("_months"), F.col("digest").alias("_digest"))
    none = F.array().cast("array<date>")
    return new.join(before, "trip_id", "full").where(~F.col("digest").eqNullSafe(F.col("_digest"))).select(
        "trip_id", F.array_union(F.coalesce("months", none), F.coalesce("_months", none)).alias("months"), *carried)


def summed_trip_base(wh: Warehouse, digests: DataFrame, how: str = "left") -> DataFrame:
    """The trip base with the sums that ``trip_digests`` holds; an inner join takes only the trips given in ``digests``."""
    s, sums = wh.sources, digests.select("trip_id", *TRIP_SUMS)
    return trips_enriched(s.trips.join(sums, "trip_id", how), s.loads, wh.stg_routes, wh.lanes, s.drivers, s.trucks, s.customers,
                          carried=TRIP_SUMS)


def write_marts(wh: Warehouse, run: Run, earlier: Build | None, names: list[str] = MARTS) -> None:
    """Write the named marts, and what the next refresh needs, into ``run``; take over from ``earlier`` what still holds.

    ``wh`` reads the stored copy of each table from then on.
    """
    shared = run.store.new_run()  # never committed: tables that only this run reads
    wh.substitute("cities", shared.write("cities", wh.cities))
    for name in ("stg_facilities", "stg_routes"):
        wh.substitute(name, run.write(name, wh[name]))
    digests = run.write("trip_digests", trip_digests(wh))

    renewed = Warehouse(wh.sources, as_of=wh.as_of, tables={"trip_base": summed_trip_base(wh, digests)})
    months: list[dt.date] | None = None
    if earlier:
        changed = shared.write("changed_trips", changed_trips(earlier.read("trip_digests"), digests, TRIP_SUMS))
        months = [r[0] for r in changed.select(F.explode("months")).distinct().collect()]
        log.info("%d trips in %d months changed", shared.counts["changed_trips"], len(months))
        fresh = summed_trip_base(wh, changed, "inner")
        stored = earlier.read("trip_base").where(F.col(MONTH).isin(months)).join(changed, "trip_id", "left_anti")
        renewed.substitute("trip_base", stored.unionByName(fresh))

    def by_month(name: str) -> None:
        if months == []:
            run.tables[name], table = earlier.tables[name], earlier.read(name)
        else:
            kept = earlier.tables[name].without(MONTH, months) if earlier else None
            table = run.write(name, renewed[name], partition_by=MONTH, kept=kept,
                              rows_of="trip_base" if name in TRIP_FACTS else None)
        wh.substitute(name, table)
        renewed.substitute(name, table if months is None else table.where(F.col(MONTH).isin(months)))

    def whole(name: str) -> None:
        wh.substitute(name, run.write(name, wh[name]))

    for step in BY_MONTH:
        together(by_month, [name for name in step if name in names or name in SHARED])
    together(whole, [name for name in names if name not in LAST and name not in chain(*BY_MONTH)])
    for name in LAST:
        if name in names:
            whole(name)


def refresh_marts(sources: RawSources, store: TableStore, as_of: dt.date | str | None = None,
                  names: list[str] = MARTS) -> Build:
    """Bring the named marts up to date together; the build that readers get from now on."""
    run = store.new_run()
    write_marts(Warehouse(sources, as_of=as_of), run, store.newest([*names, *SHARED, "trip_digests"]), names)
    run.commit()
    return run


def report_marts(build: Build, names: list[str] = MARTS) -> DataFrame:
    """Rows and total revenue of each mart of a build, and the build's id.

    Revenue is added up in decimals, so marts that hold the same revenue in other groups show the same total.
    """
    def line(name: str) -> DataFrame:
        table = build.tables[name]
        revenue = F.sum(F.col("total_revenue").cast("decimal(28,6)")).cast("double") if "total_revenue" in table.schema.names else F.lit(None).cast("double")
        return build.read(name).agg(revenue.alias("total_revenue")).select(
            F.lit(name).alias("mart_name"), F.lit(table.row_count).cast("long").alias("row_count"), "total_revenue",
            F.lit(build.run_id).alias("build_id"))

    out = line(names[0])
    for name in names[1:]:
        out = out.unionByName(line(name))
    return out
