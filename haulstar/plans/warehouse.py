"""The star schema as one object: every model is a lazily built, memoized DataFrame.

``Warehouse(sources)`` derives everything from the raw sources; reports take
a warehouse and read the tables they need. Models are built once per
warehouse object, so the eight-table trip spine and the two child rollups
are shared by all four trip facts. With ``cache=True`` the cities and the
trip base are persisted (memory, spilling to disk), which pays off when
many reports run in one session; for scheduled builds the tables are
stored instead (see ``haulstar.plans.jobs``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from haulstar.config import resolve_as_of
from haulstar.plans import dimensions as dims
from haulstar.plans import facts, geography, spine, staging
from haulstar.sources.raw import RawSources

# Tables persisted when the warehouse caches: the cities and staged routes and facilities (read by
# every geography model and dimension), the shared trip base, of which the four trip facts are cheap
# projections, and the route activity that all reports on lanes, routes and regions sum.
_CACHED = {"cities", "stg_routes", "stg_facilities", "trip_base", "route_activity"}


class Warehouse:
    def __init__(self, sources: RawSources, as_of: dt.date | str | None = None, cache: bool = False,
                 tables: dict[str, DataFrame] | None = None):
        self.sources = sources
        self.spark = sources.spark
        self.as_of = resolve_as_of(as_of)
        self.cache = cache
        self._built: dict[str, DataFrame] = dict(tables or {})

    def _memo(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._built:
            df = build()
            if self.cache and name in _CACHED:
                # Fill the cache once, before several branches of one plan can race to compute it.
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
                df.count()
            self._built[name] = df
        return self._built[name]

    @classmethod
    def from_store(cls, sources: RawSources, store, as_of: dt.date | str | None = None) -> "Warehouse":
        """A warehouse whose marts are the stored copies of one build, the newest that holds them all.

        Reports then read stored facts (month-partitioned where large)
        instead of recomputing them from the raw sources.
        """
        build = store.build(MARTS + SHARED)
        stored = {name: build.read(name) for name in MARTS + SHARED}
        stored["trips_enriched"] = stored["trip_base"].select(*spine.SPINE_COLUMNS)
        return cls(sources, as_of=as_of, tables=stored)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def substitute(self, name: str, df: DataFrame) -> None:
        """Use ``df`` (typically the stored copy) for a model from now on."""
        old = self._built.get(name)
        if old is not None and self.cache and name in _CACHED:
            old.unpersist()
        self._built[name] = df

    def unpersist(self) -> None:
        for name, df in self._built.items():
            if name in _CACHED:
                df.unpersist()

    # ------------------------------------------------------------ geography
    @property
    def places(self) -> DataFrame:
        return self._memo("places", lambda: geography.kept_places(self.sources.gazetteer))

    @property
    def cities(self) -> DataFrame:
        return self._memo("cities", lambda: geography.cities_from_places(self.places, self.sources.regions))

    @property
    def city_zips_map(self) -> DataFrame:
        return self._memo("city_zips_map", lambda: geography.city_zips_map(self.places))

    @property
    def lanes(self) -> DataFrame:
        return self._memo("lanes", lambda: geography.build_lanes(self.sources.regions))

    @property
    def facility_regions(self) -> DataFrame:
        return self._memo("facility_regions",
                          lambda: geography.assign_facility_regions(self.sources.facilities, self.cities))

    @property
    def route_lanes(self) -> DataFrame:
        return self._memo("route_lanes",
                          lambda: geography.assign_route_lanes(self.sources.routes, self.cities, self.lanes))

    # --------------------------------------------------------------- staging
    @property
    def stg_facilities(self) -> DataFrame:
        return self._memo("stg_facilities", lambda: staging.stg_facilities(self.facility_regions, self.cities))

    @property
    def stg_routes(self) -> DataFrame:
        return self._memo("stg_routes", lambda: staging.stg_routes(self.route_lanes, self.cities))

    # ----------------------------------------------------------------- spine
    @property
    def trips_enriched(self) -> DataFrame:
        s = self.sources
        return self._memo("trips_enriched", lambda: spine.trips_enriched(
            s.trips, s.loads, self.stg_routes, self.lanes, s.drivers, s.trucks, s.customers))

    @property
    def delivery_rollup(self) -> DataFrame:
        return self._memo("delivery_rollup", lambda: spine.delivery_rollup(self.sources.delivery_events))

    @property
    def fuel_rollup(self) -> DataFrame:
        return self._memo("fuel_rollup", lambda: spine.fuel_rollup(self.sources.fuel_purchases))

    @property
    def trip_base(self) -> DataFrame:
        s = self.sources
        return self._memo("trip_base", lambda: spine.trip_base(
            s.trips, self.delivery_rollup, self.fuel_rollup,
            s.loads, self.stg_routes, self.lanes, s.drivers, s.trucks, s.customers))

    # ------------------------------------------------------------ dimensions
    @property
    def dim_drivers(self) -> DataFrame:
        return self._memo("dim_drivers", lambda: dims.dim_drivers(self.sources.drivers, self.as_of))

    @property
    def dim_trucks(self) -> DataFrame:
        return self._memo("dim_trucks", lambda: dims.dim_trucks(self.sources.trucks, self.as_of))

    @property
    def dim_trailers(self) -> DataFrame:
        return self._memo("dim_trailers", lambda: dims.dim_trailers(self.sources.trailers, self.as_of))

    @property
    def dim_customers(self) -> DataFrame:
        return self._memo("dim_customers", lambda: dims.dim_customers(self.sources.customers, self.as_of))

    @property
    def dim_regions(self) -> DataFrame:
        return self._memo("dim_regions", lambda: dims.dim_regions(self.sources.regions))

    @property
    def dim_lanes(self) -> DataFrame:
        return self._memo("dim_lanes", lambda: dims.dim_lanes(self.lanes, self.sources.regions))

    @property
    def dim_facilities(self) -> DataFrame:
        return self._memo("dim_facilities", lambda: dims.dim_facilities(
            self.stg_facilities, self.cities, self.sources.regions))

    @property
    def dim_routes(self) -> DataFrame:
        return self._memo("dim_routes", lambda: dims.dim_routes(
            self.stg_routes, self.lanes, self.cities, self.sources.regions))

    # ----------------------------------------------------------- trip facts
    @property
    def fct_driver_trips(self) -> DataFrame:
        return self._memo("fct_driver_trips", lambda: facts.fct_driver_trips(self.trip_base))

    @property
    def fct_route_trips(self) -> DataFrame:
        return self._memo("fct_route_trips", lambda: facts.fct_route_trips(self.trip_base))

    @property
    def fct_fleet_trips(self) -> DataFrame:
        return self._memo("fct_fleet_trips", lambda: facts.fct_fleet_trips(self.trip_base))

    @property
    def fct_customer_trips(self) -> DataFrame:
        return self._memo("fct_customer_trips", lambda: facts.fct_customer_trips(self.trip_base))

    # ------------------------------------------------------------- rollups
    @property
    def fct_driver_monthly(self) -> DataFrame:
        return self._memo("fct_driver_monthly", lambda: facts.fct_driver_monthly(self.fct_driver_trips))

    @property
    def fct_drivers_summary(self) -> DataFrame:
        return self._memo("fct_drivers_summary", lambda: facts.fct_drivers_summary(self.fct_driver_trips))

    @property
    def fct_trucks_summary(self) -> DataFrame:
        return self._memo("fct_trucks_summary", lambda: facts.fct_trucks_summary(
            self.sources.trucks, self.fct_fleet_trips))

    @property
    def fct_truck_maintenance(self) -> DataFrame:
        return self._memo("fct_truck_maintenance", lambda: facts.fct_truck_maintenance(
            self.sources.maintenance_records, self.sources.trucks, self.fct_trucks_summary))

    @property
    def fct_fleet_monthly(self) -> DataFrame:
        return self._memo("fct_fleet_monthly", lambda: facts.fct_fleet_monthly(
            self.fct_fleet_trips, self.fct_truck_maintenance, self.sources.trucks))

    @property
    def fct_trailers_summary(self) -> DataFrame:
        return self._memo("fct_trailers_summary", lambda: facts.fct_trailers_summary(
            self.fct_fleet_trips, self.sources.trailers))

    @property
    def fct_customer_monthly(self) -> DataFrame:
        return self._memo("fct_customer_monthly", lambda: facts.fct_customer_monthly(self.fct_customer_trips))

    @property
    def fct_customers_summary(self) -> DataFrame:
        return self._memo("fct_customers_summary", lambda: facts.fct_customers_summary(self.fct_customer_trips))

    @property
    def route_activity(self) -> DataFrame:
        return self._memo("route_activity", lambda: facts.route_activity(self.fct_route_trips))

    @property
    def fct_lane_monthly(self) -> DataFrame:
        return self._memo("fct_lane_monthly", lambda: facts.fct_lane_monthly(self.route_activity))

    @property
    def fct_routes_summary(self) -> DataFrame:
        return self._memo("fct_routes_summary", lambda: facts.fct_routes_summary(self.route_activity))

    @property
    def fct_lanes_summary(self) -> DataFrame:
        return self._memo("fct_lanes_summary", lambda: facts.fct_lanes_summary(self.route_activity))

    @property
    def fct_regions_summary(self) -> DataFrame:
        return self._memo("fct_regions_summary", lambda: facts.fct_regions_summary(self.route_activity))

    @property
    def fct_facilities_summary(self) -> DataFrame:
        return self._memo("fct_facilities_summary", lambda: facts.fct_facilities_summary(
            self.sources.delivery_events, self.fct_route_trips))


# The published tables, in an order in which each one needs only earlier ones.
MARTS = [
    "dim_drivers", "dim_trucks", "dim_trailers", "dim_customers", "dim_facilities", "dim_routes", "dim_regions", "dim_lanes",
    "fct_driver_trips", "fct_route_trips", "fct_fleet_trips", "fct_customer_trips",
    "fct_driver_monthly", "fct_lane_monthly", "fct_customer_monthly",
    "fct_drivers_summary", "fct_trucks_summary", "fct_trailers_summary", "fct_customers_summary", "fct_routes_summary",
    "fct_lanes_summary", "fct_facilities_summary", "fct_regions_summary", "fct_truck_maintenance", "fct_fleet_monthly",
]

# Stored beside the marts, since several of them and many reports are derived from these.
SHARED = ["stg_facilities", "stg_routes", "trip_base", "route_activity"]
