"""Runnable queries: each takes a SparkSession and a folder of raw source tables.

These are the functions a scheduler or notebook calls. Each one opens the
folder as a snapshot of raw sources, builds the warehouse lazily (one per
session and folder, so several reports share the same plans) and returns
the report's DataFrame without collecting it. Ages and tenures use today's
date.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from haulstar.plans import clustering, dashboard, geography, jobs
from haulstar.plans.reports import (
    audit,
    customers,
    drivers,
    executive,
    facilities,
    fleet,
    operations,
    planning,
    routes,
    safety,
    usage,
)
from haulstar.plans.warehouse import MARTS, Warehouse
from haulstar.sources.raw import RawSources
from haulstar.sources.store import TableStore, default_root
from haulstar.streaming import rollups

_WAREHOUSES: dict[tuple[str, str, dt.date], Warehouse] = {}


def warehouse(spark: SparkSession, sf_dir: str, cache: bool = False) -> Warehouse:
    """The warehouse over the Parquet sources in ``sf_dir``, shared within a session and day.

    ``cache`` applies when the warehouse is first opened: it then persists the
    shared tables, which pays off when many queries run in one session.
    """
    key = (spark.sparkContext.applicationId, sf_dir.rstrip("/"), dt.date.today())
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse(RawSources(spark, sf_dir), cache=cache)
    return _WAREHOUSES[key]


def store_for(spark: SparkSession, sf_dir: str, job: str) -> TableStore:
    """The table store of one job over one snapshot folder, inside the session's warehouse folder."""
    folder = sf_dir.rstrip("/")
    tag = f"{os.path.basename(folder)}-{hashlib.sha1(folder.encode()).hexdigest()[:8]}"
    return TableStore(spark, f"{default_root(spark)}/{tag}/{job}")


# ----------------------------------------------------------------------- jobs

def ingest_raw_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store every raw source with its declared schema; row counts per source and in total."""
    return jobs.ingest_raw_sources(RawSources(spark, sf_dir), store_for(spark, sf_dir, "raw"))


def validate_raw_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniqueness, not-null, accepted-values and foreign-key checks of the raw sources."""
    return jobs.validate_raw_sources(RawSources(spark, sf_dir))


def list_source_offenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every value of the raw sources that fails one of these checks, with the number of rows that hold it."""
    return jobs.list_source_offenders(RawSources(spark, sf_dir))


def build_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the whole star schema; one row per stored table with its row count."""
    return jobs.build_star_schema(RawSources(spark, sf_dir), store_for(spark, sf_dir, "star"))


def publish_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the stored marts as SQL views (building them first if no build is stored)."""
    store = store_for(spark, sf_dir, "star")
    if store.newest(MARTS) is None:
        jobs.build_star_schema(RawSources(spark, sf_dir), store)
    return jobs.publish_marts(spark, store)


def build_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the marts, then store every dashboard report from them; one row per report with its row count."""
    sources, marts, today = RawSources(spark, sf_dir), store_for(spark, sf_dir, "star"), dt.date.today()
    jobs.build_star_schema(sources, marts, as_of=today)
    return dashboard.build_dashboard(Warehouse.from_store(sources, marts, as_of=today), store_for(spark, sf_dir, "dashboard"))


def build_geography(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store cities, ZIP codes, lanes and assigned facilities and routes; returns the cities."""
    return jobs.build_geography(RawSources(spark, sf_dir), store_for(spark, sf_dir, "geography"))


# ------------------------------------------------------------------ geography

def build_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).cities


def city_zips_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).city_zips_map


def build_lanes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).lanes


def assign_facility_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).facility_regions


def assign_route_lanes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return warehouse(spark, sf_dir).route_lanes


def assignment_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return geography.assignment_coverage(wh.facility_regions, wh.route_lanes)


def unassigned_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return geography.unassigned_routes(warehouse(spark, sf_dir).route_lanes)


def assign_nearest_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Facilities with coordinates → nearest region centroid and its distance in degrees."""
    wh = warehouse(spark, sf_dir)
    return geography.assign_points_to_regions(wh.sources.facilities, "facility_id", "latitude", "longitude",
                                              wh.sources.regions)


# -------------------------------------------------------- staging, dims, facts

def _opened(spark: SparkSession, sf_dir: str, store: str | None) -> Warehouse:
    """The warehouse over raw sources, or over the marts of a table store if its folder is given."""
    if store is None:
        return warehouse(spark, sf_dir)
    return Warehouse.from_store(RawSources(spark, sf_dir), TableStore(spark, store))


def _table(name: str):
    def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
        return _opened(spark, sf_dir, store)[name]
    run.__name__ = name
    run.__doc__ = f"The {name} table built from the raw sources in ``sf_dir``."
    return run


stg_facilities = _table("stg_facilities")
stg_routes = _table("stg_routes")
trips_enriched = _table("trips_enriched")
dim_drivers = _table("dim_drivers")
dim_trucks = _table("dim_trucks")
dim_customers = _table("dim_customers")
dim_facilities = _table("dim_facilities")
dim_routes = _table("dim_routes")
dim_regions = _table("dim_regions")
dim_lanes = _table("dim_lanes")
fct_driver_trips = _table("fct_driver_trips")
fct_route_trips = _table("fct_route_trips")
fct_fleet_trips = _table("fct_fleet_trips")
fct_customer_trips = _table("fct_customer_trips")
fct_truck_maintenance = _table("fct_truck_maintenance")
fct_driver_monthly = _table("fct_driver_monthly")
fct_lane_monthly = _table("fct_lane_monthly")
fct_fleet_monthly = _table("fct_fleet_monthly")
fct_customer_monthly = _table("fct_customer_monthly")
fct_drivers_summary = _table("fct_drivers_summary")
fct_trucks_summary = _table("fct_trucks_summary")
fct_trailers_summary = _table("fct_trailers_summary")
dim_trailers = _table("dim_trailers")
fct_customers_summary = _table("fct_customers_summary")
fct_routes_summary = _table("fct_routes_summary")
fct_lanes_summary = _table("fct_lanes_summary")
fct_facilities_summary = _table("fct_facilities_summary")
fct_regions_summary = _table("fct_regions_summary")


def stg_trailers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trailers with their declared types, stored as a table; returns the stored rows."""
    return store_for(spark, sf_dir, "staging").new_run().write("stg_trailers", RawSources(spark, sf_dir).trailers)


def stg_safety_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Safety incidents with their declared types."""
    return RawSources(spark, sf_dir).safety_incidents


def stg_monthly_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The carrier's monthly exports of drivers and trucks in one table; measures of the other kind are NULL."""
    sources = RawSources(spark, sf_dir)
    return sources.driver_monthly_metrics.unionByName(sources.truck_utilization_metrics, allowMissingColumns=True)


# -------------------------------------------------------------------- reports

def _report(fn):
    def run(spark: SparkSession, sf_dir: str, store: str | None = None, **parameters) -> DataFrame:
        return fn(_opened(spark, sf_dir, store), **parameters)
    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


kpi_summary = _report(executive.kpi_summary)
monthly_revenue = _report(executive.monthly_revenue)
region_revenue = _report(executive.region_revenue)
top_lanes = _report(executive.top_lanes)

driver_rankings = _report(drivers.driver_rankings)
terminal_comparison = _report(drivers.terminal_comparison)
driver_monthly_trend = _report(drivers.driver_monthly_trend)
driver_list = _report(drivers.driver_list)
driver_summary = _report(drivers.driver_summary)
driver_monthly = _report(drivers.driver_monthly)
fleet_averages = _report(drivers.fleet_averages)
driver_peer_comparison = _report(drivers.driver_peer_comparison)
mpg_distribution = _report(drivers.mpg_distribution)

truck_rankings = _report(fleet.truck_rankings)
make_analysis = _report(fleet.make_analysis)
age_mpg = _report(fleet.age_mpg)
truck_list = _report(fleet.truck_list)
truck_summary = _report(fleet.truck_summary)
truck_monthly = _report(fleet.truck_monthly)
maintenance_log = _report(fleet.maintenance_log)
maintenance_monthly_cost = _report(fleet.maintenance_monthly_cost)
maintenance_cost_by_type = _report(fleet.maintenance_cost_by_type)
age_maintenance = _report(fleet.age_maintenance)
top_trucks_by_spend = _report(fleet.top_trucks_by_spend)
maintenance_cost_per_mile = _report(fleet.maintenance_cost_per_mile)

trailer_rankings = _report(fleet.trailer_rankings)
trailer_type_revenue = _report(fleet.trailer_type_revenue)

driver_safety_record = _report(safety.driver_safety_record)
incident_by_terminal = _report(safety.incident_by_terminal)

fuel_balance = _report(usage.fuel_balance)
dock_congestion = _report(usage.dock_congestion)

trips_left_out = _report(audit.trips_left_out)
reconcile_monthly_metrics = _report(audit.reconcile_monthly_metrics)

lane_rankings = _report(routes.lane_rankings)
lane_type_monthly = _report(routes.lane_type_monthly)
route_summary = _report(routes.route_summary)
region_summary = _report(routes.region_summary)
region_summary_all = _report(routes.region_summary_all)
od_matrix = _report(routes.od_matrix)
od_margins = _report(routes.od_margins)
od_pivot = _report(routes.od_pivot)
region_monthly = _report(routes.region_monthly)
top_regions_monthly = _report(routes.top_regions_monthly)
top_detention_lanes = _report(routes.top_detention_lanes)
fuel_cost_by_route = _report(routes.fuel_cost_by_route)
seasonal_load_volume = _report(routes.seasonal_load_volume)
empty_truck_moves = _report(planning.empty_truck_moves)
forecast_lane_trips = _report(planning.forecast_lane_trips)

customer_rankings = _report(customers.customer_rankings)
customer_type_segmentation = _report(customers.customer_type_segmentation)
under_potential = _report(customers.under_potential)
customer_list = _report(customers.customer_list)
customer_summary = _report(customers.customer_summary)
customer_monthly = _report(customers.customer_monthly)
customer_peer_comparison = _report(customers.customer_peer_comparison)
fleet_margin = _report(customers.fleet_margin)
customer_profitability = _report(customers.customer_profitability)
profitability_kpis = _report(customers.profitability_kpis)
renegotiation_candidates = _report(customers.renegotiation_candidates)
worst5_monthly = _report(customers.worst5_monthly)

facility_rankings = _report(facilities.facility_rankings)
detention_hotspots = _report(facilities.detention_hotspots)
detention_by_type = _report(facilities.detention_by_type)
throughput_by_region = _report(facilities.throughput_by_region)
escalation_candidates = _report(facilities.escalation_candidates)
approx_facility_reach = _report(facilities.approx_facility_reach)

monthly_detention = _report(operations.monthly_detention)
fleet_mpg_trend = _report(operations.fleet_mpg_trend)
fleet_idle_trend = _report(operations.fleet_idle_trend)


# ----------------------------------------------------------- region discovery

def _weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = warehouse(spark, sf_dir)
    return clustering.city_weights(wh.cities, wh.sources.facilities)


def city_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clustering weight of every city from population, facility count and rank."""
    return _weights(spark, sf_dir)


def facility_city_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cities with facilities, heaviest first."""
    return clustering.facility_city_weights(_weights(spark, sf_dir))


def cluster_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every city in one of 15 weighted k-means clusters (best of 20 starts)."""
    return clustering.cluster_cities(_weights(spark, sf_dir), warehouse(spark, sf_dir).cities)


def cluster_inertia_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted inertia of the best clustering for k = 12 to 15."""
    return clustering.cluster_inertia_sweep(_weights(spark, sf_dir), warehouse(spark, sf_dir).cities)


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """City count, weighted centre and three heaviest cities of each region."""
    wh = warehouse(spark, sf_dir)
    return clustering.cluster_profiles(wh.cities, _weights(spark, sf_dir))


def discover_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Discover 15 regions and write them as a CSV file for the region loader; returns the regions.

    The file goes to a new folder of the snapshot's ``regions`` store; the
    returned rows are those read back through the region loader, plus the
    city counts.
    """
    wh = warehouse(spark, sf_dir)
    regions = clustering.discover_regions(_weights(spark, sf_dir), wh.cities).checkpoint()
    store = store_for(spark, sf_dir, "regions")
    run = store.new_run()
    clustering.export_regions_csv(regions, run.path("regions_csv"))
    loaded = clustering.load_regions_csv(spark, run.path("regions_csv"))
    return loaded.join(regions.select("region_id", "city_count"), "region_id").select(
        "region_id", "region_name", "centroid_latitude", "centroid_longitude", "city_count", "top_cities")


def redraw_regions(spark: SparkSession, sf_dir: str, k: int = 15, starts: int = 20) -> DataFrame:
    """Freight, cities and facilities that k newly discovered regions would have in place of the given ones."""
    wh = warehouse(spark, sf_dir)
    run = store_for(spark, sf_dir, "redrawn_regions").new_run()
    clustering.export_regions_csv(clustering.discover_regions(_weights(spark, sf_dir), wh.cities, k, starts), run.path("regions_csv"))
    redrawn = Warehouse(wh.sources.with_tables(regions=clustering.load_regions_csv(spark, run.path("regions_csv"))), as_of=wh.as_of)
    return routes.region_freight(redrawn)


# ------------------------------------------------------------------ streaming

def stream_trip_fuel_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the fuel purchases of ``sf_dir`` into the stored per-trip fuel rollup and return it."""
    return rollups.run_trip_fuel_rollup(spark, sf_dir, store_for(spark, sf_dir, "stream_trip_fuel").root)


def stream_facility_detention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the delivery events of ``sf_dir`` into the stored per-facility detention totals and return them."""
    return rollups.run_facility_detention(spark, sf_dir, store_for(spark, sf_dir, "stream_facility_detention").root)
