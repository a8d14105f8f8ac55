"""Audits: trips that never reach the marts, and the carrier's own monthly exports against the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.functions.measures import ratio, total_revenue
from haulstar.plans.warehouse import Warehouse


def trips_left_out(wh: Warehouse) -> DataFrame:
    """Every raw trip row without a row in the spine, with the first reason that applies and its load's revenue."""
    loads = wh.sources.loads.select("load_id", "route_id", total_revenue().alias("total_revenue"), F.lit(True).alias("_load"))
    known = wh.sources.routes.select("route_id", F.lit(True).alias("_route"))
    staged = wh.stg_routes.select("route_id", F.lit(True).alias("_staged"), "lane_id")
    reason = (F.when(F.col("_load").isNull(), "unknown_load").when(F.col("_route").isNull(), "unknown_route")
              .when(F.col("_staged").isNull(), "unmatched_city").when(F.col("lane_id").isNull(), "no_lane"))
    return (
        wh.sources.trips.select("trip_id", "load_id", "dispatch_date")
        .join(loads, "load_id", "left").join(known, "route_id", "left").join(staged, "route_id", "left")
        .withColumn("reason", reason).filter(F.col("reason").isNotNull())
        .select("trip_id", "load_id", "dispatch_date", "route_id", "total_revenue", "reason")
    )


def _against(source: str, export: DataFrame, mart: DataFrame, entity: str) -> DataFrame:
    reported = export.dropDuplicates([entity, "month"]).select(
        F.col(entity).alias("entity_id"), "month", F.col("trips_completed").alias("reported_trips"),
        F.col("total_miles").alias("reported_miles"), F.col("total_revenue").alias("reported_revenue"))
    found = mart.filter(F.col(entity).isNotNull()).select(
        F.col(entity).alias("entity_id"), "month", F.col("trips_completed").alias("mart_trips"),
        F.col("total_miles").alias("mart_miles"), F.col("total_revenue").alias("mart_revenue"))
    return reported.join(found, ["entity_id", "month"], "full").select(
        F.lit(source).alias("source"), "entity_id", "month", "reported_trips", "mart_trips", "reported_miles", "mart_miles",
        "reported_revenue", "mart_revenue", (F.col("reported_trips") - F.col("mart_trips")).alias("trips_difference"),
        (F.col("reported_miles") - F.col("mart_miles")).alias("miles_difference"),
        ratio("reported_revenue", "mart_revenue").alias("revenue_ratio"))


def reconcile_monthly_metrics(wh: Warehouse) -> DataFrame:
    """The exported months of every driver and truck beside the marts' months, with their differences."""
    drivers = wh.fct_driver_monthly.withColumnRenamed("dispatch_month", "month")
    return _against("driver", wh.sources.driver_monthly_metrics, drivers, "driver_id").unionByName(
        _against("truck", wh.sources.truck_utilization_metrics, wh.fct_fleet_monthly, "truck_id"))


_RECONCILED = """SELECT '{source}' AS source, coalesce(r.{id}, m.{id}) AS entity_id, coalesce(r.month, m.month) AS month,
       r.trips_completed AS reported_trips, m.trips_completed AS mart_trips, r.total_miles AS reported_miles,
       m.total_miles AS mart_miles, r.total_revenue AS reported_revenue, m.total_revenue AS mart_revenue,
       r.trips_completed - m.trips_completed AS trips_difference, r.total_miles - m.total_miles AS miles_difference,
       r.total_revenue / nullif(m.total_revenue, 0) AS revenue_ratio
FROM (SELECT DISTINCT * FROM {export}) r
FULL JOIN (SELECT {id}, {month} AS month, trips_completed, total_miles, total_revenue FROM {mart} WHERE {id} IS NOT NULL) m
  ON m.{id} = r.{id} AND m.month = r.month"""

AUDIT_SQL = {
    "trips_left_out": """
        SELECT t.trip_id, t.load_id, t.dispatch_date, l.route_id, l.revenue + l.fuel_surcharge + l.accessorial_charges AS total_revenue,
               CASE WHEN l.load_id IS NULL THEN 'unknown_load'
                    WHEN l.route_id IS NULL OR l.route_id NOT IN (SELECT route_id FROM routes) THEN 'unknown_route'
                    WHEN l.route_id NOT IN (SELECT route_id FROM stg_routes) THEN 'unmatched_city' ELSE 'no_lane' END AS reason
        FROM trips t LEFT JOIN loads l ON l.load_id = t.load_id
        WHERE l.route_id IS NULL OR l.route_id NOT IN (SELECT route_id FROM stg_routes WHERE lane_id IS NOT NULL)""",
    "reconcile_monthly_metrics": " UNION ALL ".join([
        _RECONCILED.format(source="driver", id="driver_id", month="dispatch_month", export="driver_monthly_metrics", mart="fct_driver_monthly"),
        _RECONCILED.format(source="truck", id="truck_id", month="month", export="truck_utilization_metrics", mart="fct_fleet_monthly")]),
}
