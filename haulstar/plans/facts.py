"""Facts: four trip-grain facts, a maintenance-event fact, and monthly and lifetime rollups.

Above trip grain a ratio is a sum over a sum, each sum skipping its own
NULLs; a sum with no non-NULL value is NULL. Every aggregation is a plain
``groupBy().agg()``, so Spark combines partial aggregates map-side before
the shuffle and a hot key (a busy lane, customer or facility) never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.config import OVER_THE_ROAD
from haulstar.functions.measures import (
    days_between,
    detention_cost,
    effective_miles,
    flag_as_int,
    month_start,
    ratio,
    sum_if,
)

# ---------------------------------------------------------------- trip grain

DRIVER_TRIP_COLUMNS = [
    "trip_id", "load_id", "driver_id", "truck_id", "trailer_id", "dispatch_date", "dispatch_month",
    "driver_full_name", "cdl_class", "years_experience", "home_terminal", "actual_distance_miles",
    "actual_duration_hours", "fuel_gallons_used", "average_mpg", "idle_time_hours",
    "typical_distance_miles", "trip_status", "total_revenue", "revenue_per_mile", "deliveries_on_time",
    "total_deliveries", "pickups_on_time", "total_pickups", "total_detention_minutes", "fuel_stops",
    "fuel_cost_total", "fuel_cost_per_gallon_avg", "on_time_delivery_pct", "fuel_cost_per_mile",
    "idle_pct", "estimated_detention_cost",
]

ROUTE_TRIP_COLUMNS = [
    "trip_id", "load_id", "route_id", "lane_id", "origin_city_id", "destination_city_id",
    "origin_region_id", "destination_region_id", "lane_type", "dispatch_date", "dispatch_month",
    "customer_id", "customer_name", "customer_type", "load_type", "weight_lbs", "pieces", "booking_type",
    "load_status", "revenue", "fuel_surcharge", "accessorial_charges", "total_revenue",
    "typical_distance_miles", "base_rate_per_mile", "fuel_surcharge_rate", "typical_transit_days",
    "actual_distance_miles", "actual_duration_hours", "fuel_cost_total", "total_detention_minutes",
    "distance_variance_miles", "net_revenue_after_fuel", "net_revenue_after_fuel_pct",
    "distance_variance_pct", "revenue_per_mile", "mph_avg", "estimated_detention_cost",
]

FLEET_TRIP_COLUMNS = [
    "trip_id", "truck_id", "trailer_id", "driver_id", "dispatch_date", "dispatch_month", "unit_number",
    "make", "model_year", "fuel_type", "truck_home_terminal", "actual_distance_miles",
    "actual_duration_hours", "fuel_gallons_used", "average_mpg", "idle_time_hours",
    "typical_distance_miles", "trip_status", "load_type", "weight_lbs", "total_revenue",
    "fuel_cost_total", "idle_pct", "revenue_per_mile", "fuel_cost_per_mile",
]

CUSTOMER_TRIP_COLUMNS = [
    "trip_id", "load_id", "customer_id", "dispatch_date", "dispatch_month", "load_date", "customer_name",
    "customer_type", "primary_freight_type", "is_active", "credit_terms_days", "annual_revenue_potential",
    "load_type", "weight_lbs", "pieces", "booking_type", "load_status", "trip_status", "route_id",
    "lane_id", "lane_type", "origin_region_id", "destination_region_id", "typical_transit_days",
    "actual_duration_hours", "revenue", "fuel_surcharge", "accessorial_charges", "total_revenue",
    "deliveries_on_time", "total_deliveries", "pickups_on_time", "total_pickups",
    "total_detention_minutes", "on_time_delivery_pct", "accessorial_pct", "vs_typical_transit_hours",
    "estimated_detention_cost",
]


def net_revenue_after_fuel() -> Column:
    """Revenue minus fuel cost; a trip without fuel purchases keeps all its revenue."""
    return F.col("total_revenue") - F.coalesce(F.col("fuel_cost_total"), F.lit(0.0))


def fct_driver_trips(base: DataFrame) -> DataFrame:
    return (
        base.withColumnRenamed("driver_home_terminal", "home_terminal")
        .withColumn("on_time_delivery_pct", ratio("deliveries_on_time", "total_deliveries"))
        .withColumn("fuel_cost_per_mile", ratio("fuel_cost_total", effective_miles()))
        .withColumn("idle_pct", ratio("idle_time_hours", "actual_duration_hours"))
        .withColumn("estimated_detention_cost", detention_cost("total_detention_minutes"))
        .select(*DRIVER_TRIP_COLUMNS)
    )


def fct_route_trips(base: DataFrame) -> DataFrame:
    return (
        base.withColumn("net_revenue_after_fuel", net_revenue_after_fuel())
        .withColumn("net_revenue_after_fuel_pct", ratio("net_revenue_after_fuel", "total_revenue"))
        .withColumn("distance_variance_pct", ratio("distance_variance_miles", "typical_distance_miles"))
        .withColumn("mph_avg", ratio("actual_distance_miles", "actual_duration_hours"))
        .withColumn("estimated_detention_cost", detention_cost("total_detention_minutes"))
        .select(*ROUTE_TRIP_COLUMNS)
    )


def fct_fleet_trips(base: DataFrame) -> DataFrame:
    return (
        base.withColumnRenamed("truck_make", "make").withColumnRenamed("truck_model_year", "model_year")
        .withColumn("idle_pct", ratio("idle_time_hours", "actual_duration_hours"))
        .withColumn("fuel_cost_per_mile", ratio("fuel_cost_total", effective_miles()))
        .select(*FLEET_TRIP_COLUMNS)
    )


def fct_customer_trips(base: DataFrame) -> DataFrame:
    return (
        base.withColumn("on_time_delivery_pct", ratio("deliveries_on_time", "total_deliveries"))
        .withColumn("accessorial_pct", ratio("accessorial_charges", "total_revenue"))
        .withColumn("vs_typical_transit_hours",
                    F.col("actual_duration_hours") - F.lit(24) * F.col("typical_transit_days"))
        .withColumn("estimated_detention_cost", detention_cost("total_detention_minutes"))
        .select(*CUSTOMER_TRIP_COLUMNS)
    )


# ----------------------------------------------------------- shared measures

def _completed(status_col: str) -> Column:
    return F.count_if(F.col(status_col) == F.lit("Completed"))


def _trip_span() -> list[Column]:
    return [F.min("dispatch_date").alias("first_trip_date"), F.max("dispatch_date").alias("last_trip_date")]


def _avg_daily_revenue() -> Column:
    return ratio("total_revenue", days_between("first_trip_date", "last_trip_date"))


def _route_measures() -> dict[str, Column]:
    """The profitability measures that route, lane and lane-month rollups derive from ``route_activity``, by output name."""
    measures = {
        "total_trips": F.sum("trips"),
        "trips_completed": F.sum("trips_completed"),
        "total_revenue": F.sum("total_revenue"),
        "total_fuel_cost": F.sum("fuel_cost_total"),
        "total_net_revenue_after_fuel": F.sum("net_revenue_after_fuel"),
        "net_revenue_after_fuel_pct": ratio(F.sum("net_revenue_after_fuel"), F.sum("total_revenue")),
        "total_weight_lbs": F.sum("weight_lbs"),
        "total_detention_minutes": F.sum("total_detention_minutes"),
        "total_estimated_detention_cost": F.sum("estimated_detention_cost"),
        "revenue_per_mile": ratio(F.sum("total_revenue"), F.sum("effective_miles")),
        "avg_mph": ratio(F.sum("actual_distance_miles"), F.sum("actual_duration_hours")),
        "distance_variance_pct": ratio(F.sum("distance_variance_miles"), F.sum("typical_distance_miles")),
        "route_count": F.count_distinct("route_id"),
    }
    return {name: c.alias(name) for name, c in measures.items()}


_ROUTE_SUMMARY_MEASURES = [
    "total_trips", "trips_completed", "total_revenue", "total_fuel_cost", "total_net_revenue_after_fuel",
    "net_revenue_after_fuel_pct", "total_weight_lbs", "total_detention_minutes",
    "total_estimated_detention_cost", "revenue_per_mile", "avg_mph", "distance_variance_pct",
]


# ------------------------------------------------------------- driver rollups

def fct_driver_monthly(driver_trips: DataFrame) -> DataFrame:
    """Driver performance per month; trips without a driver form their own group per month."""
    return driver_trips.groupBy(
        "driver_id", "driver_full_name", "home_terminal", "cdl_class", "years_experience", "dispatch_month",
    ).agg(
        F.count(F.lit(1)).alias("total_trips"),
        _completed("trip_status").alias("trips_completed"),
        F.sum("actual_distance_miles").alias("total_miles"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("fuel_cost_total").alias("total_fuel_cost"),
        ratio(F.sum("actual_distance_miles"), F.sum("fuel_gallons_used")).alias("avg_mpg"),
        ratio(F.sum("idle_time_hours"), F.sum("actual_duration_hours")).alias("avg_idle_pct"),
        ratio(F.sum("deliveries_on_time"), F.sum("total_deliveries")).alias("on_time_delivery_pct"),
        F.sum("total_detention_minutes").alias("total_detention_minutes"),
        F.sum("estimated_detention_cost").alias("total_estimated_detention_cost"),
        ratio(F.sum("total_revenue"), F.sum(effective_miles())).alias("revenue_per_mile"),
        ratio(F.sum("fuel_cost_total"), F.sum(effective_miles())).alias("fuel_cost_per_mile"),
    )


def fct_drivers_summary(driver_trips: DataFrame) -> DataFrame:
    """Lifetime driver totals; trips without a driver form one group."""
    return driver_trips.groupBy("driver_id").agg(
        *_trip_span(),
        F.count(F.lit(1)).alias("total_trips"),
        _completed("trip_status").alias("trips_completed"),
        F.sum("actual_distance_miles").alias("total_miles"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("fuel_cost_total").alias("total_fuel_cost"),
        ratio(F.sum("actual_distance_miles"), F.sum("fuel_gallons_used")).alias("avg_mpg"),
        F.sum("idle_time_hours").alias("total_idle_hours"),
        ratio(F.sum("deliveries_on_time"), F.sum("total_deliveries")).alias("on_time_delivery_pct"),
        F.sum("total_detention_minutes").alias("total_detention_minutes"),
        F.sum("estimated_detention_cost").alias("total_estimated_detention_cost"),
        ratio(F.sum("total_revenue"), F.sum(effective_miles())).alias("revenue_per_mile"),
    ).withColumn("avg_daily_revenue", _avg_daily_revenue())


# -------------------------------------------------------------- fleet rollups

TRUCK_SUMMARY_COLUMNS = [
    "truck_id", "unit_number", "make", "model_year", "fuel_type", "home_terminal", "acquisition_date",
    "status", "total_trips", "trips_completed", "total_miles", "total_revenue", "total_fuel_cost", "avg_mpg",
    "total_idle_hours", "first_trip_date", "last_trip_date", "days_in_service", "avg_daily_revenue",
]


def fct_trucks_summary(trucks: DataFrame, fleet_trips: DataFrame) -> DataFrame:
    """Every truck with its lifetime totals; idle trucks get NULL measures, counts included."""
    per_truck = fleet_trips.filter(F.col("truck_id").isNotNull()).groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        _completed("trip_status").alias("trips_completed"),
        F.sum("actual_distance_miles").alias("total_miles"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("fuel_cost_total").alias("total_fuel_cost"),
        ratio(F.sum("actual_distance_miles"), F.sum("fuel_gallons_used")).alias("avg_mpg"),
        F.sum("idle_time_hours").alias("total_idle_hours"),
        *_trip_span(),
    )
    return (
        trucks.join(per_truck, "truck_id", "left")
        .withColumn("days_in_service", days_between("first_trip_date", "last_trip_date"))
        .withColumn("avg_daily_revenue", _avg_daily_revenue())
        .select(*TRUCK_SUMMARY_COLUMNS)
    )


MAINTENANCE_COLUMNS = [
    "maintenance_id", "truck_id", "maintenance_date", "maintenance_type", "odometer_reading", "labor_hours",
    "labor_cost", "parts_cost", "total_cost", "downtime_hours", "service_description", "unit_number", "make",
    "model_year", "fuel_type", "home_terminal", "maintenance_month", "cost_per_downtime_hour",
    "opportunity_cost",
]


def fct_truck_maintenance(maintenance_records: DataFrame, trucks: DataFrame,
                          trucks_summary: DataFrame) -> DataFrame:
    """Each service event of a known truck, with cost per downtime hour and revenue lost while down."""
    truck_cols = trucks.select("truck_id", "unit_number", "make", "model_year", "fuel_type", "home_terminal")
    daily = trucks_summary.select("truck_id", "avg_daily_revenue")
    return (
        maintenance_records.join(truck_cols, "truck_id", "inner")
        .join(daily, "truck_id", "left")
        .withColumn("maintenance_month", month_start("maintenance_date"))
        .withColumn("cost_per_downtime_hour", ratio("total_cost", "downtime_hours"))
        .withColumn("opportunity_cost", F.col("avg_daily_revenue") * (F.col("downtime_hours") / F.lit(24.0)))
        .select(*MAINTENANCE_COLUMNS)
    )


FLEET_MONTHLY_COLUMNS = [
    "truck_id", "month", "unit_number", "make", "model_year", "fuel_type", "home_terminal", "total_trips",
    "trips_completed", "total_miles", "total_revenue", "total_fuel_cost", "avg_mpg", "total_idle_hours",
    "maintenance_events", "total_maintenance_cost", "total_downtime_hours", "total_opportunity_cost",
    "total_operating_cost", "revenue_per_mile",
]


def fct_fleet_monthly(fleet_trips: DataFrame, truck_maintenance: DataFrame, trucks: DataFrame) -> DataFrame:
    """Truck usage and cost per month; months with only trips or only maintenance both appear."""
    trip_side = fleet_trips.groupBy("truck_id", F.col("dispatch_month").alias("month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        _completed("trip_status").alias("trips_completed"),
        F.sum("actual_distance_miles").alias("total_miles"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("fuel_cost_total").alias("total_fuel_cost"),
        ratio(F.sum("actual_distance_miles"), F.sum("fuel_gallons_used")).alias("avg_mpg"),
        F.sum("idle_time_hours").alias("total_idle_hours"),
        ratio(F.sum("total_revenue"), F.sum(effective_miles())).alias("revenue_per_mile"),
    )
    maintenance_side = truck_maintenance.groupBy("truck_id", F.col("maintenance_month").alias("month")).agg(
        F.count(F.lit(1)).alias("maintenance_events"),
        F.sum("total_cost").alias("total_maintenance_cost"),
        F.sum("downtime_hours").alias("total_downtime_hours"),
        F.sum("opportunity_cost").alias("total_opportunity_cost"),
    )
    truck_cols = trucks.select("truck_id", "unit_number", "make", "model_year", "fuel_type", "home_terminal")
    return (
        trip_side.join(maintenance_side, ["truck_id", "month"], "full")
        .join(truck_cols, "truck_id", "left")
        .withColumn("total_operating_cost",
                    F.coalesce(F.col("total_fuel_cost"), F.lit(0.0))
                    + F.coalesce(F.col("total_maintenance_cost"), F.lit(0.0)))
        .select(*FLEET_MONTHLY_COLUMNS)
    )


def fct_trailers_summary(fleet_trips: DataFrame, trailers: DataFrame) -> DataFrame:
    """Lifetime totals per trailer; trips count as dry-van or refrigerated by the trailer's type, not the load's."""
    totals = fleet_trips.groupBy("trailer_id").agg(
        *_trip_span(),
        F.count(F.lit(1)).alias("total_trips"),
        _completed("trip_status").alias("trips_completed"),
        F.sum("actual_distance_miles").alias("total_miles"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("weight_lbs").alias("total_weight_lbs"),
        ratio(F.sum("total_revenue"), F.sum(effective_miles())).alias("revenue_per_mile"),
    ).withColumn("avg_daily_revenue", _avg_daily_revenue())
    typed = totals.join(trailers.select("trailer_id", "trailer_type"), "trailer_id", "left")

    def trips_if(kind: str):
        return F.when(F.col("trailer_type") == kind, F.col("total_trips")).otherwise(F.lit(0).cast("long"))

    return typed.select(
        "trailer_id", "first_trip_date", "last_trip_date", "total_trips", "trips_completed", "total_miles",
        "total_revenue", "total_weight_lbs", trips_if("Dry Van").alias("dry_van_trips"),
        trips_if("Refrigerated").alias("refrigerated_trips"), "revenue_per_mile", "avg_daily_revenue")


# ----------------------------------------------------------- customer rollups

def fct_customer_monthly(customer_trips: DataFrame) -> DataFrame:
    return customer_trips.groupBy(
        "customer_id", "customer_name", "customer_type", "primary_freight_type", "is_active",
        "annual_revenue_potential", "dispatch_month",
    ).agg(
        F.count_distinct("load_id").alias("load_count"),
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("accessorial_charges").alias("total_accessorial_charges"),
        ratio(F.sum("accessorial_charges"), F.sum("total_revenue")).alias("accessorial_pct"),
        F.sum("weight_lbs").alias("total_weight_lbs"),
        F.sum("pieces").alias("total_pieces"),
        ratio(F.sum("deliveries_on_time"), F.sum("total_deliveries")).alias("on_time_delivery_pct"),
        F.sum("total_detention_minutes").alias("total_detention_minutes"),
        ratio(F.sum("total_detention_minutes"), F.count(F.lit(1))).alias("avg_detention_per_trip"),
        F.sum("estimated_detention_cost").alias("total_estimated_detention_cost"),
        ratio(F.sum("total_revenue"), F.count(F.lit(1))).alias("avg_revenue_per_trip"),
        ratio(F.sum("total_revenue"), F.col("annual_revenue_potential") / F.lit(12.0))
        .alias("revenue_vs_potential_pct"),
    )


def fct_customers_summary(customer_trips: DataFrame) -> DataFrame:
    """Lifetime customer totals; revenue of all years is set against one year's potential."""
    lifetime = customer_trips.groupBy("customer_id").agg(
        *_trip_span(),
        F.count_distinct("load_id").alias("total_loads"),
        F.count(F.lit(1)).alias("total_trips"),
        _completed("trip_status").alias("trips_completed"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("accessorial_charges").alias("total_accessorial_charges"),
        ratio(F.sum("accessorial_charges"), F.sum("total_revenue")).alias("accessorial_pct"),
        F.sum("weight_lbs").alias("total_weight_lbs"),
        ratio(F.sum("deliveries_on_time"), F.sum("total_deliveries")).alias("on_time_delivery_pct"),
        F.sum("total_detention_minutes").alias("total_detention_minutes"),
        F.sum("estimated_detention_cost").alias("total_estimated_detention_cost"),
        ratio(F.sum("total_revenue"), F.count(F.lit(1))).alias("avg_revenue_per_trip"),
        F.max("annual_revenue_potential").alias("_potential"),
    )
    return (
        lifetime.withColumn("avg_daily_revenue", _avg_daily_revenue())
        .withColumn("revenue_vs_potential_pct", ratio("total_revenue", "_potential"))
        .drop("_potential")
    )


# -------------------------------------------------------------- route rollups

ROUTE_ACTIVITY_KEYS = ["route_id", "lane_id", "origin_region_id", "destination_region_id", "lane_type", "dispatch_month"]
_ROUTE_ACTIVITY_SUMS = [
    "total_revenue", "fuel_cost_total", "net_revenue_after_fuel", "weight_lbs", "total_detention_minutes",
    "estimated_detention_cost", "actual_distance_miles", "actual_duration_hours", "distance_variance_miles",
    "typical_distance_miles",
]


def route_activity(route_trips: DataFrame) -> DataFrame:
    """Trips and summed measures per route, lane and month.

    The rollups and reports on routes, lanes, regions and the whole fleet are
    sums over these rows, so the trip fact is read once and only this small
    table is split into credits or counted for distinct values.
    """
    return route_trips.groupBy(*ROUTE_ACTIVITY_KEYS).agg(
        F.count(F.lit(1)).alias("trips"),
        _completed("load_status").alias("trips_completed"),
        F.min("dispatch_date").alias("first_trip_date"),
        F.max("dispatch_date").alias("last_trip_date"),
        F.sum(effective_miles()).alias("effective_miles"),
        *[F.sum(c).alias(c) for c in _ROUTE_ACTIVITY_SUMS],
    )


def _activity_span() -> list[Column]:
    return [F.min("first_trip_date").alias("first_trip_date"), F.max("last_trip_date").alias("last_trip_date")]


def fct_lane_monthly(activity: DataFrame) -> DataFrame:
    m = _route_measures()
    m["trip_count"] = F.sum("trips").alias("trip_count")
    order = ["trip_count", "trips_completed", "route_count", "total_revenue", "total_fuel_cost",
             "total_net_revenue_after_fuel", "net_revenue_after_fuel_pct", "revenue_per_mile",
             "distance_variance_pct", "avg_mph", "total_weight_lbs", "total_detention_minutes",
             "total_estimated_detention_cost"]
    return activity.groupBy(
        "lane_id", "origin_region_id", "destination_region_id", "lane_type", "dispatch_month",
    ).agg(*[m[n] for n in order])


def fct_routes_summary(activity: DataFrame) -> DataFrame:
    m = _route_measures()
    return activity.groupBy("route_id").agg(*_activity_span(), *[m[n] for n in _ROUTE_SUMMARY_MEASURES])


def fct_lanes_summary(activity: DataFrame) -> DataFrame:
    m = _route_measures()
    return activity.groupBy("lane_id").agg(
        m["route_count"], *_activity_span(), *[m[n] for n in _ROUTE_SUMMARY_MEASURES])


def fct_regions_summary(activity: DataFrame) -> DataFrame:
    """Trips credited to the origin region and, for over-the-road lanes, also to the destination."""
    credits = F.filter(
        F.array(
            F.struct(F.col("origin_region_id").alias("region_id"), F.lit("origin").alias("direction")),
            F.when(F.col("lane_type") == F.lit(OVER_THE_ROAD),
                   F.struct(F.col("destination_region_id").alias("region_id"),
                            F.lit("destination").alias("direction"))),
        ),
        lambda c: c.isNotNull(),
    )
    credited = activity.select(
        "route_id", "lane_id", "trips", "total_revenue", "net_revenue_after_fuel", "total_detention_minutes",
        "estimated_detention_cost", F.explode(credits).alias("credit"),
    ).select("*", F.col("credit.region_id").alias("region_id"), F.col("credit.direction").alias("direction"))
    as_origin = F.col("direction") == F.lit("origin")
    as_destination = F.col("direction") == F.lit("destination")
    return credited.groupBy("region_id").agg(
        F.sum(F.when(as_origin, F.col("trips")).otherwise(0)).alias("total_trips_as_origin"),
        F.sum(F.when(as_destination, F.col("trips")).otherwise(0)).alias("total_trips_as_destination"),
        F.sum("trips").alias("total_trips"),
        sum_if(as_origin, "total_revenue").alias("total_revenue_as_origin"),
        sum_if(as_destination, "total_revenue").alias("total_revenue_as_destination"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("net_revenue_after_fuel").alias("total_net_revenue_after_fuel"),
        ratio(F.sum("net_revenue_after_fuel"), F.sum("total_revenue")).alias("net_revenue_after_fuel_pct"),
        F.sum("total_detention_minutes").alias("total_detention_minutes"),
        F.sum("estimated_detention_cost").alias("total_estimated_detention_cost"),
        F.count_distinct("route_id").alias("unique_routes"),
        F.count_distinct("lane_id").alias("unique_lanes"),
    )


# ------------------------------------------------------------ facility rollup

def fct_facilities_summary(delivery_events: DataFrame, route_trips: DataFrame) -> DataFrame:
    """Facility activity with a per-event detention grace and the revenue of trips passing through.

    The facility-trip bridge is made distinct before it meets the trip fact,
    so a trip with several events at one facility counts its revenue once
    there.
    """
    is_delivery = F.col("event_type") == F.lit("Delivery")
    is_pickup = F.col("event_type") == F.lit("Pickup")
    activity = delivery_events.groupBy("facility_id").agg(
        F.min(F.to_date("actual_datetime")).alias("first_event_date"),
        F.max(F.to_date("actual_datetime")).alias("last_event_date"),
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(is_pickup).alias("total_pickups"),
        F.count_if(is_delivery).alias("total_deliveries"),
        ratio(F.sum(flag_as_int("on_time_flag")), F.count(F.lit(1))).alias("on_time_pct"),
        F.sum("detention_minutes").alias("total_detention_minutes"),
        ratio(F.sum("detention_minutes"), F.count(F.lit(1))).alias("avg_detention_per_event"),
        F.sum(detention_cost("detention_minutes")).alias("estimated_detention_cost"),
        F.count_distinct("load_id").alias("unique_loads"),
        F.count_distinct("trip_id").alias("unique_trips"),
    )
    bridge = (
        delivery_events.select("facility_id", "trip_id")
        .filter(F.col("facility_id").isNotNull() & F.col("trip_id").isNotNull())
        .distinct()
    )
    throughput = (
        bridge.join(route_trips.select("trip_id", "total_revenue", "net_revenue_after_fuel"), "trip_id", "inner")
        .groupBy("facility_id").agg(
            F.sum("total_revenue").alias("revenue_throughput"),
            F.sum("net_revenue_after_fuel").alias("net_revenue_throughput"),
        )
    )
    return activity.join(throughput, "facility_id", "left")
