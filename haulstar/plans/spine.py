"""The trip spine and the per-trip child rollups.

The spine is one wide row per trip: trips joined to their load, route and
lane (inner) and to driver, truck and customer attributes (left). Child
tables (fuel purchases, delivery events) are summed to ``trip_id`` before
they are joined, so a trip never multiplies; the spine with both rollups
is the shared base of the four trip facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.functions.measures import effective_miles, flag_as_int, month_start, ratio, sum_if, total_revenue
from haulstar.plans.sql_text import div, month
from haulstar.plans.staging import driver_full_name

SPINE_COLUMNS = [
    "trip_id", "load_id", "driver_id", "truck_id", "trailer_id", "customer_id", "route_id", "lane_id",
    "origin_city_id", "destination_city_id", "origin_region_id", "destination_region_id", "lane_type",
    "driver_full_name", "cdl_class", "years_experience", "driver_home_terminal", "is_terminated",
    "unit_number", "truck_make", "truck_model_year", "fuel_type", "truck_home_terminal",
    "customer_name", "customer_type", "credit_terms_days", "primary_freight_type", "is_active",
    "annual_revenue_potential", "load_date", "load_type", "weight_lbs", "pieces", "booking_type",
    "load_status", "revenue", "fuel_surcharge", "accessorial_charges", "typical_distance_miles",
    "base_rate_per_mile", "fuel_surcharge_rate", "typical_transit_days", "dispatch_date",
    "dispatch_month", "actual_distance_miles", "actual_duration_hours", "fuel_gallons_used",
    "average_mpg", "idle_time_hours", "trip_status", "total_revenue", "revenue_per_mile",
    "distance_variance_miles",
]

DELIVERY_ROLLUP_COLUMNS = ["deliveries_on_time", "total_deliveries", "pickups_on_time", "total_pickups",
                           "total_detention_minutes"]
FUEL_ROLLUP_COLUMNS = ["fuel_stops", "fuel_cost_total", "fuel_cost_per_gallon_avg"]


def trips_enriched(trips: DataFrame, loads: DataFrame, stg_routes: DataFrame, lanes: DataFrame,
                   drivers: DataFrame, trucks: DataFrame, customers: DataFrame,
                   carried: Sequence[str] = ()) -> DataFrame:
    """One wide row per trip (a repeated trip row stays repeated), with the ``carried`` columns of ``trips`` at its end.

    trips ⋈ loads is the one large-to-large join (shuffled on load_id, a
    unique key). Lanes, routes, drivers, trucks and customers are plain joins:
    Spark broadcasts those whose measured bytes allow it, also while the query
    runs, and splits hot keys of the others.
    """
    load_cols = loads.select(
        "load_id", "customer_id", "route_id", "load_date", "load_type", "weight_lbs", "pieces",
        "booking_type", "load_status", "revenue", "fuel_surcharge", "accessorial_charges")
    route_cols = stg_routes.filter(F.col("lane_id").isNotNull())
    lane_cols = lanes.select("lane_id", "lane_type", "origin_region_id", "destination_region_id")
    driver_cols = drivers.select(
        "driver_id", driver_full_name().alias("driver_full_name"), "cdl_class", "years_experience",
        F.col("home_terminal").alias("driver_home_terminal"),
        (F.col("employment_status") == "Terminated").alias("is_terminated"))
    truck_cols = trucks.select(
        "truck_id", "unit_number", F.col("make").alias("truck_make"),
        F.col("model_year").alias("truck_model_year"), "fuel_type",
        F.col("home_terminal").alias("truck_home_terminal"))
    customer_cols = customers.select(
        "customer_id", "customer_name", "customer_type", "credit_terms_days", "primary_freight_type",
        (F.col("account_status") == "Active").alias("is_active"), "annual_revenue_potential")

    joined = (
        trips.join(load_cols, "load_id", "inner")
        .join(route_cols, "route_id", "inner")
        .join(lane_cols, "lane_id", "inner")
        .join(driver_cols, "driver_id", "left")
        .join(truck_cols, "truck_id", "left")
        .join(customer_cols, "customer_id", "left")
    )
    return (
        joined
        .withColumn("dispatch_month", month_start("dispatch_date"))
        .withColumn("total_revenue", total_revenue())
        .withColumn("revenue_per_mile", ratio("total_revenue", effective_miles()))
        .withColumn("distance_variance_miles",
                    F.col("actual_distance_miles") - F.col("typical_distance_miles"))
        .select(*SPINE_COLUMNS, *carried)
    )


def delivery_rollup(delivery_events: DataFrame) -> DataFrame:
    """Per trip: on-time and total deliveries and pickups, and detention minutes (repeats included)."""
    is_delivery = F.col("event_type") == F.lit("Delivery")
    is_pickup = F.col("event_type") == F.lit("Pickup")
    return (
        delivery_events.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            sum_if(is_delivery, flag_as_int("on_time_flag")).alias("deliveries_on_time"),
            F.count_if(is_delivery).alias("total_deliveries"),
            sum_if(is_pickup, flag_as_int("on_time_flag")).alias("pickups_on_time"),
            F.count_if(is_pickup).alias("total_pickups"),
            F.sum("detention_minutes").alias("total_detention_minutes"),
        )
    )


def fuel_rollup(fuel_purchases: DataFrame, *more: Column) -> DataFrame:
    """Per trip: purchase count, total fuel cost and the plain mean price per gallon, then ``more`` aggregates."""
    return (
        fuel_purchases.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("fuel_stops"),
            F.sum("total_cost").alias("fuel_cost_total"),
            F.avg("price_per_gallon").alias("fuel_cost_per_gallon_avg"),
            *more,
        )
    )


def trip_base(trips: DataFrame, deliveries: DataFrame, fuel: DataFrame, *others: DataFrame) -> DataFrame:
    """The spine with both rollups left-joined on trip_id: the base of every trip fact.

    The rollups meet the trips before loads and master data (``others``, as
    in ``trips_enriched``) widen them, so only narrow rows are shuffled by
    trip_id.
    """
    measured = trips.join(deliveries, "trip_id", "left").join(fuel, "trip_id", "left")
    return trips_enriched(measured, *others, carried=DELIVERY_ROLLUP_COLUMNS + FUEL_ROLLUP_COLUMNS)


# ------------------------------------------------------------ reference SQL
# Independent DuckDB SQL for the spine and rollups, compared with the plans above in tests.

TRIPS_ENRICHED_SQL = f"""
SELECT t.trip_id, t.load_id, t.driver_id, t.truck_id, t.trailer_id, l.customer_id, l.route_id, sr.lane_id,
       sr.origin_city_id, sr.destination_city_id, ln.origin_region_id, ln.destination_region_id, ln.lane_type,
       d.first_name || ' ' || d.last_name AS driver_full_name, d.cdl_class, d.years_experience,
       d.home_terminal AS driver_home_terminal, d.employment_status = 'Terminated' AS is_terminated,
       k.unit_number, k.make AS truck_make, k.model_year AS truck_model_year, k.fuel_type,
       k.home_terminal AS truck_home_terminal,
       c.customer_name, c.customer_type, c.credit_terms_days, c.primary_freight_type,
       c.account_status = 'Active' AS is_active, c.annual_revenue_potential,
       l.load_date, l.load_type, l.weight_lbs, l.pieces, l.booking_type, l.load_status, l.revenue,
       l.fuel_surcharge, l.accessorial_charges,
       sr.typical_distance_miles, sr.base_rate_per_mile, sr.fuel_surcharge_rate, sr.typical_transit_days,
       t.dispatch_date, {month('t.dispatch_date')} AS dispatch_month,
       t.actual_distance_miles, t.actual_duration_hours, t.fuel_gallons_used, t.average_mpg, t.idle_time_hours,
       t.trip_status,
       l.revenue + l.fuel_surcharge + l.accessorial_charges AS total_revenue,
       {div('l.revenue + l.fuel_surcharge + l.accessorial_charges',
            'coalesce(t.actual_distance_miles, sr.typical_distance_miles)')} AS revenue_per_mile,
       t.actual_distance_miles - sr.typical_distance_miles AS distance_variance_miles
FROM trips t
JOIN loads l ON l.load_id = t.load_id
JOIN stg_routes sr ON sr.route_id = l.route_id
JOIN lanes ln ON ln.lane_id = sr.lane_id
LEFT JOIN drivers d ON d.driver_id = t.driver_id
LEFT JOIN trucks k ON k.truck_id = t.truck_id
LEFT JOIN customers c ON c.customer_id = l.customer_id
"""

DELIVERY_ROLLUP_SQL = """
SELECT trip_id,
       CAST(sum(CASE WHEN event_type = 'Delivery' THEN CAST(on_time_flag AS BIGINT) END) AS BIGINT) AS deliveries_on_time,
       count(*) FILTER (WHERE event_type = 'Delivery') AS total_deliveries,
       CAST(sum(CASE WHEN event_type = 'Pickup' THEN CAST(on_time_flag AS BIGINT) END) AS BIGINT) AS pickups_on_time,
       count(*) FILTER (WHERE event_type = 'Pickup') AS total_pickups,
       CAST(sum(detention_minutes) AS BIGINT) AS total_detention_minutes
FROM delivery_events WHERE trip_id IS NOT NULL GROUP BY trip_id
"""

FUEL_ROLLUP_SQL = """
SELECT trip_id, count(*) AS fuel_stops, sum(total_cost) AS fuel_cost_total,
       avg(price_per_gallon) AS fuel_cost_per_gallon_avg
FROM fuel_purchases WHERE trip_id IS NOT NULL GROUP BY trip_id
"""

TRIP_BASE_SQL = """
SELECT s.*, d.deliveries_on_time, d.total_deliveries, d.pickups_on_time, d.total_pickups,
       d.total_detention_minutes, f.fuel_stops, f.fuel_cost_total, f.fuel_cost_per_gallon_avg
FROM trips_enriched s
LEFT JOIN delivery_rollup d ON d.trip_id = s.trip_id
LEFT JOIN fuel_rollup f ON f.trip_id = s.trip_id
"""

SPINE_VIEWS = [
    ("trips_enriched", TRIPS_ENRICHED_SQL), ("delivery_rollup", DELIVERY_ROLLUP_SQL),
    ("fuel_rollup", FUEL_ROLLUP_SQL), ("trip_base", TRIP_BASE_SQL),
]
