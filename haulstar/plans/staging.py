"""Staging: typed, lightly reshaped copies of the raw sources.

Staging is mostly projection and stays lazy; Catalyst prunes the columns a
downstream model does not read straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.plans.geography import folded_city_ids


def driver_full_name():
    """First name, a space, last name; NULL if either part is NULL."""
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def stg_drivers(drivers: DataFrame) -> DataFrame:
    return drivers.select(
        "driver_id", "first_name", "last_name", driver_full_name().alias("driver_full_name"),
        "hire_date", "termination_date", "license_number", "license_state", "date_of_birth",
        "home_terminal", (F.col("employment_status") == "Terminated").alias("is_terminated"),
        "cdl_class", "years_experience",
    )


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id", "customer_name", "customer_type", "credit_terms_days", "primary_freight_type",
        (F.col("account_status") == "Active").alias("is_active"),
        "contract_start_date", "annual_revenue_potential",
    )


def stg_delivery_events(events: DataFrame) -> DataFrame:
    """Delivery events without the free-text location columns."""
    return events.drop("location_city", "location_state")


def _clock(text):
    """'6AM' style text → 'HH:mm:ss' on a 24-hour clock; NULL when it does not parse."""
    return F.date_format(F.try_to_timestamp(text, F.lit("ha")), "HH:mm:ss")


def stg_facilities(facility_regions: DataFrame, cities: DataFrame) -> DataFrame:
    """Facilities resolved to a city id ignoring case, with opening hours split in two.

    Facilities whose city is not found are dropped; ``region_id`` comes from
    the exact-text assignment and stays NULL where that failed.
    """
    lookup = folded_city_ids(cities)
    hours = F.col("operating_hours")
    always = hours == F.lit("24/7")
    start = F.when(always, F.lit("00:00:00")).otherwise(_clock(F.split_part(hours, F.lit("-"), F.lit(1))))
    end = F.when(always, F.lit("00:00:00")).otherwise(_clock(F.split_part(hours, F.lit("-"), F.lit(2))))
    return (
        facility_regions
        .withColumn("city_key", F.lower("city")).withColumn("state_key", F.lower("state"))
        .join(lookup, ["city_key", "state_key"], "inner")
        .select(
            "facility_id", "facility_name", "facility_type", "city_id", "latitude", "longitude",
            "dock_doors", start.alias("operating_hours_start"), end.alias("operating_hours_end"),
            "region_id",
        )
    )


def stg_routes(route_lanes: DataFrame, cities: DataFrame) -> DataFrame:
    """Routes with both end cities resolved to ids ignoring case; unmatched routes dropped.

    The lane comes from exact-text matching, so a route spelled in another
    letter case is kept here with a NULL lane.
    """
    lookup = folded_city_ids(cities)
    o = lookup.select(F.col("city_key").alias("_ock"), F.col("state_key").alias("_osk"),
                      F.col("city_id").alias("origin_city_id"))
    d = lookup.select(F.col("city_key").alias("_dck"), F.col("state_key").alias("_dsk"),
                      F.col("city_id").alias("destination_city_id"))
    return (
        route_lanes
        .withColumn("_ock", F.lower("origin_city")).withColumn("_osk", F.lower("origin_state"))
        .withColumn("_dck", F.lower("destination_city")).withColumn("_dsk", F.lower("destination_state"))
        .join(o, ["_ock", "_osk"], "inner")
        .join(d, ["_dck", "_dsk"], "inner")
        .select(
            "route_id", "origin_city_id", "destination_city_id", "typical_distance_miles",
            "base_rate_per_mile", "fuel_surcharge_rate", "typical_transit_days", "lane_id",
        )
    )


def stg_regions(regions: DataFrame) -> DataFrame:
    return regions.select("region_id", "region_name", "centroid_latitude", "centroid_longitude")


# ------------------------------------------------------------ reference SQL
# Independent DuckDB SQL for the staged facilities and routes, compared with the plans above in tests.

def _hour_sql(part: int) -> str:
    return (f"CASE WHEN f.operating_hours = '24/7' THEN '00:00:00' ELSE strftime(try_strptime("
            f"split_part(f.operating_hours, '-', {part}), '%I%p'), '%H:%M:%S') END")


STG_FACILITIES_SQL = f"""
SELECT f.facility_id, f.facility_name, f.facility_type, c.city_id, f.latitude, f.longitude, f.dock_doors,
       {_hour_sql(1)} AS operating_hours_start,
       {_hour_sql(2)} AS operating_hours_end,
       f.region_id
FROM facility_regions f
JOIN folded_city c ON c.city_key = lower(f.city) AND c.state_key = lower(f.state)
"""

STG_ROUTES_SQL = """
SELECT r.route_id, o.city_id AS origin_city_id, d.city_id AS destination_city_id, r.typical_distance_miles,
       r.base_rate_per_mile, r.fuel_surcharge_rate, r.typical_transit_days, r.lane_id
FROM route_lanes r
JOIN folded_city o ON o.city_key = lower(r.origin_city) AND o.state_key = lower(r.origin_state)
JOIN folded_city d ON d.city_key = lower(r.destination_city) AND d.state_key = lower(r.destination_state)
"""

STAGING_VIEWS = [("stg_facilities", STG_FACILITIES_SQL), ("stg_routes", STG_ROUTES_SQL)]
