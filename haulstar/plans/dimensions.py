"""Dimensions: current attributes of drivers, trucks, customers, facilities, routes, regions and lanes.

Year spans are differences of calendar years against an explicit ``as_of``
date, not completed years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.functions.measures import year_span
from haulstar.plans.staging import stg_customers, stg_drivers, stg_regions


def dim_drivers(drivers: DataFrame, as_of: dt.date) -> DataFrame:
    today = F.lit(as_of)
    return stg_drivers(drivers).select(
        "driver_id", "first_name", "last_name", "driver_full_name", "hire_date", "termination_date",
        "license_number", "license_state", "date_of_birth", "home_terminal", "is_terminated", "cdl_class",
        "years_experience",
        year_span(today, "date_of_birth").alias("age"),
        year_span(F.coalesce(F.col("termination_date"), today), "hire_date").alias("tenure_years"),
    )


def dim_trucks(trucks: DataFrame, as_of: dt.date) -> DataFrame:
    return trucks.withColumn("age_years", (F.lit(as_of.year) - F.col("model_year")).cast("long"))


def dim_trailers(trailers: DataFrame, as_of: dt.date) -> DataFrame:
    return trailers.withColumn("age_years", (F.lit(as_of.year) - F.col("model_year")).cast("long"))


def dim_customers(customers: DataFrame, as_of: dt.date) -> DataFrame:
    return stg_customers(customers).withColumn(
        "contract_tenure_years", year_span(F.lit(as_of), "contract_start_date"))


def dim_regions(regions: DataFrame) -> DataFrame:
    return stg_regions(regions)


def dim_lanes(lanes: DataFrame, regions: DataFrame) -> DataFrame:
    """Every lane, used or not, with both region names (regions are k rows, broadcast)."""
    names = regions.select("region_id", "region_name")
    o = F.broadcast(names.select(F.col("region_id").alias("origin_region_id"),
                                 F.col("region_name").alias("origin_region_name")))
    d = F.broadcast(names.select(F.col("region_id").alias("destination_region_id"),
                                 F.col("region_name").alias("destination_region_name")))
    return lanes.join(o, "origin_region_id", "left").join(d, "destination_region_id", "left").select(
        "lane_id", "origin_region_id", "destination_region_id", "lane_type", "origin_region_name",
        "destination_region_name")


def dim_facilities(stg_facilities: DataFrame, cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Staged facilities with the gazetteer's city and state and the region name; no region, no row."""
    city_cols = cities.select("city_id", "city", "state")
    region_cols = F.broadcast(regions.select("region_id", "region_name"))
    return (
        stg_facilities.join(city_cols, "city_id", "inner")
        .join(region_cols, "region_id", "inner")
        .select(
            "facility_id", "facility_name", "facility_type", "city_id", "latitude", "longitude", "dock_doors",
            "operating_hours_start", "operating_hours_end", "region_id", "city", "state", "region_name",
        )
    )


def dim_routes(stg_routes: DataFrame, lanes: DataFrame, cities: DataFrame, regions: DataFrame) -> DataFrame:
    """Staged routes with lane type and both ends' cities and regions; routes without a lane drop out."""
    lane_cols = lanes.select("lane_id", "lane_type", "origin_region_id", "destination_region_id")
    oc = cities.select(F.col("city_id").alias("origin_city_id"), F.col("city").alias("origin_city"),
                       F.col("state").alias("origin_state"))
    dc = cities.select(F.col("city_id").alias("destination_city_id"), F.col("city").alias("destination_city"),
                       F.col("state").alias("destination_state"))
    names = regions.select("region_id", "region_name")
    orn = F.broadcast(names.select(F.col("region_id").alias("origin_region_id"),
                                   F.col("region_name").alias("origin_region_name")))
    drn = F.broadcast(names.select(F.col("region_id").alias("destination_region_id"),
                                   F.col("region_name").alias("destination_region_name")))
    return (
        stg_routes.join(lane_cols, "lane_id", "inner")
        .join(oc, "origin_city_id", "inner")
        .join(dc, "destination_city_id", "inner")
        .join(orn, "origin_region_id", "inner")
        .join(drn, "destination_region_id", "inner")
        .select(
            "route_id", "origin_city_id", "destination_city_id", "typical_distance_miles", "base_rate_per_mile",
            "fuel_surcharge_rate", "typical_transit_days", "lane_id", "lane_type", "origin_city", "origin_state",
            "origin_region_id", "origin_region_name", "destination_city", "destination_state",
            "destination_region_id", "destination_region_name",
        )
    )
