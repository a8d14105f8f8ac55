"""Routes, lanes and regions: rankings, origin-destination flows, regional trends and fuel burn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.functions.measures import effective_miles, month_start, ratio
from haulstar.plans.reports.common import top
from haulstar.plans.warehouse import Warehouse

_REGION_SUMMARY_COLUMNS = [
    "region_name", "total_trips_as_origin", "total_trips_as_destination", "total_trips", "total_revenue",
    "total_revenue_as_origin", "total_revenue_as_destination", "net_revenue_after_fuel_pct", "unique_routes",
    "unique_lanes",
]


def _lanes_named(wh: Warehouse) -> DataFrame:
    """Lane summaries with both region names and the lane type (lanes are k² rows, broadcast)."""
    return wh.fct_lanes_summary.join(wh.dim_lanes, "lane_id", "inner")


def lane_rankings(wh: Warehouse) -> DataFrame:
    """Lanes with trips by revenue, with region names, margin, revenue per mile, variance and detention."""
    return (
        _lanes_named(wh)
        .orderBy(F.desc_nulls_last("total_revenue"), "lane_id")
        .select("lane_id", "origin_region_name", "destination_region_name", "lane_type", "total_trips",
                "total_revenue", "net_revenue_after_fuel_pct", "revenue_per_mile", "distance_variance_pct",
                "total_detention_minutes")
    )


def lane_type_monthly(wh: Warehouse) -> DataFrame:
    """Local against over-the-road freight per month, recomputed from the lane-month fact."""
    return (
        wh.fct_lane_monthly.groupBy("dispatch_month", "lane_type").agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_net_revenue_after_fuel").alias("net_revenue_after_fuel"),
            ratio(F.sum("total_net_revenue_after_fuel"), F.sum("total_revenue")).alias("net_revenue_after_fuel_pct"),
            F.sum("trip_count").alias("trips"),
        )
        .orderBy("dispatch_month", F.asc_nulls_last("lane_type"))
    )


def route_summary(wh: Warehouse) -> DataFrame:
    """Routes by revenue with margin, revenue per mile, speed and distance variance."""
    return (
        wh.fct_routes_summary
        .orderBy(F.desc_nulls_last("total_revenue"), "route_id")
        .select("route_id", "total_trips", "total_revenue", "net_revenue_after_fuel_pct", "revenue_per_mile",
                "avg_mph", "distance_variance_pct")
    )


def region_summary(wh: Warehouse) -> DataFrame:
    """Regions with trips: origin and destination credits, margin, routes and lanes, largest first."""
    return (
        wh.fct_regions_summary.join(F.broadcast(wh.dim_regions), "region_id", "inner")
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("region_name"))
        .select(*_REGION_SUMMARY_COLUMNS)
    )


def region_summary_all(wh: Warehouse) -> DataFrame:
    """The region summary with regions without trips added as zero rows (margin NULL)."""
    summary = wh.fct_regions_summary.withColumn("_has_trips", F.lit(True))
    joined = wh.dim_regions.join(summary, "region_id", "left")
    absent = F.col("_has_trips").isNull()

    def zero_if_absent(c: str, zero):
        return F.when(absent, F.lit(zero)).otherwise(F.col(c)).alias(c)

    return (
        joined.select(
            "region_name",
            *[zero_if_absent(c, 0) for c in ("total_trips_as_origin", "total_trips_as_destination", "total_trips")],
            *[zero_if_absent(c, 0.0) for c in ("total_revenue", "total_revenue_as_origin",
                                               "total_revenue_as_destination")],
            "net_revenue_after_fuel_pct",
            *[zero_if_absent(c, 0) for c in ("unique_routes", "unique_lanes")],
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("region_name"))
    )


def _od_matrix(wh: Warehouse) -> DataFrame:
    names = wh.dim_regions.select("region_id", "region_name")
    origin = F.broadcast(names.select(F.col("region_id").alias("origin_region_id"),
                                      F.col("region_name").alias("origin_region")))
    dest = F.broadcast(names.select(F.col("region_id").alias("destination_region_id"),
                                    F.col("region_name").alias("dest_region")))
    return (
        wh.route_activity.join(origin, "origin_region_id", "inner").join(dest, "destination_region_id", "inner")
        .groupBy("origin_region", "dest_region").agg(
            F.sum("trips").alias("trips"),
            F.sum("total_revenue").alias("revenue"),
            ratio(F.sum("net_revenue_after_fuel"), F.sum("total_revenue")).alias("margin_pct"),
        )
    )


def od_matrix(wh: Warehouse) -> DataFrame:
    """Trips, revenue and margin between each pair of origin and destination region names (long form)."""
    return _od_matrix(wh).orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("origin_region"),
                                  F.asc_nulls_last("dest_region"))


def od_margins(wh: Warehouse) -> DataFrame:
    """Region pairs from the thinnest margin after fuel upward."""
    return (
        _od_matrix(wh).select("origin_region", "dest_region", "trips", "margin_pct")
        .orderBy(F.asc_nulls_last("margin_pct"), F.asc_nulls_last("origin_region"), F.asc_nulls_last("dest_region"))
    )


def pivot_column_name(region_name: str) -> str:
    """A destination column name: the region name lower-cased, spaces as underscores."""
    return region_name.lower().replace(" ", "_") or "unnamed"


def od_pivot(wh: Warehouse, measure: str = "revenue") -> DataFrame:
    """Origin-by-destination grid: one row per origin region, one column per region of the region table.

    The pivot values are the region names, read from the region table (k
    rows, so a bounded list); naming them up front spares Spark a pass to
    discover them.
    """
    if measure not in ("revenue", "trips", "margin_pct"):
        raise ValueError(f"unknown measure {measure!r}")
    names = [r["region_name"] for r in wh.dim_regions.select("region_name").distinct().orderBy("region_name").collect()]
    grid = (
        _od_matrix(wh).groupBy("origin_region")
        .pivot("dest_region", names)
        .agg(F.max(F.col(measure).cast("double")))
    )
    return grid.select("origin_region", *[F.col(f"`{n}`").alias(pivot_column_name(n)) for n in names]) \
        .orderBy(F.asc_nulls_last("origin_region"))


def region_monthly(wh: Warehouse) -> DataFrame:
    """Monthly revenue credited to each origin region."""
    names = F.broadcast(wh.dim_regions.select(F.col("region_id").alias("origin_region_id"), "region_name"))
    return (
        wh.fct_lane_monthly.join(names, "origin_region_id", "inner")
        .groupBy("dispatch_month", "region_name").agg(F.sum("total_revenue").alias("total_revenue"))
        .orderBy("dispatch_month", F.asc_nulls_last("region_name"))
    )


def top_regions_monthly(wh: Warehouse, n: int = 5) -> DataFrame:
    """Monthly origin revenue of the n regions with the highest total origin revenue."""
    monthly = region_monthly(wh)
    totals = monthly.groupBy("region_name").agg(F.sum("total_revenue").alias("_total"))
    leaders = top(totals, n, F.desc_nulls_last("_total"), F.asc_nulls_last("region_name")).select("region_name")
    return monthly.join(F.broadcast(leaders), "region_name", "left_semi") \
        .select("dispatch_month", "region_name", "total_revenue") \
        .orderBy("dispatch_month", F.asc_nulls_last("region_name"))


def top_detention_lanes(wh: Warehouse, n: int = 15) -> DataFrame:
    """The n lanes with the highest estimated detention cost."""
    return top(_lanes_named(wh), n, F.desc_nulls_last("total_estimated_detention_cost"), F.asc("lane_id")).select(
        "lane_id", "origin_region_name", "destination_region_name", "total_trips", "total_detention_minutes",
        "total_estimated_detention_cost")


def fuel_cost_by_route(wh: Warehouse) -> DataFrame:
    """Fuel economy and fuel cost per mile of each route, heaviest burners first."""
    return (
        wh.trip_base.groupBy("route_id").agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fuel_cost_total").alias("total_fuel_cost"),
            ratio(F.sum("fuel_cost_total"), F.sum(effective_miles())).alias("fuel_cost_per_mile"),
            ratio(F.sum("actual_distance_miles"), F.sum("fuel_gallons_used")).alias("avg_mpg"),
        )
        .orderBy(F.desc_nulls_last("fuel_cost_per_mile"), "route_id")
    )


def seasonal_load_volume(wh: Warehouse) -> DataFrame:
    """Booked loads (any status, with or without a trip), revenue and rate per planned mile per load month."""
    routes = wh.sources.routes.select("route_id", "typical_distance_miles")
    loads = wh.sources.loads.select("route_id", "load_date", "revenue", "load_type")
    return (
        loads.join(routes, "route_id", "inner")
        .groupBy(month_start("load_date").alias("load_month")).agg(
            F.count(F.lit(1)).alias("loads"),
            F.sum("revenue").alias("total_revenue"),
            ratio(F.sum("revenue"),
                  F.sum(F.when(F.col("revenue").isNotNull(), F.col("typical_distance_miles"))))
            .alias("revenue_per_planned_mile"),
            ratio(F.count_if(F.col("load_type") == F.lit("Refrigerated")), F.count(F.lit(1)))
            .alias("refrigerated_share"),
        )
        .orderBy("load_month")
    )


def region_freight(wh: Warehouse) -> DataFrame:
    """Every region with its centroid, cities, facilities, trips, revenue and margin after fuel."""
    cities = wh.cities.groupBy("region_id").agg(F.count(F.lit(1)).alias("city_count"))
    facilities = wh.facility_regions.groupBy("region_id").agg(F.count(F.lit(1)).alias("facility_count"))
    freight = wh.fct_regions_summary.select("region_id", "total_trips", "total_revenue", "net_revenue_after_fuel_pct")
    return (
        wh.sources.regions.join(cities, "region_id", "left").join(facilities, "region_id", "left").join(freight, "region_id", "left")
        .fillna(0, ["city_count", "facility_count", "total_trips"])
        .select("region_id", "centroid_latitude", "centroid_longitude", "city_count", "facility_count", "total_trips",
                "total_revenue", "net_revenue_after_fuel_pct")
    )
