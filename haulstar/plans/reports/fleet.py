"""Fleet and maintenance: truck rankings, makes, ages, the truck page and maintenance spend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.functions.measures import ratio
from haulstar.plans.reports.common import first_id, top, value
from haulstar.plans.warehouse import Warehouse


def _with_age(wh: Warehouse, df: DataFrame) -> DataFrame:
    return df.join(wh.dim_trucks.select("truck_id", "age_years"), "truck_id", "inner")


def truck_rankings(wh: Warehouse) -> DataFrame:
    """Every truck by lifetime revenue with age, trips, miles, fuel economy and daily revenue; idle last."""
    return (
        _with_age(wh, wh.fct_trucks_summary)
        .orderBy(F.desc_nulls_last("total_revenue"), "truck_id")
        .select("truck_id", "unit_number", "make", "model_year", "age_years", "total_trips", "total_revenue",
                "total_miles", "avg_mpg", "avg_daily_revenue")
    )


def make_analysis(wh: Warehouse) -> DataFrame:
    """Truck makes by fleet size (idle trucks included), trips, revenue and miles."""
    return (
        wh.fct_trucks_summary.groupBy("make").agg(
            F.count(F.lit(1)).alias("trucks"),
            F.sum("total_trips").alias("total_trips"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_miles").alias("total_miles"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("make"))
    )


def age_mpg(wh: Warehouse) -> DataFrame:
    """Plain mean fuel economy of working trucks per truck age."""
    return (
        _with_age(wh, wh.fct_trucks_summary.filter(F.col("total_trips") > 0))
        .groupBy("age_years").agg(F.avg("avg_mpg").alias("avg_mpg"), F.count(F.lit(1)).alias("truck_count"))
        .orderBy(F.asc_nulls_last("age_years"))
    )


def truck_list(wh: Warehouse) -> DataFrame:
    """Every truck with a 'unit - make year' label, for choosing one."""
    label = F.concat(F.col("unit_number").cast("string"), F.lit(" - "), F.col("make"), F.lit(" "),
                     F.col("model_year").cast("string"))
    return (
        wh.fct_trucks_summary.select("truck_id", label.alias("truck_label"), "unit_number")
        .orderBy(F.asc_nulls_last("unit_number"), "truck_id")
        .select("truck_id", "truck_label")
    )


def _truck(wh: Warehouse, truck_id: str | Column | None) -> Column:
    return first_id(truck_list(wh), "truck_id") if truck_id is None else value(truck_id)


def truck_summaries(wh: Warehouse) -> DataFrame:
    """Lifetime figures of every truck with its age."""
    return _with_age(wh, wh.fct_trucks_summary)


def truck_summary(wh: Warehouse, truck_id: str | Column | None = None) -> DataFrame:
    """Lifetime figures of one truck (idle ones too) with its age."""
    return truck_summaries(wh).filter(F.col("truck_id") == _truck(wh, truck_id))


def truck_monthly(wh: Warehouse, truck_id: str | Column | None = None) -> DataFrame:
    """Monthly usage and cost rows of one truck, trip-only and maintenance-only months included."""
    return wh.fct_fleet_monthly.filter(F.col("truck_id") == _truck(wh, truck_id)).orderBy("month")


def maintenance_logs(wh: Warehouse) -> DataFrame:
    """Service history of every truck."""
    return wh.fct_truck_maintenance.select(
        "truck_id", "maintenance_id", "maintenance_date", "maintenance_type", "service_description", "total_cost",
        "downtime_hours", "opportunity_cost")


def maintenance_log(wh: Warehouse, truck_id: str | Column | None = None) -> DataFrame:
    """Service history of one truck, newest first."""
    return (
        maintenance_logs(wh).filter(F.col("truck_id") == _truck(wh, truck_id)).drop("truck_id")
        .orderBy(F.desc_nulls_last("maintenance_date"), "maintenance_id")
    )


def maintenance_monthly_cost(wh: Warehouse) -> DataFrame:
    """Maintenance events, cost, downtime and lost revenue per month."""
    return (
        wh.fct_truck_maintenance.groupBy("maintenance_month").agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("total_cost").alias("total_cost"),
            F.sum("downtime_hours").alias("total_downtime_hours"),
            F.sum("opportunity_cost").alias("total_opportunity_cost"),
        )
        .orderBy("maintenance_month")
    )


def maintenance_cost_by_type(wh: Warehouse) -> DataFrame:
    """Events, cost and mean downtime per maintenance type as written, costliest first."""
    return (
        wh.fct_truck_maintenance.groupBy("maintenance_type").agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("total_cost").alias("total_cost"),
            F.avg("downtime_hours").alias("avg_downtime_hours"),
        )
        .orderBy(F.desc_nulls_last("total_cost"), "maintenance_type")
    )


def age_maintenance(wh: Warehouse) -> DataFrame:
    """Maintenance cost by today's truck age, per event and per serviced truck."""
    return (
        _with_age(wh, wh.fct_truck_maintenance).groupBy("age_years").agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("total_cost").alias("total_cost"),
            ratio(F.sum("total_cost"), F.count_distinct("truck_id")).alias("cost_per_truck"),
        )
        .orderBy(F.asc_nulls_last("age_years"))
    )


def top_trucks_by_spend(wh: Warehouse, n: int = 20) -> DataFrame:
    """The n trucks with the highest maintenance spend, with events and downtime."""
    per_truck = wh.fct_truck_maintenance.groupBy("truck_id", "unit_number", "make", "model_year").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("downtime_hours").alias("total_downtime_hours"),
    )
    return top(per_truck, n, F.desc_nulls_last("total_cost"), F.asc("truck_id")).select(
        "unit_number", "make", "model_year", "event_count", "total_cost", "total_downtime_hours")


def maintenance_cost_per_mile(wh: Warehouse) -> DataFrame:
    """Lifetime maintenance spend per mile driven for every truck."""
    spend = wh.fct_truck_maintenance.groupBy("truck_id").agg(
        F.count(F.lit(1)).alias("maintenance_events"), F.sum("total_cost").alias("total_maintenance_cost"))
    return (
        wh.fct_trucks_summary.select("truck_id", "unit_number", "make", "model_year", "total_miles")
        .join(spend, "truck_id", "left")
        .select("truck_id", "unit_number", "make", "model_year", "total_miles",
                F.coalesce(F.col("maintenance_events"), F.lit(0)).alias("maintenance_events"),
                "total_maintenance_cost",
                ratio("total_maintenance_cost", "total_miles").alias("maintenance_cost_per_mile"))
        .orderBy(F.desc_nulls_last("maintenance_cost_per_mile"), "truck_id")
    )


def trailer_rankings(wh: Warehouse) -> DataFrame:
    """Trailers by lifetime revenue with number, type, length, trips, weight and revenue per mile.

    Trailers that trips name but the trailer export lacks are listed without attributes.
    """
    return (
        wh.fct_trailers_summary.filter(F.col("trailer_id").isNotNull())
        .join(wh.dim_trailers.select("trailer_id", "trailer_number", "trailer_type", "length_feet"), "trailer_id", "left")
        .orderBy(F.desc_nulls_last("total_revenue"), "trailer_id")
        .select("trailer_id", "trailer_number", "trailer_type", "length_feet", "total_trips", "total_revenue",
                "total_weight_lbs", "revenue_per_mile")
    )


def trailer_type_revenue(wh: Warehouse) -> DataFrame:
    """Revenue and trips per trailer type, highest revenue first; trips without a known trailer form the NULL type."""
    return (
        wh.fct_trailers_summary.join(wh.dim_trailers.select("trailer_id", "trailer_type"), "trailer_id", "left")
        .groupBy("trailer_type").agg(F.sum("total_revenue").alias("total_revenue"), F.sum("total_trips").alias("total_trips"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("trailer_type"))
    )
