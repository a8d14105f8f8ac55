"""Customers: rankings, segments, capture of potential, the customer page and profitability after fuel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.config import CAPTURE_THRESHOLD, RENEGOTIATION_MARGIN
from haulstar.functions.measures import ratio
from haulstar.plans.reports.common import beside_mean, first_id, mean_of, top, value
from haulstar.plans.warehouse import Warehouse


def _profile(wh: Warehouse) -> DataFrame:
    return wh.dim_customers.select(
        "customer_id", F.col("customer_name").alias("company_name"), "customer_type", "primary_freight_type",
        "annual_revenue_potential")


def _known_customers(wh: Warehouse) -> DataFrame:
    """Lifetime summaries of customers that exist in the customer dimension."""
    return wh.fct_customers_summary.join(_profile(wh), "customer_id", "inner")


def customer_rankings(wh: Warehouse) -> DataFrame:
    """Customers by revenue with loads, trips, revenue per trip, on-time rate, accessorials and capture."""
    return (
        _known_customers(wh)
        .orderBy(F.desc_nulls_last("total_revenue"), "customer_id")
        .select("customer_id", "company_name", "customer_type", "primary_freight_type", "total_loads",
                "total_trips", "total_revenue", "avg_revenue_per_trip", "on_time_delivery_pct", "accessorial_pct",
                "revenue_vs_potential_pct", "annual_revenue_potential")
    )


def customer_type_segmentation(wh: Warehouse) -> DataFrame:
    """Customers, revenue and trips per customer type."""
    return (
        _known_customers(wh).groupBy("customer_type").agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_trips").alias("total_trips"),
        )
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_type"))
    )


def under_potential(wh: Warehouse, threshold: float = CAPTURE_THRESHOLD) -> DataFrame:
    """Customers earning less than ``threshold`` of their annual potential, largest potential first."""
    return (
        _known_customers(wh).filter(F.col("revenue_vs_potential_pct") < F.lit(threshold))
        .orderBy(F.desc_nulls_last("annual_revenue_potential"), "customer_id")
        .select("customer_id", "company_name", "customer_type", "total_revenue", "annual_revenue_potential",
                "revenue_vs_potential_pct")
    )


def customer_list(wh: Warehouse) -> DataFrame:
    """Known customers with trips, by name, for choosing one."""
    return (
        wh.dim_customers.join(wh.fct_customers_summary.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", F.col("customer_name").alias("company_name"))
        .orderBy(F.asc_nulls_last("company_name"), "customer_id")
    )


def _customer(wh: Warehouse, customer_id: str | Column | None) -> Column:
    return first_id(customer_list(wh), "customer_id") if customer_id is None else value(customer_id)


def customer_summaries(wh: Warehouse) -> DataFrame:
    """Lifetime figures and profile of every known customer."""
    return _known_customers(wh)


def customer_summary(wh: Warehouse, customer_id: str | Column | None = None) -> DataFrame:
    """Lifetime figures and profile of one customer (the first of the customer list by default)."""
    return customer_summaries(wh).filter(F.col("customer_id") == _customer(wh, customer_id))


def customer_months(wh: Warehouse) -> DataFrame:
    """Monthly revenue, service and potential of every customer."""
    return wh.fct_customer_monthly.select(
        "customer_id", "dispatch_month", "total_revenue", "on_time_delivery_pct", "avg_detention_per_trip",
        (F.col("annual_revenue_potential") / F.lit(12.0)).alias("monthly_potential"))


def customer_monthly(wh: Warehouse, customer_id: str | Column | None = None) -> DataFrame:
    """Monthly revenue, on-time rate, detention per trip and monthly potential of one customer."""
    return (
        customer_months(wh).filter(F.col("customer_id") == _customer(wh, customer_id)).drop("customer_id")
        .orderBy("dispatch_month")
    )


PEER_MEASURES = ["avg_revenue_per_trip", "on_time_delivery_pct", "accessorial_pct"]


def customer_peer_comparisons(wh: Warehouse) -> DataFrame:
    """Every customer against the plain portfolio average."""
    return beside_mean(wh.fct_customers_summary, "customer_id", PEER_MEASURES, "This Customer", "Portfolio Average")


def customer_peer_comparison(wh: Warehouse, customer_id: str | Column | None = None) -> DataFrame:
    """One customer against the plain portfolio average on revenue per trip, on-time rate and accessorials."""
    summaries = wh.fct_customers_summary
    this = summaries.filter(F.col("customer_id") == _customer(wh, customer_id)).select(
        F.lit("This Customer").alias("label"), *PEER_MEASURES)
    portfolio = summaries.agg(F.lit("Portfolio Average").alias("label"), *[mean_of(m).alias(m) for m in PEER_MEASURES])
    return this.unionByName(portfolio)


def fleet_margin(wh: Warehouse) -> DataFrame:
    """The fleet's net margin after fuel as one number."""
    return wh.route_activity.agg(
        ratio(F.sum("net_revenue_after_fuel"), F.sum("total_revenue")).alias("fleet_net_margin_pct"))


def _customer_margins(wh: Warehouse) -> DataFrame:
    """Per customer id of the route fact (NULL id one group): sums and lifetime margin after fuel."""
    return wh.fct_route_trips.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("fuel_cost_total").alias("total_fuel_cost"),
        F.sum("net_revenue_after_fuel").alias("net_revenue_after_fuel"),
        ratio(F.sum("net_revenue_after_fuel"), F.sum("total_revenue")).alias("net_margin_pct"),
    )


def customer_profitability(wh: Warehouse) -> DataFrame:
    """Per-customer revenue, fuel cost, net revenue and margin after fuel, thinnest margin first."""
    capture = wh.fct_customers_summary.select("customer_id", "revenue_vs_potential_pct")
    return (
        _customer_margins(wh)
        .join(_profile(wh).select("customer_id", "company_name", "customer_type", "annual_revenue_potential"),
              "customer_id", "inner")
        .join(capture, "customer_id", "inner")
        .orderBy(F.asc_nulls_last("net_margin_pct"), "customer_id")
        .select("customer_id", "company_name", "customer_type", "total_trips", "total_revenue", "total_fuel_cost",
                "net_revenue_after_fuel", "net_margin_pct", "annual_revenue_potential", "revenue_vs_potential_pct")
    )


def profitability_kpis(wh: Warehouse, threshold: float = RENEGOTIATION_MARGIN) -> DataFrame:
    """Customers below the fleet margin, the lowest customer margin, and renegotiation candidates."""
    fleet = fleet_margin(wh).scalar()
    margin = F.col("net_margin_pct")
    return _customer_margins(wh).agg(
        F.count_if(margin < fleet).alias("customers_below_avg"),
        F.min(margin).alias("lowest_margin_pct"),
        F.count_if(margin <= F.lit(threshold)).alias("renegotiation_candidates"),
    )


def renegotiation_candidates(wh: Warehouse, threshold: float = RENEGOTIATION_MARGIN) -> DataFrame:
    """Customers whose margin after fuel is at or below ``threshold``, largest revenue first."""
    return (
        customer_profitability(wh).filter(F.col("net_margin_pct") <= F.lit(threshold))
        .orderBy(F.desc_nulls_last("total_revenue"), "customer_id")
    )


def worst5_monthly(wh: Warehouse, n: int = 5) -> DataFrame:
    """Monthly margin after fuel of the n customers with the lowest lifetime margin, by company name."""
    names = wh.dim_customers.select("customer_id", F.col("customer_name").alias("company_name"))
    worst = top(_customer_margins(wh).join(names, "customer_id", "left_semi"), n,
                F.asc_nulls_last("net_margin_pct"), F.asc("customer_id")).select("customer_id")
    return (
        wh.fct_route_trips.join(F.broadcast(worst), "customer_id", "left_semi")
        .join(names, "customer_id", "inner")
        .groupBy("dispatch_month", "company_name").agg(
            ratio(F.sum("net_revenue_after_fuel"), F.sum("total_revenue")).alias("net_margin_pct"))
        .orderBy("dispatch_month", F.asc_nulls_last("company_name"))
    )
