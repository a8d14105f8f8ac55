"""Reports over a made-up month and a half of freight, small enough to work out by hand."""

from __future__ import annotations

import pytest

from haulstar.plans.reports import customers, routes
from haulstar.plans.warehouse import Warehouse
from tests.builders import D, base_rows, fuel, load, sources, trip

PLAIN = dict(surcharge=0.0, accessorial=0.0)


@pytest.fixture(scope="module")
def wh(spark):
    """Local freight in the West (100), and three trips from West to East (200, 300 and 400)."""
    second = dict(base_rows()["customers"][0], customer_id="C2", customer_name="Bolt", annual_revenue_potential=12000.0)
    return Warehouse(sources(
        spark,
        customers=[*base_rows()["customers"], second],
        loads=[load("L1", route_id="RTE00000", revenue=100.0, **PLAIN), load("L2", revenue=200.0, **PLAIN),
               load("L3", revenue=300.0, **PLAIN), load("L4", revenue=400.0, customer_id="C2", **PLAIN)],
        trips=[trip("T1", "L1"), trip("T2", "L2"), trip("T3", "L3", dispatch_date=D(2024, 2, 3)),
               trip("T4", "L4", dispatch_date=D(2024, 2, 4))],
        fuel_purchases=[fuel("F1", "T2", 60.0), fuel("F2", "T4", 390.0)]), as_of="2025-06-30")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_region_grid(wh):
    grid = routes.od_pivot(wh)
    assert grid.columns == ["origin_region", "east", "west"] and rows(grid) == [("West", 900.0, 100.0)]
    assert rows(routes.od_pivot(wh, "trips")) == [("West", 3.0, 1.0)]


def test_regions_without_trips_are_listed_with_zeros(spark):
    local = Warehouse(sources(spark, loads=[load("L1", route_id="RTE00000", revenue=100.0, **PLAIN)], trips=[trip("T1", "L1")]),
                      as_of="2025-06-30")
    assert rows(routes.region_summary_all(local)) == [
        ("West", 1, 0, 1, 100.0, 100.0, None, 1.0, 1, 1), ("East", 0, 0, 0, 0.0, 0.0, 0.0, None, 0, 0)]


def test_leading_region_by_month(wh):
    assert rows(routes.top_regions_monthly(wh, 1)) == [(D(2024, 1, 1), "West", 300.0), (D(2024, 2, 1), "West", 700.0)]


def test_customer_months(wh):
    found = {(r.customer_id, r.dispatch_month): (r.load_count, r.trip_count, r.total_revenue, r.revenue_vs_potential_pct)
             for r in wh.fct_customer_monthly.collect()}
    assert found == {("C1", D(2024, 1, 1)): (2, 2, 300.0, 1.5), ("C1", D(2024, 2, 1)): (1, 1, 300.0, 1.5),
                     ("C2", D(2024, 2, 1)): (1, 1, 400.0, 0.4)}


def test_one_customer_below_fleet_margin(wh):
    """C1 keeps 540 of 600, C2 keeps 10 of 400; the fleet keeps 0.55 and the renegotiation bound is 0.05."""
    assert rows(customers.fleet_margin(wh)) == [(0.55,)]
    assert rows(customers.profitability_kpis(wh)) == [(1, 0.025, 1)]
