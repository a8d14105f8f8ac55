"""Hand-computed cases for the business rules, on small made-up snapshots."""

from __future__ import annotations

import datetime as dt

import pytest

from haulstar.plans import geography
from haulstar.plans.reports import customers
from haulstar.plans.warehouse import Warehouse
from tests.builders import D, event, fuel, load, sources, trip

AS_OF = "2025-06-30"


def by_id(df, key="trip_id"):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def wh(spark):
    """One snapshot covering the trip-level rules (all rows made up)."""
    loads = [load(f"L{i}") for i in range(1, 11)]
    loads[6] = load("L7", route_id="RTE00002")  # route spelled in another letter case
    trips = [
        trip("T1", "L1"),
        trip("T2", "L2"),
        trip("T3", "L3", miles=None),
        trip("T4", "L4", miles=0),
        trip("T5", "L5"),
        trip("T6", "L6"),
        trip("T7", "L7"),
        trip("T8", "LX"),  # unknown load
        trip("T9", "L9", driver_id=None),
        trip("T10", "L10", status="Cancelled"),
    ]
    fuel_rows = [fuel("F1", "T1", 100.0), fuel("F2", "T1", 200.0)]
    events = [
        event("E1", "T1", "L1", "Delivery", facility="FAC00000"),
        event("E2", "T1", "L1", "Pickup", facility="FAC00000"),
        event("E3", "T5", "L5", "Delivery", minutes=100),
        event("E4", "T5", "L5", "Delivery", minutes=100),
        event("E5", "T6", "L6", "Pickup"),
    ]
    return Warehouse(sources(spark, loads=loads, trips=trips, fuel_purchases=fuel_rows, delivery_events=events),
                     as_of=AS_OF)


def test_revenue_fuel_and_margin(wh):
    rows = by_id(wh.fct_route_trips)
    t1 = rows["T1"]
    assert t1["total_revenue"] == 1200.0
    assert t1["fuel_cost_total"] == 300.0
    assert t1["net_revenue_after_fuel"] == 900.0
    assert t1["net_revenue_after_fuel_pct"] == pytest.approx(0.75)
    assert t1["revenue_per_mile"] == pytest.approx(2.4)


def test_missing_fuel_keeps_full_margin(wh):
    t2 = by_id(wh.fct_route_trips)["T2"]
    assert t2["fuel_cost_total"] is None
    assert t2["net_revenue_after_fuel"] == 1200.0
    assert t2["net_revenue_after_fuel_pct"] == 1.0


def test_effective_miles(wh):
    rows = by_id(wh.fct_route_trips)
    assert rows["T3"]["revenue_per_mile"] == pytest.approx(2.0)
    assert rows["T3"]["distance_variance_miles"] is None
    assert rows["T4"]["revenue_per_mile"] is None


def test_detention_grace_per_trip_and_per_event(wh):
    assert by_id(wh.fct_route_trips)["T5"]["estimated_detention_cost"] == 100.0
    fac = by_id(wh.fct_facilities_summary, "facility_id")["FAC00001"]
    assert fac["estimated_detention_cost"] == 0.0
    assert fac["total_events"] == 3
    assert fac["revenue_throughput"] == 2400.0  # T5 (two events) once, plus T6


def test_pickup_only_and_no_events(wh):
    rows = by_id(wh.fct_driver_trips)
    t6 = rows["T6"]
    assert t6["total_deliveries"] == 0 and t6["deliveries_on_time"] is None
    assert t6["on_time_delivery_pct"] is None
    t2 = rows["T2"]
    assert t2["total_deliveries"] is None and t2["total_pickups"] is None
    assert t2["estimated_detention_cost"] == 0.0


def test_spine_drops_unknown_load_and_unmatched_lane_but_keeps_null_driver(wh):
    ids = set(by_id(wh.trips_enriched))
    assert "T8" not in ids
    assert "T7" not in ids
    assert "T9" in ids
    assert wh.fct_driver_trips.count() == wh.trips_enriched.count() == wh.fct_route_trips.count()


def test_completed_counts_load_status_for_routes_and_trip_status_for_drivers(wh):
    route = by_id(wh.fct_routes_summary, "route_id")["RTE00001"]
    driver = by_id(wh.fct_drivers_summary, "driver_id")["DR1"]
    assert route["trips_completed"] == route["total_trips"]
    assert driver["trips_completed"] == driver["total_trips"] - 1


def test_route_in_other_case_has_no_lane(wh):
    unassigned = [r["route_id"] for r in geography.unassigned_routes(wh.route_lanes).collect()]
    assert unassigned == ["RTE00002"]
    staged = by_id(wh.stg_routes, "route_id")
    assert staged["RTE00002"]["lane_id"] is None


def test_lanes_and_zips(wh):
    lanes = by_id(wh.lanes, "lane_id")
    assert sorted(lanes) == ["LNE00000", "LNE00001", "LNE00002", "LNE00003"]
    assert [k for k, v in lanes.items() if v["lane_type"] == "local"] == ["LNE00000", "LNE00003"]
    zips = sorted((r["city_id"], r["zip"]) for r in wh.city_zips_map.collect())
    assert zips == [("CTY00000", "01001"), ("CTY00000", "01002")]


def test_city_cleaning(wh):
    cities = by_id(wh.cities, "city_id")
    assert sorted(c["city"] for c in cities.values()) == ["Alpha", "Beta"]
    alpha = cities["CTY00000"]
    assert alpha["military"] is True and alpha["incorporated"] is False
    assert alpha["region_id"] == "RGN00000" and cities["CTY00001"]["region_id"] == "RGN00001"


def test_opening_hours(wh):
    fac = by_id(wh.stg_facilities, "facility_id")
    assert (fac["FAC00000"]["operating_hours_start"], fac["FAC00000"]["operating_hours_end"]) == ("00:00:00",
                                                                                                "00:00:00")
    assert (fac["FAC00001"]["operating_hours_start"], fac["FAC00001"]["operating_hours_end"]) == ("06:00:00",
                                                                                                "22:00:00")


def test_tenure_counts_calendar_years(wh):
    assert by_id(wh.dim_drivers, "driver_id")["DR1"]["tenure_years"] == 1


def test_mpg_is_a_ratio_of_sums(spark):
    wh = Warehouse(sources(spark, loads=[load("L1"), load("L2")],
                           trips=[trip("T1", "L1", miles=100, gallons=10.0), trip("T2", "L2", miles=900, gallons=190.0)]),
                   as_of=AS_OF)
    assert by_id(wh.fct_drivers_summary, "driver_id")["DR1"]["avg_mpg"] == pytest.approx(5.0)


def test_daily_revenue_and_opportunity_cost(spark):
    wh = Warehouse(sources(
        spark,
        loads=[load("L1", revenue=1500.0, surcharge=0.0, accessorial=0.0),
               load("L2", revenue=1500.0, surcharge=0.0, accessorial=0.0)],
        trips=[trip("T1", "L1", dispatch_date=D(2024, 1, 1)), trip("T2", "L2", dispatch_date=D(2024, 1, 11))],
        maintenance_records=[
            dict(maintenance_id="M1", truck_id="TR1", maintenance_date=D(2024, 2, 1), maintenance_type="Repair",
                 labor_hours=1.0, labor_cost=100.0, parts_cost=100.0, total_cost=200.0, downtime_hours=12.0),
            dict(maintenance_id="M2", truck_id="TR2", maintenance_date=D(2024, 3, 1), maintenance_type="Repair",
                 labor_hours=1.0, labor_cost=400.0, parts_cost=0.0, total_cost=400.0, downtime_hours=5.0),
        ]), as_of=AS_OF)
    truck = by_id(wh.fct_trucks_summary, "truck_id")["TR1"]
    assert truck["days_in_service"] == 10 and truck["avg_daily_revenue"] == 300.0
    assert by_id(wh.fct_truck_maintenance, "maintenance_id")["M1"]["opportunity_cost"] == 150.0
    idle = [r.asDict() for r in wh.fct_fleet_monthly.filter("truck_id = 'TR2'").collect()]
    assert len(idle) == 1
    assert idle[0]["total_trips"] is None and idle[0]["total_operating_cost"] == 400.0
    assert idle[0]["total_opportunity_cost"] is None


def test_region_credits(spark):
    wh = Warehouse(sources(
        spark,
        loads=[load("L1", route_id="RTE00000", revenue=100.0, surcharge=0.0, accessorial=0.0),
               load("L2", route_id="RTE00001", revenue=200.0, surcharge=0.0, accessorial=0.0)],
        trips=[trip("T1", "L1"), trip("T2", "L2")]), as_of=AS_OF)
    regions = by_id(wh.fct_regions_summary, "region_id")
    west, east = regions["RGN00000"], regions["RGN00001"]
    assert (west["total_trips"], west["total_revenue"], west["total_revenue_as_destination"]) == (2, 300.0, None)
    assert (east["total_trips"], east["total_revenue"], east["total_revenue_as_origin"]) == (1, 200.0, None)
    assert east["total_trips_as_origin"] == 0


def test_thresholds_are_inclusive_and_strict(spark):
    wh = Warehouse(sources(
        spark,
        loads=[load("L1", revenue=1200.0, surcharge=0.0, accessorial=0.0)],
        trips=[trip("T1", "L1")],
        fuel_purchases=[fuel("F1", "T1", 1140.0)]), as_of=AS_OF)
    # margin (1200 - 1140) / 1200 = 0.05 exactly; capture 1200 / 2400 = 0.5 exactly
    assert [r["customer_id"] for r in customers.renegotiation_candidates(wh).collect()] == ["C1"]
    assert customers.under_potential(wh).count() == 0


def test_timestamps_stay_without_zone(wh):
    first = wh.fct_facilities_summary.filter("facility_id = 'FAC00001'").collect()[0]
    assert first["first_event_date"] == dt.date(2024, 1, 2)
