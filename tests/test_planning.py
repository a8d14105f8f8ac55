"""Empty truck moves worked out by hand, and lane forecasts held against the months they were made for."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from haulstar import entrypoints as ep
from haulstar.plans.reports import planning
from haulstar.plans.warehouse import Warehouse
from tests.builders import D, load, sources, trip


def test_trucks_return_empty_within_and_between_months(spark):
    """TR1 runs Alpha to Beta three times, so it returns twice; TR2 starts its second trip where the first one ended."""
    loads = [load(f"L{i}") for i in range(4)] + [load("L4", route_id="RTE00000")]
    trips = [trip("T0", "L0", dispatch_date=D(2024, 1, 5)), trip("T1", "L1", dispatch_date=D(2024, 1, 9)),
             trip("T1", "L1", dispatch_date=D(2024, 1, 9)), trip("T2", "L2", dispatch_date=D(2024, 3, 1)),
             trip("T4", "L4", truck_id="TR2"), trip("T5", "L3", truck_id="TR2", dispatch_date=D(2024, 1, 2)),
             trip("T6", "L3", truck_id=None)]
    (row,) = planning.empty_truck_moves(Warehouse(sources(spark, loads=loads, trips=trips))).collect()
    assert tuple(row)[:5] == ("LNE00002", "RGN00001", "RGN00000", 0, 2)
    a, b = math.radians(10), math.radians(20)
    angle = math.acos(math.sin(a) * math.sin(b) + math.cos(a) * math.cos(b) * math.cos(a))
    assert row.empty_miles == pytest.approx(2 * 3959 * angle)


def test_steady_lane_is_forecast_at_its_daily_rate(spark):
    """One trip a day up to June; July has just begun."""
    days = [D(2024, m, d) for m in range(1, 7) for d in range(1, 32) if (m, d) <= (6, 30) and not (m in (4, 6) and d > 30) and not (m == 2 and d > 29)]
    trips = [trip(f"T{i}", "L1", dispatch_date=d) for i, d in enumerate([*days, D(2024, 7, 1)])]
    found = planning.forecast_lane_trips(Warehouse(sources(spark, loads=[load("L1")], trips=trips)), months=2).collect()
    used = {r.month: (round(r.forecast_trips, 6), r.actual_trips) for r in found if r.lane_id == "LNE00001"}
    assert used == {D(2024, 5, 1): (31, 31), D(2024, 6, 1): (30, 30), D(2024, 7, 1): (31, None), D(2024, 8, 1): (31, None)}
    assert len(found) == 16 and all(r.forecast_trips == 0 for r in found if r.lane_id != "LNE00001")


def test_lanes_with_less_history_than_tested_months_and_without_any(spark):
    short = Warehouse(sources(spark, loads=[load("L1")], trips=[trip("T1", "L1"), trip("T2", "L1", dispatch_date=D(2024, 2, 1))]))
    found = planning.forecast_lane_trips(short).where("lane_id = 'LNE00001'").orderBy("month").collect()
    assert [r.actual_trips for r in found] == [0, 0, 0, 0, 0, 1] + [None] * 6
    assert [round(r.forecast_trips, 3) for r in found] == [0] * 6 + [0.935, 1, 0.968, 1, 0.968, 1]
    assert planning.forecast_lane_trips(Warehouse(sources(spark))).count() == 0


def test_forecast_is_no_worse_than_the_mean_of_the_year_before(spark, data_dir):
    wh = ep.warehouse(spark, f"{data_dir}/sf0.01")
    found = planning.forecast_lane_trips(wh).where("actual_trips IS NOT NULL")
    start = found.agg(F.min("month")).first()[0]
    year = (wh.route_activity.where((F.col("dispatch_month") < F.lit(start)) & (F.col("dispatch_month") >= F.add_months(F.lit(start), -12)))
            .groupBy("lane_id").agg((F.sum("trips") / 12).alias("mean")))
    errors = found.join(year, "lane_id", "left").agg(
        F.sum(F.pow(F.col("forecast_trips") - F.col("actual_trips"), 2)).alias("forecast"),
        F.sum(F.pow(F.coalesce("mean", F.lit(0.0)) - F.col("actual_trips"), 2)).alias("mean")).first()
    assert 0 < errors.forecast <= 1.02 * errors.mean
