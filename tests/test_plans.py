"""Clustering laws, approximate counts, conservation across grains, and physical-plan checks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from haulstar import entrypoints as ep
from haulstar.plans import clustering, geography
from haulstar.plans.compare import compare_rows, spark_rows
from haulstar.plans.refresh import changed_trips, refresh_marts, trip_digests
from haulstar.plans.reports import customers
from haulstar.plans.warehouse import MARTS, Warehouse
from haulstar.sources.raw import RawSources
from haulstar.sources.store import TableStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark, data_dir):
    return ep.warehouse(spark, f"{data_dir}/sf0.01", cache=True)


def test_weighted_kmeans_laws(spark):
    # made-up points: three well separated groups; one heavy point pulls its group's centre
    rng = random.Random(11)
    rows = []
    for g, (lat, lng) in enumerate([(30.0, -100.0), (45.0, -120.0), (40.0, -75.0)]):
        for i in range(40):
            rows.append((f"C{g}{i:02d}", lat + rng.uniform(-1, 1), lng + rng.uniform(-1, 1), 1.0))
    rows.append(("HEAVY", 31.5, -98.5, 500.0))
    cities = spark.createDataFrame([(c, lat, lng) for c, lat, lng, _ in rows], "city_id string, latitude double, longitude double")
    weights = spark.createDataFrame([(c, w) for c, _, _, w in rows], "city_id string, weight double")
    got = {r["city_id"]: r.asDict() for r in clustering.cluster_cities(weights, cities, k=3, starts=4).collect()}
    groups = {}
    for c, r in got.items():
        groups.setdefault(r["cluster"], set()).add(c if c == "HEAVY" else c[:2])
    assert sorted(len(v) for v in groups.values()) == [1, 1, 2]  # each group whole; HEAVY joins group 0
    centres = {r["cluster"]: (r["centroid_latitude"], r["centroid_longitude"]) for r in got.values()}
    assert sorted(centres) == [0, 1, 2]
    for cl, (clat, clng) in centres.items():
        members = [(lat, lng, w) for c, lat, lng, w in rows if got[c]["cluster"] == cl]
        wsum = sum(w for _, _, w in members)
        assert math.isclose(clat, sum(lat * w for lat, _, w in members) / wsum, rel_tol=1e-9)
        assert math.isclose(clng, sum(lng * w for _, lng, w in members) / wsum, rel_tol=1e-9)
    for c, lat, lng, _ in rows:
        own = centres[got[c]["cluster"]]
        d_own = (lat - own[0]) ** 2 + (lng - own[1]) ** 2
        assert all(d_own <= (lat - a) ** 2 + (lng - b) ** 2 + 1e-12 for a, b in centres.values())
    heavy_cluster = got["HEAVY"]["cluster"]
    assert centres[heavy_cluster][0] > 31.0  # the heavy point moves its centre towards itself


def test_discovered_regions_obey_the_laws_and_feed_the_geography_build(spark, data_dir, scratch_dir):
    wh = ep.warehouse(spark, f"{data_dir}/sf0.001")
    weights = clustering.city_weights(wh.cities, wh.sources.facilities)
    clustered = {r["city_id"]: r.asDict() for r in clustering.cluster_cities(weights, wh.cities, k=15, starts=3).collect()}
    coords = {r["city_id"]: (r["latitude"], r["longitude"]) for r in wh.cities.collect()}
    centres = {r["cluster"]: (r["centroid_latitude"], r["centroid_longitude"]) for r in clustered.values()}
    assert sorted(centres) == list(range(15))
    for cid, r in clustered.items():
        lat, lng = coords[cid]
        own = (lat - r["centroid_latitude"]) ** 2 + (lng - r["centroid_longitude"]) ** 2
        assert all(own <= (lat - a) ** 2 + (lng - b) ** 2 + 1e-9 for a, b in centres.values())

    regions = clustering.discover_regions(weights, wh.cities, k=15, starts=3)
    clustering.export_regions_csv(regions, f"{scratch_dir}/regions")
    loaded = clustering.load_regions_csv(spark, f"{scratch_dir}/regions")
    assert loaded.count() == 15 and {r["region_name"] for r in loaded.collect()} == {""}
    rebuilt = geography.build_cities(wh.sources.gazetteer, loaded)
    assert rebuilt.filter(F.col("region_id").isNull()).count() == 0
    assert rebuilt.select("region_id").distinct().count() == 15


def test_trip_facts_keep_the_spine_grain(wh):
    n = wh.trips_enriched.count()
    for name in ("fct_driver_trips", "fct_route_trips", "fct_fleet_trips", "fct_customer_trips"):
        assert wh[name].count() == n


def test_monthly_and_lifetime_totals_agree(wh):
    def total(df, c):
        return df.agg(F.sum(c)).collect()[0][0]
    assert total(wh.fct_driver_monthly, "total_revenue") == pytest.approx(total(wh.fct_drivers_summary, "total_revenue"))
    assert total(wh.fct_lane_monthly, "trip_count") == total(wh.fct_lanes_summary, "total_trips")
    assert total(wh.fct_customer_monthly, "trip_count") == total(wh.fct_customers_summary, "total_trips")
    assert total(wh.fct_regions_summary, "total_revenue_as_origin") == pytest.approx(
        total(wh.fct_route_trips, "total_revenue"))


def test_no_python_in_any_plan(wh):
    for name in MARTS:
        plan = _plan(wh[name])
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_child_scans_are_pruned_and_filtered(spark, data_dir):
    plan = ep.warehouse(spark, f"{data_dir}/sf0.01").fct_route_trips._jdf.queryExecution().executedPlan().toString()
    event_scans = [line for line in plan.splitlines() if "delivery_events" in line and "ReadSchema" in line]
    assert event_scans
    for line in event_scans:
        read_schema = line.split("ReadSchema")[1]
        assert "location_city" not in read_schema and "scheduled_datetime" not in read_schema
        assert "IsNotNull(trip_id)" in line


def test_trips_meet_their_rollups_before_they_grow_wide(spark, data_dir):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no table were small
    try:
        base = Warehouse(RawSources(spark, f"{data_dir}/sf0.001")).trip_base
        plan = base._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    by_trip = [node for node in plan.split("\n\n") if ") Exchange" in node and "hashpartitioning(trip_id" in node]
    assert by_trip and not any("base_rate_per_mile" in node for node in by_trip)


def test_worst_customers_use_a_bounded_broadcast(wh):
    plan = _plan(customers.worst5_monthly(wh))
    assert "BroadcastExchange" in plan


def test_planning_starts_no_counting_job(spark, data_dir):
    """Spark picks the joins by bytes it knows or measures, so a plan costs nothing until it runs."""
    fresh = Warehouse(RawSources(spark, f"{data_dir}/sf0.001"))
    fresh.stg_routes  # numbering the cities takes quantiles
    tracker, group = spark.sparkContext.statusTracker(), "planning"
    spark.sparkContext.setJobGroup(group, "planning the spine")
    fresh.trips_enriched.columns
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    names = len(fresh.sources.names())
    assert len(tracker.getJobIdsForGroup(group)) <= names  # at most a footer read for each source


def test_refresh_follows_changed_regions(spark, data_dir, scratch_dir):
    old = RawSources(spark, f"{data_dir}/sf0.001")
    moved = old.regions.withColumn("centroid_longitude", F.when(F.col("region_id") == "RGN00003", -100.0).otherwise(F.col("centroid_longitude")))
    new = old.with_tables(regions=moved)
    store = TableStore(spark, f"{scratch_dir}/refresh")
    refresh_marts(old, store, names=["fct_route_trips"])
    refreshed = refresh_marts(new, store, names=["fct_route_trips"]).read("fct_route_trips")
    rebuilt = Warehouse(new).fct_route_trips
    assert changed_trips(trip_digests(Warehouse(old)), trip_digests(Warehouse(new))).count() > 0
    assert compare_rows(spark_rows(refreshed), spark_rows(rebuilt)) == []


def test_inertia_sweep_finds_separate_groups(spark):
    """Three places with four cities each, 0.1 degrees around them: the exact inertia is known for k = 3."""
    around = [(0.1, 0.0), (-0.1, 0.0), (0.0, 0.1), (0.0, -0.1)]
    rows = [(f"C{i}{j}", 2.0, lat + a, lng + b) for i, (lat, lng) in enumerate([(30.0, -80.0), (40.0, -90.0), (45.0, -120.0)])
            for j, (a, b) in enumerate(around)]
    cities = spark.createDataFrame(rows, "city_id string, weight double, latitude double, longitude double")
    found = {r.k: r.inertia for r in clustering.cluster_inertia_sweep(cities.select("city_id", "weight"), cities, ks=(2, 3, 4), starts=5).collect()}
    assert found[3] == pytest.approx(12 * 2.0 * 0.01)
    assert found[2] > found[3] > found[4]


def test_redrawn_regions_carry_all_freight(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = ep.redraw_regions(spark, folder, k=4, starts=2).collect()
    wh = ep.warehouse(spark, folder)
    assert len(found) == 4 and sum(r.city_count for r in found) == wh.cities.count()
    assert 0 < sum(r.facility_count for r in found) <= wh.sources.facilities.count()
    assert all((r.total_revenue is None) == (r.total_trips == 0) for r in found)


def test_group_top_k_is_limited_before_the_shuffle(wh):
    weights = clustering.city_weights(wh.cities, wh.sources.facilities)
    assert "WindowGroupLimit" in _plan(clustering.cluster_profiles(wh.cities, weights))


def test_more_clusters_than_cities_with_a_weight(spark):
    places = [(f"C{i}", float(w), float(i * i), float(i)) for i, w in enumerate([5, 3, 1, 0, 0, 0, 0, 0])]
    cities = spark.createDataFrame([(c, c, "AA", lat, lng) for c, _, lat, lng in places],
                                   "city_id string, city string, state string, latitude double, longitude double")
    weights = spark.createDataFrame([(c, w) for c, w, _, _ in places], "city_id string, weight double")
    assert {r.cluster for r in clustering.cluster_cities(weights, cities, k=5, starts=3).collect()} == set(range(5))
    regions = clustering.discover_regions(weights, cities, k=5, starts=3).collect()
    assert len(regions) == 5 and sum(r.city_count for r in regions) == 8
