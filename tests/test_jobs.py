"""Stored-table jobs, data checks, streaming rollups and incremental refresh."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from haulstar import entrypoints as ep
from haulstar.operators.quality import Check, list_offenders, run_checks
from haulstar.plans.compare import compare_rows, spark_rows
from haulstar.plans.refresh import TRIP_FACTS, changed_trips, refresh_marts, report_marts, trip_digests
from haulstar.plans.reports import customers
from haulstar.plans.warehouse import MARTS, Warehouse
from haulstar.sources.csv_folder import load_csv_folder, type_tests
from haulstar.sources.raw import RawSources, SchemaMismatch
from haulstar.sources.schemas import RAW_SCHEMAS
from haulstar.sources.store import Run, TableStore
from haulstar.streaming import rollups
from tests.builders import event, fuel, load, sources, table, trip

D = dt.date


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_checks_count_and_list_violations(spark):
    child = spark.createDataFrame(
        [("a", "x", "P1"), ("a", None, "P1"), ("b", "X ", "P9"), ("c", "X ", "P9"), (None, "y", None)], "k string, v string, p string")
    parents = spark.createDataFrame([("P1",), ("P1",), ("P2",), (None,)], "id string")
    none = spark.createDataFrame([], "k string")
    checks = [
        Check("unique", "t", "k"), Check("unique", "none", "k"), Check("unique", "parents", "id"), Check("not_null", "t", "k"),
        Check("not_null", "t", "v"), Check("accepted_values", "t", "v", accepted=("x", "y")),
        Check("relationship", "t", "p", parent=("parents", "id"))]
    tables = {"t": child, "none": none, "parents": parents}
    assert rows(run_checks(tables, checks)) == [
        ("accepted_values", "t", "v", 5, 2), ("not_null", "t", "k", 5, 1), ("not_null", "t", "v", 5, 1),
        ("relationship", "t", "p", 5, 2), ("unique", "none", "k", 0, 0), ("unique", "parents", "id", 4, 1), ("unique", "t", "k", 5, 1)]
    assert set(map(tuple, list_offenders(tables, checks).collect())) == {
        ("accepted_values", "t", "v", "X ", 2), ("not_null", "t", "k", None, 1), ("not_null", "t", "v", None, 1),
        ("relationship", "t", "p", "P9", 2), ("unique", "parents", "id", "P1", 2), ("unique", "t", "k", "a", 2)}


def test_rows_are_counted_while_they_are_stored(spark, scratch_dir):
    run = TableStore(spark, scratch_dir).new_run()
    repeated = spark.createDataFrame([(1, None), (1, None), (None, "x")], "k long, v string")
    spark.sparkContext.setJobGroup(scratch_dir, "one table")
    run.write("repeated", repeated)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(scratch_dir)) == 1
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    run.write("none", repeated.where("k > 1"))
    assert run.counts == {"repeated": 3, "none": 0}


def test_schema_mismatch_is_an_error(spark, scratch_dir):
    path = f"{scratch_dir}/trips.parquet"
    spark.createDataFrame([("T1", 5)], "trip_id string, load_id int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        RawSources(spark, scratch_dir).table("trips")


def test_csv_sources_round_trip(spark, data_dir, scratch_dir):
    parquet = RawSources(spark, f"{data_dir}/sf0.001")
    for name in ("regions", "trips", "delivery_events"):
        parquet.table(name).write.option("header", True).csv(f"{scratch_dir}/{name}.csv")
    csv = RawSources(spark, scratch_dir, fmt="csv")
    for name in ("regions", "trips", "delivery_events"):
        assert csv.table(name).schema == RAW_SCHEMAS[name]
        assert csv.table(name).exceptAll(parquet.table(name)).count() == 0
        assert csv.table(name).count() == parquet.table(name).count()


def _split_table(spark, data_dir, name, folder, parts):
    """Write a table as ``parts`` files in file order, so a stream sees several arrivals."""
    table = pq.read_table(f"{data_dir}/sf0.001/{name}.parquet")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_stream_fuel_rollup_restarts_without_double_counting(spark, data_dir, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    _split_table(spark, data_dir, "fuel_purchases", incoming, 4)
    root = f"{scratch_dir}/state"
    # first run sees only two files, as if the stream stopped there
    staged = f"{scratch_dir}/first"
    os.makedirs(staged)
    for f in sorted(os.listdir(incoming))[:2]:
        os.link(os.path.join(incoming, f), os.path.join(staged, f))
    rollups.run_trip_fuel_rollup(spark, staged, root)
    for f in sorted(os.listdir(incoming))[2:]:
        os.link(os.path.join(incoming, f), os.path.join(staged, f))
    got = rollups.run_trip_fuel_rollup(spark, staged, root)
    again = rollups.run_trip_fuel_rollup(spark, staged, root)
    purchases = RawSources(spark, f"{data_dir}/sf0.001").fuel_purchases
    want = purchases.filter(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("fuel_stops"), F.sum("total_cost").alias("fuel_cost_total"),
        F.avg("price_per_gallon").alias("fuel_cost_per_gallon_avg"))
    assert compare_rows(spark_rows(got), spark_rows(want)) == []
    assert compare_rows(spark_rows(again), spark_rows(want)) == []


def test_stream_facility_detention_counts_late_rows(spark, data_dir, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    _split_table(spark, data_dir, "delivery_events", incoming, 3)
    got = rollups.run_facility_detention(spark, incoming, f"{scratch_dir}/state", batch_bytes=1000)
    assert got.count() == got.select("facility_id").distinct().count()
    events = RawSources(spark, f"{data_dir}/sf0.001").delivery_events
    totals = events.filter(F.col("facility_id").isNotNull()).groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("actual_datetime").alias("last"))
    assert rows(got.select("facility_id", "total_events", "last_event_time")) == rows(totals)


def made_up_snapshots(spark):
    """A trip arrives, a load's revenue changes, a fuel purchase arrives, a trip disappears; March stays as it is."""
    march = [trip("T5", "L5", dispatch_date=D(2024, 3, 9)), trip("T5", "L5", dispatch_date=D(2024, 3, 9))]
    old = sources(spark, loads=[load("L1"), load("L2"), load("L3"), load("L5")],
                  trips=[trip("T1", "L1"), trip("T2", "L2"), trip("T3", "L3", dispatch_date=D(2024, 2, 1)), *march],
                  fuel_purchases=[fuel("F1", "T1", 100.0)],
                  delivery_events=[event("E1", "T2", "L2", minutes=300)])
    new = sources(spark, loads=[load("L1"), load("L2", revenue=900.0), load("L3"), load("L4"), load("L5")],
                  trips=[trip("T1", "L1"), trip("T2", "L2"), trip("T4", "L4"), *march],
                  fuel_purchases=[fuel("F1", "T1", 100.0), fuel("F2", "T4", 50.0)],
                  delivery_events=[event("E1", "T2", "L2", minutes=300)])
    return old, new


def test_refresh_finds_changed_trips_and_keeps_other_months(spark, scratch_dir):
    old, new = made_up_snapshots(spark)
    changed = changed_trips(trip_digests(Warehouse(old)), trip_digests(Warehouse(new)))
    assert rows(changed) == [("T2", [D(2024, 1, 1)]), ("T3", [D(2024, 2, 1)]), ("T4", [D(2024, 1, 1)])]
    store = TableStore(spark, scratch_dir)
    first = refresh_marts(old, store, as_of="2025-06-30")
    second = refresh_marts(new, store, as_of="2025-06-30")
    for name in ("trip_base", "fct_route_trips", "fct_driver_monthly", "fct_lane_monthly"):
        folders = {f.rsplit("=", 1)[1]: f.split("/")[0] for f in second.tables[name].parts}
        assert folders == {"2024-01-01": second.run_id, "2024-03-01": first.run_id}, name


def test_changed_trips_carry_their_sums(spark):
    old, new = (trip_digests(Warehouse(snapshot)) for snapshot in made_up_snapshots(spark))
    found = changed_trips(old, new, ["fuel_cost_total", "total_detention_minutes"]).drop("months")
    assert rows(found) == [("T2", None, 300), ("T3", None, None), ("T4", 50.0, None)]


def test_refresh_takes_the_trip_base_from_stored_sums(spark, scratch_dir):
    old, new = made_up_snapshots(spark)
    moved = new.with_tables(delivery_events=new.delivery_events.withColumn("location_city", F.lit("Elsewhere")))
    assert changed_trips(trip_digests(Warehouse(new)), trip_digests(Warehouse(moved))).count() == 0  # no trip shows the place
    store = TableStore(spark, scratch_dir)
    for snapshot in (old, new):
        build, wanted = refresh_marts(snapshot, store, names=["fct_route_trips"]), Warehouse(snapshot).trip_base
        sums = [c for c in build.read("trip_digests").columns if c in wanted.columns]
        assert "fuel_cost_total" in sums and "total_detention_minutes" in sums
        assert compare_rows(spark_rows(build.read("trip_base")), spark_rows(wanted)) == []


def test_trip_facts_are_stored_without_another_shuffle(spark, scratch_dir, monkeypatch):
    frame, shuffled = type(spark.range(0)), []
    hint = frame.hint
    monkeypatch.setattr(frame, "hint", lambda df, *given: shuffled.append(df.columns) or hint(df, *given))
    build = refresh_marts(made_up_snapshots(spark)[0], TableStore(spark, scratch_dir), as_of="2025-06-30")
    assert build.read("trip_base").columns in shuffled
    for name in TRIP_FACTS:
        assert build.read(name).columns not in shuffled, name
        files = [f.rsplit("/", 2)[1] for f in build.read(name).inputFiles()]
        assert sorted(files) == ["dispatch_month=2024-01-01", "dispatch_month=2024-02-01", "dispatch_month=2024-03-01"]


def test_trip_facts_take_their_counts_from_the_trip_base(spark, scratch_dir, monkeypatch):
    frame, grouped = type(spark.range(0)), []
    group = frame.groupBy
    monkeypatch.setattr(frame, "groupBy", lambda df, *by: grouped.append((df.columns, by)) or group(df, *by))
    store = TableStore(spark, scratch_dir)
    old, new = made_up_snapshots(spark)
    undated = trip("T9", "L1") | {"dispatch_date": None}  # made up: a trip without a date lies in a partition of its own
    new = new.with_tables(trips=new.trips.unionByName(table(spark, "trips", [undated])))
    for snapshot in (old, new):
        build = refresh_marts(snapshot, store, as_of="2025-06-30")
        for name in ("trip_base", *TRIP_FACTS):
            assert build.tables[name].row_count == build.read(name).count(), name
        if snapshot is old:
            counted = [columns for columns, by in grouped if by == ("dispatch_month",)]
            assert build.read("trip_base").columns in counted
            assert all(build.read(name).columns not in counted for name in TRIP_FACTS)


def test_all_marts_of_a_refresh_equal_a_full_rebuild_and_appear_together(spark, scratch_dir, monkeypatch):
    old, new = made_up_snapshots(spark)
    store = TableStore(spark, scratch_dir)
    refresh_marts(old, store, as_of="2025-06-30")

    def stops(run):
        raise RuntimeError("stopped before the build was published")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(Run, "commit", stops)
        refresh_marts(new, store, as_of="2025-06-30")
    revenue = {r.mart_name: r.total_revenue for r in report_marts(store.build(MARTS)).collect()}
    assert revenue["fct_route_trips"] == revenue["fct_lanes_summary"] == revenue["fct_lane_monthly"] == 6000.0

    builds = [refresh_marts(new, store, as_of="2025-06-30") for _ in range(2)]
    wanted = Warehouse(new, as_of="2025-06-30")
    for name in MARTS:
        want = spark_rows(wanted[name])
        for build in (*builds, store.build(MARTS)):
            assert compare_rows(spark_rows(build.read(name)), want) == [], name
    assert len({r.build_id for r in report_marts(store.build(MARTS)).collect()}) == 1


def test_any_csv_folder_loads_without_losing_anything(spark, scratch_dir):
    # made-up exports: codes, quoted separators, line breaks, an empty column and a record with too many fields
    with open(f"{scratch_dir}/codes.csv", "w") as out:
        out.write('zip,flag,n,amount,day,at,big,note,none\n01001,TRUE,-5,1.50,2024-01-31,2024-01-31 10:00:00,12345678901234567890,"a, ""b""\nc",\n'
                  '90210,false,7,1e3,2024-02-29,2024-01-31T10:00:00.5,1, x ,\n')
    with open(f"{scratch_dir}/extra.csv", "w") as out:
        out.write("a,b\n1,0.1\n2,3,4\n,\n0,0.12345678901234567890\n")
    store = TableStore(spark, f"{scratch_dir}/store")
    found = rows(load_csv_folder(scratch_dir, store))
    kinds = ["string", "boolean", "bigint", "double", "date", "timestamp_ntz", "string", "string"]
    names = ["zip", "flag", "n", "amount", "day", "at", "big", "note"]
    assert found == sorted([("codes", c, k, 2, 2) for c, k in zip(names, kinds)] + [
        ("codes", "none", "string", 2, 0), ("extra", "a", "bigint", 3, 2), ("extra", "b", "string", 3, 2)])
    codes = store.read("codes").orderBy("zip").collect()
    assert [(r.zip, r.n, r.amount, r.note) for r in codes] == [("01001", -5, 1.5, 'a, "b"\nc'), ("90210", 7, 1000.0, " x ")]
    assert [r._rejected_record for r in store.read("extra_rejected").collect()] == ["2,3,4"]


def test_a_type_fits_only_what_reads_back_the_same(spark):
    fits = {
        "tRUE": "boolean", "truest": "", "0": "bigint double", "-0": "double", "007": "", "-": "", ".": "", "/1": "", ":1": "", "+1": "",
        "5.": "double", "-.5": "double", "123456789012.34": "double", "0.1234567890123456789": "", "9007199254740993": "bigint",
        "1E3": "double", "1e-400": "", "1e400": "", "9223372036854775808": "", "2024-02-29": "date", "2023-02-29": "", "2024-1-31": "",
        "2024-01-31 10:00": "timestamp_ntz", "2024-01-31T10:00:00.123456": "timestamp_ntz", "2024-01-31 25:00": "", " 1": "", "\u0661": ""}
    values = spark.createDataFrame([(v,) for v in fits], "v string")
    found = values.select("v", *[test.alias(kind) for kind, test in type_tests(F.col("v")).items()]).collect()
    assert {r.v: " ".join(k for k in r.asDict() if k not in ("v", "string") and r[k]) for r in found} == fits


def test_staged_exports_keep_every_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    src = RawSources(spark, folder)
    assert ep.stg_safety_incidents(spark, folder).exceptAll(src.safety_incidents).count() == 0
    both = ep.stg_monthly_metrics(spark, folder)
    assert both.count() == src.driver_monthly_metrics.count() + src.truck_utilization_metrics.count()
    assert both.where("driver_id IS NULL AND truck_id IS NULL").count() == 0


def test_streams_read_tables_stored_as_folders_and_recover_inside_a_batch(spark, data_dir, scratch_dir, monkeypatch):
    purchases = RawSources(spark, f"{data_dir}/sf0.001").fuel_purchases
    purchases.repartition(3).write.parquet(f"{scratch_dir}/in/fuel_purchases.parquet")
    commit, calls = rollups.TableStore.new_run, []

    def stops_once(store):
        calls.append(store)
        if len(calls) == 2:
            raise RuntimeError("stopped inside the second batch")
        return commit(store)

    monkeypatch.setattr(rollups.TableStore, "new_run", stops_once)
    with pytest.raises(Exception):
        rollups.run_trip_fuel_rollup(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", batch_bytes=1000)
    got = rollups.run_trip_fuel_rollup(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", batch_bytes=1000)
    want = purchases.filter(F.col("trip_id").isNotNull()).groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
    assert rows(got.select("trip_id", "fuel_stops")) == rows(want)


def test_a_batch_run_again_after_it_was_published_changes_nothing(spark, scratch_dir):
    purchases = [table(spark, "fuel_purchases", [fuel(f"F{i}", f"T{i % 3}", 10.0 + i)]) for i in range(9)]
    store_batch = rollups._store_batch(f"{scratch_dir}/table", rollups.fuel_totals)
    for number, batch in enumerate(purchases):
        store_batch(batch, number)
        store_batch(batch, number)
    assert rows(rollups.trip_fuel_table(spark, scratch_dir)) == [
        ("T0", 3, 39.0, 4.0), ("T1", 3, 42.0, 4.0), ("T2", 3, 45.0, 4.0)]


def test_a_batch_rewrites_few_stored_rows():
    """A thousand equal batches of new keys: each row is written again about log2(1000) times, and few sets remain."""
    sets, rewritten = [], 0
    for _ in range(1000):
        merged = rollups.sets_to_merge(sets)
        if merged:
            rewritten += sum(sets[-merged:])
            sets[-merged:] = [sum(sets[-merged:])]
        sets.append(10)
        assert len(sets) <= 11
    assert sum(sets) == 10_000 and rewritten <= 10 * 10_000
