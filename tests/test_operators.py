"""Operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from haulstar.operators.nearest import assign_nearest
from haulstar.operators.numbering import number_in_order
from haulstar.plans.geography import build_lanes


def test_number_in_order_matches_a_global_row_number(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1_000_000), 5000)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string").repartition(13)
    got = {r["k"]: r["n"] for r in number_in_order(df, "k", "n", buckets=6).collect()}
    want = {r["k"]: r["n"] - 1 for r in df.withColumn("n", F.row_number().over(Window.orderBy("k"))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(5000))


def test_number_in_order_with_more_buckets_than_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k long")
    got = sorted((r["k"], r["n"]) for r in number_in_order(df, "k", "n", buckets=8).collect())
    assert got == [(1, 0), (2, 1), (3, 2)]


def test_nearest_centroid_matches_brute_force_with_ties(spark):
    rng = random.Random(3)
    cents = [(f"R{i:02d}", rng.uniform(25, 49), rng.uniform(-124, -67)) for i in range(12)]
    cents.append(("R99", cents[0][1], cents[0][2]))  # exact duplicate of R00: ties go to the lower id
    points = [(i, rng.uniform(25, 49), rng.uniform(-124, -67)) for i in range(2000)]
    points.append((9999, None, -80.0))
    cdf = spark.createDataFrame(cents, "id string, lat double, lng double")
    pdf = spark.createDataFrame(points, "pid long, lat double, lng double")
    got = {r["pid"]: (r["region_id"], r["d"]) for r in
           assign_nearest(pdf, "lat", "lng", cdf, "id", "lat", "lng", out_distance="d").collect()}
    for pid, lat, lng in points:
        if lat is None:
            assert got[pid] == (None, None)
            continue
        best = min(((lat - a) ** 2 + (lng - b) ** 2, cid) for cid, a, b in cents)
        assert got[pid][0] == best[1]
        assert math.isclose(got[pid][1], math.sqrt(best[0]), rel_tol=1e-12)


def test_lanes_cover_every_ordered_pair(spark):
    regions = spark.createDataFrame([(f"RGN{i:05d}",) for i in (4, 0, 2)], "region_id string")
    lanes = [tuple(r) for r in build_lanes(regions).orderBy("lane_id").collect()]
    assert len(lanes) == 9
    assert lanes[0] == ("LNE00000", "RGN00000", "RGN00000", "local")
    assert lanes[1] == ("LNE00001", "RGN00000", "RGN00002", "over_the_road")
    assert lanes[8] == ("LNE00008", "RGN00004", "RGN00004", "local")
