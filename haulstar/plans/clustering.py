"""Region discovery: weigh cities, cluster them by weighted k-means, and profile the clusters.

A city's weight grows with its population, its number of facilities and its
rank. Clustering is weighted k-means on unscaled (latitude, longitude)
degrees from several starts, of which the one with the least weighted sum of
squared distances is kept. All starts advance together: one pass over the
cities moves the centers of every start. The discovered regions are written as
a CSV file that the region loader reads back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstar.operators.nearest import nearest
from haulstar.session import ensure_checkpoint_dir
from haulstar.sources.raw import read_csv_source

WEIGHT_COLUMNS = ["city_id", "city", "state", "population", "ranking", "facility_count", "weight"]


def city_weights(cities: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per city: facilities with exactly its city and state, and weight
    ln(1 + population) × (1 + ln(1 + facility_count)) × (1 + 1/ranking)."""
    counts = facilities.groupBy("city", "state").agg(F.count(F.lit(1)).alias("facility_count"))
    weight = (F.log(F.lit(1.0) + F.col("population"))
              * (F.lit(1.0) + F.log(F.lit(1.0) + F.col("facility_count")))
              * (F.lit(1.0) + F.lit(1.0) / F.col("ranking")))
    return (
        cities.join(counts, ["city", "state"], "left")
        .withColumn("facility_count", F.coalesce(F.col("facility_count"), F.lit(0)).cast("long"))
        .withColumn("weight", weight)
        .select(*WEIGHT_COLUMNS)
    )


def facility_city_weights(weights: DataFrame) -> DataFrame:
    """The cities that have facilities, heaviest first."""
    return weights.filter(F.col("facility_count") > 0).orderBy(F.desc("weight"), "city_id")


#: Groups of nearby cities that the first centers are drawn from. There are many more of them than clusters, and few enough to collect.
SEED_GROUPS = 500


def _points(weights: DataFrame, cities: DataFrame) -> DataFrame:
    """Weight and coordinates of each city, stored, because every round reads them."""
    ensure_checkpoint_dir(weights.sparkSession)
    return (weights.select("city_id", "weight").join(cities.select("city_id", "latitude", "longitude"), "city_id")
            .checkpoint())


def _centre(column: str) -> Column:
    """The weighted mean of a group, or the plain one if no member has a weight."""
    return F.coalesce(F.try_divide(F.sum(F.col("weight") * F.col(column)), F.sum("weight")), F.avg(column))


def _centers_array(centers) -> Column:
    return F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(c[0])).alias("lat"), F.lit(float(c[1])).alias("lng"))
                     for i, c in enumerate(centers)])


def _seed_groups(points: DataFrame) -> np.ndarray:
    """Weight, latitude and longitude of up to ``SEED_GROUPS`` groups that cover all cities, from k-means|| seeding.

    Cities without a weight get a trifling one, so that they form groups once the others have theirs.
    """
    total = points.agg(F.sum("weight"), F.count(F.lit(1))).first()
    if not total[1]:
        raise ValueError("there are no cities to cluster")
    floor = (total[0] or 1.0) / total[1] * 1e-9
    places = points.select("weight", F.greatest("weight", F.lit(floor)).alias("mass"), array_to_vector(F.array("latitude", "longitude")).alias("place"))
    model = KMeans(k=SEED_GROUPS, initMode="k-means||", initSteps=5, maxIter=1, weightCol="mass", featuresCol="place", seed=1).fit(places)
    weights = dict(model.transform(places).groupBy("prediction").agg(F.sum("weight")).collect())
    return np.array([(weights.get(i) or 0.0, *center) for i, center in enumerate(model.clusterCenters()) if i in weights])


def _first_centers(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k rows of (weight, latitude, longitude), each drawn by weight × squared distance to those before it."""
    weight, places = sample[:, 0], sample[:, 1:]
    chance, chosen = weight if weight.sum() > 0 else np.ones(len(sample)), []
    for _ in range(k):
        chosen.append(places[rng.choice(len(sample), p=chance / chance.sum())])
        apart = np.min([((places - c) ** 2).sum(axis=1) for c in chosen], axis=0)
        # Once every weighted city is a center, the others take their turn, and then any.
        chance = next(c for c in (weight * apart, apart, np.ones(len(sample))) if c.sum() > 0)
    return np.array(chosen)


def _member_sums(fits: dict[int, np.ndarray]):
    """Per fit and center: weight, weighted coordinates and weighted squared distances of the nearest points."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight, lat, lng = (batch.column(c).to_numpy() for c in ("weight", "latitude", "longitude"))
            for fit, centers in fits.items():
                d2 = (lat[:, None] - centers[:, 0]) ** 2 + (lng[:, None] - centers[:, 1]) ** 2
                best = d2.argmin(axis=1)
                found = [np.bincount(best, v, len(centers)) for v in (weight, weight * lat, weight * lng, weight * d2.min(axis=1))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(centers), fit)), pa.array(np.arange(len(centers))), *map(pa.array, found)],
                    ["fit", "center", "w", "lat", "lng", "d2"])
    return sums


def best_fits(points: DataFrame, ks: list[int], starts: int = 20) -> dict[int, tuple[np.ndarray, float]]:
    """For each k the centers and weighted inertia of the best of ``starts`` k-means fits.

    Every fit runs until its inertia stops falling. One that leaves a cluster
    without members loses to those that use all k. A round returns k rows
    for each fit still moving.
    """
    groups = _seed_groups(points)
    runs = [(k, seed) for k in ks for seed in range(starts)]
    moving = {i: _first_centers(groups, k, np.random.default_rng([k, seed])) for i, (k, seed) in enumerate(runs)}
    settled: dict[int, tuple[bool, float, int, np.ndarray]] = {}
    inertia = dict.fromkeys(moving, np.inf)
    while moving:
        rows = (points.mapInArrow(_member_sums(moving), "fit long, center long, w double, lat double, lng double, d2 double")
                .groupBy("fit", "center").agg(*[F.sum(c).alias(c) for c in ("w", "lat", "lng", "d2")]).orderBy("fit", "center").collect())
        sums = np.array([tuple(r) for r in rows])
        for fit, centers in list(moving.items()):
            w, lat, lng, d2 = sums[sums[:, 0] == fit, 2:].T
            if d2.sum() >= inertia[fit] * (1 - 1e-12):
                settled[fit] = (bool((w == 0).any()), d2.sum(), fit, centers)
                del moving[fit]
                continue
            inertia[fit] = d2.sum()
            used = w > 0
            moving[fit] = centers.copy()
            moving[fit][used] = np.column_stack([lat[used] / w[used], lng[used] / w[used]])
    best = {k: min((settled[i] for i, (of, _) in enumerate(runs) if of == k), key=lambda r: r[:3]) for k in ks}
    return {k: (centers, float(total)) for k, (_, total, _, centers) in best.items()}


def refine(points: DataFrame, centers, tolerance: float = 1e-12):
    """Lloyd rounds until the centers are the weighted means of their own members.

    Each round is one aggregation returning k rows. No round raises the
    weighted inertia, so the rounds come to an end. A settled fit is confirmed
    in a round or two, with the same functions that then assign the cities, so
    the final clustering satisfies both laws: every centroid is its members'
    weighted mean, and every point is nearest to its own centroid.
    """
    centers = [(float(lat), float(lng)) for lat, lng in centers]
    while True:
        best = nearest(F.col("latitude"), F.col("longitude"), _centers_array(centers))
        means = points.groupBy(best["id"].alias("c")).agg(
            _centre("latitude").alias("lat"),
            _centre("longitude").alias("lng"),
        ).collect()
        moved = list(centers)
        for r in means:
            moved[r["c"]] = (r["lat"], r["lng"])
        shift = max(abs(a - b) for old, new in zip(centers, moved) for a, b in zip(old, new))
        centers = moved
        if shift <= tolerance:
            return centers


def assign_clusters(points: DataFrame, centers) -> DataFrame:
    """Each point's nearest center, then clusters renumbered by centroid and centroids recomputed.

    The centroid of a cluster is the weight-weighted mean of its members;
    at a converged fit this equals the fitted center.
    """
    best = nearest(F.col("latitude"), F.col("longitude"), _centers_array(centers))
    assigned = points.withColumn("_fit_cluster", best["id"])
    centroids = assigned.groupBy("_fit_cluster").agg(
        _centre("latitude").alias("centroid_latitude"),
        _centre("longitude").alias("centroid_longitude"),
    ).withColumn("cluster", (F.row_number().over(
        Window.orderBy("centroid_latitude", "centroid_longitude", "_fit_cluster")) - 1).cast("long"))
    return assigned.join(F.broadcast(centroids), "_fit_cluster").drop("_fit_cluster")


def cluster_cities(weights: DataFrame, cities: DataFrame, k: int = 15, starts: int = 20) -> DataFrame:
    """Every city with its cluster (0..k-1) and the cluster's unrounded weighted centroid."""
    points = _points(weights, cities)
    centers, _ = best_fits(points, [k], starts)[k]
    return assign_clusters(points, refine(points, centers)).select(
        "city_id", "weight", "cluster", "centroid_latitude", "centroid_longitude")


def cluster_inertia_sweep(weights: DataFrame, cities: DataFrame, ks=(12, 13, 14, 15), starts: int = 20) -> DataFrame:
    """Weighted inertia of the best clustering found for each k."""
    fits = best_fits(_points(weights, cities), list(ks), starts)
    return weights.sparkSession.createDataFrame([(k, inertia) for k, (_, inertia) in fits.items()], "k long, inertia double")


def _top_members(members: DataFrame, group_col: str, n: int) -> DataFrame:
    """Per group, the n heaviest members as 'city, state' joined by ', ' (ties by city_id).

    ``row_number() <= n`` lets Spark cut each group to n rows on the map
    side before the shuffle, so a very large group never travels whole.
    """
    ranked = members.withColumn("_rank", F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.desc("weight"), "city_id"))).filter(F.col("_rank") <= n)
    label = F.concat_ws(", ", F.col("city"), F.col("state"))
    return ranked.groupBy(group_col).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("_rank", label.alias("label")))),
                                 lambda x: x["label"]), ", ").alias("top_cities"))


def _profile(members: DataFrame, group_col: str, top_n: int) -> DataFrame:
    stats = members.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("city_count"),
        _centre("latitude").alias("centroid_latitude"),
        _centre("longitude").alias("centroid_longitude"),
    )
    return stats.join(_top_members(members, group_col, top_n), group_col)


def cluster_profiles(cities: DataFrame, weights: DataFrame) -> DataFrame:
    """Per region of the city table: city count, weighted centre and three heaviest cities."""
    members = cities.select("city_id", "city", "state", "latitude", "longitude", "region_id").join(
        weights.select("city_id", "weight"), "city_id")
    return _profile(members, "region_id", 3).select(
        "region_id", "city_count", "centroid_latitude", "centroid_longitude", "top_cities")


def discover_regions(weights: DataFrame, cities: DataFrame, k: int = 15, starts: int = 20) -> DataFrame:
    """Regions from weighted k-means: id, empty name, centroid to 4 places, city count, five heaviest cities."""
    clustered = cluster_cities(weights, cities, k, starts)
    members = clustered.select("city_id", "cluster", "weight").join(
        cities.select("city_id", "city", "state", "latitude", "longitude"), "city_id")
    profile = _profile(members, "cluster", 5)
    return profile.select(
        F.format_string("RGN%05d", F.col("cluster")).alias("region_id"),
        F.lit("").alias("region_name"),
        F.round("centroid_latitude", 4).alias("centroid_latitude"),
        F.round("centroid_longitude", 4).alias("centroid_longitude"),
        "city_count",
        "top_cities",
    )


REGION_FILE_COLUMNS = ["region_id", "region_name", "centroid_latitude", "centroid_longitude", "top_cities"]


def export_regions_csv(regions: DataFrame, path: str) -> None:
    """Write the regions as one CSV file with a header and every field quoted (a new folder)."""
    (regions.select(*REGION_FILE_COLUMNS).coalesce(1).write.mode("errorifexists")
     .option("header", True).option("quoteAll", True).option("emptyValue", "").csv(path))


def load_regions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a regions CSV (as written by ``export_regions_csv``) with the declared region schema."""
    return read_csv_source(spark, path, "regions").fillna({"region_name": ""})
