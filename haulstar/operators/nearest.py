"""Nearest-centroid assignment on a plane of (latitude, longitude) degrees.

The centroid set (one row per region, so bounded by k) is folded into a
single array by a scalar subquery and evaluated against every point inside
the scan's own stage: no shuffle of the points and no cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def centroid_array(centroids: DataFrame, id_col: str, lat_col: str, lng_col: str) -> Column:
    """A scalar column holding all centroids as ``array<struct<id, lat, lng>>``.

    It has one entry per region, however many points there are.
    """
    packed = centroids.select(F.collect_list(F.struct(
        F.col(id_col).alias("id"),
        F.col(lat_col).cast("double").alias("lat"),
        F.col(lng_col).cast("double").alias("lng"),
    )).alias("centroids"))
    return packed.scalar()


def nearest(lat: Column, lng: Column, centroids: Column) -> Column:
    """``struct<d2, id>`` of the nearest centroid; ties go to the lower id.

    ``d2`` is the squared planar distance in degrees. NULL when a coordinate is NULL.
    """
    def dist(c: Column) -> Column:
        dlat = lat - c["lat"]
        dlng = lng - c["lng"]
        return F.struct((dlat * dlat + dlng * dlng).alias("d2"), c["id"].alias("id"))

    best = F.array_min(F.transform(centroids, dist))
    return F.when(lat.isNotNull() & lng.isNotNull(), best)


def assign_nearest(points: DataFrame, lat_col: str, lng_col: str, centroids: DataFrame,
                   centroid_id: str, centroid_lat: str, centroid_lng: str,
                   out_id: str = "region_id", out_distance: str | None = None) -> DataFrame:
    """Add the id (and optionally the distance) of each point's nearest centroid."""
    arr = centroid_array(centroids, centroid_id, centroid_lat, centroid_lng)
    best = nearest(F.col(lat_col), F.col(lng_col), F.col("_centroids"))
    out = (
        points.withColumn("_centroids", arr)
        .withColumn("_nearest", best)
        .withColumn(out_id, F.col("_nearest.id"))
    )
    if out_distance:
        out = out.withColumn(out_distance, F.sqrt(F.col("_nearest.d2")))
    return out.drop("_nearest", "_centroids")
