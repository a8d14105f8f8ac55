"""Planning of trucks and lanes: where trucks run empty to their next load, and how many trips each lane will see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstar.plans.warehouse import Warehouse

EARTH_RADIUS_MILES = 3959.0
#: After so many months a month counts half as much in a lane's forecast.
HALF_LIFE_MONTHS = 6


def _great_circle_miles(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Haversine distance of two places given in degrees."""
    half = [F.sin(F.radians(F.col(b) - F.col(a)) / 2) for a, b in ((lat1, lat2), (lng1, lng2))]
    square = half[0] * half[0] + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half[1] * half[1]
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(square, F.lit(1.0))))


def _moves_to_next_trip(trips: DataFrame) -> DataFrame:
    """Each trip's end and the start of its truck's next trip, which may lie in a later month.

    Trips are put in order within a month of a truck. Only the first and last
    trip of each month are then put in order over all months, so a truck id
    that very many trips share is sorted in parts.
    """
    order = ["dispatch_date", "trip_id"]
    in_month = Window.partitionBy("truck_id", "dispatch_month").orderBy(*order)
    start = F.struct("origin_city_id", "origin_region_id")
    in_order = trips.withColumn("next", F.lead(start).over(in_month)).withColumn("place", F.row_number().over(in_month))
    month_ends = in_order.where("next IS NULL OR place = 1").withColumn(
        "later", F.lead(start).over(Window.partitionBy("truck_id").orderBy(*order)))
    ends = ["destination_city_id", "destination_region_id"]
    moves = in_order.select(*ends, "next").unionByName(
        month_ends.where("next IS NULL").select(*ends, F.col("later").alias("next")))
    return moves.where("next IS NOT NULL").select(
        F.col("destination_city_id").alias("from_city"), F.col("destination_region_id").alias("origin_region_id"),
        F.col("next.origin_city_id").alias("to_city"), F.col("next.origin_region_id").alias("destination_region_id"))


def empty_truck_moves(wh: Warehouse) -> DataFrame:
    """Per lane: how often and how far trucks ran empty on it to their next load, and its loaded trips.

    A truck moves empty if its next trip starts in another city than the last
    one ended in. Lanes with many empty moves and few loaded trips need return
    freight. A repeated trip counts once; trips without a truck are left out.
    """
    trips = wh.trips_enriched.where("truck_id IS NOT NULL").select(
        "trip_id", "truck_id", "dispatch_date", "dispatch_month", "lane_id", "origin_city_id", "origin_region_id",
        "destination_city_id", "destination_region_id").dropDuplicates(["trip_id"])
    lane = ["origin_region_id", "destination_region_id"]
    # Moves are counted per pair of cities before these get their coordinates.
    pairs = _moves_to_next_trip(trips).where("from_city <> to_city").groupBy("from_city", "to_city", *lane).agg(
        F.count(F.lit(1)).alias("moves"))
    for end in ("from", "to"):
        pairs = pairs.join(wh.cities.select(F.col("city_id").alias(f"{end}_city"), F.col("latitude").alias(f"{end}_lat"),
                                            F.col("longitude").alias(f"{end}_lng")), f"{end}_city")
    miles = _great_circle_miles("from_lat", "from_lng", "to_lat", "to_lng")
    empty = pairs.groupBy(*lane).agg(F.sum("moves").alias("empty_moves"), F.sum(miles * F.col("moves")).alias("empty_miles"))
    loaded = trips.groupBy("lane_id").agg(F.count(F.lit(1)).alias("loaded_trips"))
    return (empty.join(wh.lanes.select("lane_id", *lane), lane).join(loaded, "lane_id", "left").fillna(0, ["loaded_trips"])
            .select("lane_id", *lane, "loaded_trips", "empty_moves", "empty_miles"))


def forecast_lane_trips(wh: Warehouse, months: int = 6) -> DataFrame:
    """Trips of every lane in the latest ``months`` complete months, as forecast before them and as run, and in those to come.

    The latest month with trips may be incomplete: it is forecast and not
    learned from. The forecast is the lane's trips per day, in which a month counts half
    as much as one six months later, times the days of the month. That
    is steadier than a mean of the last year and follows a change sooner. A lane without
    trips is forecast at 0. Without any trip there is no month to start from, and no row.
    """
    counts = wh.route_activity.groupBy("lane_id", F.col("dispatch_month").alias("month")).agg(F.sum("trips").alias("trips"))
    month = F.expr("INTERVAL 1 MONTH")

    def weight(of: Column, start: Column) -> Column:
        """The share with which a month counts in a forecast made at ``start``; 0 from then on."""
        return F.when(of < start, F.pow(F.lit(0.5), F.months_between(start, of) / HALF_LIFE_MONTHS)).otherwise(0.0)

    def days(of: Column) -> Column:
        return F.day(F.last_day(of))

    def known_days(start: str) -> Column:
        return F.aggregate(F.sequence("first", "latest", month), F.lit(0.0), lambda total, m: total + weight(m, F.col(start)) * days(m))

    span = (counts.agg(F.min("month").alias("first"), F.max("month").alias("latest"))
            .withColumn("tested_from", F.add_months("latest", -months))
            .select(F.struct("latest", "tested_from", known_days("latest").alias("days_before_latest"),
                             known_days("tested_from").alias("days_before_test"))).scalar())
    latest, tested_from = span["latest"], span["tested_from"]
    lanes = counts.groupBy("lane_id").agg(
        F.sum(F.col("trips") * weight(F.col("month"), tested_from)).alias("trips_before_test"),
        F.sum(F.col("trips") * weight(F.col("month"), latest)).alias("trips_before_latest"))
    wanted = wh.lanes.select("lane_id", F.explode(F.sequence(tested_from, F.add_months(latest, months - 1), month)).alias("month"))
    complete = F.col("month") < latest
    per_day = F.when(complete, F.try_divide("trips_before_test", span["days_before_test"])).otherwise(
        F.try_divide("trips_before_latest", span["days_before_latest"]))
    return wanted.join(lanes, "lane_id", "left").join(counts, ["lane_id", "month"], "left").select(
        "lane_id", "month", (F.coalesce(per_day, F.lit(0.0)) * days(F.col("month"))).alias("forecast_trips"),
        F.when(complete, F.coalesce("trips", F.lit(0))).cast("long").alias("actual_trips"))


PLANNING_SQL = {
    "empty_truck_moves": """
        SELECT * FROM (
        WITH t AS (SELECT DISTINCT trip_id, truck_id, dispatch_date, lane_id, origin_city_id, origin_region_id, destination_city_id,
                          destination_region_id FROM trips_enriched WHERE truck_id IS NOT NULL),
             m AS (SELECT destination_city_id AS a, destination_region_id AS ra, lead(origin_city_id) OVER w AS b, lead(origin_region_id) OVER w AS rb
                   FROM t WINDOW w AS (PARTITION BY truck_id ORDER BY dispatch_date NULLS FIRST, trip_id)),
             e AS (SELECT ra, rb, count(*) AS n, sum(3959 * acos(least(1, sin(radians(x.latitude)) * sin(radians(y.latitude))
                            + cos(radians(x.latitude)) * cos(radians(y.latitude)) * cos(radians(x.longitude - y.longitude))))) AS miles
                   FROM m JOIN cities x ON x.city_id = a JOIN cities y ON y.city_id = b WHERE a <> b GROUP BY 1, 2)
        SELECT l.lane_id, l.origin_region_id, l.destination_region_id, (SELECT count(*) FROM t WHERE t.lane_id = l.lane_id) AS loaded_trips,
               n AS empty_moves, miles AS empty_miles
        FROM e JOIN lanes l ON l.origin_region_id = ra AND l.destination_region_id = rb)""",
}
