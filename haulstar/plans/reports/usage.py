"""How docks and fuel cards are used: trucks held at a facility at the same time, and fuel bought against fuel burnt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstar.functions.measures import month_start, ratio
from haulstar.plans.warehouse import Warehouse

_DAY = 86_400


def fuel_balance(wh: Warehouse) -> DataFrame:
    """Per truck and month: fuel bought and its cost, fuel burnt and miles driven, and bought per burnt.

    Repeated rows count once. What names no truck forms one group per month;
    a side without rows is NULL.
    """
    bought = wh.sources.fuel_purchases.dropDuplicates(["fuel_purchase_id"]).select(
        "truck_id", month_start("purchase_date").alias("month"), F.col("gallons").alias("gallons_bought"),
        F.col("total_cost").alias("fuel_cost"))
    burnt = wh.sources.trips.dropDuplicates(["trip_id"]).select(
        "truck_id", month_start("dispatch_date").alias("month"), F.col("fuel_gallons_used").alias("gallons_burnt"),
        F.col("actual_distance_miles").alias("total_miles"))
    sums = [F.sum(c).alias(c) for c in ("gallons_bought", "fuel_cost", "gallons_burnt", "total_miles")]
    return (bought.unionByName(burnt, allowMissingColumns=True).groupBy("truck_id", "month").agg(*sums)
            .withColumn("bought_per_burnt", ratio("gallons_bought", "gallons_burnt")))


def _seconds(moment: str) -> Column:
    """Seconds since 1970 of a time without zone."""
    day = F.datediff(F.col(moment), F.lit("1970-01-01").cast("date")).cast("long")
    return day * _DAY + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)


def dock_congestion(wh: Warehouse) -> DataFrame:
    """Per facility: the most trucks detained at once and since when, hours with any, and hours with more than dock doors.

    Each detention is cut at midnight, so every day of a facility stands for
    itself and a busy facility is worked out by many tasks.
    """
    held = (wh.sources.delivery_events.dropDuplicates(["event_id"])
            .where("facility_id IS NOT NULL AND actual_datetime IS NOT NULL AND detention_minutes > 0")
            .select("facility_id", _seconds("actual_datetime").alias("start"), "detention_minutes")
            .withColumn("end", F.col("start") + F.col("detention_minutes") * 60))
    days = held.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / _DAY), F.floor((F.col("end") - 1) / _DAY))))
    changes = F.array(F.struct(F.greatest("start", F.col("day") * _DAY).alias("at"), F.lit(1).alias("trucks")),
                      F.struct(F.least("end", (F.col("day") + 1) * _DAY).alias("at"), F.lit(-1).alias("trucks")))
    steps = days.select("facility_id", "day", F.inline(changes)).groupBy("facility_id", "day", "at").agg(F.sum("trucks").alias("change"))
    in_order = Window.partitionBy("facility_id", "day").orderBy("at")
    levels = steps.select("facility_id", "at", F.sum("change").over(in_order).alias("trucks"),
                          (F.lead("at").over(in_order) - F.col("at")).alias("seconds")).where("trucks > 0")
    doors = wh.sources.facilities.select("facility_id", "dock_doors")
    crowded = F.when(F.col("trucks") > F.col("dock_doors"), F.col("seconds")).otherwise(0)
    peak = F.max(F.struct("trucks", (-F.col("at")).alias("before")))
    return levels.join(doors, "facility_id", "left").groupBy("facility_id", "dock_doors").agg(
        peak.alias("peak"), F.sum("seconds").alias("held"), F.sum(crowded).alias("crowded")).select(
        "facility_id", "dock_doors", F.col("peak.trucks").alias("peak_trucks"),
        (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.before"))).alias("peak_start"),
        (F.col("held") / 3600).alias("detained_hours"),
        F.when(F.col("dock_doors").isNotNull(), F.col("crowded") / 3600).alias("hours_over_doors"))


USAGE_SQL = {
    "fuel_balance": """
        WITH b AS (SELECT truck_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month, sum(gallons) AS gallons_bought, sum(total_cost) AS fuel_cost
                   FROM (SELECT DISTINCT * FROM fuel_purchases) GROUP BY 1, 2),
             u AS (SELECT truck_id, CAST(date_trunc('month', dispatch_date) AS DATE) AS month, sum(fuel_gallons_used) AS gallons_burnt,
                          CAST(sum(actual_distance_miles) AS BIGINT) AS total_miles
                   FROM (SELECT DISTINCT * FROM trips) GROUP BY 1, 2)
        SELECT coalesce(b.truck_id, u.truck_id) AS truck_id, coalesce(b.month, u.month) AS month, gallons_bought, fuel_cost, gallons_burnt,
               total_miles, gallons_bought / nullif(gallons_burnt, 0) AS bought_per_burnt
        FROM b FULL JOIN u ON b.truck_id IS NOT DISTINCT FROM u.truck_id AND b.month = u.month""",
    "dock_congestion": """
        WITH held AS (SELECT DISTINCT event_id, facility_id, actual_datetime AS a, actual_datetime + to_minutes(CAST(detention_minutes AS INTEGER)) AS z
                      FROM delivery_events WHERE facility_id IS NOT NULL AND actual_datetime IS NOT NULL AND detention_minutes > 0),
             steps AS (SELECT facility_id, t, sum(d) AS d FROM (
                         SELECT facility_id, a AS t, 1 AS d FROM held UNION ALL SELECT facility_id, z, -1 FROM held) GROUP BY 1, 2),
             spans AS (SELECT facility_id, t, sum(d) OVER w AS n, epoch(lead(t) OVER w) - epoch(t) AS s FROM steps
                       WINDOW w AS (PARTITION BY facility_id ORDER BY t))
        SELECT s.facility_id, f.dock_doors, CAST(max(n) AS BIGINT) AS peak_trucks, arg_max(t, (n, -epoch(t))) AS peak_start,
               sum(s.s) FILTER (WHERE n > 0) / 3600 AS detained_hours,
               CASE WHEN f.dock_doors IS NOT NULL THEN coalesce(sum(s.s) FILTER (WHERE n > f.dock_doors), 0) / 3600 END AS hours_over_doors
        FROM spans s LEFT JOIN facilities f ON f.facility_id = s.facility_id GROUP BY 1, 2""",
}
