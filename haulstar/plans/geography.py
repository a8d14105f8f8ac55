"""Geography: cities from the gazetteer, ZIP codes, lanes, and region/lane assignment.

Cities are the cleaned gazetteer rows with stable ids (``CTY`` + position in
place order) and the region of the nearest centroid. Lanes are every ordered
pair of regions. Facilities get a region and routes a lane by exact city and
state text; several cities of one name resolve to the lowest city id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.config import EXCLUDED_STATES, LOCAL, OVER_THE_ROAD
from haulstar.operators.nearest import assign_nearest
from haulstar.operators.numbering import number_in_order

CITY_COLUMNS = [
    "city_id", "city", "city_ascii", "state", "state_name", "county_fips", "county_name",
    "latitude", "longitude", "population", "density", "military", "incorporated", "timezone",
    "ranking", "region_id",
]

# A decimal number as people write it: no exponent, no type suffix, no NaN or Infinity.
PLAIN_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def _text_flag(c: str):
    """True exactly when the text is TRUE in any letter case; never NULL."""
    return F.coalesce(F.upper(F.col(c)) == F.lit("TRUE"), F.lit(False))


def kept_places(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows of the lower 48 (NULL state kept) with coordinates, population and rank, numbered."""
    kept = gazetteer.filter(
        (F.col("state_id").isNull() | ~F.col("state_id").isin(*EXCLUDED_STATES))
        & F.col("lat").isNotNull() & F.col("lng").isNotNull()
        & F.col("population").isNotNull() & F.col("ranking").isNotNull()
    )
    numbered = number_in_order(kept, "place_id", "_city_no")
    return numbered.withColumn("city_id", F.format_string("CTY%05d", F.col("_city_no"))).drop("_city_no")


def cities_from_places(places: DataFrame, regions: DataFrame) -> DataFrame:
    """The cities table: renamed, cleaned columns plus the nearest region."""
    shaped = places.select(
        "city_id", "city", "city_ascii",
        F.col("state_id").alias("state"), "state_name", "county_fips", "county_name",
        F.col("lat").alias("latitude"), F.col("lng").alias("longitude"),
        "population",
        F.when(F.col("density").rlike(PLAIN_NUMBER), F.col("density").try_cast("double")).alias("density"),
        _text_flag("military").alias("military"),
        _text_flag("incorporated").alias("incorporated"),
        "timezone", "ranking",
    )
    with_region = assign_nearest(shaped, "latitude", "longitude", regions,
                                 "region_id", "centroid_latitude", "centroid_longitude")
    return with_region.select(*CITY_COLUMNS)


def build_cities(gazetteer: DataFrame, regions: DataFrame) -> DataFrame:
    return cities_from_places(kept_places(gazetteer), regions)


def city_zips_map(places: DataFrame) -> DataFrame:
    """One (city_id, zip) row per white-space separated code of each kept place."""
    return (
        places.filter(F.col("zips").isNotNull())
        .select("city_id", F.explode(F.split(F.trim(F.col("zips")), r"\s+")).alias("zip"))
        .filter(F.col("zip") != "")
    )


def build_lanes(regions: DataFrame) -> DataFrame:
    """Every ordered pair of regions, numbered in (origin, destination) order.

    The region ids (one per region, bounded by k) are folded into one sorted
    array and exploded twice, so the k² lanes are built without a join.
    """
    ids = regions.agg(F.sort_array(F.collect_list("region_id")).alias("ids"))
    origins = ids.select("ids", F.size("ids").alias("n"), F.posexplode("ids").alias("i", "origin_region_id"))
    pairs = origins.select(
        "n", "i", "origin_region_id", F.posexplode("ids").alias("j", "destination_region_id"))
    return pairs.select(
        F.format_string("LNE%05d", F.col("i") * F.col("n") + F.col("j")).alias("lane_id"),
        "origin_region_id",
        "destination_region_id",
        F.when(F.col("origin_region_id") == F.col("destination_region_id"), F.lit(LOCAL))
        .otherwise(F.lit(OVER_THE_ROAD)).alias("lane_type"),
    )


def exact_city_regions(cities: DataFrame) -> DataFrame:
    """(city, state) → region of the lowest city id with that exact spelling."""
    return cities.groupBy("city", "state").agg(
        F.min_by("region_id", "city_id").alias("region_id"))


def folded_city_ids(cities: DataFrame) -> DataFrame:
    """(lower city, lower state) → lowest city id, for case-insensitive matching."""
    return (
        cities.select(F.lower("city").alias("city_key"), F.lower("state").alias("state_key"), "city_id")
        .groupBy("city_key", "state_key").agg(F.min("city_id").alias("city_id"))
    )


def assign_facility_regions(facilities: DataFrame, cities: DataFrame) -> DataFrame:
    """Every facility with the region of its exactly matching city (NULL when none)."""
    lookup = exact_city_regions(cities)
    return facilities.join(lookup, ["city", "state"], "left").select(*facilities.columns, "region_id")


def assign_route_lanes(routes: DataFrame, cities: DataFrame, lanes: DataFrame) -> DataFrame:
    """Every route with the lane joining the regions of its exactly matching end cities."""
    lookup = exact_city_regions(cities)
    o = lookup.select(F.col("city").alias("origin_city"), F.col("state").alias("origin_state"),
                      F.col("region_id").alias("_o_region"))
    d = lookup.select(F.col("city").alias("destination_city"), F.col("state").alias("destination_state"),
                      F.col("region_id").alias("_d_region"))
    lane_keys = lanes.select(
        F.col("origin_region_id").alias("_o_region"), F.col("destination_region_id").alias("_d_region"),
        "lane_id")
    return (
        routes.join(o, ["origin_city", "origin_state"], "left")
        .join(d, ["destination_city", "destination_state"], "left")
        .join(lane_keys, ["_o_region", "_d_region"], "left")
        .select(*routes.columns, "lane_id")
    )


def assignment_coverage(facility_regions: DataFrame, route_lanes: DataFrame) -> DataFrame:
    """How many facilities got a region and how many routes got a lane."""
    fac = facility_regions.agg(
        F.lit("facilities").alias("entity"),
        F.count("region_id").alias("assigned"), F.count(F.lit(1)).alias("total"))
    rte = route_lanes.agg(
        F.lit("routes").alias("entity"),
        F.count("lane_id").alias("assigned"), F.count(F.lit(1)).alias("total"))
    return fac.unionByName(rte)


def unassigned_routes(route_lanes: DataFrame) -> DataFrame:
    """Routes without a lane, by origin state, destination state and id."""
    return (
        route_lanes.filter(F.col("lane_id").isNull())
        .select("route_id", "origin_city", "origin_state", "destination_city", "destination_state")
        .orderBy(F.asc_nulls_last("origin_state"), F.asc_nulls_last("destination_state"), "route_id")
    )


def assign_points_to_regions(points: DataFrame, id_col: str, lat_col: str, lng_col: str,
                             regions: DataFrame) -> DataFrame:
    """Points with both coordinates → (id, region_id, distance_deg) of the nearest region centroid."""
    located = points.filter(F.col(lat_col).isNotNull() & F.col(lng_col).isNotNull())
    out = assign_nearest(located, lat_col, lng_col, regions, "region_id", "centroid_latitude",
                         "centroid_longitude", out_id="region_id", out_distance="distance_deg")
    return out.select(id_col, "region_id", "distance_deg")


# ------------------------------------------------------------ reference SQL
# Independent DuckDB SQL for the geography models, compared with the plans above in tests.

PLACES_SQL = """
SELECT *, printf('CTY%05d', CAST(row_number() OVER (ORDER BY place_id) - 1 AS BIGINT)) AS city_id
FROM gazetteer
WHERE (state_id IS NULL OR state_id NOT IN ('AK', 'HI', 'PR', 'VI', 'GU', 'MP', 'AS'))
  AND lat IS NOT NULL AND lng IS NOT NULL AND population IS NOT NULL AND ranking IS NOT NULL
"""

CITIES_SQL = """
SELECT p.city_id, p.city, p.city_ascii, p.state_id AS state, p.state_name, p.county_fips, p.county_name,
       p.lat AS latitude, p.lng AS longitude, p.population, TRY_CAST(p.density AS DOUBLE) AS density,
       coalesce(upper(p.military) = 'TRUE', false) AS military,
       coalesce(upper(p.incorporated) = 'TRUE', false) AS incorporated,
       p.timezone, p.ranking, n.region_id
FROM places p
JOIN (
    SELECT city_id, region_id FROM (
        SELECT p.city_id, r.region_id,
               row_number() OVER (
                   PARTITION BY p.city_id
                   ORDER BY (p.lat - r.centroid_latitude) * (p.lat - r.centroid_latitude)
                          + (p.lng - r.centroid_longitude) * (p.lng - r.centroid_longitude),
                            r.region_id) AS rn
        FROM places p CROSS JOIN regions r
    ) WHERE rn = 1
) n USING (city_id)
"""

CITY_ZIPS_MAP_SQL = r"""
SELECT city_id, zip FROM (
    SELECT city_id, unnest(string_split_regex(trim(zips), '\s+')) AS zip FROM places WHERE zips IS NOT NULL
) WHERE zip <> ''
"""

LANES_SQL = """
SELECT printf('LNE%05d', CAST(row_number() OVER (ORDER BY o.region_id, d.region_id) - 1 AS BIGINT)) AS lane_id,
       o.region_id AS origin_region_id, d.region_id AS destination_region_id,
       CASE WHEN o.region_id = d.region_id THEN 'local' ELSE 'over_the_road' END AS lane_type
FROM regions o CROSS JOIN regions d
"""

EXACT_CITY_SQL = "SELECT city, state, arg_min(region_id, city_id) AS region_id FROM cities GROUP BY city, state"

FOLDED_CITY_SQL = """
SELECT lower(city) AS city_key, lower(state) AS state_key, min(city_id) AS city_id FROM cities GROUP BY 1, 2
"""

FACILITY_REGIONS_SQL = """
SELECT f.*, e.region_id FROM facilities f LEFT JOIN exact_city e ON e.city = f.city AND e.state = f.state
"""

ROUTE_LANES_SQL = """
SELECT r.*, l.lane_id
FROM routes r
LEFT JOIN exact_city o ON o.city = r.origin_city AND o.state = r.origin_state
LEFT JOIN exact_city d ON d.city = r.destination_city AND d.state = r.destination_state
LEFT JOIN lanes l ON l.origin_region_id = o.region_id AND l.destination_region_id = d.region_id
"""

GEOGRAPHY_VIEWS = [
    ("places", PLACES_SQL), ("cities", CITIES_SQL), ("lanes", LANES_SQL), ("exact_city", EXACT_CITY_SQL),
    ("folded_city", FOLDED_CITY_SQL), ("facility_regions", FACILITY_REGIONS_SQL),
    ("route_lanes", ROUTE_LANES_SQL),
]

ASSIGNMENT_COVERAGE_SQL = """
SELECT 'facilities' AS entity, count(region_id) AS assigned, count(*) AS total FROM facility_regions
UNION ALL
SELECT 'routes' AS entity, count(lane_id) AS assigned, count(*) AS total FROM route_lanes
"""

UNASSIGNED_ROUTES_SQL = """
SELECT route_id, origin_city, origin_state, destination_city, destination_state
FROM route_lanes WHERE lane_id IS NULL
ORDER BY origin_state NULLS LAST, destination_state NULLS LAST, route_id
"""

NEAREST_FACILITY_REGION_SQL = """
SELECT facility_id, region_id, sqrt(d2) AS distance_deg FROM (
    SELECT f.facility_id, r.region_id,
           (f.latitude - r.centroid_latitude) * (f.latitude - r.centroid_latitude)
         + (f.longitude - r.centroid_longitude) * (f.longitude - r.centroid_longitude) AS d2,
           row_number() OVER (PARTITION BY f.facility_id ORDER BY
               (f.latitude - r.centroid_latitude) * (f.latitude - r.centroid_latitude)
             + (f.longitude - r.centroid_longitude) * (f.longitude - r.centroid_longitude), r.region_id) AS rn
    FROM facilities f CROSS JOIN regions r
    WHERE f.latitude IS NOT NULL AND f.longitude IS NOT NULL
) WHERE rn = 1
"""
