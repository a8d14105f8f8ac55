"""Reference SQL (DuckDB) for the deterministic region-discovery queries.

The k-means queries depend on random starts and are checked by their laws
in the tests instead.
"""

from __future__ import annotations

CITY_WEIGHTS_SQL = """
SELECT c.city_id, c.city, c.state, c.population, c.ranking, CAST(coalesce(f.n, 0) AS BIGINT) AS facility_count,
       ln(1 + c.population) * (1 + ln(1 + coalesce(f.n, 0))) * (1 + CAST(1 AS DOUBLE) / c.ranking) AS weight
FROM cities c
LEFT JOIN (SELECT city, state, count(*) AS n FROM facilities GROUP BY city, state) f
       ON f.city = c.city AND f.state = c.state
"""

CLUSTER_VIEWS = [("city_weights", CITY_WEIGHTS_SQL)]

CLUSTER_SQL = {
    "city_weights": "SELECT * FROM city_weights",
    "facility_city_weights": "SELECT * FROM city_weights WHERE facility_count > 0 ORDER BY weight DESC, city_id",
    "cluster_profiles": """
        SELECT region_id, count(*) AS city_count,
               sum(weight * latitude) / sum(weight) AS centroid_latitude,
               sum(weight * longitude) / sum(weight) AS centroid_longitude,
               string_agg(concat_ws(', ', city, state), ', ' ORDER BY rn) FILTER (WHERE rn <= 3) AS top_cities
        FROM (
            SELECT c.region_id, c.city_id, c.city, c.state, c.latitude, c.longitude, w.weight,
                   row_number() OVER (PARTITION BY c.region_id ORDER BY w.weight DESC, c.city_id) AS rn
            FROM cities c JOIN city_weights w ON w.city_id = c.city_id
        )
        GROUP BY region_id""",
}
