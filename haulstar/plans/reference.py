"""Full reference SQL per query: the model views as one WITH chain plus the query's final SELECT.

Every text runs on DuckDB with the raw tables registered as views under
their own names. ``{as_of}`` (ages and tenures) defaults to CURRENT_DATE,
the same day the Spark plans use.
"""

from __future__ import annotations

import datetime as dt

from haulstar.plans import geography, spine, staging
from haulstar.plans.clustering_sql import CLUSTER_SQL, CLUSTER_VIEWS
from haulstar.plans.facts_sql import DIMENSION_VIEWS, FACT_VIEWS
from haulstar.plans.jobs_sql import JOB_SQL
from haulstar.plans.reports.reports_sql import REPORT_SQL, REPORT_VIEWS
from haulstar.plans.sql_text import compose
from haulstar.streaming.rollups_sql import STREAM_SQL

MODEL_VIEWS = (geography.GEOGRAPHY_VIEWS + staging.STAGING_VIEWS + spine.SPINE_VIEWS + DIMENSION_VIEWS
               + FACT_VIEWS)

_MODEL_QUERIES = {
    "build_geography": "SELECT * FROM cities",
    "city_zips_map": geography.CITY_ZIPS_MAP_SQL,
    "build_lanes": "SELECT * FROM lanes",
    "assign_facility_regions": "SELECT * FROM facility_regions",
    "assign_route_lanes": "SELECT * FROM route_lanes",
    "assignment_coverage": geography.ASSIGNMENT_COVERAGE_SQL,
    "unassigned_routes": geography.UNASSIGNED_ROUTES_SQL,
    "assign_nearest_region": geography.NEAREST_FACILITY_REGION_SQL,
    "stg_facilities": "SELECT * FROM stg_facilities",
    "stg_routes": "SELECT * FROM stg_routes",
    "trips_enriched": "SELECT * FROM trips_enriched",
}
_MODEL_QUERIES.update({name: f"SELECT * FROM {name}" for name, _ in DIMENSION_VIEWS + FACT_VIEWS})


def _views_needed(final: str) -> list[tuple[str, str]]:
    """The model chain, trimmed after the last view the final SELECT (transitively) needs."""
    chain = MODEL_VIEWS + REPORT_VIEWS + CLUSTER_VIEWS
    needed = {name for name, _ in chain if name in final}
    # walk backwards adding dependencies of needed views
    for name, sql in reversed(chain):
        if name in needed:
            needed.update(other for other, _ in chain if other != name and other in sql)
    return [(name, sql) for name, sql in chain if name in needed]


def reference_sql(name: str, as_of: dt.date | None = None) -> str:
    final = _MODEL_QUERIES.get(name) or REPORT_SQL.get(name) or CLUSTER_SQL.get(name) or STREAM_SQL.get(name) or JOB_SQL[name]
    text = compose(_views_needed(final), final)
    literal = f"DATE '{as_of.isoformat()}'" if as_of else "CURRENT_DATE"
    return text.replace("{as_of}", literal)


REFERENCE_QUERIES = sorted(set(_MODEL_QUERIES) | set(REPORT_SQL) | set(CLUSTER_SQL) | set(STREAM_SQL) | set(JOB_SQL))
