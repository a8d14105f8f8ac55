"""Reference SQL (DuckDB) for the jobs' reports: stored row counts and data-check results."""

from __future__ import annotations

from haulstar.plans.jobs import ACCEPTED, NOT_NULL_COLUMNS, RELATIONSHIPS, STAR_SCHEMA, UNIQUE_TABLES
from haulstar.plans.warehouse import MARTS
from haulstar.sources.schemas import RAW_SCHEMAS


def _first(table: str) -> str:
    return RAW_SCHEMAS[table].fieldNames()[0]


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _counts(pairs: list[tuple[str, str]], label: str = "table_name") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS {label}, count(*) AS row_count FROM {source}"
                                for name, source in pairs)


INGEST_RAW_SOURCES_SQL = (
    _counts([(t, t) for t in RAW_SCHEMAS])
    + "\nUNION ALL\nSELECT 'TOTAL' AS table_name, CAST("
    + " + ".join(f"(SELECT count(*) FROM {t})" for t in RAW_SCHEMAS)
    + " AS BIGINT) AS row_count"
)

# Where each stored star-schema table's rows come from in the reference views.
_STAR_SOURCES = {"stg_lanes": "lanes", "stg_facilities": "stg_facilities", "stg_routes": "stg_routes",
                 "int_trips_enriched": "trips_enriched"}

BUILD_STAR_SCHEMA_SQL = _counts([(name, _STAR_SOURCES.get(name, name.removeprefix("stg_"))) for name in STAR_SCHEMA])

PUBLISH_MARTS_SQL = _counts([(m, m) for m in MARTS], label="mart_name")

_CHECKS = (
    [f"""SELECT 'unique' AS "check", '{t}' AS table_name, '{_first(t)}' AS column_name,
               CAST(sum(n) AS BIGINT) AS checked_rows,
               count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS violations
        FROM (SELECT {_first(t)} AS k, count(*) AS n FROM {t} GROUP BY 1)""" for t in UNIQUE_TABLES]
    + [f"""SELECT 'not_null', '{t}', '{c}', count(*), count(*) FILTER (WHERE {c} IS NULL) FROM {t}"""
       for t, cols in NOT_NULL_COLUMNS.items() for c in cols]
    + [f"""SELECT 'accepted_values', '{t}', '{c}', count(*),
               count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({_quoted(values)})) FROM {t}"""
       for t, c, values in ACCEPTED]
    + [f"""SELECT 'relationship', '{t}', '{c}', count(*),
               count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (
                   SELECT {_first(p)} FROM {p} WHERE {_first(p)} IS NOT NULL)) FROM {t}"""
       for t, c, p in RELATIONSHIPS]
)
VALIDATE_RAW_SOURCES_SQL = "\nUNION ALL\n".join(_CHECKS)

_OFFENDERS = (
    [f"""SELECT 'unique' AS "check", '{t}' AS table_name, '{_first(t)}' AS column_name, {_first(t)} AS value, count(*) AS row_count
        FROM {t} WHERE {_first(t)} IS NOT NULL GROUP BY 4 HAVING count(*) > 1""" for t in UNIQUE_TABLES]
    + [f"""SELECT 'not_null', '{t}', '{c}', NULL, count(*) FROM {t} WHERE {c} IS NULL HAVING count(*) > 0"""
       for t, cols in NOT_NULL_COLUMNS.items() for c in cols]
    + [f"""SELECT 'accepted_values', '{t}', '{c}', {c}, count(*) FROM {t} WHERE {c} NOT IN ({_quoted(values)}) GROUP BY 4"""
       for t, c, values in ACCEPTED]
    + [f"""SELECT 'relationship', '{t}', '{c}', {c}, count(*) FROM {t}
        WHERE {c} NOT IN (SELECT {_first(p)} FROM {p} WHERE {_first(p)} IS NOT NULL) GROUP BY 4""" for t, c, p in RELATIONSHIPS]
)
LIST_SOURCE_OFFENDERS_SQL = "\nUNION ALL\n".join(_OFFENDERS)

JOB_SQL = {
    "ingest_raw_sources": INGEST_RAW_SOURCES_SQL,
    "validate_raw_sources": VALIDATE_RAW_SOURCES_SQL,
    "list_source_offenders": LIST_SOURCE_OFFENDERS_SQL,
    "stg_trailers": "SELECT * FROM trailers",
    "build_star_schema": BUILD_STAR_SCHEMA_SQL,
    "publish_marts": PUBLISH_MARTS_SQL,
}
