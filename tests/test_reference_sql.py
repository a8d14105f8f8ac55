"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the ``odd`` snapshot (NULLs, repeated rows and repeated keys) and
on the smallest regular snapshot. Reports with an ORDER BY are compared in
order too.
"""

from __future__ import annotations

import pytest

from haulstar import entrypoints as ep
from haulstar.plans.compare import compare_rows, duckdb_connection, reference_rows, spark_rows
from haulstar.plans.reference import REFERENCE_QUERIES, reference_sql
from haulstar.plans.reports.reports_sql import REPORT_SQL

ORDERED = {name for name, sql in REPORT_SQL.items() if "ORDER BY" in sql} | {"facility_city_weights"}
ORDERED -= {"dock_congestion", "empty_truck_moves"}  # order only within their windows
QUERIES = {name: getattr(ep, name if name != "build_geography" else "build_cities") for name in REFERENCE_QUERIES}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def snapshot(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    ep.warehouse(spark, folder, cache=True)
    return folder, duckdb_connection(folder)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_matches_reference_sql(spark, snapshot, name):
    folder, con = snapshot
    got = spark_rows(QUERIES[name](spark, folder))
    want = reference_rows(con, reference_sql(name))
    assert compare_rows(got, want, ordered=name in ORDERED) == []
