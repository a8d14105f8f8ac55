"""The data behind every dashboard page, computed from the stored marts and stored report by report.

Pages on the whole fleet store one table each. Pages on one driver, truck or
customer store the rows of all of them in one table that carries the id and is
sorted by it, so a reader who filters on an id touches few row groups.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.plans.reports import customers, drivers, executive, facilities, fleet, operations, routes, safety
from haulstar.plans.warehouse import Warehouse
from haulstar.sources.store import TableStore, together

log = logging.getLogger("haulstar.dashboard")

PAGES = [
    executive.kpi_summary, executive.monthly_revenue, executive.region_revenue, executive.top_lanes,
    drivers.driver_rankings, drivers.terminal_comparison, drivers.driver_monthly_trend, drivers.driver_list,
    drivers.fleet_averages, drivers.mpg_distribution,
    fleet.truck_rankings, fleet.make_analysis, fleet.age_mpg, fleet.trailer_rankings, fleet.trailer_type_revenue,
    fleet.truck_list, fleet.maintenance_monthly_cost, fleet.maintenance_cost_by_type, fleet.age_maintenance,
    fleet.top_trucks_by_spend,
    routes.lane_rankings, routes.lane_type_monthly, routes.route_summary, routes.region_summary, routes.od_matrix,
    routes.od_margins, routes.region_monthly, routes.top_detention_lanes,
    customers.customer_rankings, customers.customer_type_segmentation, customers.under_potential,
    customers.customer_list, customers.fleet_margin, customers.customer_profitability, customers.profitability_kpis,
    customers.renegotiation_candidates, customers.worst5_monthly,
    facilities.facility_rankings, facilities.detention_hotspots, facilities.detention_by_type,
    facilities.throughput_by_region, facilities.escalation_candidates,
    operations.monthly_detention, operations.fleet_mpg_trend, operations.fleet_idle_trend,
    safety.incident_by_terminal,
]

#: Reports on one entity: the list that offers its ids, the id column, and the reports over every entity.
DETAIL_PAGES = [
    (drivers.driver_list, "driver_id", {
        "driver_summary": drivers.driver_summaries,
        "driver_monthly": lambda wh: wh.fct_driver_monthly,
        "driver_peer_comparison": drivers.driver_peer_comparisons,
    }),
    (fleet.truck_list, "truck_id", {
        "truck_summary": fleet.truck_summaries,
        "truck_monthly": lambda wh: wh.fct_fleet_monthly,
        "maintenance_log": fleet.maintenance_logs,
    }),
    (customers.customer_list, "customer_id", {
        "customer_summary": customers.customer_summaries,
        "customer_monthly": customers.customer_months,
        "customer_peer_comparison": customers.customer_peer_comparisons,
    }),
]


def build_dashboard(wh: Warehouse, store: TableStore) -> DataFrame:
    """Store every report as one new run, which replaces the earlier one as a whole; row count per report.

    ``wh`` should read stored marts (``Warehouse.from_store``); its ``as_of`` date holds for all reports.
    """
    run = store.new_run()
    together(lambda report: run.write(report.__name__, report(wh)), PAGES)
    for offered, key, reports in DETAIL_PAGES:
        ids = offered(wh).select(key)
        together(lambda name: run.write(name, reports[name](wh).join(ids, key, "left_semi").orderBy(key)), reports)
    counts = run.commit().withColumnRenamed("table_name", "report_name")
    log.info("stored %d reports", len(run.counts))
    return counts
