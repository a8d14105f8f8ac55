"""Reference SQL (DuckDB) for the report queries, written independently of the DataFrame code.

Each constant is the final SELECT of one report over the model views of
``haulstar.plans.reference`` (dimensions, facts and a few report-local
helper views defined here). Entity pages pick the first entity of their
list, as the report functions do by default.
"""

from __future__ import annotations

from haulstar.plans.reports.audit import AUDIT_SQL
from haulstar.plans.reports.planning import PLANNING_SQL
from haulstar.plans.reports.safety import SAFETY_SQL
from haulstar.plans.reports.usage import USAGE_SQL
from haulstar.plans.sql_text import div

# Helper views used by several reports.
KNOWN_DRIVERS_SQL = """
SELECT s.*, d.driver_full_name AS driver_name, d.home_terminal, d.hire_date, d.cdl_class, d.years_experience,
       d.tenure_years
FROM fct_drivers_summary s JOIN dim_drivers d ON d.driver_id = s.driver_id
"""
DRIVER_LIST_SQL = """
SELECT driver_id, driver_full_name AS driver_name FROM dim_drivers
WHERE driver_id IN (SELECT driver_id FROM fct_drivers_summary)
ORDER BY driver_name NULLS LAST, driver_id
"""
DRIVER_PICK_SQL = "SELECT driver_id FROM driver_list ORDER BY driver_name NULLS LAST, driver_id LIMIT 1"
TRUCK_LIST_SQL = """
SELECT truck_id,
       CAST(unit_number AS VARCHAR) || ' - ' || make || ' ' || CAST(model_year AS VARCHAR) AS truck_label,
       unit_number
FROM fct_trucks_summary
"""
TRUCK_PICK_SQL = "SELECT truck_id FROM truck_list ORDER BY unit_number NULLS LAST, truck_id LIMIT 1"
KNOWN_CUSTOMERS_SQL = """
SELECT s.*, c.customer_name AS company_name, c.customer_type, c.primary_freight_type, c.annual_revenue_potential
FROM fct_customers_summary s JOIN dim_customers c ON c.customer_id = s.customer_id
"""
CUSTOMER_LIST_SQL = """
SELECT customer_id, customer_name AS company_name FROM dim_customers
WHERE customer_id IN (SELECT customer_id FROM fct_customers_summary)
"""
CUSTOMER_PICK_SQL = "SELECT customer_id FROM customer_list ORDER BY company_name NULLS LAST, customer_id LIMIT 1"
CUSTOMER_MARGINS_SQL = f"""
SELECT customer_id, count(*) AS total_trips, sum(total_revenue) AS total_revenue,
       sum(fuel_cost_total) AS total_fuel_cost, sum(net_revenue_after_fuel) AS net_revenue_after_fuel,
       {div('sum(net_revenue_after_fuel)', 'sum(total_revenue)')} AS net_margin_pct
FROM fct_route_trips GROUP BY customer_id
"""
CUSTOMER_PROFITABILITY_VIEW_SQL = """
SELECT m.customer_id, c.customer_name AS company_name, c.customer_type, m.total_trips, m.total_revenue,
       m.total_fuel_cost, m.net_revenue_after_fuel, m.net_margin_pct, c.annual_revenue_potential,
       s.revenue_vs_potential_pct
FROM customer_margins m
JOIN dim_customers c ON c.customer_id = m.customer_id
JOIN fct_customers_summary s ON s.customer_id = m.customer_id
"""
OD_SQL = f"""
SELECT o.region_name AS origin_region, d.region_name AS dest_region, count(*) AS trips,
       sum(f.total_revenue) AS revenue,
       {div('sum(f.net_revenue_after_fuel)', 'sum(f.total_revenue)')} AS margin_pct
FROM fct_route_trips f
JOIN dim_regions o ON o.region_id = f.origin_region_id
JOIN dim_regions d ON d.region_id = f.destination_region_id
GROUP BY 1, 2
"""
REGION_MONTHLY_VIEW_SQL = """
SELECT m.dispatch_month, r.region_name, sum(m.total_revenue) AS total_revenue
FROM fct_lane_monthly m JOIN dim_regions r ON r.region_id = m.origin_region_id
GROUP BY 1, 2
"""
LOCATED_FACILITIES_SQL = """
SELECT s.*, d.facility_name, d.facility_type, d.city, d.state, d.region_name
FROM fct_facilities_summary s JOIN dim_facilities d ON d.facility_id = s.facility_id
"""

REPORT_VIEWS = [
    ("known_drivers", KNOWN_DRIVERS_SQL), ("driver_list", DRIVER_LIST_SQL), ("driver_pick", DRIVER_PICK_SQL),
    ("truck_list", TRUCK_LIST_SQL), ("truck_pick", TRUCK_PICK_SQL), ("known_customers", KNOWN_CUSTOMERS_SQL),
    ("customer_list", CUSTOMER_LIST_SQL), ("customer_pick", CUSTOMER_PICK_SQL),
    ("customer_margins", CUSTOMER_MARGINS_SQL), ("customer_profitability", CUSTOMER_PROFITABILITY_VIEW_SQL),
    ("od", OD_SQL), ("region_monthly", REGION_MONTHLY_VIEW_SQL), ("located", LOCATED_FACILITIES_SQL),
]

_FLEET_MARGIN = div("sum(net_revenue_after_fuel)", "sum(total_revenue)")

# Destination columns of the revenue grid: region names lower-cased with spaces as underscores.
OD_PIVOT_COLUMNS = [
    "carolinas", "deep_south", "desert_west", "front_range", "great_lakes_east", "great_lakes_west",
    "gulf_coast", "heartland", "high_plains", "lower_pacific", "mid_atlantic", "new_england", "ohio_valley",
    "southern_plains", "upper_pacific",
]

REPORT_SQL: dict[str, str] = AUDIT_SQL | PLANNING_SQL | SAFETY_SQL | {
    # executive
    "kpi_summary": f"""
        SELECT count(*) AS total_trips, count(DISTINCT route_id) AS unique_routes,
               count(DISTINCT lane_id) AS unique_lanes, sum(total_revenue) AS total_revenue,
               sum(net_revenue_after_fuel) AS total_net_revenue, {_FLEET_MARGIN} AS net_margin_pct,
               sum(estimated_detention_cost) AS total_detention_cost
        FROM fct_route_trips""",
    "monthly_revenue": """
        SELECT dispatch_month, sum(total_revenue) AS total_revenue,
               sum(net_revenue_after_fuel) AS net_revenue_after_fuel
        FROM fct_route_trips GROUP BY 1 ORDER BY 1""",
    "region_revenue": """
        SELECT r.region_name, s.total_revenue, s.total_trips, s.unique_lanes
        FROM fct_regions_summary s JOIN dim_regions r ON r.region_id = s.region_id
        ORDER BY s.total_revenue DESC NULLS LAST, s.region_id""",
    "top_lanes": """
        SELECT l.origin_region_name, l.destination_region_name, l.lane_type, s.total_trips, s.total_revenue,
               s.net_revenue_after_fuel_pct
        FROM fct_lanes_summary s JOIN dim_lanes l ON l.lane_id = s.lane_id
        ORDER BY s.total_revenue DESC NULLS LAST, s.lane_id LIMIT 10""",
    # drivers
    "driver_rankings": """
        SELECT driver_id, driver_name, home_terminal, total_trips, total_revenue, total_miles, revenue_per_mile,
               on_time_delivery_pct, avg_mpg
        FROM known_drivers ORDER BY total_revenue DESC NULLS LAST, driver_id""",
    "terminal_comparison": f"""
        SELECT home_terminal, count(*) AS drivers, CAST(sum(total_trips) AS BIGINT) AS total_trips,
               sum(total_revenue) AS total_revenue, CAST(sum(total_miles) AS BIGINT) AS total_miles,
               {div('sum(total_revenue)', 'sum(total_miles)')} AS revenue_per_mile
        FROM known_drivers GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, home_terminal NULLS LAST""",
    "driver_monthly_trend": f"""
        SELECT dispatch_month, count(DISTINCT driver_id) AS active_drivers, sum(total_revenue) AS total_revenue,
               CAST(sum(actual_distance_miles) AS BIGINT) AS total_miles,
               {div('sum(deliveries_on_time)', 'sum(total_deliveries)')} AS on_time_delivery_pct
        FROM fct_driver_trips GROUP BY 1 ORDER BY 1""",
    "driver_list": "SELECT driver_id, driver_name FROM driver_list ORDER BY driver_name NULLS LAST, driver_id",
    "driver_summary": """
        SELECT driver_id, first_trip_date, last_trip_date, total_trips, trips_completed, total_miles,
               total_revenue, total_fuel_cost, avg_mpg, total_idle_hours, on_time_delivery_pct,
               total_detention_minutes, total_estimated_detention_cost, revenue_per_mile, avg_daily_revenue,
               driver_name, home_terminal, hire_date, cdl_class, years_experience, tenure_years
        FROM known_drivers WHERE driver_id = (SELECT driver_id FROM driver_pick)""",
    "driver_monthly": """
        SELECT * FROM fct_driver_monthly WHERE driver_id = (SELECT driver_id FROM driver_pick)
        ORDER BY dispatch_month""",
    "fleet_averages": """
        SELECT avg(total_revenue) AS avg_revenue, avg(revenue_per_mile) AS avg_revenue_per_mile,
               avg(on_time_delivery_pct) AS avg_on_time_pct, avg(avg_mpg) AS avg_mpg
        FROM fct_drivers_summary""",
    "driver_peer_comparison": """
        SELECT 'This Driver' AS label, revenue_per_mile, on_time_delivery_pct, avg_mpg
        FROM fct_drivers_summary WHERE driver_id = (SELECT driver_id FROM driver_pick)
        UNION ALL
        SELECT 'Fleet Average', avg(revenue_per_mile), avg(on_time_delivery_pct), avg(avg_mpg)
        FROM fct_drivers_summary""",
    "mpg_distribution": """
        SELECT driver_id, driver_name, avg_mpg, total_miles, total_fuel_cost
        FROM known_drivers WHERE avg_mpg IS NOT NULL ORDER BY avg_mpg DESC, driver_id""",
    # fleet and maintenance
    "truck_rankings": """
        SELECT s.truck_id, s.unit_number, s.make, s.model_year, d.age_years, s.total_trips, s.total_revenue,
               s.total_miles, s.avg_mpg, s.avg_daily_revenue
        FROM fct_trucks_summary s JOIN dim_trucks d ON d.truck_id = s.truck_id
        ORDER BY s.total_revenue DESC NULLS LAST, s.truck_id""",
    "make_analysis": """
        SELECT make, count(*) AS trucks, CAST(sum(total_trips) AS BIGINT) AS total_trips,
               sum(total_revenue) AS total_revenue, CAST(sum(total_miles) AS BIGINT) AS total_miles
        FROM fct_trucks_summary GROUP BY make ORDER BY total_revenue DESC NULLS LAST, make NULLS LAST""",
    "age_mpg": """
        SELECT d.age_years, avg(s.avg_mpg) AS avg_mpg, count(*) AS truck_count
        FROM fct_trucks_summary s JOIN dim_trucks d ON d.truck_id = s.truck_id
        WHERE s.total_trips > 0 GROUP BY 1 ORDER BY 1 NULLS LAST""",
    "truck_list": """
        SELECT truck_id, truck_label FROM truck_list ORDER BY unit_number NULLS LAST, truck_id""",
    "truck_summary": """
        SELECT s.*, d.age_years FROM fct_trucks_summary s JOIN dim_trucks d ON d.truck_id = s.truck_id
        WHERE s.truck_id = (SELECT truck_id FROM truck_pick)""",
    "truck_monthly": """
        SELECT * FROM fct_fleet_monthly WHERE truck_id = (SELECT truck_id FROM truck_pick) ORDER BY month""",
    "maintenance_log": """
        SELECT maintenance_id, maintenance_date, maintenance_type, service_description, total_cost, downtime_hours,
               opportunity_cost
        FROM fct_truck_maintenance WHERE truck_id = (SELECT truck_id FROM truck_pick)
        ORDER BY maintenance_date DESC NULLS LAST, maintenance_id""",
    "maintenance_monthly_cost": """
        SELECT maintenance_month, count(*) AS events, sum(total_cost) AS total_cost,
               sum(downtime_hours) AS total_downtime_hours, sum(opportunity_cost) AS total_opportunity_cost
        FROM fct_truck_maintenance GROUP BY 1 ORDER BY 1""",
    "maintenance_cost_by_type": """
        SELECT maintenance_type, count(*) AS events, sum(total_cost) AS total_cost,
               avg(downtime_hours) AS avg_downtime_hours
        FROM fct_truck_maintenance GROUP BY 1 ORDER BY total_cost DESC NULLS LAST, maintenance_type""",
    "age_maintenance": f"""
        SELECT d.age_years, count(*) AS events, sum(m.total_cost) AS total_cost,
               {div('sum(m.total_cost)', 'count(DISTINCT m.truck_id)')} AS cost_per_truck
        FROM fct_truck_maintenance m JOIN dim_trucks d ON d.truck_id = m.truck_id
        GROUP BY 1 ORDER BY 1 NULLS LAST""",
    "top_trucks_by_spend": """
        SELECT unit_number, make, model_year, event_count, total_cost, total_downtime_hours FROM (
            SELECT truck_id, unit_number, make, model_year, count(*) AS event_count, sum(total_cost) AS total_cost,
                   sum(downtime_hours) AS total_downtime_hours
            FROM fct_truck_maintenance GROUP BY 1, 2, 3, 4)
        ORDER BY total_cost DESC NULLS LAST, truck_id LIMIT 20""",
    "maintenance_cost_per_mile": f"""
        SELECT s.truck_id, s.unit_number, s.make, s.model_year, s.total_miles,
               coalesce(m.maintenance_events, 0) AS maintenance_events, m.total_maintenance_cost,
               {div('m.total_maintenance_cost', 's.total_miles')} AS maintenance_cost_per_mile
        FROM fct_trucks_summary s
        LEFT JOIN (SELECT truck_id, count(*) AS maintenance_events, sum(total_cost) AS total_maintenance_cost
                   FROM fct_truck_maintenance GROUP BY 1) m ON m.truck_id = s.truck_id
        ORDER BY maintenance_cost_per_mile DESC NULLS LAST, s.truck_id""",
    # routes, lanes and regions
    "lane_rankings": """
        SELECT s.lane_id, l.origin_region_name, l.destination_region_name, l.lane_type, s.total_trips,
               s.total_revenue, s.net_revenue_after_fuel_pct, s.revenue_per_mile, s.distance_variance_pct,
               s.total_detention_minutes
        FROM fct_lanes_summary s JOIN dim_lanes l ON l.lane_id = s.lane_id
        ORDER BY s.total_revenue DESC NULLS LAST, s.lane_id""",
    "lane_type_monthly": f"""
        SELECT dispatch_month, lane_type, sum(total_revenue) AS total_revenue,
               sum(total_net_revenue_after_fuel) AS net_revenue_after_fuel,
               {div('sum(total_net_revenue_after_fuel)', 'sum(total_revenue)')} AS net_revenue_after_fuel_pct,
               CAST(sum(trip_count) AS BIGINT) AS trips
        FROM fct_lane_monthly GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST""",
    "route_summary": """
        SELECT route_id, total_trips, total_revenue, net_revenue_after_fuel_pct, revenue_per_mile, avg_mph,
               distance_variance_pct
        FROM fct_routes_summary ORDER BY total_revenue DESC NULLS LAST, route_id""",
    "region_summary": """
        SELECT r.region_name, s.total_trips_as_origin, s.total_trips_as_destination, s.total_trips,
               s.total_revenue, s.total_revenue_as_origin, s.total_revenue_as_destination,
               s.net_revenue_after_fuel_pct, s.unique_routes, s.unique_lanes
        FROM fct_regions_summary s JOIN dim_regions r ON r.region_id = s.region_id
        ORDER BY s.total_revenue DESC NULLS LAST, r.region_name NULLS LAST""",
    "region_summary_all": """
        SELECT r.region_name,
               CASE WHEN s.region_id IS NULL THEN 0 ELSE s.total_trips_as_origin END AS total_trips_as_origin,
               CASE WHEN s.region_id IS NULL THEN 0 ELSE s.total_trips_as_destination END
                   AS total_trips_as_destination,
               CASE WHEN s.region_id IS NULL THEN 0 ELSE s.total_trips END AS total_trips,
               CASE WHEN s.region_id IS NULL THEN 0.0 ELSE s.total_revenue END AS total_revenue,
               CASE WHEN s.region_id IS NULL THEN 0.0 ELSE s.total_revenue_as_origin END AS total_revenue_as_origin,
               CASE WHEN s.region_id IS NULL THEN 0.0 ELSE s.total_revenue_as_destination END
                   AS total_revenue_as_destination,
               s.net_revenue_after_fuel_pct,
               CASE WHEN s.region_id IS NULL THEN 0 ELSE s.unique_routes END AS unique_routes,
               CASE WHEN s.region_id IS NULL THEN 0 ELSE s.unique_lanes END AS unique_lanes
        FROM dim_regions r LEFT JOIN fct_regions_summary s ON s.region_id = r.region_id
        ORDER BY total_revenue DESC NULLS LAST, r.region_name NULLS LAST""",
    "od_matrix": """
        SELECT * FROM od ORDER BY revenue DESC NULLS LAST, origin_region NULLS LAST, dest_region NULLS LAST""",
    "od_margins": """
        SELECT origin_region, dest_region, trips, margin_pct FROM od
        ORDER BY margin_pct ASC NULLS LAST, origin_region NULLS LAST, dest_region NULLS LAST""",
    "od_pivot": "SELECT origin_region, "
                + ", ".join(
                    f"max(CASE WHEN replace(lower(dest_region), ' ', '_') = '{c}' THEN CAST(revenue AS DOUBLE) END)"
                    f" AS {c}" for c in OD_PIVOT_COLUMNS)
                + " FROM od GROUP BY origin_region ORDER BY origin_region NULLS LAST",
    "region_monthly": """
        SELECT dispatch_month, region_name, total_revenue FROM region_monthly ORDER BY 1, 2 NULLS LAST""",
    "top_regions_monthly": """
        SELECT dispatch_month, region_name, total_revenue FROM region_monthly
        WHERE region_name IN (
            SELECT region_name FROM region_monthly GROUP BY region_name
            ORDER BY sum(total_revenue) DESC NULLS LAST, region_name NULLS LAST LIMIT 5)
        ORDER BY 1, 2 NULLS LAST""",
    "top_detention_lanes": """
        SELECT s.lane_id, l.origin_region_name, l.destination_region_name, s.total_trips, s.total_detention_minutes,
               s.total_estimated_detention_cost
        FROM fct_lanes_summary s JOIN dim_lanes l ON l.lane_id = s.lane_id
        ORDER BY s.total_estimated_detention_cost DESC NULLS LAST, s.lane_id LIMIT 15""",
    "fuel_cost_by_route": f"""
        SELECT route_id, count(*) AS trips, sum(fuel_cost_total) AS total_fuel_cost,
               {div('sum(fuel_cost_total)', 'sum(coalesce(actual_distance_miles, typical_distance_miles))')}
                   AS fuel_cost_per_mile,
               {div('sum(actual_distance_miles)', 'sum(fuel_gallons_used)')} AS avg_mpg
        FROM trip_base GROUP BY 1 ORDER BY fuel_cost_per_mile DESC NULLS LAST, route_id""",
    "seasonal_load_volume": f"""
        SELECT CAST(date_trunc('month', l.load_date) AS DATE) AS load_month, count(*) AS loads,
               sum(l.revenue) AS total_revenue,
               {div('sum(l.revenue)', 'sum(r.typical_distance_miles) FILTER (WHERE l.revenue IS NOT NULL)')}
                   AS revenue_per_planned_mile,
               {div("count(*) FILTER (WHERE l.load_type = 'Refrigerated')", 'count(*)')} AS refrigerated_share
        FROM loads l JOIN routes r ON r.route_id = l.route_id GROUP BY 1 ORDER BY 1""",
    # customers
    "customer_rankings": """
        SELECT customer_id, company_name, customer_type, primary_freight_type, total_loads, total_trips,
               total_revenue, avg_revenue_per_trip, on_time_delivery_pct, accessorial_pct, revenue_vs_potential_pct,
               annual_revenue_potential
        FROM known_customers ORDER BY total_revenue DESC NULLS LAST, customer_id""",
    "customer_type_segmentation": """
        SELECT customer_type, count(*) AS customers, sum(total_revenue) AS total_revenue,
               CAST(sum(total_trips) AS BIGINT) AS total_trips
        FROM known_customers GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, customer_type NULLS LAST""",
    "under_potential": """
        SELECT customer_id, company_name, customer_type, total_revenue, annual_revenue_potential,
               revenue_vs_potential_pct
        FROM known_customers WHERE revenue_vs_potential_pct < 0.5
        ORDER BY annual_revenue_potential DESC NULLS LAST, customer_id""",
    "customer_list": """
        SELECT customer_id, company_name FROM customer_list ORDER BY company_name NULLS LAST, customer_id""",
    "customer_summary": """
        SELECT * FROM known_customers WHERE customer_id = (SELECT customer_id FROM customer_pick)""",
    "customer_monthly": """
        SELECT dispatch_month, total_revenue, on_time_delivery_pct, avg_detention_per_trip,
               annual_revenue_potential / CAST(12 AS DOUBLE) AS monthly_potential
        FROM fct_customer_monthly WHERE customer_id = (SELECT customer_id FROM customer_pick)
        ORDER BY dispatch_month""",
    "customer_peer_comparison": """
        SELECT 'This Customer' AS label, avg_revenue_per_trip, on_time_delivery_pct, accessorial_pct
        FROM fct_customers_summary WHERE customer_id = (SELECT customer_id FROM customer_pick)
        UNION ALL
        SELECT 'Portfolio Average', avg(avg_revenue_per_trip), avg(on_time_delivery_pct), avg(accessorial_pct)
        FROM fct_customers_summary""",
    "fleet_margin": f"SELECT {_FLEET_MARGIN} AS fleet_net_margin_pct FROM fct_route_trips",
    "customer_profitability": """
        SELECT * FROM customer_profitability ORDER BY net_margin_pct ASC NULLS LAST, customer_id""",
    "profitability_kpis": f"""
        SELECT count(*) FILTER (WHERE net_margin_pct < (SELECT {_FLEET_MARGIN} FROM fct_route_trips))
                   AS customers_below_avg,
               min(net_margin_pct) AS lowest_margin_pct,
               count(*) FILTER (WHERE net_margin_pct <= 0.05) AS renegotiation_candidates
        FROM customer_margins""",
    "renegotiation_candidates": """
        SELECT * FROM customer_profitability WHERE net_margin_pct <= 0.05
        ORDER BY total_revenue DESC NULLS LAST, customer_id""",
    "worst5_monthly": f"""
        SELECT f.dispatch_month, c.customer_name AS company_name,
               {div('sum(f.net_revenue_after_fuel)', 'sum(f.total_revenue)')} AS net_margin_pct
        FROM fct_route_trips f JOIN dim_customers c ON c.customer_id = f.customer_id
        WHERE f.customer_id IN (
            SELECT customer_id FROM customer_margins WHERE customer_id IN (SELECT customer_id FROM dim_customers)
            ORDER BY net_margin_pct ASC NULLS LAST, customer_id LIMIT 5)
        GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST""",
    # facilities
    "facility_rankings": """
        SELECT facility_id, facility_name, facility_type, city, state, region_name, total_events, total_pickups,
               total_deliveries, on_time_pct, avg_detention_per_event, estimated_detention_cost, revenue_throughput
        FROM located ORDER BY estimated_detention_cost DESC NULLS LAST, facility_id""",
    "detention_hotspots": """
        SELECT facility_id, facility_name, estimated_detention_cost FROM located
        ORDER BY estimated_detention_cost DESC NULLS LAST, facility_id LIMIT 20""",
    "detention_by_type": """
        SELECT facility_type, sum(estimated_detention_cost) AS total_detention_cost,
               CAST(sum(total_events) AS BIGINT) AS total_events
        FROM located GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST""",
    "throughput_by_region": """
        SELECT region_name, sum(revenue_throughput) AS revenue_throughput, count(*) AS facilities
        FROM located GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST""",
    "escalation_candidates": """
        SELECT facility_id, facility_name, facility_type, city, state, region_name, total_events,
               avg_detention_per_event, estimated_detention_cost, on_time_pct
        FROM located WHERE estimated_detention_cost > 0
        ORDER BY estimated_detention_cost DESC NULLS LAST, facility_id LIMIT 20""",
    # operations
    "monthly_detention": """
        SELECT dispatch_month, CAST(sum(total_detention_minutes) AS BIGINT) AS total_detention_minutes,
               sum(total_estimated_detention_cost) AS total_estimated_detention_cost,
               sum(total_fuel_cost) AS total_fuel_cost
        FROM fct_driver_monthly GROUP BY 1 ORDER BY 1""",
    "fleet_mpg_trend": f"""
        SELECT dispatch_month, {div('sum(actual_distance_miles)', 'sum(fuel_gallons_used)')} AS fleet_avg_mpg
        FROM fct_driver_trips GROUP BY 1 ORDER BY 1""",
    "fleet_idle_trend": f"""
        SELECT dispatch_month, {div('sum(idle_time_hours)', 'sum(actual_duration_hours)')} AS fleet_idle_pct
        FROM fct_driver_trips GROUP BY 1 ORDER BY 1""",
}

REPORT_SQL |= AUDIT_SQL | PLANNING_SQL | SAFETY_SQL | USAGE_SQL | {
    "trailer_rankings": """
        SELECT s.trailer_id, t.trailer_number, t.trailer_type, t.length_feet, count(*) AS total_trips,
               sum(s.total_revenue) AS total_revenue, CAST(sum(s.weight_lbs) AS BIGINT) AS total_weight_lbs,
               sum(s.total_revenue) / nullif(sum(coalesce(s.actual_distance_miles, s.typical_distance_miles)), 0) AS revenue_per_mile
        FROM trips_enriched s LEFT JOIN trailers t ON t.trailer_id = s.trailer_id WHERE s.trailer_id IS NOT NULL
        GROUP BY 1, 2, 3, 4 ORDER BY total_revenue DESC NULLS LAST, 1""",
    "trailer_type_revenue": """
        SELECT t.trailer_type, sum(s.total_revenue) AS total_revenue, count(*) AS total_trips
        FROM trips_enriched s LEFT JOIN trailers t ON t.trailer_id = s.trailer_id GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST""",
    "incident_by_terminal": """
        SELECT s.driver_home_terminal AS home_terminal, count(*) AS total_trips, CAST(coalesce(sum(i.n), 0) AS BIGINT) AS incident_count,
               coalesce(sum(i.n), 0) / count(*) AS incident_rate
        FROM trips_enriched s LEFT JOIN (SELECT trip_id, count(*) AS n FROM safety_incidents GROUP BY 1) i ON i.trip_id = s.trip_id
        GROUP BY 1 ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST""",
}
