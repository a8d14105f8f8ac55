"""Reference SQL (DuckDB) for the dimensions and facts, written independently of ``facts.py``.

Tests run these over the raw tables and compare the rows with the Spark
plans. ``{as_of}`` is replaced by a DATE literal before running.
"""

from __future__ import annotations

from haulstar.plans.sql_text import detention, div

DIM_DRIVERS_SQL = """
SELECT driver_id, first_name, last_name, first_name || ' ' || last_name AS driver_full_name, hire_date,
       termination_date, license_number, license_state, date_of_birth, home_terminal,
       employment_status = 'Terminated' AS is_terminated, cdl_class, years_experience,
       CAST(year({as_of}) - year(date_of_birth) AS BIGINT) AS age,
       CAST(year(coalesce(termination_date, {as_of})) - year(hire_date) AS BIGINT) AS tenure_years
FROM drivers
"""

DIM_TRUCKS_SQL = "SELECT *, CAST(year({as_of}) - model_year AS BIGINT) AS age_years FROM trucks"

DIM_TRAILERS_SQL = "SELECT *, CAST(year({as_of}) - model_year AS BIGINT) AS age_years FROM trailers"

DIM_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, customer_type, credit_terms_days, primary_freight_type,
       account_status = 'Active' AS is_active, contract_start_date, annual_revenue_potential,
       CAST(year({as_of}) - year(contract_start_date) AS BIGINT) AS contract_tenure_years
FROM customers
"""

DIM_REGIONS_SQL = "SELECT region_id, region_name, centroid_latitude, centroid_longitude FROM regions"

DIM_LANES_SQL = """
SELECT l.lane_id, l.origin_region_id, l.destination_region_id, l.lane_type,
       o.region_name AS origin_region_name, d.region_name AS destination_region_name
FROM lanes l
LEFT JOIN regions o ON o.region_id = l.origin_region_id
LEFT JOIN regions d ON d.region_id = l.destination_region_id
"""

DIM_FACILITIES_SQL = """
SELECT f.facility_id, f.facility_name, f.facility_type, f.city_id, f.latitude, f.longitude, f.dock_doors,
       f.operating_hours_start, f.operating_hours_end, f.region_id, c.city, c.state, r.region_name
FROM stg_facilities f
JOIN cities c ON c.city_id = f.city_id
JOIN regions r ON r.region_id = f.region_id
"""

DIM_ROUTES_SQL = """
SELECT s.route_id, s.origin_city_id, s.destination_city_id, s.typical_distance_miles, s.base_rate_per_mile,
       s.fuel_surcharge_rate, s.typical_transit_days, s.lane_id, l.lane_type,
       oc.city AS origin_city, oc.state AS origin_state, l.origin_region_id, orr.region_name AS origin_region_name,
       dc.city AS destination_city, dc.state AS destination_state, l.destination_region_id,
       dr.region_name AS destination_region_name
FROM stg_routes s
JOIN lanes l ON l.lane_id = s.lane_id
JOIN cities oc ON oc.city_id = s.origin_city_id
JOIN cities dc ON dc.city_id = s.destination_city_id
JOIN regions orr ON orr.region_id = l.origin_region_id
JOIN regions dr ON dr.region_id = l.destination_region_id
"""

DIMENSION_VIEWS = [
    ("dim_drivers", DIM_DRIVERS_SQL), ("dim_trucks", DIM_TRUCKS_SQL), ("dim_trailers", DIM_TRAILERS_SQL),
    ("dim_customers", DIM_CUSTOMERS_SQL),
    ("dim_regions", DIM_REGIONS_SQL), ("dim_lanes", DIM_LANES_SQL), ("dim_facilities", DIM_FACILITIES_SQL),
    ("dim_routes", DIM_ROUTES_SQL),
]

_EFFECTIVE = "coalesce(actual_distance_miles, typical_distance_miles)"

FCT_DRIVER_TRIPS_SQL = f"""
SELECT trip_id, load_id, driver_id, truck_id, trailer_id, dispatch_date, dispatch_month, driver_full_name,
       cdl_class, years_experience, driver_home_terminal AS home_terminal, actual_distance_miles,
       actual_duration_hours, fuel_gallons_used, average_mpg, idle_time_hours, typical_distance_miles,
       trip_status, total_revenue, revenue_per_mile, deliveries_on_time, total_deliveries, pickups_on_time,
       total_pickups, total_detention_minutes, fuel_stops, fuel_cost_total, fuel_cost_per_gallon_avg,
       {div('deliveries_on_time', 'total_deliveries')} AS on_time_delivery_pct,
       {div('fuel_cost_total', _EFFECTIVE)} AS fuel_cost_per_mile,
       {div('idle_time_hours', 'actual_duration_hours')} AS idle_pct,
       {detention('total_detention_minutes')} AS estimated_detention_cost
FROM trip_base
"""

FCT_ROUTE_TRIPS_SQL = f"""
SELECT trip_id, load_id, route_id, lane_id, origin_city_id, destination_city_id, origin_region_id,
       destination_region_id, lane_type, dispatch_date, dispatch_month, customer_id, customer_name, customer_type,
       load_type, weight_lbs, pieces, booking_type, load_status, revenue, fuel_surcharge, accessorial_charges,
       total_revenue, typical_distance_miles, base_rate_per_mile, fuel_surcharge_rate, typical_transit_days,
       actual_distance_miles, actual_duration_hours, fuel_cost_total, total_detention_minutes,
       distance_variance_miles,
       total_revenue - coalesce(fuel_cost_total, 0) AS net_revenue_after_fuel,
       {div('total_revenue - coalesce(fuel_cost_total, 0)', 'total_revenue')} AS net_revenue_after_fuel_pct,
       {div('distance_variance_miles', 'typical_distance_miles')} AS distance_variance_pct,
       revenue_per_mile,
       {div('actual_distance_miles', 'actual_duration_hours')} AS mph_avg,
       {detention('total_detention_minutes')} AS estimated_detention_cost
FROM trip_base
"""

FCT_FLEET_TRIPS_SQL = f"""
SELECT trip_id, truck_id, trailer_id, driver_id, dispatch_date, dispatch_month, unit_number, truck_make AS make,
       truck_model_year AS model_year, fuel_type, truck_home_terminal, actual_distance_miles,
       actual_duration_hours, fuel_gallons_used, average_mpg, idle_time_hours, typical_distance_miles,
       trip_status, load_type, weight_lbs, total_revenue, fuel_cost_total,
       {div('idle_time_hours', 'actual_duration_hours')} AS idle_pct,
       revenue_per_mile,
       {div('fuel_cost_total', _EFFECTIVE)} AS fuel_cost_per_mile
FROM trip_base
"""

FCT_CUSTOMER_TRIPS_SQL = f"""
SELECT trip_id, load_id, customer_id, dispatch_date, dispatch_month, load_date, customer_name, customer_type,
       primary_freight_type, is_active, credit_terms_days, annual_revenue_potential, load_type, weight_lbs, pieces,
       booking_type, load_status, trip_status, route_id, lane_id, lane_type, origin_region_id,
       destination_region_id, typical_transit_days, actual_duration_hours, revenue, fuel_surcharge,
       accessorial_charges, total_revenue, deliveries_on_time, total_deliveries, pickups_on_time, total_pickups,
       total_detention_minutes,
       {div('deliveries_on_time', 'total_deliveries')} AS on_time_delivery_pct,
       {div('accessorial_charges', 'total_revenue')} AS accessorial_pct,
       actual_duration_hours - 24 * typical_transit_days AS vs_typical_transit_hours,
       {detention('total_detention_minutes')} AS estimated_detention_cost
FROM trip_base
"""

_SPAN = "min(dispatch_date) AS first_trip_date, max(dispatch_date) AS last_trip_date"
_DAYS = "(last_trip_date - first_trip_date)"

FCT_DRIVER_MONTHLY_SQL = f"""
SELECT driver_id, driver_full_name, home_terminal, cdl_class, years_experience, dispatch_month,
       count(*) AS total_trips,
       count(*) FILTER (WHERE trip_status = 'Completed') AS trips_completed,
       CAST(sum(actual_distance_miles) AS BIGINT) AS total_miles,
       sum(total_revenue) AS total_revenue,
       sum(fuel_cost_total) AS total_fuel_cost,
       {div('sum(actual_distance_miles)', 'sum(fuel_gallons_used)')} AS avg_mpg,
       {div('sum(idle_time_hours)', 'sum(actual_duration_hours)')} AS avg_idle_pct,
       {div('sum(deliveries_on_time)', 'sum(total_deliveries)')} AS on_time_delivery_pct,
       CAST(sum(total_detention_minutes) AS BIGINT) AS total_detention_minutes,
       sum(estimated_detention_cost) AS total_estimated_detention_cost,
       {div('sum(total_revenue)', f'sum({_EFFECTIVE})')} AS revenue_per_mile,
       {div('sum(fuel_cost_total)', f'sum({_EFFECTIVE})')} AS fuel_cost_per_mile
FROM fct_driver_trips
GROUP BY driver_id, driver_full_name, home_terminal, cdl_class, years_experience, dispatch_month
"""

FCT_DRIVERS_SUMMARY_SQL = f"""
SELECT *, {div('total_revenue', _DAYS)} AS avg_daily_revenue FROM (
    SELECT driver_id, {_SPAN},
           count(*) AS total_trips,
           count(*) FILTER (WHERE trip_status = 'Completed') AS trips_completed,
           CAST(sum(actual_distance_miles) AS BIGINT) AS total_miles,
           sum(total_revenue) AS total_revenue,
           sum(fuel_cost_total) AS total_fuel_cost,
           {div('sum(actual_distance_miles)', 'sum(fuel_gallons_used)')} AS avg_mpg,
           sum(idle_time_hours) AS total_idle_hours,
           {div('sum(deliveries_on_time)', 'sum(total_deliveries)')} AS on_time_delivery_pct,
           CAST(sum(total_detention_minutes) AS BIGINT) AS total_detention_minutes,
           sum(estimated_detention_cost) AS total_estimated_detention_cost,
           {div('sum(total_revenue)', f'sum({_EFFECTIVE})')} AS revenue_per_mile
    FROM fct_driver_trips GROUP BY driver_id
)
"""

FCT_TRUCKS_SUMMARY_SQL = f"""
SELECT t.truck_id, t.unit_number, t.make, t.model_year, t.fuel_type, t.home_terminal, t.acquisition_date,
       t.status, p.total_trips, p.trips_completed, p.total_miles, p.total_revenue, p.total_fuel_cost, p.avg_mpg,
       p.total_idle_hours, p.first_trip_date, p.last_trip_date,
       CAST(p.last_trip_date - p.first_trip_date AS BIGINT) AS days_in_service,
       {div('p.total_revenue', '(p.last_trip_date - p.first_trip_date)')} AS avg_daily_revenue
FROM trucks t
LEFT JOIN (
    SELECT truck_id, count(*) AS total_trips,
           count(*) FILTER (WHERE trip_status = 'Completed') AS trips_completed,
           CAST(sum(actual_distance_miles) AS BIGINT) AS total_miles,
           sum(total_revenue) AS total_revenue, sum(fuel_cost_total) AS total_fuel_cost,
           {div('sum(actual_distance_miles)', 'sum(fuel_gallons_used)')} AS avg_mpg,
           sum(idle_time_hours) AS total_idle_hours, {_SPAN}
    FROM fct_fleet_trips WHERE truck_id IS NOT NULL GROUP BY truck_id
) p ON p.truck_id = t.truck_id
"""

FCT_TRUCK_MAINTENANCE_SQL = f"""
SELECT m.maintenance_id, m.truck_id, m.maintenance_date, m.maintenance_type, m.odometer_reading, m.labor_hours,
       m.labor_cost, m.parts_cost, m.total_cost, m.downtime_hours, m.service_description, t.unit_number, t.make,
       t.model_year, t.fuel_type, t.home_terminal,
       CAST(date_trunc('month', m.maintenance_date) AS DATE) AS maintenance_month,
       {div('m.total_cost', 'm.downtime_hours')} AS cost_per_downtime_hour,
       s.avg_daily_revenue * (m.downtime_hours / CAST(24 AS DOUBLE)) AS opportunity_cost
FROM maintenance_records m
JOIN trucks t ON t.truck_id = m.truck_id
LEFT JOIN fct_trucks_summary s ON s.truck_id = m.truck_id
"""

FCT_FLEET_MONTHLY_SQL = f"""
SELECT coalesce(a.truck_id, b.truck_id) AS truck_id, coalesce(a.month, b.month) AS month, t.unit_number, t.make,
       t.model_year, t.fuel_type, t.home_terminal, a.total_trips, a.trips_completed, a.total_miles, a.total_revenue,
       a.total_fuel_cost, a.avg_mpg, a.total_idle_hours, b.maintenance_events, b.total_maintenance_cost,
       b.total_downtime_hours, b.total_opportunity_cost,
       coalesce(a.total_fuel_cost, 0) + coalesce(b.total_maintenance_cost, 0) AS total_operating_cost,
       a.revenue_per_mile
FROM (
    SELECT truck_id, dispatch_month AS month, count(*) AS total_trips,
           count(*) FILTER (WHERE trip_status = 'Completed') AS trips_completed,
           CAST(sum(actual_distance_miles) AS BIGINT) AS total_miles,
           sum(total_revenue) AS total_revenue, sum(fuel_cost_total) AS total_fuel_cost,
           {div('sum(actual_distance_miles)', 'sum(fuel_gallons_used)')} AS avg_mpg,
           sum(idle_time_hours) AS total_idle_hours,
           {div('sum(total_revenue)', f'sum({_EFFECTIVE})')} AS revenue_per_mile
    FROM fct_fleet_trips GROUP BY truck_id, dispatch_month
) a
FULL OUTER JOIN (
    SELECT truck_id, maintenance_month AS month, count(*) AS maintenance_events,
           sum(total_cost) AS total_maintenance_cost, sum(downtime_hours) AS total_downtime_hours,
           sum(opportunity_cost) AS total_opportunity_cost
    FROM fct_truck_maintenance GROUP BY truck_id, maintenance_month
) b ON a.truck_id = b.truck_id AND a.month = b.month
LEFT JOIN trucks t ON t.truck_id = coalesce(a.truck_id, b.truck_id)
"""

FCT_CUSTOMER_MONTHLY_SQL = f"""
SELECT customer_id, customer_name, customer_type, primary_freight_type, is_active, annual_revenue_potential,
       dispatch_month,
       count(DISTINCT load_id) AS load_count,
       count(*) AS trip_count,
       sum(total_revenue) AS total_revenue,
       sum(accessorial_charges) AS total_accessorial_charges,
       {div('sum(accessorial_charges)', 'sum(total_revenue)')} AS accessorial_pct,
       CAST(sum(weight_lbs) AS BIGINT) AS total_weight_lbs,
       CAST(sum(pieces) AS BIGINT) AS total_pieces,
       {div('sum(deliveries_on_time)', 'sum(total_deliveries)')} AS on_time_delivery_pct,
       CAST(sum(total_detention_minutes) AS BIGINT) AS total_detention_minutes,
       {div('sum(total_detention_minutes)', 'count(*)')} AS avg_detention_per_trip,
       sum(estimated_detention_cost) AS total_estimated_detention_cost,
       {div('sum(total_revenue)', 'count(*)')} AS avg_revenue_per_trip,
       {div('sum(total_revenue)', 'annual_revenue_potential / CAST(12 AS DOUBLE)')} AS revenue_vs_potential_pct
FROM fct_customer_trips
GROUP BY customer_id, customer_name, customer_type, primary_freight_type, is_active, annual_revenue_potential,
         dispatch_month
"""

FCT_CUSTOMERS_SUMMARY_SQL = f"""
SELECT customer_id, first_trip_date, last_trip_date, total_loads, total_trips, trips_completed, total_revenue,
       total_accessorial_charges, accessorial_pct, total_weight_lbs, on_time_delivery_pct, total_detention_minutes,
       total_estimated_detention_cost, avg_revenue_per_trip,
       {div('total_revenue', _DAYS)} AS avg_daily_revenue,
       {div('total_revenue', 'potential')} AS revenue_vs_potential_pct
FROM (
    SELECT customer_id, {_SPAN},
           count(DISTINCT load_id) AS total_loads,
           count(*) AS total_trips,
           count(*) FILTER (WHERE trip_status = 'Completed') AS trips_completed,
           sum(total_revenue) AS total_revenue,
           sum(accessorial_charges) AS total_accessorial_charges,
           {div('sum(accessorial_charges)', 'sum(total_revenue)')} AS accessorial_pct,
           CAST(sum(weight_lbs) AS BIGINT) AS total_weight_lbs,
           {div('sum(deliveries_on_time)', 'sum(total_deliveries)')} AS on_time_delivery_pct,
           CAST(sum(total_detention_minutes) AS BIGINT) AS total_detention_minutes,
           sum(estimated_detention_cost) AS total_estimated_detention_cost,
           {div('sum(total_revenue)', 'count(*)')} AS avg_revenue_per_trip,
           max(annual_revenue_potential) AS potential
    FROM fct_customer_trips GROUP BY customer_id
)
"""

_ROUTE_MEASURES = f"""
       count(*) AS total_trips,
       count(*) FILTER (WHERE load_status = 'Completed') AS trips_completed,
       sum(total_revenue) AS total_revenue,
       sum(fuel_cost_total) AS total_fuel_cost,
       sum(net_revenue_after_fuel) AS total_net_revenue_after_fuel,
       {div('sum(net_revenue_after_fuel)', 'sum(total_revenue)')} AS net_revenue_after_fuel_pct,
       CAST(sum(weight_lbs) AS BIGINT) AS total_weight_lbs,
       CAST(sum(total_detention_minutes) AS BIGINT) AS total_detention_minutes,
       sum(estimated_detention_cost) AS total_estimated_detention_cost,
       {div('sum(total_revenue)', f'sum({_EFFECTIVE})')} AS revenue_per_mile,
       {div('sum(actual_distance_miles)', 'sum(actual_duration_hours)')} AS avg_mph,
       {div('sum(distance_variance_miles)', 'sum(typical_distance_miles)')} AS distance_variance_pct
"""

FCT_LANE_MONTHLY_SQL = f"""
SELECT lane_id, origin_region_id, destination_region_id, lane_type, dispatch_month,
       count(*) AS trip_count,
       count(*) FILTER (WHERE load_status = 'Completed') AS trips_completed,
       count(DISTINCT route_id) AS route_count,
       sum(total_revenue) AS total_revenue,
       sum(fuel_cost_total) AS total_fuel_cost,
       sum(net_revenue_after_fuel) AS total_net_revenue_after_fuel,
       {div('sum(net_revenue_after_fuel)', 'sum(total_revenue)')} AS net_revenue_after_fuel_pct,
       {div('sum(total_revenue)', f'sum({_EFFECTIVE})')} AS revenue_per_mile,
       {div('sum(distance_variance_miles)', 'sum(typical_distance_miles)')} AS distance_variance_pct,
       {div('sum(actual_distance_miles)', 'sum(actual_duration_hours)')} AS avg_mph,
       CAST(sum(weight_lbs) AS BIGINT) AS total_weight_lbs,
       CAST(sum(total_detention_minutes) AS BIGINT) AS total_detention_minutes,
       sum(estimated_detention_cost) AS total_estimated_detention_cost
FROM fct_route_trips
GROUP BY lane_id, origin_region_id, destination_region_id, lane_type, dispatch_month
"""

FCT_ROUTES_SUMMARY_SQL = f"SELECT route_id, {_SPAN}, {_ROUTE_MEASURES} FROM fct_route_trips GROUP BY route_id"

FCT_LANES_SUMMARY_SQL = f"""
SELECT lane_id, count(DISTINCT route_id) AS route_count, {_SPAN}, {_ROUTE_MEASURES}
FROM fct_route_trips GROUP BY lane_id
"""

FCT_REGIONS_SUMMARY_SQL = f"""
SELECT region_id,
       count(*) FILTER (WHERE direction = 'origin') AS total_trips_as_origin,
       count(*) FILTER (WHERE direction = 'destination') AS total_trips_as_destination,
       count(*) AS total_trips,
       sum(total_revenue) FILTER (WHERE direction = 'origin') AS total_revenue_as_origin,
       sum(total_revenue) FILTER (WHERE direction = 'destination') AS total_revenue_as_destination,
       sum(total_revenue) AS total_revenue,
       sum(net_revenue_after_fuel) AS total_net_revenue_after_fuel,
       {div('sum(net_revenue_after_fuel)', 'sum(total_revenue)')} AS net_revenue_after_fuel_pct,
       CAST(sum(total_detention_minutes) AS BIGINT) AS total_detention_minutes,
       sum(estimated_detention_cost) AS total_estimated_detention_cost,
       count(DISTINCT route_id) AS unique_routes,
       count(DISTINCT lane_id) AS unique_lanes
FROM (
    SELECT origin_region_id AS region_id, 'origin' AS direction, route_id, lane_id, total_revenue,
           net_revenue_after_fuel, total_detention_minutes, estimated_detention_cost
    FROM fct_route_trips
    UNION ALL
    SELECT destination_region_id AS region_id, 'destination' AS direction, route_id, lane_id, total_revenue,
           net_revenue_after_fuel, total_detention_minutes, estimated_detention_cost
    FROM fct_route_trips WHERE lane_type = 'over_the_road'
)
GROUP BY region_id
"""

FCT_FACILITIES_SUMMARY_SQL = f"""
SELECT a.*, t.revenue_throughput, t.net_revenue_throughput
FROM (
    SELECT facility_id,
           min(CAST(actual_datetime AS DATE)) AS first_event_date,
           max(CAST(actual_datetime AS DATE)) AS last_event_date,
           count(*) AS total_events,
           count(*) FILTER (WHERE event_type = 'Pickup') AS total_pickups,
           count(*) FILTER (WHERE event_type = 'Delivery') AS total_deliveries,
           {div('sum(CAST(on_time_flag AS BIGINT))', 'count(*)')} AS on_time_pct,
           CAST(sum(detention_minutes) AS BIGINT) AS total_detention_minutes,
           {div('sum(detention_minutes)', 'count(*)')} AS avg_detention_per_event,
           sum({detention('detention_minutes')}) AS estimated_detention_cost,
           count(DISTINCT load_id) AS unique_loads,
           count(DISTINCT trip_id) AS unique_trips
    FROM delivery_events GROUP BY facility_id
) a
LEFT JOIN (
    SELECT b.facility_id, sum(r.total_revenue) AS revenue_throughput,
           sum(r.net_revenue_after_fuel) AS net_revenue_throughput
    FROM (SELECT DISTINCT facility_id, trip_id FROM delivery_events
          WHERE facility_id IS NOT NULL AND trip_id IS NOT NULL) b
    JOIN fct_route_trips r ON r.trip_id = b.trip_id
    GROUP BY b.facility_id
) t ON t.facility_id = a.facility_id
"""

FCT_TRAILERS_SUMMARY_SQL = """
SELECT s.trailer_id, min(s.dispatch_date) AS first_trip_date, max(s.dispatch_date) AS last_trip_date, count(*) AS total_trips,
       count(*) FILTER (WHERE s.trip_status = 'Completed') AS trips_completed,
       CAST(sum(s.actual_distance_miles) AS BIGINT) AS total_miles, sum(s.total_revenue) AS total_revenue,
       CAST(sum(s.weight_lbs) AS BIGINT) AS total_weight_lbs,
       count(*) FILTER (WHERE t.trailer_type = 'Dry Van') AS dry_van_trips,
       count(*) FILTER (WHERE t.trailer_type = 'Refrigerated') AS refrigerated_trips,
       sum(s.total_revenue) / nullif(sum(coalesce(s.actual_distance_miles, s.typical_distance_miles)), 0) AS revenue_per_mile,
       sum(s.total_revenue) / nullif(max(s.dispatch_date) - min(s.dispatch_date), 0) AS avg_daily_revenue
FROM trips_enriched s LEFT JOIN trailers t ON t.trailer_id = s.trailer_id GROUP BY 1
"""

FACT_VIEWS = [
    ("fct_driver_trips", FCT_DRIVER_TRIPS_SQL), ("fct_route_trips", FCT_ROUTE_TRIPS_SQL),
    ("fct_fleet_trips", FCT_FLEET_TRIPS_SQL), ("fct_customer_trips", FCT_CUSTOMER_TRIPS_SQL),
    ("fct_trucks_summary", FCT_TRUCKS_SUMMARY_SQL), ("fct_truck_maintenance", FCT_TRUCK_MAINTENANCE_SQL),
    ("fct_fleet_monthly", FCT_FLEET_MONTHLY_SQL), ("fct_driver_monthly", FCT_DRIVER_MONTHLY_SQL),
    ("fct_drivers_summary", FCT_DRIVERS_SUMMARY_SQL), ("fct_customer_monthly", FCT_CUSTOMER_MONTHLY_SQL),
    ("fct_customers_summary", FCT_CUSTOMERS_SUMMARY_SQL), ("fct_lane_monthly", FCT_LANE_MONTHLY_SQL),
    ("fct_routes_summary", FCT_ROUTES_SUMMARY_SQL), ("fct_lanes_summary", FCT_LANES_SUMMARY_SQL),
    ("fct_regions_summary", FCT_REGIONS_SUMMARY_SQL), ("fct_facilities_summary", FCT_FACILITIES_SUMMARY_SQL),
    ("fct_trailers_summary", FCT_TRAILERS_SUMMARY_SQL),
]
