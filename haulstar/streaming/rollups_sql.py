"""Reference SQL (DuckDB) for the streaming rollups: their stored tables after the whole source
must equal these batch aggregates."""

from __future__ import annotations

from haulstar.plans.sql_text import detention

STREAM_SQL = {
    "stream_trip_fuel_rollup": """
        SELECT trip_id, count(*) AS fuel_stops, sum(total_cost) AS fuel_cost_total,
               avg(price_per_gallon) AS fuel_cost_per_gallon_avg
        FROM fuel_purchases WHERE trip_id IS NOT NULL GROUP BY trip_id""",
    "stream_facility_detention": f"""
        SELECT facility_id, count(*) AS total_events,
               count(*) FILTER (WHERE event_type = 'Pickup') AS total_pickups,
               count(*) FILTER (WHERE event_type = 'Delivery') AS total_deliveries,
               CAST(sum(detention_minutes) AS BIGINT) AS total_detention_minutes,
               sum({detention('detention_minutes')}) AS estimated_detention_cost,
               max(actual_datetime) AS last_event_time
        FROM delivery_events WHERE facility_id IS NOT NULL GROUP BY facility_id""",
}
