"""Declared schemas of the carrier's raw sources.

Every source is read with the schema below, never inferred. Ids are text,
money, hours and gallons are doubles, dates are ``DATE`` and event times are
timestamps without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, D, DT, TS, B = StringType(), LongType(), DoubleType(), DateType(), TimestampNTZType(), BooleanType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


GAZETTEER = _schema(
    ("place_id", L), ("city", S), ("city_ascii", S), ("state_id", S), ("state_name", S),
    ("county_fips", S), ("county_name", S), ("lat", D), ("lng", D), ("population", L),
    ("density", S), ("military", S), ("incorporated", S), ("timezone", S), ("ranking", L),
    ("zips", S),
)

REGIONS = _schema(
    ("region_id", S), ("region_name", S), ("centroid_latitude", D), ("centroid_longitude", D),
    ("top_cities", S),
)

FACILITIES = _schema(
    ("facility_id", S), ("facility_name", S), ("facility_type", S), ("city", S), ("state", S),
    ("latitude", D), ("longitude", D), ("dock_doors", L), ("operating_hours", S),
)

ROUTES = _schema(
    ("route_id", S), ("origin_city", S), ("origin_state", S), ("destination_city", S),
    ("destination_state", S), ("typical_distance_miles", L), ("base_rate_per_mile", D),
    ("fuel_surcharge_rate", D), ("typical_transit_days", L),
)

CUSTOMERS = _schema(
    ("customer_id", S), ("customer_name", S), ("customer_type", S), ("credit_terms_days", L),
    ("primary_freight_type", S), ("account_status", S), ("contract_start_date", DT),
    ("annual_revenue_potential", D),
)

DRIVERS = _schema(
    ("driver_id", S), ("first_name", S), ("last_name", S), ("hire_date", DT),
    ("termination_date", DT), ("license_number", S), ("license_state", S), ("date_of_birth", DT),
    ("home_terminal", S), ("employment_status", S), ("cdl_class", S), ("years_experience", L),
)

TRUCKS = _schema(
    ("truck_id", S), ("unit_number", L), ("make", S), ("model_year", L), ("vin", S),
    ("acquisition_date", DT), ("acquisition_mileage", L), ("fuel_type", S),
    ("tank_capacity_gallons", D), ("status", S), ("home_terminal", S),
)

LOADS = _schema(
    ("load_id", S), ("customer_id", S), ("route_id", S), ("load_date", DT), ("load_type", S),
    ("weight_lbs", L), ("pieces", L), ("revenue", D), ("fuel_surcharge", D),
    ("accessorial_charges", D), ("load_status", S), ("booking_type", S),
)

TRIPS = _schema(
    ("trip_id", S), ("load_id", S), ("driver_id", S), ("truck_id", S), ("trailer_id", S),
    ("dispatch_date", DT), ("actual_distance_miles", L), ("actual_duration_hours", D),
    ("fuel_gallons_used", D), ("average_mpg", D), ("idle_time_hours", D), ("trip_status", S),
)

FUEL_PURCHASES = _schema(
    ("fuel_purchase_id", S), ("trip_id", S), ("truck_id", S), ("driver_id", S),
    ("purchase_date", TS), ("location_city", S), ("location_state", S), ("gallons", D),
    ("price_per_gallon", D), ("total_cost", D), ("fuel_card_number", S),
)

DELIVERY_EVENTS = _schema(
    ("event_id", S), ("load_id", S), ("trip_id", S), ("event_type", S), ("facility_id", S),
    ("scheduled_datetime", TS), ("actual_datetime", TS), ("detention_minutes", L),
    ("on_time_flag", B), ("location_city", S), ("location_state", S),
)

MAINTENANCE_RECORDS = _schema(
    ("maintenance_id", S), ("truck_id", S), ("maintenance_date", DT), ("maintenance_type", S),
    ("odometer_reading", L), ("labor_hours", D), ("labor_cost", D), ("parts_cost", D),
    ("total_cost", D), ("facility_location", S), ("downtime_hours", D),
    ("service_description", S),
)

TRAILERS = _schema(
    ("trailer_id", S), ("trailer_number", S), ("trailer_type", S), ("length_feet", L), ("model_year", L),
    ("vin", S), ("acquisition_date", DT), ("status", S), ("current_location", S),
)

SAFETY_INCIDENTS = _schema(
    ("incident_id", S), ("trip_id", S), ("truck_id", S), ("driver_id", S), ("incident_date", TS),
    ("incident_type", S), ("location_city", S), ("location_state", S), ("at_fault_flag", B),
    ("injury_flag", B), ("vehicle_damage_cost", D), ("cargo_damage_cost", D), ("claim_amount", D),
    ("preventable_flag", B), ("description", S),
)

DRIVER_MONTHLY_METRICS = _schema(
    ("driver_id", S), ("month", DT), ("trips_completed", L), ("total_miles", L), ("total_revenue", D),
    ("average_mpg", D), ("total_fuel_gallons", D), ("on_time_delivery_rate", D), ("average_idle_hours", D),
)

TRUCK_UTILIZATION_METRICS = _schema(
    ("truck_id", S), ("month", DT), ("trips_completed", L), ("total_miles", L), ("total_revenue", D),
    ("average_mpg", D), ("maintenance_events", L), ("maintenance_cost", D), ("downtime_hours", D),
    ("utilization_rate", D),
)

# The twelve raw sources in dependency order: geography first, then master
# data, then the transactional tables.
RAW_SCHEMAS: dict[str, StructType] = {
    "gazetteer": GAZETTEER,
    "regions": REGIONS,
    "facilities": FACILITIES,
    "routes": ROUTES,
    "customers": CUSTOMERS,
    "drivers": DRIVERS,
    "trucks": TRUCKS,
    "loads": LOADS,
    "trips": TRIPS,
    "fuel_purchases": FUEL_PURCHASES,
    "delivery_events": DELIVERY_EVENTS,
    "maintenance_records": MAINTENANCE_RECORDS,
}

# Exports that only some reports read; the star schema builds without them.
OPTIONAL_SCHEMAS: dict[str, StructType] = {
    "trailers": TRAILERS,
    "safety_incidents": SAFETY_INCIDENTS,
    "driver_monthly_metrics": DRIVER_MONTHLY_METRICS,
    "truck_utilization_metrics": TRUCK_UTILIZATION_METRICS,
}
ALL_SCHEMAS = RAW_SCHEMAS | OPTIONAL_SCHEMAS
