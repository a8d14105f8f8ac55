"""Small hand-made raw snapshots for edge-case tests.

Every row here is made up for the tests; columns not given are NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from haulstar.sources.raw import RawSources
from haulstar.sources.schemas import ALL_SCHEMAS

D = dt.date


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = ALL_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def base_rows() -> dict[str, list[dict]]:
    """Two regions, two cities per region, one route per direction, one driver, truck and customer."""
    return {
        "gazetteer": [
            dict(place_id=1, city="Alpha", city_ascii="Alpha", state_id="AA", lat=10.0, lng=10.0, population=1000,
                 ranking=2, zips="01001 01002", military="TRUE", incorporated="yes"),
            dict(place_id=2, city="Beta", city_ascii="Beta", state_id="BB", lat=20.0, lng=20.0, population=5000,
                 ranking=1, zips=None, military="false", incorporated="True"),
            dict(place_id=3, city="Gamma", city_ascii="Gamma", state_id="AK", lat=60.0, lng=-150.0,
                 population=100, ranking=3),
            dict(place_id=4, city="Delta", city_ascii="Delta", state_id="AA", lat=None, lng=11.0,
                 population=100, ranking=3),
        ],
        "regions": [
            dict(region_id="RGN00000", region_name="West", centroid_latitude=10.5, centroid_longitude=10.5,
                 top_cities="Alpha, AA"),
            dict(region_id="RGN00001", region_name="East", centroid_latitude=19.0, centroid_longitude=19.0,
                 top_cities="Beta, BB"),
        ],
        "facilities": [
            dict(facility_id="FAC00000", facility_name="Alpha Dock", facility_type="Terminal", city="Alpha",
                 state="AA", latitude=10.0, longitude=10.0, operating_hours="24/7"),
            dict(facility_id="FAC00001", facility_name="Beta Dock", facility_type="Warehouse", city="Beta",
                 state="BB", latitude=20.0, longitude=20.0, operating_hours="6AM-10PM"),
        ],
        "routes": [
            dict(route_id="RTE00000", origin_city="Alpha", origin_state="AA", destination_city="Alpha",
                 destination_state="AA", typical_distance_miles=600, base_rate_per_mile=2.0,
                 fuel_surcharge_rate=0.3, typical_transit_days=1),
            dict(route_id="RTE00001", origin_city="Alpha", origin_state="AA", destination_city="Beta",
                 destination_state="BB", typical_distance_miles=600, base_rate_per_mile=2.0,
                 fuel_surcharge_rate=0.3, typical_transit_days=2),
            dict(route_id="RTE00002", origin_city="ALPHA", origin_state="AA", destination_city="Beta",
                 destination_state="BB", typical_distance_miles=600, base_rate_per_mile=2.0,
                 fuel_surcharge_rate=0.3, typical_transit_days=2),
        ],
        "customers": [
            dict(customer_id="C1", customer_name="Acme", customer_type="Contract", credit_terms_days=30,
                 primary_freight_type="General", account_status="Active", contract_start_date=D(2020, 1, 1),
                 annual_revenue_potential=2400.0),
        ],
        "drivers": [
            dict(driver_id="DR1", first_name="Ann", last_name="Lee", hire_date=D(2020, 12, 31),
                 termination_date=D(2021, 1, 1), date_of_birth=D(1990, 6, 1), home_terminal="T1",
                 employment_status="Terminated", cdl_class="A", years_experience=5, license_number="L1",
                 license_state="AA"),
        ],
        "trucks": [
            dict(truck_id="TR1", unit_number=101, make="Mack", model_year=2020, vin="V1",
                 acquisition_date=D(2020, 1, 1), fuel_type="Diesel", tank_capacity_gallons=150.0,
                 status="Active", home_terminal="T1"),
            dict(truck_id="TR2", unit_number=102, make="Volvo", model_year=2021, vin="V2",
                 acquisition_date=D(2021, 1, 1), fuel_type="Diesel", tank_capacity_gallons=150.0,
                 status="Active", home_terminal="T1"),
        ],
        "loads": [],
        "trips": [],
        "fuel_purchases": [],
        "delivery_events": [],
        "maintenance_records": [],
    }


def load(load_id: str, route_id: str = "RTE00001", revenue=1000.0, surcharge=150.0, accessorial=50.0,
         status="Completed", customer_id="C1", load_date=D(2024, 1, 1), load_type="Dry Van") -> dict:
    return dict(load_id=load_id, customer_id=customer_id, route_id=route_id, load_date=load_date,
                load_type=load_type, weight_lbs=1000, pieces=10, revenue=revenue, fuel_surcharge=surcharge,
                accessorial_charges=accessorial, load_status=status, booking_type="Contract")


def trip(trip_id: str, load_id: str, miles=500, driver_id="DR1", truck_id="TR1", status="Completed",
         dispatch_date=D(2024, 1, 1), hours=10.0, gallons=50.0, idle=1.0) -> dict:
    return dict(trip_id=trip_id, load_id=load_id, driver_id=driver_id, truck_id=truck_id, trailer_id="TL1",
                dispatch_date=dispatch_date, actual_distance_miles=miles, actual_duration_hours=hours,
                fuel_gallons_used=gallons, average_mpg=None, idle_time_hours=idle, trip_status=status)


def fuel(fp_id: str, trip_id: str, cost: float, price: float = 4.0) -> dict:
    return dict(fuel_purchase_id=fp_id, trip_id=trip_id, truck_id="TR1", driver_id="DR1",
                purchase_date=dt.datetime(2024, 1, 2, 8, 0), gallons=cost / price, price_per_gallon=price,
                total_cost=cost, fuel_card_number="FC1")


def event(event_id: str, trip_id: str, load_id: str, kind="Delivery", facility="FAC00001", minutes=0,
          on_time=True, when=dt.datetime(2024, 1, 2, 9, 0)) -> dict:
    return dict(event_id=event_id, load_id=load_id, trip_id=trip_id, event_type=kind, facility_id=facility,
                scheduled_datetime=when, actual_datetime=when, detention_minutes=minutes, on_time_flag=on_time)


def sources(spark: SparkSession, **changes: list[dict]) -> RawSources:
    rows = base_rows()
    rows.update(changes)
    return RawSources(spark, tables={name: table(spark, name, rows.get(name, [])) for name in ALL_SCHEMAS})
