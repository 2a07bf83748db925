"""Builders for small fleet datasets. All names, phones, licences and faults are synthetic."""

import itertools
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from odograph import schemas

SCHEMAS = {
    "telemetry_events": schemas.TELEMETRY,
    "vehicles": schemas.VEHICLES,
    "drivers": schemas.DRIVERS,
    "fleet_customers": schemas.CUSTOMERS,
    "trips": schemas.TRIPS,
    "vehicle_updates": schemas.VEHICLE_UPDATES,
    "trip_files": schemas.TRIP_FILES,
}

NOON = datetime(2025, 1, 20, 12)
KM_PER_DEGREE = 6371 * math.pi / 180

CSV_EDGE_CASE_TEXTS = [
    "plain",
    "a, b",
    'say "hi"',
    '"',
    "back\\slash\\",
    'mixed\\"',
    "two\nlines",
    "dos\r\nlines",
    "lone\rreturn",
    "  padded ",
    "#hash",
    "éı～",
    "\U0001f69a",
    "NULL",
    "long " * 8000,
]

_event_id_counter = itertools.count()


def timestamp_at(secs: float) -> datetime:
    """Return the timestamp ``secs`` seconds after ``NOON``, which falls on a Monday."""
    return NOON + timedelta(seconds=secs)


def ping(time: float | datetime, **changes: object) -> dict:
    """Build a valid ping with a unique event ID, a speed of 40 km/h and no arrival delay."""
    time = time if isinstance(time, datetime) else timestamp_at(time)
    return {
        "event_id": f"E{next(_event_id_counter):06d}",
        "vehicle_id": "V1",
        "driver_id": "D1",
        "trip_id": "T1",
        "event_timestamp": time,
        "latitude": 12.0,
        "longitude": 77.0,
        "speed_kmph": 40.0,
        "heading": 0.0,
        "gps_accuracy": 5.0,
        "ignition_status": "ON",
        "battery_level": 90.0,
        "received_at": time,
        **changes,
    }


def make_idle_pings(
    start: float, duration_secs: float, **changes: object
) -> list[dict]:
    """Build idle pings at five-minute intervals, spanning exactly ``duration_secs`` seconds."""
    offsets = [*range(0, math.ceil(duration_secs), 300), duration_secs]
    return [ping(start + offset, speed_kmph=0.0, **changes) for offset in offsets]


def vehicle(
    vehicle_id: str | None = "V1", vehicle_type: str | None = "LCV", **more
) -> dict:
    """Build a row for the vehicles table."""
    return {"vehicle_id": vehicle_id, "vehicle_type": vehicle_type, **more}


def create_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write ``rows`` to a single Parquet file."""
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_fleet(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables and return their directory. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def generate_dirty_fleet(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a fleet with all kinds of dirty data, skewed so V0 sends a third of the pings."""
    rng = random.Random(seed)
    # The last two IDs sort differently by code point and by UTF-16 code unit.
    vehicle_ids = [*(f"V{i}" for i in range(9)), "", "～", "\U0001f69a"]
    pings, trips = [], []
    for i, vehicle_id in enumerate(vehicle_ids):
        start_time = datetime(2024, 12, 27, 20) + timedelta(minutes=rng.randrange(200))
        for trip_index in range(44 if i == 0 else 8):
            trip_id = f"T{i}-{trip_index}"
            trip_pings = _generate_trip_pings(
                rng, vehicle_id, f"D{i // 2 + trip_index % 2 * 7}", trip_id, start_time
            )
            pings += trip_pings
            trips += _plans(rng, trip_id, vehicle_id, start_time)
            gap_hours = rng.choice([0, 1, 9] if i == 0 else [0, 12, 24, 60])
            start_time = trip_pings[-1]["event_timestamp"] + timedelta(
                hours=gap_hours, minutes=5
            )
    pings = [
        delivery for row in pings for delivery in _simulate_ping_delivery(rng, row)
    ]
    return {
        "telemetry_events": sorted(pings, key=lambda row: row["received_at"]),
        "trips": trips,
        "trip_files": _generate_trip_files(rng, trips),
        **_generate_reference_tables(rng, vehicle_ids),
    }


def _generate_trip_pings(
    rng: random.Random,
    vehicle_id: str,
    driver_id: str,
    trip_id: str,
    event_time: datetime,
) -> list[dict]:
    lat = -22.6 + rng.gauss(0, 0.0008)
    lon = 64.1 + rng.gauss(0, 0.0008)
    north, east = rng.choice([(1, 0), (0, 1), (-0.7, 0.7)])
    rows = []
    for phase in [
        "idle",
        "drive",
        *rng.choices(["drive", "speed", "idle", "park"], k=2),
    ]:
        for _ in range(rng.randint(2, 9)):
            gap_secs = rng.choice(
                [0, 0.4, 2, 60, 240, 240, 240, 299.9, 300, 300, 301, 700]
            )
            speed = {
                "drive": rng.choice([20, 45.5, 50, 60]),
                "speed": rng.choice([72, 84, 97]),
            }
            speed = float(speed.get(phase, 0))
            event_time += timedelta(seconds=gap_secs)
            degrees = speed * gap_secs / 3600 / KM_PER_DEGREE
            lat += degrees * north + rng.gauss(0, 0.0003)
            lon += degrees * east + rng.gauss(0, 0.0003)
            fields = {
                "event_id": f"E{rng.getrandbits(40):010x}",
                "vehicle_id": vehicle_id,
                "driver_id": None if vehicle_id == "V8" else driver_id,
                "trip_id": None if phase == "park" else trip_id,
                "latitude": lat,
                "longitude": lon,
                "speed_kmph": speed,
                "gps_accuracy": rng.choice([2.5, 5.0, 30.0]),
                "ignition_status": "OFF" if phase == "park" else "ON",
                "battery_level": float(rng.randrange(100)),
            }
            rows.append(ping(event_time, **fields))
    return rows


def _simulate_ping_delivery(rng: random.Random, row: dict) -> list[dict]:
    """Return the records received for a ping, with random delays, corruption and duplicates."""
    event_time = row["event_timestamp"]
    nan = math.nan
    inf = math.inf
    faults = [
        *({name: None} for name in schemas.PING.names),
        *({"vehicle_id": wrong_id} for wrong_id in ("v1", " V2 ", "GHOST", "V3")),
        *({"ignition_status": status} for status in ("on", "ON ", "", "OFF")),
        *({"speed_kmph": speed} for speed in (-1.0, -0.0, 255.875)),
        *({"gps_accuracy": metres} for metres in (0.0, -3.0)),
        *(
            {"event_timestamp": event_time + timedelta(seconds=secs)}
            for secs in (-90000, -30, 30)
        ),
        {"latitude": 0.0, "longitude": 0.0},
        {"latitude": 91.0, "longitude": 181.0},
        {"latitude": row["latitude"] + 0.4},
        {"event_id": ""},
        {"event_id": "SHARED"},
        {"driver_id": "", "trip_id": ""},
    ]
    if row["vehicle_id"] == "V7":
        faults = [
            {"latitude": nan},
            {"longitude": inf},
            {"speed_kmph": nan},
            {"gps_accuracy": nan},
        ]
    deliveries = []
    delays = [1, 1500, 3600, 3600.5, 200_000, -3600, -4000]
    for attempt in range(rng.choices([1, 2, 3], [90, 8, 2])[0]):
        delay = rng.choices(delays, [70, 15, 3, 2, 6, 2, 2])[0]
        fault = rng.choice(faults) if rng.random() < (0.6 if attempt else 0.1) else {}
        deliveries.append(
            {**row, "received_at": event_time + timedelta(seconds=delay), **fault}
        )
    return deliveries


def _plans(
    rng: random.Random, trip_id: str, vehicle_id: str, start_time: datetime
) -> list[dict]:
    cities = ["Arn", "Arn", "Arn", "Bel", "Bel", "Cor", "Dun", "bel ", None]
    plans = []
    for _ in range(rng.choices([0, 1, 2], [1, 7, 2])[0]):
        planned_start = start_time.replace(minute=0, second=0, microsecond=0)
        plan = {
            "trip_id": trip_id,
            "vehicle_id": vehicle_id,
            "origin_city": rng.choice(cities),
            "destination_city": rng.choice(cities),
            "status": rng.choice(["COMPLETED"] * 5 + ["CANCELLED", "cancelled", None]),
            "planned_start": planned_start,
            "planned_end": planned_start
            + timedelta(hours=rng.choice([1, 1, 2, 2, 3, 0, -1, 100])),
        }
        faults = [
            *({name: None} for name in plan),
            {"vehicle_id": "V1"},
            {"trip_id": "UNSEEN"},
        ]
        plans.append({**plan, **(rng.choice(faults) if rng.random() < 0.2 else {})})
    return plans + plans[:1] * (rng.random() < 0.1)


def _generate_trip_files(rng: random.Random, trips: list[dict]) -> list[dict]:
    files = []
    for i in range(6):
        header = rng.sample(schemas.TRIPS.names, 7)
        records = [{**plan, "status": f"S{i}"} for plan in rng.choices(trips[:25], k=8)]
        records.append({**records[0], "trip_id": f"NEW{i % 2}"})
        lines = [
            header,
            *([str(record[name] or "") for name in header] for record in records),
        ]
        csv_text = "\n".join(map(",".join, [*lines, ["too", "few"]]))
        delivered_at = timestamp_at(rng.choice([0, 60, 120]))
        files.append(
            {"file_name": f"f{i}", "delivered_at": delivered_at, "csv_text": csv_text}
        )
    return files


def _generate_reference_tables(
    rng: random.Random, vehicle_ids: list[str]
) -> dict[str, list[dict]]:
    def generate_vehicle(vehicle_id: str | None, vehicle_type: str | None) -> dict:
        return vehicle(
            vehicle_id,
            vehicle_type,
            vehicle_number=rng.choice([" ab-1", None]),
            customer_id=rng.choice(["C1", "C1", "C2", "C9", None]),
            registration_date=rng.choice([date(2020, 1, 1), date(2024, 2, 29), None]),
        )

    vehicle_types = [
        "3W",
        "LCV",
        "HCV",
        "BIKE",
        "LCV",
        "VAN",
        None,
        "HCV",
        "lcv",
        "LCV",
        "3W",
        "BIKE",
    ]
    extra_vehicles = [("V1", "3W"), ("V2", "HCV"), ("V2", None), ("SILENT", "TANKER")]
    vehicles = [
        generate_vehicle(*pair)
        for pair in [*zip(vehicle_ids, vehicle_types), *extra_vehicles]
    ]
    updates = []
    for update_id in range(90):
        updated_vehicle = generate_vehicle(
            rng.choice(["V0"] * 6 + [*vehicle_ids, "NEW", None]),
            rng.choice(vehicle_types),
        )
        updates.append(
            {
                **rng.choice([updated_vehicle, updated_vehicle, vehicles[0]]),
                "update_id": update_id,
                "changed_at": datetime(2024, 12, 27)
                + timedelta(hours=12 * rng.randrange(20)),
                "is_removed": rng.random() < 0.2,
            }
        )
    drivers = [
        {
            "driver_id": rng.choice([f"D{i}"] * 3 + ["D0", None]),
            "driver_name": name,
            "phone": rng.choice(["+9990001", "009990002", None]),
            "license_number": f"L{i}",
            "vehicle_id": rng.choice([*vehicle_ids[:3], "GONE", None]),
            "joining_date": rng.choice([date(2023, 5, 1), None]),
        }
        for i, name in enumerate([*CSV_EDGE_CASE_TEXTS, "", None])
    ]
    customers = [
        {
            "customer_id": customer_id,
            "customer_name": name,
            "city": "Arn",
            "industry": industry,
        }
        for customer_id, name, industry in [
            ("C1", None, "Retail"),
            ("C1", 'Acme, "North"', "Food"),
            ("C2", "Bolt", None),
            ("C2", "Bolt", None),
            (None, "Nameless", "Food"),
        ]
    ]
    return {
        "vehicles": [*vehicles, vehicles[3]],
        "vehicle_updates": updates,
        "drivers": drivers,
        "fleet_customers": customers,
    }
