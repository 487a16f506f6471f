"""A small synthetic export of edge cases: ties, boundary values, nulls and unusual file names."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from farelake.schemas import (
    BOOLEAN,
    DOUBLE,
    DROPOFF,
    LONG,
    LOOKUP_SCHEMA,
    MANIFEST_SCHEMA,
    PICKUP,
    RAW_TRIP_SCHEMA,
    TEXT,
    TIME,
    TRIP_SCHEMA,
    schema,
)
from tests.support import trip, write_parquet

RAW_FILES = [
    "yellow_tripdata_2025-01.parquet",
    "yellow_tripdata_2025-02 [a+b] {100%}.parquet",
    "yellow_tripdata_2025-03=é*?#.parquet",
    "yellow_tripdata_2025-06 (1).parquet",
    "yellow_tripdata_2025-13.parquet",
    "yellow_tripdata_%20.parquet",
]
NEW_FILES = [
    "yellow_tripdata_2026-01.parquet",
    "Yellow_tripdata_2026-01.parquet",
    "_partial.tmp",
]
CLEAN_FILE = "yellow_tripdata_2026-02.parquet"

# Midnights, month and year boundaries, both DST transitions, and the Unix epoch.
_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 2, 2),
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
    datetime(2031, 6, 15, 12),
]
_LOCATIONS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, -1, 999]
_AMOUNTS = [9.5, 10.0, 10.0, 10.005, 10.25, 11.0, 11.115, 12.35] * 4
_AMOUNTS += [0.0, 0.0001, 95.0, 15000000.0]
_MILES = [0.0, 0.01, 0.02, 1.0, 1.005, 2.0, 5.0, 10.0, 20.01, 100.0, 12345678.9, -0.5]
_SECONDS = [
    0,
    0,
    0.5,
    59.9,
    300,
    300,
    900,
    900,
    1800,
    3600,
    3600.000001,
    3 * 86400,
    -0.25,
    -600,
]

_ZONES = [
    ("1", "North", "Quay", "Core"),
    (" 1 ", " North", "Quay  ", "Core"),
    ("002", "North", "Market, Lower", "Core"),
    ("+2", "South", "Market", "Core"),
    ("3", "South", "Quay", None),
    ("4", None, "NULL", "N/A"),
    ("5", "South", None, "Outer"),
    ("6", "", "  ", "Outer"),
    ("7", "South", 'The "Old" \\ Mill\t', "Outer"),
    ("8", "East", "Market", "Outer"),
    ("8", "East", "Quay", "Outer"),
    ("9", "East", "Two\nLines", "Outer"),
    ("7.0", "East", "Fraction", "Outer"),
    ("7\t", "East", "Tabbed", "Outer"),
    ("99999999999", "East", "Overflow", "Outer"),
    (None, None, None, None),
]
_CSV_LINES = [
    "LocationID,Borough,Zone,service_zone",
    '1,"North","Quay ",Core',
    '2,North,"Market, Lower",Core',
    "",
    "3,South,Harbour",
    "   ",
    '4,"",NULL,N/A,surplus,fields',
    "4,NULL,,N/A",
    '999,West, "Depot",Outer',
    "10,West||Far,End,Outer",
    "10,West,Far||End,Outer",
    '#11,West,"Back\\slash",Outer',
    "LocationID,Borough,Zone,service_zone",
    ",,,",
]
_ARCHIVE_VALUES = {
    PICKUP: ["2024-12-31 23:50:00"] * 6
    + [
        " 2025-01-01 00:00:00 ",
        "",
        "2024-02-30 10:00:00",
        "2024",
        "2024-12-31T10:00:00",
        None,
    ],
    DROPOFF: ["2025-01-01 00:10:00"] * 6
    + ["2025-01-01 24:00:00", "2025-1-1 1:00:00", "no clock"],
    "pulocationid": [
        "1",
        " 002 ",
        "+3",
        "-1",
        "",
        "12a",
        "1.0",
        "1\t",
        "99999999999",
        None,
    ],
    "dolocationid": ["1", "2", "N/A"],
    "vendorid": [1, 2, 2**40, None],
    "payment_type": ["1", "CARD", "99999999999", "9" * 30],
    "ratecodeid": [1.0, float("nan"), float("inf"), 2.0**63, None],
    "passenger_count": [1.0, 2.9, -1.9, 1e30],
    "dispatch_note": [None, "", "left at the depot"],
}
_ARCHIVE_TYPES = {"vendorid": LONG, "ratecodeid": DOUBLE, "passenger_count": DOUBLE}
_ARCHIVE_MISSING_COLUMNS = ("airport_fee", "cbd_congestion_fee")


def _random_trip(rng: random.Random, files: list[str]) -> dict:
    offset = timedelta(
        minutes=15 * rng.randint(-8, 8), microseconds=rng.choice([0, 0, 0, 1, 900000])
    )
    row = trip(
        rng.choice(_TIMESTAMPS) + offset,
        rng.choice(_SECONDS) / 60,
        passenger_count=rng.choice([-1, 0, 1, 1, 2, 6]),
        trip_distance=rng.choice(_MILES),
        store_and_fwd_flag=rng.choice(["N", "n", "", " N", "a||b", "Ñ"]),
        pulocationid=rng.choice(_LOCATIONS),
        dolocationid=rng.choice(_LOCATIONS),
        payment_type=rng.choice([1, 1, 2, 2**40]),
        fare_amount=rng.choice(_AMOUNTS),
        tip_amount=rng.choice([-0.0, 1.005]),
        total_amount=rng.choice(_AMOUNTS),
        source_file=rng.choice(files),
    )
    return row | {name: None for name in TRIP_SCHEMA.names if rng.random() < 0.03}


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    rows = [_random_trip(rng, RAW_FILES) for _ in range(1200)]
    reversals = [
        row | {"total_amount": -row["total_amount"]}
        for row in rows[:80]
        if row["total_amount"]
    ]
    same_ride_rows = [
        trip(None, passenger_count=n, total_amount=rng.choice([5.0, -5.0, -5.0]))
        for n in range(300)
    ]
    duplicates = [
        row | {"source_file": rng.choice(RAW_FILES)} for row in rows[100:160] * 3
    ]
    return rows + reversals + same_ride_rows + duplicates + rows[:3] * 200


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    files = ["yellow_tripdata_2024-11.parquet", "yellow_tripdata_2024-12.parquet"]
    return [
        trip(source_file=rng.choice(files))
        | {name: rng.choice(values) for name, values in _ARCHIVE_VALUES.items()}
        for _ in range(400)
    ]


def write_edge_case_export(export_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    raw = _generate_raw_rows(rng)
    identical = [row for row in raw if row["source_file"] == RAW_FILES[1]]
    corrected = [row for row in raw if row["source_file"] == RAW_FILES[2]][10:]
    queued = [
        _random_trip(rng, [*NEW_FILES, RAW_FILES[2], "unlisted.parquet"])
        for _ in range(300)
    ]
    queued += identical + corrected + [trip("2025-10-25 10:00", source_file=CLEAN_FILE)]

    arrival_times = {
        ".gitkeep": datetime(2025, 1, 1),
        RAW_FILES[1]: datetime(2025, 3, 1),
        NEW_FILES[0]: datetime(2025, 11, 3),
        NEW_FILES[1]: datetime(2025, 11, 3),
        NEW_FILES[2]: datetime(2025, 11, 3),
        RAW_FILES[2]: datetime(2025, 11, 3, 8),
        "notes é.txt": datetime(2025, 11, 3, 9),
        "subfolder": datetime(2025, 11, 4),
        CLEAN_FILE: datetime(2025, 11, 5),
        "yellow_tripdata_empty.parquet": datetime(2025, 11, 5),
    }
    processed_files = [
        RAW_FILES[0],
        RAW_FILES[2],
        RAW_FILES[3].upper(),
        "yellow_tripdata_gone.parquet",
    ]
    archive_columns = {
        name: _ARCHIVE_TYPES.get(name, TEXT) for name in _ARCHIVE_VALUES
    } | {
        field.name: field.dataType
        for field in reversed(RAW_TRIP_SCHEMA.fields)
        if field.name not in (*_ARCHIVE_VALUES, *_ARCHIVE_MISSING_COLUMNS)
    }

    def write_table(name: str, rows: list, table_schema) -> None:
        records = [
            row if isinstance(row, dict) else dict(zip(table_schema.names, row))
            for row in rows
        ]
        write_parquet(export_dir / f"{name}.parquet", records, table_schema)

    write_table("raw_trips", raw, RAW_TRIP_SCHEMA)
    write_table("queued_trips", queued, RAW_TRIP_SCHEMA)
    write_table("weekly_trips", queued, RAW_TRIP_SCHEMA)
    write_table("archive_trips", _generate_archive_rows(rng), schema(**archive_columns))
    write_table("zone_lookup", _ZONES + _ZONES[:3], LOOKUP_SCHEMA)
    write_table(
        "zone_csv_lines",
        list(enumerate(_CSV_LINES))[::-1],
        schema(line_no=LONG, line_text=TEXT),
    )
    write_table(
        "processed_files",
        [(name, datetime(2025, 3, 9, 2, 30)) for name in processed_files],
        MANIFEST_SCHEMA,
    )
    write_table(
        "queue_files",
        [
            (name, name != "subfolder", arrived_at)
            for name, arrived_at in arrival_times.items()
        ],
        schema(file_name=TEXT, is_file=BOOLEAN, arrived_at=TIME),
    )
