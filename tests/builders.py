"""Build input tables and landing files from hand-written test trips. All trips and locations are synthetic."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from curbside.fleets import FLEETS, Fleet
from curbside.models.tasks import PredictionTask

Trip = dict[str, Any]

ZONES = [
    (1, "Northbank", "Mill Quay", "Core"),
    (2, "Northbank", "Mill Quay", "Core"),
    (3, "Southmere", "Gull Field", "Airport"),
    (4, None, "Nameless Rise", None),
    (264, "Unmapped", "n/a", "n/a"),
    (265, "n/a", "Outside", "n/a"),
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "columns": pa.list_(pa.struct({"col_name": pa.string(), "col_type": pa.string()})),
}


def make_trip(
    pickup: str | datetime | None = "2025-03-04 10:00",
    minutes: float = 15,
    **overrides: Any,
) -> Trip:
    """Build a valid, card-paid yellow taxi trip in its pickup month's file, then apply `overrides`."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    fleet = overrides.get("fleet", "yellow")
    month = overrides.get("file_month") or (f"{start:%Y-%m}" if start else "2025-03")
    return {
        "fleet": fleet,
        "source_file": f"{fleet}_tripdata_{month}.parquet",
        "pickup": start,
        "dropoff": start and start + timedelta(minutes=minutes),
        "vendorid": 1,
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 3,
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "cbd_congestion_fee": 0.75,
        "total_amount": 12.75,
        **overrides,
    }


def make_fast_task(task: PredictionTask, num_trees: int = 6) -> PredictionTask:
    """Return a copy of the task with a few shallow trees and a high learning rate."""
    return replace(
        task,
        boosting=replace(task.boosting, trees=num_trees, depth=4, learning_rate=0.3),
    )


def file_columns(
    fleet: Fleet, without: Sequence[str] = (), extra: Sequence[str | None] = ()
) -> list[dict]:
    """Return a file's column names and types in the format of the source file listing."""
    names = [name for name in [*fleet.file_columns, *extra] if name not in without]
    return [
        {"col_name": name, "col_type": fleet.file_columns.get(name)} for name in names
    ]


def make_reissue(
    reissue_id: int,
    fleet: Fleet,
    month: str,
    arrival_date: str = "2026-02-01",
    **overrides: Any,
) -> dict:
    """Build a valid reissue record for a monthly file. Trips reference it by `reissue_id`."""
    return {
        "reissue_id": reissue_id,
        "taxi_type": fleet.name,
        "source_file": f"{fleet.name}_tripdata_{month}.parquet",
        "arrived_at": datetime.fromisoformat(arrival_date),
        "file_columns": file_columns(fleet),
        **overrides,
    }


def write_dataset(
    data_dir: Path,
    trips: Sequence[Trip],
    zones: Sequence[tuple] = tuple(ZONES),
    reissues: Sequence[dict] = (),
    listing: Sequence[dict] = (),
) -> str:
    """Write all input tables. Trips with a `reissue_id` go to the reissue tables."""
    add_trips(data_dir, [row for row in trips if "reissue_id" not in row])
    for fleet in FLEETS:
        reissued = [row for row in trips if "reissue_id" in row]
        pq.write_table(
            _trip_table(fleet, reissued, reissue_id="bigint"),
            data_dir / f"{fleet.name}_reissues.parquet",
        )
    zone_types = {
        "locationid": "bigint",
        "borough": "string",
        "zone": "string",
        "service_zone": "string",
    }
    reissue_types = {
        "reissue_id": "bigint",
        "taxi_type": "string",
        "source_file": "string",
    }
    tables = {
        "zone_lookup": _table(
            (dict(zip(zone_types, zone, strict=True)) for zone in zones), **zone_types
        ),
        "file_reissues": _table(
            reissues,
            **reissue_types,
            arrived_at="timestamp_ntz",
            file_columns="columns",
        ),
        "source_files": _table(listing, file_path="string", file_columns="columns"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def add_trips(data_dir: Path, trips: Sequence[Trip]) -> None:
    """Append trips as a new part file in each fleet's table."""
    for fleet in FLEETS:
        table_dir = data_dir / f"{fleet.name}_trips.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
        pq.write_table(
            _trip_table(fleet, trips, source_file="string"), table_dir / "_incoming"
        )
        (table_dir / "_incoming").rename(part_file)


def make_source_table(fleet: Fleet, trips: Sequence[Trip]) -> pa.Table:
    """Build an Arrow table of trips with the fleet's source schema and original column names."""
    return _trip_table(fleet, trips).rename_columns(list(fleet.file_columns))


def write_landing_file(
    root: Path, fleet: Fleet, month: str, content: pa.Table | Sequence[Trip]
) -> Path:
    """Write a monthly file to the landing directory, overwriting any previous version."""
    path = root / fleet.name / f"{fleet.name}_tripdata_{month}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        content if isinstance(content, pa.Table) else make_source_table(fleet, content),
        path,
    )
    return path


def _trip_table(fleet: Fleet, trips: Sequence[Trip], **extra_columns: str) -> pa.Table:
    rows = [
        row
        | {
            f"{fleet.time_prefix}_{event}_datetime": row[event]
            for event in ("pickup", "dropoff")
        }
        for row in trips
        if row["fleet"] == fleet.name
    ]
    return _table(
        rows,
        **{name.lower(): dtype for name, dtype in fleet.file_columns.items()},
        **extra_columns,
    )


def _table(rows: Iterable[dict], **types: str) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in types.items()}),
    )
