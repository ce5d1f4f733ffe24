"""The yellow and green fleets and the schemas of their monthly source files."""

from collections.abc import Mapping
from dataclasses import dataclass

# Payment codes used by both fleets.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
}
CARD_PAYMENT = 1

# Source columns shared by both fleets, in their original casing, mapped to the types they are read as.
_SHARED_COLUMNS = {
    "VendorID": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "cbd_congestion_fee": "double",
}


@dataclass(frozen=True, eq=False)
class Fleet:
    """A fleet's `taxi_type`, timestamp column prefix and required source columns."""

    name: str
    time_prefix: str
    file_columns: Mapping[str, str]

    @property
    def table_schema(self) -> str:
        """The source schema as a DDL string with lowercase column names."""
        return ", ".join(
            f"{name.lower()} {data_type}"
            for name, data_type in self.file_columns.items()
        )


YELLOW = Fleet(
    name="yellow",
    time_prefix="tpep",
    file_columns={
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        **_SHARED_COLUMNS,
        "payment_type": "bigint",
        "Airport_fee": "double",
    },
)

GREEN = Fleet(
    name="green",
    time_prefix="lpep",
    file_columns={
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        **_SHARED_COLUMNS,
        "payment_type": "double",
        "ehail_fee": "double",
        "trip_type": "double",
    },
)

FLEETS = (YELLOW, GREEN)
FLEET_NAMES = tuple(fleet.name for fleet in FLEETS)
