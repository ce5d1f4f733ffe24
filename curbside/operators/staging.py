"""Normalize each fleet's source schema to the raw trip schema, then cast to staged types. No rows are dropped."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from curbside.fleets import Fleet
from curbside.functions.numeric import MONEY, MONEY_LIMIT

_HALF_CENT = Decimal("0.005")

# The common schema for both fleets: column name -> (raw type, staged type).
TRIP_COLUMNS = {
    "taxi_type": ("string", "string"),
    "vendor_id": ("bigint", "bigint"),
    "pickup_datetime": ("timestamp_ntz", "timestamp_ntz"),
    "dropoff_datetime": ("timestamp_ntz", "timestamp_ntz"),
    "passenger_count": ("double", "int"),
    "trip_distance": ("double", MONEY),
    "rate_code_id": ("double", "int"),
    "store_and_fwd_flag": ("string", "string"),
    "pu_location_id": ("bigint", "bigint"),
    "do_location_id": ("bigint", "bigint"),
    "payment_type": ("double", "int"),
    "trip_type": ("double", MONEY),
    "fare_amount": ("double", MONEY),
    "extra": ("double", MONEY),
    "mta_tax": ("double", MONEY),
    "tip_amount": ("double", MONEY),
    "tolls_amount": ("double", MONEY),
    "ehail_fee": ("double", MONEY),
    "improvement_surcharge": ("double", MONEY),
    "congestion_surcharge": ("double", MONEY),
    "airport_fee": ("double", MONEY),
    "cbd_congestion_fee": ("double", MONEY),
    "total_amount": ("double", MONEY),
    "source_file": ("string", "string"),
}

RAW_SCHEMA = ", ".join(
    f"{name} {raw_type}" for name, (raw_type, _) in TRIP_COLUMNS.items()
)
STAGED_SCHEMA = ", ".join(
    f"{name} {staged_type}" for name, (_, staged_type) in TRIP_COLUMNS.items()
)


def normalize_raw_trips(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Standardize a fleet's columns and replace NaN and empty strings with null. Other values are unchanged."""
    exprs = {
        name: _blank_to_null_sql(name, raw_type)
        for name, (raw_type, _) in TRIP_COLUMNS.items()
    }
    exprs |= {"taxi_type": "taxi_type", "source_file": "source_file"}
    return standardize_columns(df, fleet).selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def standardize_columns(df: DataFrame, fleet: Fleet) -> DataFrame:
    """Map a fleet's columns to the common schema, with null for columns the fleet lacks. Requires `source_file`."""
    source_columns = {name.lower(): name for name in fleet.file_columns} | {
        "vendor_id": "VendorID",
        "pickup_datetime": f"{fleet.time_prefix}_pickup_datetime",
        "dropoff_datetime": f"{fleet.time_prefix}_dropoff_datetime",
        "rate_code_id": "RatecodeID",
        "pu_location_id": "PULocationID",
        "do_location_id": "DOLocationID",
    }
    exprs = {
        name: f"cast({source_columns.get(name, 'null').lower()} AS {raw_type})"
        for name, (raw_type, _) in TRIP_COLUMNS.items()
    }
    exprs |= {"taxi_type": f"'{fleet.name}'", "source_file": "source_file"}
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in exprs.items()))


def staged_trips(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast raw trips to staged types: counts and codes to integers, money and distance to decimals with scale 2.

    Integers round half to even and decimals round half away from zero. A value that overflows becomes null,
    so its row is quarantined instead of failing the job. `keep` lists additional passthrough columns.
    """
    cast_exprs = [
        f"{_staging_cast_sql(name, staged_type)} AS {name}"
        for name, (_, staged_type) in TRIP_COLUMNS.items()
    ]
    return raw_df.selectExpr(*cast_exprs, *keep)


def staged_between_sql(column: str, lower: float, upper: float = MONEY_LIMIT) -> str:
    """Return a SQL predicate testing that a raw amount, once staged, is strictly between two non-negative bounds.

    Rounding is monotonic, so moving both bounds inward by half a cent tests the rounded value exactly.
    This lets the filter skip the decimal cast, which is the most expensive part of a scan.
    """
    raw_lower = Decimal(str(lower)) + _HALF_CENT
    raw_upper = Decimal(str(upper)) - _HALF_CENT
    return f"{column} >= {raw_lower}D AND {column} < {raw_upper}D"


def _blank_to_null_sql(expr: str, raw_type: str) -> str:
    if raw_type == "double":
        return f"nanvl({expr}, NULL)"
    if raw_type == "string":
        return f"nullif({expr}, '')"
    return expr


def _staging_cast_sql(column: str, staged_type: str) -> str:
    if staged_type == "int":
        return f"try_cast(rint({column}) AS int)"
    if staged_type == MONEY:
        return f"try_cast({column} AS {MONEY})"
    return column
