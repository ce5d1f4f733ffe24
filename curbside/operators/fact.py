"""The trip fact table: one row per valid trip, keyed by a deterministic id."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, hour

from curbside.functions.calendar import month_start
from curbside.functions.files import file_key
from curbside.operators.quality import with_trip_metrics
from curbside.operators.staging import TRIP_COLUMNS

# The natural key of a trip, in the order the values are hashed into `trip_id`.
# Tip and total are excluded because they are corrected after the ride.
TRIP_KEY_COLUMNS = (
    "taxi_type",
    "source_file",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "vendor_id",
    "fare_amount",
    "trip_distance",
)

# Identifies a ride across source files. Pickup time comes first because Spark sorts fastest
# when the leading key has high cardinality.
RIDE_KEY_COLUMNS = (*TRIP_KEY_COLUMNS[2:], "taxi_type")

# Deduplication keeps the first row when ordered by these columns, descending with nulls first.
_PAYMENT_COLUMNS = ("tip_amount", "total_amount", "passenger_count", "payment_type")
_FEE_COLUMNS = (
    "extra",
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
_DETAIL_COLUMNS = _PAYMENT_COLUMNS + _FEE_COLUMNS

FACT_TYPES = {
    "trip_id": "string",
    "taxi_type": "string",
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_date": "date",
    "pickup_hour": "int",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "passenger_count": "int",
    "trip_distance": "decimal(10,2)",
    "trip_duration_minutes": "double",
    "payment_type": "int",
    "fare_amount": "decimal(10,2)",
    "extra": "decimal(10,2)",
    "mta_tax": "decimal(10,2)",
    "tip_amount": "decimal(10,2)",
    "tip_pct": "decimal(17,2)",
    "tolls_amount": "decimal(10,2)",
    "improvement_surcharge": "decimal(10,2)",
    "congestion_surcharge": "decimal(10,2)",
    "airport_fee": "decimal(10,2)",
    "cbd_congestion_fee": "decimal(10,2)",
    "total_amount": "decimal(10,2)",
    "is_cbd_trip": "boolean",
}
FACT_COLUMNS = tuple(FACT_TYPES)
FACT_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FACT_TYPES.items())


def trip_id() -> Column:
    """Return a valid trip's surrogate key: the MD5 of its key columns, cast to strings and joined with '-'."""
    fields = ", ".join(
        f"coalesce(cast({name} AS string), 'null')" for name in TRIP_KEY_COLUMNS
    )
    return expr(f"md5(concat_ws('-', {fields}))")


def trip_keys(valid_df: DataFrame) -> DataFrame:
    """Return each trip id and the number of valid rows that share it."""
    return (
        valid_df.groupBy(*RIDE_KEY_COLUMNS, "source_file")
        .agg(count("*").alias("source_rows"))
        .select(
            trip_id().alias("trip_id"),
            "taxi_type",
            "source_file",
            "pickup_datetime",
            "source_rows",
        )
    )


def fact_trips(valid_df: DataFrame) -> DataFrame:
    """Deduplicate valid staged rows into one fact row per trip.

    The result has `FACT_COLUMNS`, `source_file` and the partition columns `pickup_month` and `file_key`.
    Ids and metrics are derived after the shuffle, and only if the query uses them.
    """
    deduped_df = _deduplicate_trips(valid_df, [*RIDE_KEY_COLUMNS, "source_file"])
    keyed_df = deduped_df.withColumns({"trip_id": trip_id(), "file_key": file_key()})
    return _with_derived_columns(keyed_df).select(
        *FACT_COLUMNS, "source_file", "pickup_month", "file_key"
    )


def repartition_by_pickup_time(raw_df: DataFrame) -> DataFrame:
    """Range-partition raw rows by pickup time in preparation for writing the fact table.

    This co-locates a trip's duplicates and limits each partition to a few months and files. One shuffle then
    serves both `fact_trips` and the partitioned write, and the long id strings are never shuffled.
    """
    return raw_df.repartitionByRange(
        "pickup_datetime", "dropoff_datetime", "pu_location_id", "do_location_id"
    )


def dedup_sort_key(columns: Sequence[str] = _DETAIL_COLUMNS) -> Column:
    """Return a struct sort key whose minimum identifies the row to keep among a trip's duplicates.

    Structs sort nulls first, so inverting the values gives a descending, nulls-first order.
    """
    return expr(
        f"struct({', '.join(f'{_sort_inversion_operator(name)}{name} AS {name}' for name in columns)})"
    )


def unpack_dedup_sort_key(
    sort_key_column: str, columns: Sequence[str] = _DETAIL_COLUMNS
) -> list[Column]:
    """Recover the original values from a column holding a `dedup_sort_key` struct."""
    return [
        expr(f"{_sort_inversion_operator(name)}{sort_key_column}.{name} AS {name}")
        for name in columns
    ]


def _deduplicate_trips(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with the detail columns of the row with the lowest `dedup_sort_key`.

    This uses an aggregate rather than a window, so partial aggregation collapses any number of duplicates
    before the shuffle. Payment columns are a prefix of the sort key and can be resolved independently: when a
    query uses no fee columns, or no detail columns, Spark prunes the unused aggregate and never reads its columns.
    """
    deduped_df = df.groupBy(*keys).agg(
        F.min(dedup_sort_key(_PAYMENT_COLUMNS)).alias("payment"),
        F.min(dedup_sort_key()).alias("fees"),
    )
    return deduped_df.select(
        *keys,
        *unpack_dedup_sort_key("payment", _PAYMENT_COLUMNS),
        *unpack_dedup_sort_key("fees", _FEE_COLUMNS),
    )


def _sort_inversion_operator(column: str) -> str:
    """Return a self-inverse operator that reverses a column's sort order. Integers use `~`, as `-` could overflow."""
    _, staged_type = TRIP_COLUMNS[column]
    return "~" if staged_type == "int" else "-"


def _with_derived_columns(trips_df: DataFrame) -> DataFrame:
    return with_trip_metrics(trips_df).withColumns(
        {
            "pickup_date": expr("cast(pickup_datetime AS date)"),
            "pickup_hour": hour("pickup_datetime"),
            "pickup_month": month_start("pickup_datetime"),
        }
    )
