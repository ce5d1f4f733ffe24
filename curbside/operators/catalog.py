"""Operators on the source file listing: trip file discovery, schema validation and profiling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    split,
    struct,
    when,
)

from curbside.fleets import FLEET_NAMES, FLEETS
from curbside.functions.files import FILE_SUFFIX, file_month
from curbside.functions.lookup import lookup

FILE_KEY_COLUMNS = ["taxi_type", "source_file"]


def trip_files(listing_df: DataFrame) -> DataFrame:
    """Return the Parquet files directly under a fleet's directory, with their `file_columns`."""
    path_parts = split("file_path", "/")
    return listing_df.filter(
        (size(path_parts) == 2)
        & path_parts[0].isin(*FLEET_NAMES)
        & col("file_path").endswith(FILE_SUFFIX)
    ).select(
        path_parts[0].alias("taxi_type"),
        get(path_parts, 1).alias("source_file"),
        "file_columns",
    )


def with_load_order(files_df: DataFrame, month: str) -> DataFrame:
    """Number each fleet's files in name order, parse the file month and flag the files matching `month`."""
    fleet_window = Window.partitionBy("taxi_type").orderBy("source_file")
    return files_df.select(
        *FILE_KEY_COLUMNS,
        file_month().alias("file_month"),
        row_number().over(fleet_window).alias("load_order"),
        (file_month() == month).alias("is_selected"),
    )


def with_schema_check(files_df: DataFrame) -> DataFrame:
    """Validate `file_columns` against the fleet's schema, adding `missing_columns`, `extra_columns` and `passed`.

    Column names must match exactly. Column order, types and extra columns never fail validation.
    """
    required_columns = lookup(
        col("taxi_type"),
        {fleet.name: lit(list(fleet.file_columns)) for fleet in FLEETS},
    )
    actual_columns = coalesce(array_compact("file_columns.col_name"), array())
    missing_columns = sort_array(array_except(required_columns, actual_columns))
    return files_df.withColumns(
        {
            "missing_columns": missing_columns,
            "extra_columns": sort_array(array_except(actual_columns, required_columns)),
            "passed": size(missing_columns) == 0,
        }
    )


def profile_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file's row count, with its column names and types in schema order."""
    counts_df = records_df.groupBy(*FILE_KEY_COLUMNS).agg(count("*").alias("row_count"))
    return files_df.join(counts_df, FILE_KEY_COLUMNS, "left").select(
        *FILE_KEY_COLUMNS,
        coalesce("row_count", lit(0)).alias("row_count"),
        array_size("file_columns").alias("column_count"),
        col("file_columns.col_name").alias("column_names"),
        col("file_columns.col_type").alias("column_types"),
    )


def preview_files(samples_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Number the sample rows from each file and join the file's total `row_count`."""
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("position")
    value_columns = [
        name for name in samples_df.columns if name not in FILE_KEY_COLUMNS
    ]
    return (
        samples_df.withColumn("position", monotonically_increasing_id())
        .withColumn("preview_row", row_number().over(file_window))
        .join(profiles_df, FILE_KEY_COLUMNS)
        .select(*FILE_KEY_COLUMNS, "preview_row", "row_count", *value_columns)
    )


def get_latest_versions(checked_reissues_df: DataFrame) -> DataFrame:
    """Return each file's latest accepted `reissue_id` (null if none) and its number of rejected reissues.

    A reissue overwrites the entire file, so applying reissues in arrival order leaves only this version.
    """
    sort_key = when(col("passed"), struct("arrived_at", "reissue_id"))
    return checked_reissues_df.groupBy(*FILE_KEY_COLUMNS).agg(
        F.max(sort_key)["reissue_id"].alias("reissue_id"),
        count_if(~col("passed")).alias("refused_reissues"),
    )
