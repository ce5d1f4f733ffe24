"""Column expressions derived from trip file names."""

from pyspark.sql import Column
from pyspark.sql.functions import col, left, length, substring_index, when, xxhash64

FILE_SUFFIX = ".parquet"


def file_month() -> Column:
    """Extract the month from `source_file`: the text after the last '_', without the '.parquet' suffix."""
    tail = substring_index("source_file", "_", -1)
    without_suffix = left(tail, length(tail) - len(FILE_SUFFIX))
    return when(col("source_file").endswith(FILE_SUFFIX), without_suffix).otherwise(
        tail
    )


def file_key() -> Column:
    """Hash the fleet and source file name into a storage partition key.

    File names are unsafe as partition directories: they can be empty, too long, or differ only in case or accents.
    """
    return xxhash64("taxi_type", "source_file")
