"""Reader for the zone seed, a manually maintained CSV file with quoted fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from curbside.errors import SourceSchemaError

_SEED_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"

# RFC 4180: embedded quotes are doubled, and quoted fields may contain line breaks.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
}


def read_zone_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the seed as a zone lookup, failing on a wrong header or malformed row. Empty strings become null.

    Files containing a NUL character are rejected, because the CSV reader would silently drop the character.
    """
    if not spark.read.text(path).filter(col("value").contains("\0")).isEmpty():
        raise SourceSchemaError(f"The zone list {path} contains a NUL character")
    seed_df = spark.read.csv(
        path, _SEED_SCHEMA, lineSep=_detect_line_separator(spark, path), **_CSV_OPTIONS
    )
    string_columns = [
        nullif(name, lit("")).alias(name.lower())
        for name in ("Borough", "Zone", "service_zone")
    ]
    return seed_df.select(col("LocationID").alias("locationid"), *string_columns)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. Spark's auto-detection would also rewrite line breaks in quoted fields."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"
