"""The zone and date dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    lit,
    month,
    weekofyear,
    year,
)

from curbside.functions.calendar import weekday_from_sunday


def build_dim_zone(zone_lookup_df: DataFrame) -> DataFrame:
    """Build the zone dimension with one row per taxi zone, including placeholder zones."""
    return zone_lookup_df.select(
        col("locationid").alias("location_id"), "borough", "zone", "service_zone"
    )


def build_dim_date(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build the date dimension for an inclusive date range. Weekdays start at Sunday = 0; weeks are ISO weeks."""
    offsets_df = spark.range((end_date - start_date).days + 1, numPartitions=1)
    weekday = weekday_from_sunday("date_day")
    return offsets_df.select(
        date_add(lit(start_date), col("id").cast("int")).alias("date_day")
    ).withColumns(
        {
            "year": year("date_day"),
            "month": month("date_day"),
            "month_name": date_format("date_day", "MMMM"),
            "day_of_month": dayofmonth("date_day"),
            "day_of_week": weekday,
            "is_weekend": weekday.isin(0, 6),
            "week_of_year": weekofyear("date_day"),
        }
    )


def join_zones(
    df: DataFrame, zones_df: DataFrame, join_key: str, how: str = "left", **columns: str
) -> DataFrame:
    """Join zone attributes on `join_key`. For example, `pu_borough="borough"` adds `borough` as `pu_borough`.

    There is no broadcast hint because the zone table has no size limit. Spark broadcasts it when its measured
    size is below the session's threshold and shuffles it otherwise. Callers pre-aggregate by zone
    where possible, so high-volume zones do not skew the join.
    """
    attributes = [col(source).alias(name) for name, source in columns.items()]
    return df.join(
        zones_df.select(col("location_id").alias(join_key), *attributes), join_key, how
    )
