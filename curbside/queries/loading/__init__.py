"""Queries that inspect the landing area and load its files into the raw tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from curbside.execution import create_local_dataframe
from curbside.functions.numeric import money_total
from curbside.operators import catalog
from curbside.operators.catalog import FILE_KEY_COLUMNS
from curbside.operators.staging import TRIP_COLUMNS, staged_trips
from curbside.plans import loading
from curbside.plans.corrections import apply_reissues
from curbside.plans.warehouse import scratch_warehouse
from curbside.sources.dataset import Dataset
from curbside.sources.landing import ListedLanding, TableLanding
from curbside.sources.scratch import materialize, new_scratch_path
from curbside.sources.table import publish

log = logging.getLogger(__name__)


def discover_files(
    spark: SparkSession, data_dir: str, month: str = "2025-07"
) -> DataFrame:
    """List each fleet's trip files and their months in load order, flagging the requested month."""
    landing = ListedLanding(Dataset(spark, data_dir))
    loading.select_files(loading.list_files(landing), month=month).log_problems()
    return catalog.with_load_order(landing.files(), month)


def check_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip file's missing and unexpected columns to detect schema drift before loading."""
    checked_df = catalog.with_schema_check(
        ListedLanding(Dataset(spark, data_dir)).files()
    )
    return checked_df.drop("file_columns")


def profile_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip file's row count, column names and types, and write previews to a scratch directory."""
    profile = loading.profile_landing(ListedLanding(Dataset(spark, data_dir)))
    output_dir = new_scratch_path(spark, "landing-profile")
    publish(profile.previews, output_dir, "previews")
    log.info("Wrote a preview of each file to %s", output_dir)
    return profile.files


def preview_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five unmodified rows from each trip file, with the file's total row count."""
    return loading.profile_landing(ListedLanding(Dataset(spark, data_dir))).previews


def load_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid files for both fleets and return a per-file load report."""
    warehouse = scratch_warehouse(spark)
    selection = loading.load_raw(warehouse, ListedLanding(Dataset(spark, data_dir)))
    return loading.build_load_report(warehouse, selection)


def load_raw_month(
    spark: SparkSession, data_dir: str, month: str = "2025-03"
) -> DataFrame:
    """Load one month for both fleets twice to simulate a retry, and return the stored rows."""
    warehouse = scratch_warehouse(spark)
    landing = TableLanding(Dataset(spark, data_dir))
    for _ in range(2):
        loading.load_raw(warehouse, landing, month=month, strict=True)
    return warehouse.raw_rows().select(*TRIP_COLUMNS)


def reload_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply reissued files to the loaded raw tables and compare per-file row counts before and after."""
    warehouse = scratch_warehouse(spark)
    dataset = Dataset(spark, data_dir)
    loading.load_raw(warehouse, TableLanding(dataset), strict=True)
    row_counts_df = (
        warehouse.raw_rows()
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(count("*").alias("rows_before"))
    )
    before_df = materialize(row_counts_df, "rows-before-reissues")

    versions_df = create_local_dataframe(
        spark,
        [
            (
                version.taxi_type,
                version.source_file,
                version.reissue_id,
                version.refused_reissues,
            )
            for version in apply_reissues(warehouse, dataset)
        ],
        "taxi_type string, source_file string, reissue_id bigint, refused_reissues bigint",
    )
    after_df = (
        staged_trips(warehouse.raw_rows())
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            count("*").alias("rows_after"), money_total("tip_amount").alias("tip_total")
        )
    )
    report_df = versions_df.join(before_df, FILE_KEY_COLUMNS, "full").join(
        after_df, FILE_KEY_COLUMNS, "left"
    )
    return report_df.fillna(
        0, ["refused_reissues", "rows_before", "rows_after", "tip_total"]
    )
