"""Tests that task sizing defaults apply to an externally created SparkSession."""

import pytest

from curbside.plans.warehouse import Warehouse
from curbside.queries.index import all_queries
from curbside.sources.dataset import Dataset

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SORTING_QUERIES = [
    "stream_quality_gate",
    "stream_raw_ingest",
    "load_raw_trips",
    "reload_reissued_files",
    "cbd_share_trend",
    "encode_features",
    "zero_tip_classifier",
    "trip_features",
    "fare_training_set",
    "stream_fact_upsert",
    "tip_training_set",
]


@pytest.fixture
def plain_session(spark):
    session = spark.newSession()
    assert session.conf.get(SPLIT_SIZE_KEY, None) is None
    return session


@pytest.mark.parametrize("name", SORTING_QUERIES)
def test_queries_configure_small_splits_and_concurrent_writers(
    plain_session, empty_dir, name
):
    all_queries()[name](plain_session, empty_dir)
    assert (
        plain_session.conf.get(SPLIT_SIZE_KEY),
        plain_session.conf.get(MAX_WRITERS_KEY),
    ) == ("32m", "8")


def test_warehouse_configures_small_splits(plain_session, tmp_path):
    Warehouse(plain_session, str(tmp_path))
    assert plain_session.conf.get(SPLIT_SIZE_KEY) == "32m"


def test_user_configured_split_size_is_preserved(plain_session, empty_dir):
    plain_session.conf.set(SPLIT_SIZE_KEY, "5m")
    Dataset(plain_session, empty_dir)
    assert (
        plain_session.conf.get(SPLIT_SIZE_KEY),
        plain_session.conf.get(MAX_WRITERS_KEY),
    ) == ("5m", "8")
