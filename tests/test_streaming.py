"""Tests that streaming results match batch results across micro-batches, restarts and replays."""

import os
import random
from pathlib import Path

import pytest

from curbside.operators.audits import quality_gate_outcomes, raw_file_summary
from curbside.queries.statements import statement
from curbside.queries.streams import stream_fare_scoring
from curbside.sources.dataset import Dataset
from curbside.streaming.base import StreamSettings
from curbside.streaming.demand import HourlyDemand, WeeklyBoroughDemand
from curbside.streaming.fact import FactUpsert
from curbside.streaming.fares import FareAlerts, FareScoring
from curbside.streaming.ingest import QualityGate, RawIngest
from tests.builders import add_trips, make_trip, write_dataset
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_rows import generate_edge_case_trips

RESULTS = {
    "stream_raw_ingest": (RawIngest, lambda job: raw_file_summary(job.raw_rows())),
    "stream_quality_gate": (
        QualityGate,
        lambda job: quality_gate_outcomes(job.accepted.read(), job.rejected.read()),
    ),
    "fact_trips": (FactUpsert, lambda job: job.fact.content()),
    "stream_hourly_demand": (HourlyDemand, lambda job: job.totals.content()),
    "stream_weekly_borough_demand": (
        WeeklyBoroughDemand,
        lambda job: job.totals.content(),
    ),
}


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_in_batches(spark, job_cls, tmp_path, first_batch, *later_batches):
    """Stream the first batch, restart to process the rest as one micro-batch each, then replay the last one."""
    dataset = Dataset(spark, write_dataset(tmp_path / "tables", first_batch))
    output_dir = tmp_path / "output"
    settings = StreamSettings(max_files_per_batch=1)
    job_cls(dataset, str(output_dir), settings).run()
    for batch in later_batches:
        add_trips(tmp_path / "tables", batch)
    job_cls(dataset, str(output_dir), settings).run()
    delete_last_commits(output_dir)
    return job_cls(dataset, str(output_dir), settings).run()


@pytest.mark.parametrize("name", RESULTS)
def test_streaming_result_matches_batch_sql(spark, tmp_path, name):
    job_cls, get_result = RESULTS[name]
    trips = generate_edge_case_trips(random.Random(11), 60)
    job = run_in_batches(
        spark, job_cls, tmp_path, trips[0::3], trips[1::3], trips[2::3]
    )
    assert_matches_sql(get_result(job), statement(name), job.dataset.folder)


def test_replay_restores_partition_lost_during_swap(spark, tmp_path):
    first = [make_trip(vendorid=1), make_trip(vendorid=2)]
    second = [make_trip(vendorid=2, tip_amount=5.0), make_trip(vendorid=3)]
    job = run_in_batches(spark, FactUpsert, tmp_path, first, second)
    job.fact.overwrite(job.fact.read_partitions([]))
    delete_last_commits(tmp_path / "output")
    assert_same_rows(
        job.run().fact.read().select("vendor_id", "tip_amount"),
        [(1, 2), (2, 5), (3, 2)],
    )


def test_new_trips_and_lower_ranked_duplicates_do_not_rewrite_files(spark, tmp_path):
    job = FactUpsert(
        Dataset(spark, write_dataset(tmp_path / "tables", [make_trip()])),
        str(tmp_path / "output"),
    ).run()
    original_files = set(job.fact.read().inputFiles())
    add_trips(
        tmp_path / "tables",
        [make_trip(), make_trip(tip_amount=1.0), make_trip(vendorid=2)],
    )
    assert original_files < set(job.run().fact.read().inputFiles())
    assert_same_rows(
        job.fact.read().select("vendor_id", "tip_amount"), [(1, 2), (2, 2)]
    )


@pytest.mark.parametrize(
    "name", ["fact_trips", "stream_hourly_demand", "stream_weekly_borough_demand"]
)
def test_late_batch_does_not_read_or_rewrite_other_partitions(spark, tmp_path, name):
    job_cls, get_result = RESULTS[name]
    dataset = Dataset(
        spark, write_dataset(tmp_path / "tables", [make_trip("2025-03-01 10:00")])
    )
    output_dir = tmp_path / "output"
    for day in (20, 21, 22):
        add_trips(tmp_path / "tables", [make_trip(f"2025-03-{day} 10:00")])
    job = job_cls(dataset, str(output_dir), StreamSettings(max_files_per_batch=1)).run()

    # Temporarily corrupt the other daily partitions so the job fails if it reads any of them.
    original_contents = {
        file: file.read_bytes()
        for file in output_dir.glob("*/*_day=2025-03-2?/**/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    add_trips(
        tmp_path / "tables",
        [make_trip("2025-03-01 10:00", tip_amount=7.0), make_trip("2025-03-01 10:30")],
    )
    job.run()

    assert len(original_contents) >= 3 and all(
        file.read_bytes() == b"not Parquet" for file in original_contents
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert_matches_sql(get_result(job), statement(name), dataset.folder)


def test_new_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    job = RawIngest(
        Dataset(spark, write_dataset(tmp_path / "tables", [make_trip()])),
        str(tmp_path / "output"),
    ).run()
    add_trips(tmp_path / "tables", [make_trip()])
    os.utime(
        tmp_path / "tables/yellow_trips.parquet/part-001.parquet",
        (1_000_000, 1_000_000),
    )
    assert job.run().raw_rows().count() == 2


HISTORY = [
    make_trip(vendorid=n, fare_amount=9.0 + n % 3, passenger_count=1.0 + n % 3)
    for n in range(20)
]


def test_alerts_are_deduplicated_within_and_across_batches(spark, tmp_path):
    high_fare = make_trip("2025-11-01 00:00", fare_amount=90.0)
    low_fare = make_trip("2025-12-01 00:00", fare_amount=1.0)
    normal_fare = make_trip("2025-11-02 00:00")
    job = run_in_batches(
        spark,
        FareAlerts,
        tmp_path,
        [*HISTORY, high_fare, high_fare],
        [normal_fare],
        [high_fare, low_fare],
    )
    alerts_df = job.alerts()
    assert alerts_df.count() == 2
    assert_matches_sql(alerts_df, statement("stream_fare_alerts"), job.dataset.folder)


def test_alerts_are_deferred_until_fleet_history_is_available(spark, tmp_path):
    high_fare_trips = [
        make_trip("2025-11-01 00:00", fleet=fleet, fare_amount=90.0)
        for fleet in ("yellow", "green")
    ]
    dataset = Dataset(spark, write_dataset(tmp_path / "tables", high_fare_trips))
    job = FareAlerts(dataset, str(tmp_path / "output"))
    assert job.run().alerts().count() == 0
    add_trips(tmp_path / "tables", HISTORY)
    assert_same_rows(job.run().alerts().select("taxi_type"), [("yellow",)])
    add_trips(tmp_path / "tables", [row | {"fleet": "green"} for row in HISTORY])
    assert_same_rows(job.run().alerts().select("taxi_type"), [("yellow",), ("green",)])


def test_higher_ranked_duplicate_replaces_earlier_prediction(spark, tmp_path):
    original_trip = make_trip("2025-11-03 10:00", tip_amount=1.0)
    higher_ranked_trip = original_trip | {"tip_amount": 5.0, "passenger_count": 3.0}
    job = run_in_batches(
        spark,
        FareScoring,
        tmp_path,
        [*HISTORY, original_trip],
        [higher_ranked_trip],
        [original_trip],
    )
    (daily_metrics,) = job.daily_error().collect()
    assert (daily_metrics.trips, daily_metrics.avg_predicted_fare) == (
        1,
        pytest.approx(11.0),
    )
    assert_same_rows([daily_metrics], stream_fare_scoring(spark, job.dataset.folder))


def test_restart_reuses_saved_model(spark, tmp_path):
    late_history = [make_trip(vendorid=100 + n, fare_amount=200.0) for n in range(20)]
    job = run_in_batches(
        spark,
        FareScoring,
        tmp_path,
        HISTORY,
        [*late_history, make_trip("2025-11-03 10:00")],
    )
    assert job.scored.read().first().predicted_fare == pytest.approx(9.0)


def test_running_stream_picks_up_new_files(spark, tmp_path):
    dataset = Dataset(
        spark, write_dataset(tmp_path / "tables", [make_trip(vendorid=None)])
    )
    job = HourlyDemand(
        dataset, str(tmp_path / "output"), StreamSettings(interval="200 milliseconds")
    )
    (query,) = job.start()
    try:
        query.processAllAvailable()
        add_trips(
            tmp_path / "tables",
            [make_trip(vendorid=None), make_trip("2025-03-04 10:59", fare_amount=20.0)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.totals.read().select("trip_count", "avg_fare"), [(2, 15.0)])
