"""Tests for the monthly schedule with reissued landing files, using hand-calculated results and a pure Python replay."""

from datetime import datetime

import pyarrow.parquet as pq

from curbside.fleets import FLEETS, GREEN, YELLOW
from curbside.queries.warehouse import run_landing_schedule
from tests.builders import file_columns, make_reissue, make_trip, write_dataset
from tests.compare import assert_same_rows, connect, sql_records


def test_schedule_rejects_invalid_months_and_publishes_their_valid_files_later(
    spark, tmp_path
):
    fleet_months = [
        (fleet, f"2025-0{month_number}")
        for fleet in (YELLOW, GREEN)
        for month_number in (1, 2, 3)
    ] + [(YELLOW, "2025-04")]
    listing = [
        {
            "file_path": f"{fleet.name}/{fleet.name}_tripdata_{month}.parquet",
            "file_columns": file_columns(fleet),
        }
        for fleet, month in [*fleet_months, (YELLOW, "2025-05")]
    ]
    reissues = [
        make_reissue(1, GREEN, "2025-02"),
        make_reissue(
            2, GREEN, "2025-02", file_columns=file_columns(GREEN, without=["VendorID"])
        ),
        make_reissue(3, GREEN, "2025-03"),
        make_reissue(4, GREEN, "2025-05"),
    ]
    trips = [
        make_trip(f"{month}-10 08:00", fleet=fleet.name)
        for fleet, month in fleet_months
    ]
    trips += [
        make_trip("2025-01-11 08:00", pulocationid=None),
        make_trip("2025-01-05 08:00", file_month="2025-03"),
    ]
    trips += [
        make_trip(
            "2025-05-10 08:00", fleet="green", pulocationid=77, reissue_id=reissue_id
        )
        for reissue_id in (1, 2, 4)
    ]

    runs_df = run_landing_schedule(
        spark, write_dataset(tmp_path, trips, reissues=reissues, listing=listing)
    )
    assert_same_rows(
        runs_df,
        [
            ("2025-01", "built", 3, 2, 1, 2, 2, 3, 1),
            ("2025-02", "refused", 4, 2, 1, 2, 2, 3, None),
            ("2025-03", "built", 6, 4, 1, 4, 4, 6, 1),
            ("2025-04", "missing_file", 7, 4, 1, 4, 4, 6, None),
            ("2025-05", "built", 8, 6, 1, 6, 6, 8, 2),
            *(
                (f"2025-{month_number:02d}", "missing_file", 8, 6, 1, 6, 6, 8, None)
                for month_number in range(6, 13)
            ),
        ],
    )


def write_latest_versions(data_dir, output_dir):
    """Write the trips from each file's latest version and return the file schemas, keyed by fleet and file name."""
    file_schemas = {
        (row["taxi_type"], row["source_file"]): row["file_columns"]
        for row in sql_records(data_dir, "trip_files")
    }
    with connect(data_dir) as connection:
        connection.sql("""
            SELECT DISTINCT ON (taxi_type, source_file) * FROM file_reissues ORDER BY arrived_at DESC, reissue_id DESC
        """).create_view("editions")
        for fleet in FLEETS:
            rows = connection.sql(f"""
                WITH last AS (SELECT source_file, reissue_id FROM editions WHERE taxi_type = '{fleet.name}')
                SELECT * FROM {fleet.name}_trips ANTI JOIN last USING (source_file)
                UNION ALL BY NAME
                SELECT * EXCLUDE (reissue_id) FROM {fleet.name}_reissues JOIN last USING (reissue_id)
            """)
            pq.write_table(
                rows.to_arrow_table(), output_dir / f"{fleet.name}_trips.parquet"
            )
        reissued_files = connection.sql(
            "SELECT taxi_type, source_file, file_columns FROM editions"
        ).fetchall()
    return file_schemas | {
        (fleet, name): columns for fleet, name, columns in reissued_files
    }


def replay_schedule(data_dir, work_dir):
    file_schemas = write_latest_versions(data_dir, work_dir)
    flagged_rows = sql_records(work_dir, "judged_trips")
    clean_rows = sql_records(work_dir, "clean_trips")
    zone_ids = set(
        pq.read_table(f"{data_dir}/zone_lookup.parquet")["locationid"].to_pylist()
    )
    required_columns = {fleet.name: set(fleet.file_columns) for fleet in FLEETS}
    loaded_files, fact_rows, audited_rows = set(), [], []
    for month in (f"2025-{month_number:02d}" for month_number in range(1, 13)):
        month_files = {
            key
            for key in file_schemas
            if key[0] in required_columns
            and key[1].removesuffix(".parquet").split("_")[-1] == month
        }
        valid_files = {
            key
            for key in month_files
            if required_columns[key[0]]
            <= {field["col_name"] for field in file_schemas[key] or [] if field}
        }
        status = (
            "refused"
            if valid_files != month_files
            else (
                "built"
                if len({fleet for fleet, _ in month_files}) == 2
                else "missing_file"
            )
        )
        loaded_files |= valid_files
        raw_rows = [
            row
            for row in flagged_rows
            if (row["taxi_type"], row["source_file"]) in loaded_files
        ]
        candidate_rows = [
            row
            for row in clean_rows
            if (row["taxi_type"], row["source_file"]) in loaded_files
        ]
        failure_count = None
        if status == "built":
            watermark = max(
                (row["pickup_datetime"] for row in fact_rows), default=datetime.min
            )
            fact_rows, audited_rows = (
                fact_rows
                + [row for row in candidate_rows if row["pickup_datetime"] > watermark],
                raw_rows,
            )
            failure_count = sum(
                row[name] is None
                for row in raw_rows
                for name in ("pickup_datetime", "pu_location_id")
            )
            failure_count += sum(
                row["pu_location_id"] not in zone_ids for row in fact_rows
            )
        rejected_count = sum(not row["is_valid_trip"] for row in audited_rows)
        yield month, status, len(raw_rows), len(fact_rows), rejected_count, len(
            fact_rows
        ), len(fact_rows), len(audited_rows), failure_count


def test_schedule_matches_python_replay(spark, data_dir, tmp_path):
    assert_same_rows(
        run_landing_schedule(spark, data_dir), replay_schedule(data_dir, tmp_path)
    )
