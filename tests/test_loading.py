"""Tests for loading landing files and the zone seed from disk."""

import math

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from curbside.errors import DataCheckError, MissingMonthError, SourceSchemaError
from curbside.fleets import GREEN, YELLOW
from curbside.plans.loading import load_raw, build_load_report, profile_landing
from curbside.plans.publishing import load_zones
from curbside.queries.loading import preview_source_files
from curbside.sources.landing import FolderLanding
from curbside.sources.zone_seed import read_zone_seed
from tests.builders import (
    write_landing_file,
    make_source_table,
    make_trip,
    write_dataset,
)
from tests.compare import assert_same_rows


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing [new]"


def load(warehouse, root, **options):
    return load_raw(warehouse, FolderLanding(warehouse.spark, str(root)), **options)


def stored_counts(warehouse):
    rows = warehouse.raw_rows().groupBy("source_file").count().collect()
    return {
        name.removesuffix(".parquet").replace("_tripdata_", " "): count
        for name, count in rows
    }


def test_reload_replaces_only_rows_from_reloaded_file(warehouse, root):
    write_landing_file(root, YELLOW, "2025-03", [make_trip()] * 3)
    write_landing_file(root, YELLOW, "2025-04", [make_trip()] * 2)
    write_landing_file(root, GREEN, "2025-03", [make_trip(fleet="green")])
    load(warehouse, root)
    load(warehouse, root)
    assert stored_counts(warehouse) == {
        "yellow 2025-03": 3,
        "yellow 2025-04": 2,
        "green 2025-03": 1,
    }
    files_before = set(warehouse.raw_rows().inputFiles())

    write_landing_file(root, YELLOW, "2025-03", [make_trip()])
    load(warehouse, root, fleets=[YELLOW], month="2025-03")
    assert stored_counts(warehouse) == {
        "yellow 2025-03": 1,
        "yellow 2025-04": 2,
        "green 2025-03": 1,
    }

    write_landing_file(root, YELLOW, "2025-03", [])
    load(warehouse, root, fleets=[YELLOW], month="2025-03")
    assert stored_counts(warehouse) == {"yellow 2025-04": 2, "green 2025-03": 1}
    assert set(warehouse.raw_rows().inputFiles()) < files_before


def test_load_tolerates_reordered_retyped_and_extra_columns(warehouse, root):
    base_table = make_source_table(
        YELLOW,
        [make_trip(fare_amount=math.nan, store_and_fwd_flag="", passenger_count=2.0)],
    )
    type_overrides = {
        "VendorID": pa.int32(),
        "passenger_count": pa.int64(),
        "tpep_pickup_datetime": pa.timestamp("ms"),
    }
    cast_table = base_table.cast(
        pa.schema(
            {
                field.name: type_overrides.get(field.name, field.type)
                for field in base_table.schema
            }
        )
    )
    write_landing_file(root, YELLOW, "2025-03", base_table)
    write_landing_file(
        root,
        YELLOW,
        "2025-04",
        cast_table.select(cast_table.column_names[::-1]).append_column(
            "remark", [["new"]]
        ),
    )
    load(warehouse, root)
    march_row, april_row = (
        warehouse.raw_rows().drop("source_file", "file_key", "loaded_at").collect()
    )
    assert march_row == april_row
    assert (
        march_row.passenger_count,
        march_row.fare_amount,
        march_row.store_and_fwd_flag,
    ) == (2.0, None, None)


@pytest.mark.parametrize("month", ["a b+c%20", "[1]{2}*?", "x=1"])
def test_special_characters_in_file_names_are_preserved(warehouse, root, month):
    write_landing_file(root, YELLOW, month, [make_trip()])
    write_landing_file(root, YELLOW, "other", [make_trip()])
    load(warehouse, root, month=month)
    assert stored_counts(warehouse) == {f"yellow {month}": 1}


def test_landing_path_supports_fleet_placeholder(warehouse, root):
    write_landing_file(root, YELLOW, "2025-03", [make_trip()]).parent.rename(
        root / "yellow_cabs"
    )
    load(warehouse, root / "{fleet}_cabs")
    assert stored_counts(warehouse) == {"yellow 2025-03": 1}


def test_invalid_files_are_rejected_and_existing_rows_preserved(
    warehouse, root, caplog
):
    write_landing_file(root, YELLOW, "2025-03", [make_trip()])
    load(warehouse, root)
    write_landing_file(
        root,
        YELLOW,
        "2025-03",
        make_source_table(YELLOW, [make_trip()] * 5).rename_columns(
            {"Airport_fee": "airport_fee"}
        ),
    )
    # Simulate a corrupt Parquet file.
    write_landing_file(root, YELLOW, "2025-04", []).write_text("not parquet")
    write_landing_file(root, YELLOW, "2025-05", [make_trip()] * 2)

    with pytest.raises(SourceSchemaError, match="lacks Airport_fee"):
        load(warehouse, root, strict=True)
    assert stored_counts(warehouse) == {"yellow 2025-03": 1}

    report_df = build_load_report(warehouse, load(warehouse, root)).orderBy(
        "source_file"
    )
    assert report_df.select("status", "stored_rows").collect() == [
        ("refused", 1),
        ("refused", 0),
        ("loaded", 2),
    ]
    assert "yellow_tripdata_2025-03.parquet lacks Airport_fee" in caplog.text


def test_missing_month_raises_without_blocking_other_fleet(warehouse, root):
    write_landing_file(root, YELLOW, "2025-03", [make_trip()])
    selection = load(warehouse, root, month="2025-03")
    assert stored_counts(warehouse) == {"yellow 2025-03": 1}
    with pytest.raises(MissingMonthError, match="No green file for 2025-03"):
        selection.raise_for_absence()


def test_profile_handles_valid_and_invalid_files(spark, root):
    write_landing_file(
        root,
        YELLOW,
        "2025-03",
        [make_trip(f"2025-03-{day:02d} 08:00") for day in range(9, 0, -1)],
    )
    write_landing_file(root, GREEN, "old", pa.table({"remark": ["a", "b"]}))
    profile = profile_landing(FolderLanding(spark, str(root)))
    invalid_file, valid_file = profile.files.orderBy("taxi_type").collect()
    assert invalid_file[2:] == (2, 1, ["remark"], ["string"])
    assert (valid_file.row_count, valid_file.column_names) == (
        9,
        list(YELLOW.file_columns),
    )
    preview_rows = (
        profile.previews.filter("taxi_type = 'yellow'").orderBy("preview_row").collect()
    )
    assert [row.pickup_datetime.day for row in preview_rows] == [9, 8, 7, 6, 5]


def test_preview_returns_raw_rows_from_listed_files(spark, tmp_path):
    dirty_trip = make_trip(
        fleet="green", fare_amount=float("nan"), store_and_fwd_flag="", tip_amount=0.125
    )
    trips = [
        *(make_trip(vendorid=vendor_id) for vendor_id in range(9)),
        dirty_trip,
        dirty_trip,
        make_trip(file_month="unlisted"),
    ]
    names = [
        "yellow/yellow_tripdata_2025-03",
        "green/green_tripdata_2025-03",
        "green/green_tripdata_2025-04",
    ]
    listing = [{"file_path": f"{name}.parquet", "file_columns": None} for name in names]
    rows = preview_source_files(
        spark, write_dataset(tmp_path, trips, listing=listing)
    ).collect()

    expected = [("yellow", row_number, 9) for row_number in range(1, 6)] + [
        ("green", 1, 2),
        ("green", 2, 2),
    ]
    assert_same_rows(
        [(row.taxi_type, row.preview_row, row.row_count) for row in rows], expected
    )
    assert len({row.vendor_id for row in rows if row.taxi_type == "yellow"}) == 5
    green_row = next(row for row in rows if row.taxi_type == "green")
    assert (
        str(green_row.fare_amount),
        green_row.store_and_fwd_flag,
        green_row.tip_amount,
    ) == ("nan", "", 0.125)


def write_and_read_seed(
    spark,
    tmp_path,
    *lines,
    header="LocationID,Borough,Zone,service_zone",
    line_end="\r\n",
):
    path = tmp_path / f"zones-{len(list(tmp_path.iterdir()))}.csv"
    path.write_bytes("".join(line + line_end for line in (header, *lines)).encode())
    return read_zone_seed(spark, str(path))


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_zone_seed_preserves_special_characters(spark, warehouse, tmp_path, line_end):
    lookup_df = write_and_read_seed(
        spark,
        tmp_path,
        '1,"n/a"," A ""b"", c\\","x\r\ny"',
        '2,"Île","",',
        line_end=line_end,
    )
    for _ in range(2):
        load_zones(warehouse, lookup_df)
        assert_same_rows(
            warehouse.zones.read(),
            [(1, "n/a", ' A "b", c\\', "x\r\ny"), (2, "Île", None, None)],
        )


@pytest.mark.parametrize("second_id", ["1", ""])
def test_zone_seed_with_duplicate_or_null_id_leaves_table_unchanged(
    spark, warehouse, tmp_path, second_id
):
    load_zones(warehouse, write_and_read_seed(spark, tmp_path, "7,a,b,c"))
    with pytest.raises(DataCheckError):
        load_zones(
            warehouse,
            write_and_read_seed(spark, tmp_path, "1,a,b,c", f"{second_id},d,e,f"),
        )
    assert_same_rows(warehouse.zones.read(), [(7, "a", "b", "c")])


def test_zone_seed_with_nul_character_is_rejected(spark, tmp_path):
    with pytest.raises(SourceSchemaError, match="NUL"):
        write_and_read_seed(spark, tmp_path, '1,"y\0",b,c')


def test_zone_seed_with_mismatched_header_leaves_table_unchanged(
    spark, warehouse, tmp_path
):
    load_zones(warehouse, write_and_read_seed(spark, tmp_path, "7,a,b,c"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_zones(
            warehouse,
            write_and_read_seed(
                spark,
                tmp_path,
                "1,a,b,c",
                header="LocationID,Zone,Borough,service_zone",
            ),
        )
    assert_same_rows(warehouse.zones.read(), [(7, "a", "b", "c")])
