"""End-to-end tests for the CLI commands."""

import pytest

from curbside.cli import main
from curbside.fleets import GREEN, YELLOW
from curbside.session import TUNING_DEFAULTS, build_session
from tests.builders import write_landing_file, make_source_table, make_trip


def test_pipeline_from_landing_files_to_corrected_report(
    spark, warehouse, tmp_path, capsys
):
    root = tmp_path / "landing"
    seed = tmp_path / "zones.csv"
    output = tmp_path / "output"
    seed.write_text(
        "LocationID,Borough,Zone,service_zone\n1,Northbank,Mill Quay,Core\n"
    )
    write_landing_file(root, YELLOW, "2025-03", [make_trip("2025-03-20 10:00")])
    write_landing_file(root, GREEN, "2025-03", [make_trip(fleet="green")])
    landing_args = ["--landing", str(root)]
    zone_args = ["--zones", str(seed)]
    output_args = ["--output", str(output)]

    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.fact.folder.uri], spark)

    assert run_cli("refresh", "2025-03", *landing_args, *zone_args) == 0
    assert run_cli("load", "--month", "2025-04", *landing_args) == 1

    late_unknown_zone_trip = make_trip("2025-03-01 10:00", pulocationid=77)
    write_landing_file(
        root, YELLOW, "2025-03", [make_trip("2025-03-20 10:00"), late_unknown_zone_trip]
    )
    assert (
        run_cli("load", "--fleet", "yellow", "--month", "2025-03", *landing_args) == 0
    )
    assert run_cli("correct") == 0
    assert (
        run_cli(
            "sql",
            "SELECT 'trips: ' || count(*) FROM fact_trips JOIN dim_date ON date_day = pickup_date",
        )
        == 0
    )
    assert "trips: 3" in capsys.readouterr().out
    assert run_cli("check", *zone_args) == 1

    assert (
        run_cli("report", *output_args)
        == run_cli("dashboard", *output_args)
        == run_cli("analyse", "revenue_components", *output_args)
        == 0
    )
    assert len(list(output.iterdir())) == 16
    shares = spark.read.parquet(str(output / "market_share")).collect()
    assert {row.taxi_type: row.trips for row in shares} == {"yellow": 2, "green": 1}


@pytest.fixture
def seed(tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        "LocationID,Borough,Zone,service_zone\n1,Northbank,Mill Quay,Core\n"
    )
    return str(path)


@pytest.mark.parametrize(
    "command",
    ["check", "report", "dashboard", "analyse zone_flow_rank", "train tip", "sql SET"],
)
def test_read_commands_fail_on_missing_warehouse(
    spark, tmp_path, seed, caplog, command
):
    options = (
        ["--zones", seed]
        if command == "check"
        else ["--output", str(tmp_path / "output")]
    )
    assert (
        main(
            [*command.split(), *options, "--warehouse", str(tmp_path / "absent")], spark
        )
        == 1
    )
    assert "has no fact_trips" in caplog.text


def test_backfill_continues_after_rejected_file_and_exits_nonzero(
    spark, warehouse, tmp_path, seed, caplog
):
    for month in ("2025-03", "2025-04"):
        write_landing_file(tmp_path, YELLOW, month, [make_trip(f"{month}-04 10:00")])
    write_landing_file(
        tmp_path,
        GREEN,
        "2025-03",
        make_source_table(GREEN, [make_trip(fleet="green")]).drop_columns("VendorID"),
    )
    write_landing_file(tmp_path, GREEN, "2025-04", [])
    options = [
        "--landing",
        str(tmp_path),
        "--zones",
        seed,
        "--warehouse",
        warehouse.fact.folder.uri,
    ]
    assert (
        main(
            ["backfill", "2025-03", "2025-04", "--accept-empty-files", *options], spark
        )
        == 1
    )
    assert "lacks VendorID" in caplog.records[-1].message
    assert warehouse.require_published().fact.read().count() == 2


def test_query_prints_and_writes_result(spark, sample_dir, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "market_share",
                "--tables",
                sample_dir,
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert "yellow" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "market_share")).count() == 2


def test_train_fails_fast_on_non_empty_output_dir(spark, tmp_path, caplog):
    (tmp_path / "linear.json").write_text("{}")
    assert (
        main(
            [
                "train",
                "fare",
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 1
    )
    assert "is not empty" in caplog.text


def test_malformed_month_is_usage_error(spark, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "refresh",
                "2025-13",
                "--warehouse",
                "w",
                "--landing",
                "l",
                "--zones",
                "z",
            ],
            spark,
        )
    assert "not a month" in capsys.readouterr().err


def test_tuning_defaults_do_not_override_existing_config(spark):
    config_key = "spark.sql.files.maxPartitionBytes"
    assert spark.conf.get(config_key) == TUNING_DEFAULTS[config_key]
    spark.conf.set(config_key, "64m")
    try:
        assert build_session().conf.get(config_key) == "64m"
    finally:
        spark.conf.set(config_key, TUNING_DEFAULTS[config_key])
