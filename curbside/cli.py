"""Command-line interface with one subcommand per job, for manual or scheduled runs.

The exit status is 1 if input is rejected, a month or table is missing, or a data check fails, and 0 otherwise.
"""

import argparse
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from curbside.analytics.dashboard import dashboard_extract
from curbside.errors import CurbsideError
from curbside.fleets import FLEET_NAMES, FLEETS
from curbside.models.tasks import SPLIT_DATE
from curbside.operators.scopes import REPORTING_YEAR, Period
from curbside.plans import corrections, loading, monthly, publishing, training
from curbside.plans.analyses import ANALYSES
from curbside.plans.checks import check_warehouse
from curbside.plans.reporting import write_annual_report
from curbside.plans.warehouse import Warehouse
from curbside.queries.index import all_queries
from curbside.session import build_session
from curbside.sources.dataset import Dataset
from curbside.sources.filesystem import Location
from curbside.sources.landing import FolderLanding, Landing, ListedLanding, TableLanding
from curbside.sources.table import publish
from curbside.sources.zone_seed import read_zone_seed
from curbside.streaming.base import StreamSettings
from curbside.streaming.demand import HourlyDemand, WeeklyBoroughDemand
from curbside.streaming.fact import FactUpsert
from curbside.streaming.fares import FareAlerts, FareScoring
from curbside.streaming.ingest import QualityGate, RawIngest

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_STREAMS = {
    "raw": RawIngest,
    "gate": QualityGate,
    "fact": FactUpsert,
    "hourly": HourlyDemand,
    "weekly": WeeklyBoroughDemand,
    "alerts": FareAlerts,
    "scoring": FareScoring,
}

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, in the given session or a new one, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except CurbsideError as error:
        log.error("%s", error)
        return 1
    return 0


def _profile(spark: SparkSession, args: Arguments) -> None:
    """Show each trip file's rows, columns and first rows, without loading it."""
    profile = loading.profile_landing(_get_landing(spark, args))
    _show(profile.files)
    _show(profile.previews)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load one month, or all, into the raw tables. A reloaded file replaces its earlier rows."""
    warehouse = _get_warehouse(spark, args)
    fleets = [fleet for fleet in FLEETS if args.fleet in (fleet.name, "both")]
    selection = loading.load_raw(
        warehouse, _get_landing(spark, args), fleets, args.month, args.strict
    )
    _show(loading.build_load_report(warehouse, selection))
    selection.raise_for_absence()
    selection.raise_for_refusals()


def _zones(spark: SparkSession, args: Arguments) -> None:
    """Replace the zone dimension, and relabel the marts if it has changed."""
    warehouse = _get_warehouse(spark, args)
    publishing.load_zones(warehouse, _read_zone_lookup(spark, args))
    publishing.refresh_marts(warehouse)


def _build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild every published table from the raw tables, with no pickup cutoff."""
    warehouse = _get_warehouse(spark, args)
    publishing.build_warehouse(
        warehouse, warehouse.raw_rows(), _read_zone_lookup(spark, args)
    )
    _show(warehouse.control_totals())


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Run one month: load it, extend the fact, update the other tables and check them."""
    inputs = (
        _get_warehouse(spark, args),
        _get_landing(spark, args),
        _read_zone_lookup(spark, args),
    )
    _report_check_results(
        spark, monthly.run_month(*inputs, args.month, args.accept_empty_files)
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Run a range of months in order, or carry on with one that was stopped."""
    inputs = (
        _get_warehouse(spark, args),
        _get_landing(spark, args),
        _read_zone_lookup(spark, args),
    )
    months = (args.first_month, args.last_month)
    _report_check_results(
        spark,
        monthly.backfill(*inputs, *months, accept_empty_files=args.accept_empty_files),
    )


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Merge reloaded or reissued files into all tables, including their late and withdrawn trips."""
    warehouse = _get_warehouse(spark, args)
    if args.reissues:
        corrections.apply_reissues(warehouse, Dataset(spark, args.reissues))
    _show(
        corrections.apply_corrections(warehouse).groupBy("taxi_type", "action").count()
    )


def _check(spark: SparkSession, args: Arguments) -> None:
    """Run the declared data checks."""
    report = check_warehouse(
        _get_published_warehouse(spark, args), _read_zone_lookup(spark, args)
    )
    _show(report.to_frame(spark))
    report.raise_for_failures()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write the tables of the yearly report and show its headline figures."""
    write_annual_report(
        _get_published_warehouse(spark, args), args.year, args.output
    ).show(vertical=True)


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Run one of the standing analyses on the stored tables, and show or write its result."""
    _output_result(
        ANALYSES[args.name](_get_published_warehouse(spark, args)),
        args.output,
        args.name,
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the extract that feeds the dashboard."""
    warehouse = _get_published_warehouse(spark, args)
    extract = dashboard_extract(
        warehouse.fact.read(), warehouse.zones.read(), warehouse.calendar
    )
    publish(extract, args.output, "dashboard_extract")


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and evaluate models, and store them with their reports in a new folder."""
    if Location(spark, args.output).any_entry():
        raise CurbsideError(
            f"{args.output} is not empty; stored models are never replaced"
        )
    warehouse = _get_published_warehouse(spark, args)
    if args.target == "demand":
        result = training.train_demand_model(
            warehouse.daily.read(), args.split_date, period=warehouse.calendar
        )
    else:
        train = (
            training.train_fare_models
            if args.target == "fare"
            else training.train_tip_models
        )
        trips = training.sample_train_trips(
            warehouse.fact.read(), args.fraction, args.split_date
        )
        result = train(trips, warehouse.zones.read(), args.split_date)
    result.save_models(args.output)
    result.write_reports(args.output).show(vertical=True)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on the warehouse's tables, and show or write its result."""
    _get_warehouse(spark, args).register_views()
    _output_result(spark.sql(args.statement), args.output, "result")


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over what has arrived or, with an interval, continuously."""
    _STREAMS[args.job](
        Dataset(spark, args.tables), args.output, StreamSettings(args.interval)
    ).run()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of input tables, and show or write its result."""
    _output_result(all_queries()[args.name](spark, args.tables), args.output, args.name)


def _get_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, calendar=Period.of_year(args.year))


def _get_published_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return _get_warehouse(spark, args).require_published()


def _get_landing(spark: SparkSession, args: Arguments) -> Landing:
    if args.landing:
        return FolderLanding(spark, args.landing)
    dataset = Dataset(spark, args.tables)
    return (
        ListedLanding(dataset)
        if dataset.location("source_files").exists()
        else TableLanding(dataset)
    )


def _read_zone_lookup(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        spark.read.parquet(args.zones)
        if args.zones.endswith(".parquet")
        else read_zone_seed(spark, args.zones)
    )


def _report_check_results(spark: SparkSession, report: monthly.RunReport) -> None:
    _show(report.to_frame(spark))
    report.raise_for_failures()


def _output_result(result: DataFrame, output_dir: str | None, name: str) -> None:
    _show(publish(result, output_dir, name) if output_dir else result)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _validate_month(text: str) -> str:
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a month such as 2025-03")
    return text


def _build_parser() -> argparse.ArgumentParser:
    warehouse, source, zones, empty_files, output, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse.add_argument(
        "--year", type=int, default=REPORTING_YEAR.first.year, help="the reporting year"
    )
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="a folder with monthly files in yellow/ and green/"
    )
    source_group.add_argument(
        "--tables", help="a folder of input tables in which the files are gathered"
    )
    zones.add_argument(
        "--zones", required=True, help="the zone list: a CSV seed or a .parquet table"
    )
    empty_files.add_argument(
        "--accept-empty-files",
        action="store_true",
        help="publish a month even if a file has no rows",
    )
    output.add_argument("--output", required=True, help="the folder to write to")
    result.add_argument("--output", help="a folder to write the whole result to")

    parser = argparse.ArgumentParser(
        prog="curbside", description="A taxi trip warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("profile", _profile, source)
    load = add_command("load", _load, warehouse, source)
    load.add_argument("--fleet", choices=[*FLEET_NAMES, "both"], default="both")
    load.add_argument("--month", help="such as 2025-03; all months if left out")
    load.add_argument(
        "--strict", action="store_true", help="load nothing if any file lacks a column"
    )
    add_command("zones", _zones, warehouse, zones)
    add_command("build", _build, warehouse, zones)
    add_command(
        "refresh", _refresh, warehouse, source, zones, empty_files
    ).add_argument("month", type=_validate_month)
    backfill = add_command("backfill", _backfill, warehouse, source, zones, empty_files)
    backfill.add_argument("first_month", type=_validate_month)
    backfill.add_argument("last_month", type=_validate_month)
    add_command("correct", _correct, warehouse).add_argument(
        "--reissues", help="a folder of tables with reissues"
    )
    add_command("check", _check, warehouse, zones)
    add_command("report", _report, warehouse, output)
    analyse = add_command("analyse", _analyse, warehouse, result)
    analyse.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of: %(choices)s"
    )
    add_command("dashboard", _dashboard, warehouse, output)
    train = add_command("train", _train, warehouse, output)
    train.add_argument("target", choices=["fare", "tip", "demand"])
    train.add_argument("--split-date", type=date.fromisoformat, default=SPLIT_DATE)
    train.add_argument(
        "--fraction",
        type=float,
        default=1.0,
        help="the share of trips to fit on; all are tested",
    )
    add_command("sql", _sql, warehouse, result).add_argument("statement")
    stream = add_command("stream", _stream, output)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--tables", required=True, help="a folder of growing input tables"
    )
    stream.add_argument("--interval", help="such as '1 minute'")
    query = add_command("query", _query, result)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--tables", required=True, help="a folder of input tables")
    return parser
