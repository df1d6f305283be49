"""Command-line interface. Exits with 1 if a daily load fails or a data quality rule is violated."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics.panels import DashboardFilters
from wattledger.plans.daily import RetryPolicy, run_daily, run_scheduled
from wattledger.plans.dashboard import refresh_dashboard
from wattledger.plans.job import Job, Options
from wattledger.plans.prepare import prepare_batch
from wattledger.plans.stages import STAGES, run_stages
from wattledger.quality.integrity import audit_warehouse
from wattledger.quality.quarantine import quarantine_lines
from wattledger.runtime import build_session, materialize
from wattledger.settings import CYCLE_FACTORS, KINDS
from wattledger.sources.deliveries import DirectorySource, Source
from wattledger.sources.landing import LandingZone
from wattledger.sources.site import HttpClient, SiteSource
from wattledger.streaming import catalog, price_changes
from wattledger.streaming.arrivals import read_file_stream
from wattledger.warehouse import maintenance, schema, setup, views
from wattledger.warehouse.runs import Run, RunStatus
from wattledger.warehouse.store import Warehouse

# Maps each stream name to its start function and input dataset.
STREAMS = {
    "price-changes": (price_changes.ingest_price_changes, "price_change_feed"),
    "weekly-moves": (price_changes.count_weekly_moves, "price_change_feed"),
    "price-alerts": (price_changes.alert_price_drops, "price_change_feed"),
    "latest-catalog": (catalog.track_latest_catalog, "tracker_feed"),
    "page-variants": (catalog.track_page_variants, "detail_pages"),
}

type Command = Callable[[Warehouse, argparse.Namespace], bool | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    failed = args.command(Warehouse(spark or build_session(), args.warehouse), args)
    return 1 if failed else 0


def _cmd_init(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Create missing tables and optionally import an exported warehouse."""
    setup.initialise(warehouse, args.take_over)


def _cmd_run(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run the daily job for one date, or backfill a date range."""
    backfill_days = (args.as_of - (args.since or args.as_of)).days
    run_dates = [args.as_of - timedelta(offset) for offset in range(backfill_days + 1)]
    return _report_runs(run_daily(_build_job(warehouse, args), run_dates))


def _cmd_scheduled(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run the daily job unattended, retrying failed stages, and report each stage's status."""
    result = run_scheduled(
        _build_job(warehouse, args),
        args.as_of,
        policy=_settings_from_args(RetryPolicy, args),
    )
    print(json.dumps(result.statuses))
    return result.error is not None


def _cmd_prepare(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Prepare a day's batch for the load stages. Its run id is the batch id."""
    if args.init_schema:
        setup.initialise(warehouse)
    return _report_runs(prepare_batch(_build_job(warehouse, args), [args.as_of]).runs)


def _cmd_stage(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run one load stage on a prepared batch."""
    run_stages(warehouse, args.batch, [args.name])


def _cmd_dashboard(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the dashboard views and panel data."""
    specs = (schema.SNAPSHOTS, schema.VEHICLES, schema.PRICE_EVENTS)
    tables = (warehouse[spec].read() for spec in specs)
    refresh_dashboard(args.output, *tables, _settings_from_args(DashboardFilters, args))


def _cmd_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming query over incoming Parquet files."""
    start_query, input_name = STREAMS[args.name]
    if args.files_per_batch and start_query is price_changes.ingest_price_changes:
        raise SystemExit(
            "--files-per-batch could split a delivery and move the cursor too early"
        )
    stream_df = read_file_stream(
        warehouse.spark, input_name, args.input, args.files_per_batch
    )
    start_query(warehouse, stream_df, args.interval).awaitTermination()


def _cmd_audit(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Check referential integrity, accepted values and key constraints."""
    report_df = materialize(audit_warehouse(warehouse))
    report_df.show(100, truncate=False)
    return not report_df.filter("NOT passed").isEmpty()


def _cmd_quarantine(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Quarantine the invalid price-list rows staged by a run, with their rejection reasons."""
    staged_df = warehouse[schema.STAGING_TRACKER].read([args.run])
    _show_counts(quarantine_lines(warehouse, staged_df), "as_of_date", "reason")


def _cmd_delist(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Mark vehicles that are no longer on the price list as inactive."""
    _show_counts(
        maintenance.delist_vehicles(warehouse, warehouse[schema.SNAPSHOTS].read())
    )


def _cmd_restate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute all WLTP estimates with the given cycle factors."""
    _show_counts(maintenance.restate_estimates(warehouse, args.cycle_factors))


def _cmd_relink(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Link orphaned price events to their late-arriving vehicles."""
    _show_counts(
        maintenance.relink_events(warehouse, warehouse[schema.VEHICLES].read()),
        "outcome",
    )


def _cmd_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact the small files left by appends and print the superseded folders."""
    for spec in schema.CORE_TABLES:
        warehouse[spec].compact()
        for folder in warehouse[spec].superseded_folders():
            print(folder)


def _cmd_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run Spark SQL over the tables and the v_ views."""
    views.sql(warehouse, args.statement).show(args.rows, truncate=False)


def _build_job(warehouse: Warehouse, args: argparse.Namespace) -> Job:
    spark = warehouse.spark
    landing_path = args.landing or f"{warehouse.root}/landing"
    source: Source
    if args.site:
        client = _settings_from_args(HttpClient, args)
        source = SiteSource(
            spark, f"{landing_path}/pages", args.site, args.dataset_paths, client
        )
    else:
        pages_df = spark.read.parquet(args.pages) if args.pages else None
        source = DirectorySource(spark, args.deliveries, pages_df)
    return Job(
        warehouse,
        source,
        LandingZone(spark, landing_path),
        _settings_from_args(Options, args),
    )


def _settings_from_args[T](settings_cls: type[T], args: argparse.Namespace) -> T:
    arg_values = {
        field.name: getattr(args, field.name) for field in fields(settings_cls)
    }
    return settings_cls(
        **{name: value for name, value in arg_values.items() if value is not None}
    )


def _report_runs(runs: Sequence[Run]) -> bool:
    for run in runs:
        print(json.dumps(asdict(run), default=str))
    return any(run.status == RunStatus.FAILED for run in runs)


def _show_counts(df: DataFrame, *group_cols: str) -> None:
    df.groupBy(*group_cols).count().orderBy(*group_cols, "count").show(
        100, truncate=False
    )


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


def _parse_cycle_factors(text: str) -> dict[str, str]:
    return {**CYCLE_FACTORS, **_pairs(text.upper())}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=True, help="the folder of the warehouse"
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("init", _cmd_init).add_argument(
        "--take-over", help="a folder of exported Parquet tables"
    )
    run_parser = _add_job_arguments(add_command("run", _cmd_run))
    run_parser.add_argument(
        "--since", type=date.fromisoformat, help="the first day of a backlog"
    )
    scheduled_parser = _add_job_arguments(add_command("scheduled", _cmd_scheduled))
    scheduled_parser.add_argument(
        "--retries", type=int, help="how often a failed stage is started again"
    )
    scheduled_parser.add_argument("--retry-delay-seconds", type=float)
    _add_job_arguments(add_command("prepare", _cmd_prepare))

    stage_parser = add_command("stage", _cmd_stage)
    stage_parser.add_argument("name", choices=STAGES)
    stage_parser.add_argument(
        "--batch", type=int, required=True, help="the run id that prepare printed"
    )

    dashboard_parser = add_command("dashboard", _cmd_dashboard)
    dashboard_parser.add_argument(
        "--output", required=True, help="the folder that the dashboard reads"
    )
    dashboard_parser.add_argument("--kinds", nargs="+")
    dashboard_parser.add_argument("--brands", nargs="+")
    dashboard_parser.add_argument(
        "--published-range", dest="use_estimated_range", action="store_false"
    )
    for name in ("--budget-lakh", "--min-range-km", "--min-battery-kwh"):
        dashboard_parser.add_argument(name, type=float)

    stream_parser = add_command("stream", _cmd_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--input", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    add_command("audit", _cmd_audit)
    add_command("quarantine", _cmd_quarantine).add_argument(
        "--run", type=int, required=True
    )
    add_command("delist", _cmd_delist)
    restate_parser = add_command("restate", _cmd_restate)
    restate_parser.add_argument(
        "--cycle-factors",
        type=_parse_cycle_factors,
        required=True,
        metavar="CYCLE=FACTOR,..",
    )
    add_command("relink", _cmd_relink)
    add_command("compact", _cmd_compact)

    sql_parser = add_command("sql", _cmd_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--deliveries", help="a folder of DATASET/as_of_date=DAY/*.csv"
    )
    source_group.add_argument("--site", help="the address of the live site")
    parser.add_argument(
        "--pages", help="with --deliveries, a Parquet table of fetched pages"
    )
    parser.add_argument(
        "--landing", help="where files are landed; by default in the warehouse"
    )
    parser.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    parser.add_argument(
        "--full-reload", action="store_true", help="ignore the cursor and caches"
    )
    parser.add_argument(
        "--skip-details", action="store_true", help="read no model page"
    )
    parser.add_argument(
        "--details-max", type=int, help="read only so many cars' pages a day"
    )
    parser.add_argument("--page-kinds", nargs="+", choices=KINDS)
    parser.add_argument(
        "--init-schema", action="store_true", help="create missing tables first"
    )
    parser.add_argument(
        "--repair", action="store_true", help="quarantine what the gate objects to"
    )
    parser.add_argument(
        "--cycle-factors", type=_parse_cycle_factors, metavar="CYCLE=FACTOR,.."
    )

    site_group = parser.add_argument_group("with --site")
    site_group.add_argument(
        "--dataset-paths", type=_pairs, default={}, metavar="DATASET=PATH,.."
    )
    site_group.add_argument("--connections", type=int)
    site_group.add_argument("--pause-seconds", type=float)
    site_group.add_argument("--timeout-seconds", type=float)
    site_group.add_argument("--user-agent")
    return parser
