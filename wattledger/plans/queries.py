"""End-to-end jobs, replayed from a directory of Parquet tables into the session's shared directory.

Archived feeds are exported back to their original CSV deliveries, so the job follows the same
path as in production: landing, staging, validation and loading.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, zeroifnull

from wattledger.analytics.views import RANGES, latest_catalog
from wattledger.pages.candidates import FIRST_RUN_PAGE_LIMIT
from wattledger.plans.daily import (
    RetryPolicy,
    ScheduledRun,
    prepare_batches,
    run_daily,
    run_scheduled,
)
from wattledger.plans.dashboard import read_dashboard, refresh_dashboard
from wattledger.plans.job import Job, Options
from wattledger.plans.recovery import run_with_faults, run_with_injected_faults
from wattledger.plans.repair import with_removal_counts
from wattledger.runtime import create_local_df, run_concurrently, new_scratch_path
from wattledger.settings import (
    DISTANCE_KM_TYPE,
    POWER_KW_TYPE,
    ENERGY_KWH_TYPE,
    RUPEES_TYPE,
    UNIT_PRICE_TYPE,
)
from wattledger.sources.deliveries import DirectorySource, Source
from wattledger.sources.feeds import FEEDS
from wattledger.sources.landing import LandingZone
from wattledger.sources.queries import create_recorded_site
from wattledger.sources.tables import read_table
from wattledger.warehouse import schema, setup, views
from wattledger.warehouse.maintenance import restate_estimates
from wattledger.warehouse.queries import REVISED_CYCLE_FACTORS
from wattledger.warehouse.store import Warehouse, collect_partition_values
from wattledger.warehouse.table import TableSpec

_JUDGED_CATALOG = TableSpec(
    "judged_catalog",
    f"""line_id bigint, as_of_date date, natural_key string, price_mid_npr {RUPEES_TYPE},
    battery_kwh {ENERGY_KWH_TYPE}, range_km {DISTANCE_KM_TYPE}, range_cycle string, range_km_wltp_est {DISTANCE_KM_TYPE}, motor_kw {POWER_KW_TYPE},
    dc_charge_kw {POWER_KW_TYPE}, seating int, body_type string, detail_url string, npr_per_km {UNIT_PRICE_TYPE},
    npr_per_kwh {UNIT_PRICE_TYPE}, spec_source string, failed_check string""",
)
_TABLE_OF_STAGE = {
    "dates": schema.DATES,
    "brands": schema.BRANDS,
    "vehicles": schema.VEHICLES,
    "tax": schema.TAX_BANDS,
    "catalog_facts": schema.SNAPSHOTS,
    "price_change_facts": schema.PRICE_EVENTS,
    "finalize": schema.RUNS,
}
_FACT_COUNTS = {
    "snapshot_rows": schema.SNAPSHOTS,
    "variant_rows": schema.VARIANT_SPECS,
    "price_change_rows": schema.PRICE_EVENTS,
}
_OUTCOME = ("status", "failed_check")
_LOAD_COUNTS = ("rows_catalog", "rows_details", "rows_price_chg")
_STAGE_REPORT = """trigger_no int, stage string, as_of_date date, attempts int, status string,
    table_rows bigint"""
# Number of failures to inject per (stage, progress event), for each of the retry drill's triggers.
_DRILL_FAULTS = (
    {("prepare", "staged"): 1, ("price_change_facts", "started"): 3},
    {("vehicles", "written"): 2, ("price_change_facts", "written"): 1},
)
# For each view, a column whose sum shows whether the view reflects a load or a restatement.
_VIEW_TOTALS = {
    "latest_catalog": "npr_per_km",
    "brand_market_summary": "avg_range_wltp_est",
    "spec_completeness": "missing_cycle",
    "price_movers": "new_price_npr",
    "buyer_value_picks": "npr_per_km",
}


def batch_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare every day for loading and return its enriched catalog with the quality gate result."""
    days = list_feed_days(spark, data_dir)
    job = replay_job(spark, data_dir, days, from_export=False)
    setup.create_tables(job.warehouse)
    catalogs = (
        _JUDGED_CATALOG.conform(b.judged_catalog()) for b in prepare_batches(job, days)
    )
    return reduce(
        DataFrame.union, catalogs, create_local_df(spark, [], _JUDGED_CATALOG.columns)
    )


def daily_etl_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load every day on top of the exported warehouse and return the run records."""
    return _read_run_records(_load_all_days(spark, data_dir, Options()))


def daily_etl_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day, ignoring the cursor to recover late-arriving events; return the run records."""
    return _read_run_records(_load_all_days(spark, data_dir, Options(full_reload=True)))


def daily_etl_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from scratch with the first-run page limit and return the run records."""
    options = Options(init_schema=True, details_max=FIRST_RUN_PAGE_LIMIT)
    return _read_run_records(
        _load_all_days(spark, data_dir, options, from_export=False)
    )


def daily_etl_csv_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day without reading detail pages, then return the latest catalog."""
    warehouse = _load_all_days(spark, data_dir, Options(skip_details=True))
    latest = latest_catalog(
        warehouse[schema.SNAPSHOTS].read(), warehouse[schema.VEHICLES].read()
    )
    price_cols = ("price_lo_npr", "price_hi_npr", "price_mid_npr")
    spec_cols = (
        "battery_kwh",
        *RANGES,
        "motor_kw",
        "npr_per_km",
        "npr_per_kwh",
        "spec_source",
    )
    return latest.select(
        "natural_key", "as_of_date", "detail_url", *price_cols, *spec_cols
    )


def daily_etl_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the latest day stage by stage; return each stage's status and table row count."""
    run_without_retries = partial(run_scheduled, policy=RetryPolicy(retries=0))
    return _trigger_latest_day(spark, data_dir, [run_without_retries]).drop(
        "trigger_no", "attempts"
    )


def scheduled_stage_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trigger a run with a persistent fault, then one with transient faults; report each stage."""
    triggers = [partial(run_with_faults, faults=faults) for faults in _DRILL_FAULTS]
    return _trigger_latest_day(spark, data_dir, triggers)


def daily_etl_with_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day, fetching its detail pages, and return the runs with their fetch counts."""
    days = list_feed_days(spark, data_dir)
    site = create_recorded_site(spark, data_dir)
    job = replay_job(spark, data_dir, days, page_source=site, compressed=True)
    run_daily(job, days)
    snapshots = (
        job.warehouse[schema.SNAPSHOTS].read(days).filter("spec_source = 'detail'")
    )
    enriched_counts = snapshots.groupBy("run_id").agg(count("*").alias("rows_enriched"))
    page_count_cols = ("pages_fetched", "pages_cached", "pages_failed")
    row_count_cols = ("rows_catalog", "rows_enriched", "rows_details", "rows_price_chg")
    runs = (
        _read_local_runs(job.warehouse)
        .join(enriched_counts, "run_id", "left")
        .fillna(0)
    )
    return runs.select(
        "as_of_date", *_OUTCOME, *page_count_cols, *row_count_cols, "cursor_date"
    )


def rejected_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day, then backfill rejected days without their invalid rows; return the reruns."""
    days = list_feed_days(spark, data_dir)
    job = replay_job(spark, data_dir, days)
    rejected_days = [run.as_of_date for run in run_daily(job, days) if run.failed_check]
    first_runs = _read_local_runs(job.warehouse).selectExpr(
        "as_of_date", "run_id AS first_run", "failed_check AS refused_for"
    )
    run_daily(replace(job, options=Options(repair=True)), rejected_days)
    reruns = (
        _read_local_runs(job.warehouse)
        .join(first_runs, "as_of_date")
        .filter("run_id > first_run")
    )
    removal_cols = ("tracker_lines_removed", "price_lines_removed", "pages_removed")
    return with_removal_counts(job.warehouse, reruns).select(
        "as_of_date",
        "refused_for",
        *removal_cols,
        *_OUTCOME,
        *_LOAD_COUNTS,
        "cursor_date",
    )


def warehouse_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view row counts and totals initially, after load and restatement, and in a new session."""
    days = list_feed_days(spark, data_dir)
    job = replay_job(spark, data_dir, days)
    summaries = _summarize_views(job.warehouse, "initial")
    run_daily(job, days)
    summaries += _summarize_views(job.warehouse, "loaded")
    restate_estimates(job.warehouse, REVISED_CYCLE_FACTORS)
    summaries += _summarize_views(job.warehouse, "restated")
    summaries += _summarize_views(
        Warehouse(spark.newSession(), job.warehouse.root), "reopened"
    )
    report_schema = (
        "moment string, view_name string, row_count bigint, total decimal(38,4)"
    )
    return create_local_df(spark, summaries, report_schema)


def daily_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every day with simulated crashes and return each vehicle with its fact row counts."""
    days = list_feed_days(spark, data_dir)
    job = replay_job(spark, data_dir, days)
    run_with_injected_faults(job, days)
    vehicles = job.warehouse[schema.VEHICLES].read()
    for name, fact in _FACT_COUNTS.items():
        counts = (
            job.warehouse[fact]
            .read()
            .groupBy("vehicle_key")
            .agg(count("*").alias(name))
        )
        vehicles = vehicles.join(counts, "vehicle_key", "left")
    history_cols = ("first_seen_date", "last_seen_date", "detail_url", "body_type")
    return vehicles.select("natural_key", *history_cols, *_FACT_COUNTS).fillna(0)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five views and nine panels with default settings and return their row counts."""
    root = new_scratch_path(spark, "dashboard")
    specs = (schema.SNAPSHOTS, schema.VEHICLES, schema.PRICE_EVENTS)
    refresh_dashboard(root, *(read_table(spark, data_dir, spec.name) for spec in specs))
    return setup.row_counts(read_dashboard(spark, root), "result_name")


def list_feed_days(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the days on which a price list was delivered, in ascending order."""
    return collect_partition_values(
        read_table(spark, data_dir, "tracker_feed"), "as_of_date"
    )


def replay_job(
    spark: SparkSession,
    data_dir: str,
    days: list[date],
    options: Options = Options(),
    from_export: bool = True,
    page_source: Source | None = None,
    compressed: bool = False,
) -> Job:
    """Build a job that replays the archived deliveries for `days` into a scratch warehouse.

    The warehouse is seeded with the exported tables if `from_export` is set, and is otherwise an
    empty location. Pages come from the archive unless `page_source` is given. With `compressed`,
    deliveries use a third of the storage but take somewhat longer to process.
    """
    warehouse = Warehouse.scratch(spark)
    use_archived_pages = not (options.skip_details or page_source)
    pages = read_table(spark, data_dir, "detail_pages") if use_archived_pages else None
    root = new_scratch_path(spark, "deliveries")
    source = DirectorySource(
        spark,
        root,
        pages,
        numbers_lines=True,
        page_source=page_source,
        compressed=compressed,
    )

    def write_deliveries() -> None:
        source.deliver(
            {feed.name: read_table(spark, data_dir, feed.name) for feed in FEEDS}, days
        )

    def seed_warehouse() -> None:
        setup.initialise(warehouse, export_dir=data_dir)

    run_concurrently(
        spark, [write_deliveries, seed_warehouse] if from_export else [write_deliveries]
    )
    return Job(
        warehouse,
        source,
        LandingZone(spark, new_scratch_path(spark, "landing")),
        options,
    )


def _load_all_days(
    spark: SparkSession, data_dir: str, options: Options, from_export: bool = True
) -> Warehouse:
    days = list_feed_days(spark, data_dir)
    job = replay_job(spark, data_dir, days, options, from_export)
    run_daily(job, days)
    return job.warehouse


def _read_local_runs(warehouse: Warehouse) -> DataFrame:
    """Read the runs executed on this warehouse. Imported runs have a null `as_of_date`."""
    return warehouse[schema.RUNS].read().filter(isnotnull("as_of_date"))


def _read_run_records(warehouse: Warehouse) -> DataFrame:
    runs = _read_local_runs(warehouse)
    return runs.select("as_of_date", "mode", *_OUTCOME, *_LOAD_COUNTS, "cursor_date")


def _trigger_latest_day(
    spark: SparkSession,
    data_dir: str,
    triggers: Sequence[Callable[[Job, date], ScheduledRun]],
) -> DataFrame:
    """Run the triggers on one warehouse, reporting stage outcomes and table row counts after each."""
    days = list_feed_days(spark, data_dir)[-1:]
    if not days:
        return create_local_df(spark, [], _STAGE_REPORT)
    job = replay_job(spark, data_dir, days)
    reports = []
    for trigger_no, trigger in enumerate(triggers, start=1):
        run = trigger(job, days[0])
        if run.batch is None:
            raise RuntimeError(run.error)
        tables = {
            stage: job.warehouse[spec].read() for stage, spec in _TABLE_OF_STAGE.items()
        }
        row_counts = setup.row_counts(
            {"prepare": run.batch.judged_catalog(), **tables}, "stage"
        )
        run_fields = {"trigger_no": trigger_no, "as_of_date": run.day}
        for stage, table_rows in row_counts.collect():
            outcome = {"attempts": run.attempts[stage], "status": run.statuses[stage]}
            reports.append(
                {**run_fields, "stage": stage, **outcome, "table_rows": table_rows}
            )
    return create_local_df(spark, reports, _STAGE_REPORT)


def _summarize_views(warehouse: Warehouse, moment: str) -> list[dict]:
    views_by_name = views.read_relations(
        warehouse, [f"v_{name}" for name in _VIEW_TOTALS]
    )

    def summarize(name: str, column: str) -> dict:
        total = zeroifnull(F.sum(column)).cast("decimal(38,4)").alias("total")
        metrics = views_by_name[f"v_{name}"].agg(count("*").alias("row_count"), total)
        return {"moment": moment, "view_name": name, **metrics.first().asDict()}

    return run_concurrently(
        warehouse.spark, [partial(summarize, *view) for view in _VIEW_TOTALS.items()]
    )
