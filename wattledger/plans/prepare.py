"""The first stage of the daily job: land, stage, clean, enrich and validate the source data."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.cleaning.brands import clean_brand_snapshots
from wattledger.cleaning.price_changes import clean_price_changes
from wattledger.cleaning.tax import clean_tax_lines
from wattledger.cleaning.variants import VEHICLE_DAY_KEY, clean_variants
from wattledger.operators.joins import lookup
from wattledger.plans.batch import Batch, BatchFolder, serialize_runs
from wattledger.plans.intake import Intake
from wattledger.plans.job import Job
from wattledger.plans.repair import repair_staged
from wattledger.runtime import compilable_methods, run_concurrently
from wattledger.sources import feeds
from wattledger.warehouse import schema
from wattledger.warehouse.manifest import filter_already_processed
from wattledger.warehouse.price_events import read_cursor
from wattledger.warehouse.runs import (
    LoadMode,
    Run,
    close_runs,
    failing_runs,
    start_runs,
    run_id_for_date,
)
from wattledger.warehouse.staging import stage_feed, stage_variants
from wattledger.warehouse.table import TableSpec

log = logging.getLogger(__name__)


def prepare_batch(job: Job, days: Sequence[date]) -> Batch:
    """Start a run for each day and save the load stage inputs for days that pass validation.

    Runs with an unreadable feed or a failed quality check are closed as failed. No dimension,
    fact or cursor is modified.
    """
    warehouse, days = job.warehouse, sorted(set(days))
    runs = start_runs(
        warehouse,
        days,
        LoadMode.FULL if job.options.full_reload else LoadMode.INCREMENTAL,
    )
    with failing_runs(warehouse, runs), compilable_methods(warehouse.spark):
        intake = Intake.land(job, days)
        # Update in place so that runs which fail later still report their page counts.
        runs[:] = _stage_inputs(intake, runs)
        job.on_progress("prepare", "staged")
        if job.options.repair:
            repair_staged(intake, [run.run_id for run in runs])
        batch = _validate_batch(intake, runs)
        rejected_runs = [
            run for run in batch.runs if run.as_of_date not in batch.passing
        ]
        close_rejected = partial(close_runs, warehouse, rejected_runs)
        run_concurrently(
            warehouse.spark, [close_rejected, partial(_save_load_inputs, intake, batch)]
        )
        batch.folder.mark_done("prepare", serialize_runs(batch.runs))
    return batch


def _stage_inputs(intake: Intake, runs: Sequence[Run]) -> Sequence[Run]:
    """Stage the feeds and pages, and return the runs with their page counts."""
    warehouse = intake.job.warehouse
    run_ids = [run.run_id for run in runs]
    run_id = run_id_for_date(runs)

    def stage_lines(feed: feeds.Feed) -> DataFrame:
        return stage_feed(
            warehouse, feed, intake.lines(feed).withColumn("run_id", run_id), run_ids
        )

    def stage_catalog() -> Sequence[Run]:
        tracker_lines = stage_lines(feeds.TRACKER)
        if intake.job.options.skip_details:
            return runs
        attempts = intake.fetch(tracker_lines)
        folder = BatchFolder(warehouse, run_ids[0])
        fetch_log = attempts.select(
            *VEHICLE_DAY_KEY, "page_id", "url", "status", "error"
        )
        outcomes = folder.save_part("fetches", fetch_log)
        variants = intake.variants(attempts, outcomes)
        stage_variants(warehouse, variants.withColumn("run_id", run_id), run_ids)
        return _with_page_counts(runs, outcomes, f"{folder.path}/fetches")

    def log_reprocessed_files() -> None:
        if file_count := filter_already_processed(
            intake.files, warehouse[schema.MANIFEST].read()
        ).count():
            log.info(
                "%d files were processed before; their days are refreshed all the same",
                file_count,
            )

    feed_tasks = [
        partial(stage_lines, feed) for feed in feeds.FEEDS if feed is not feeds.TRACKER
    ]
    return run_concurrently(
        warehouse.spark, [stage_catalog, *feed_tasks, log_reprocessed_files]
    )[0]


def _with_page_counts(
    runs: Sequence[Run], outcomes: DataFrame, outcomes_path: str
) -> list[Run]:
    counts = {run.as_of_date: {} for run in runs}
    for day, status, count in (
        outcomes.groupBy("as_of_date", "status").count().collect()
    ):
        counts[day][f"pages_{status}"] = count
        if status == "failed":
            log.warning(
                "%s: %d fetches failed; each is listed in %s", day, count, outcomes_path
            )
    return [replace(run, **counts[run.as_of_date]) for run in runs]


def _validate_batch(intake: Intake, runs: Sequence[Run]) -> Batch:
    """Validate the staged data, saving every day's enriched catalog so rejections can be debugged."""
    warehouse = intake.job.warehouse
    run_ids = [run.run_id for run in runs]
    tracker_lines, variants, price_lines = (
        warehouse[spec].read(run_ids)
        for spec in (
            schema.STAGING_TRACKER,
            schema.STAGING_VARIANTS,
            schema.STAGING_PRICE_CHANGES,
        )
    )

    def build_and_save_catalog() -> DataFrame:
        catalog = intake.catalog(tracker_lines, variants).withColumn(
            "run_id", run_id_for_date(runs)
        )
        return BatchFolder(warehouse, run_ids[0]).save_part("catalog", catalog)

    errors_by_day, cursor = run_concurrently(
        warehouse.spark,
        [
            partial(intake.faults, build_and_save_catalog, price_lines),
            partial(read_cursor, warehouse),
        ],
    )

    def apply_validation_result(run: Run) -> Run:
        error = errors_by_day.get(run.as_of_date)
        return replace(
            run.failed(error, error.check_name) if error else run, cursor_date=cursor
        )

    return Batch(warehouse, [apply_validation_result(run) for run in runs])


def _save_load_inputs(intake: Intake, batch: Batch) -> None:
    """Save the remaining datasets, cleaning only the passing days to avoid unnecessary work."""
    if not batch.passing:
        return
    warehouse = batch.warehouse
    run_id = run_id_for_date(batch.runs)

    def read_staged(spec: TableSpec) -> DataFrame:
        return warehouse[spec].read(batch.passing.values())

    def build_variants() -> DataFrame:
        cleaned = clean_variants(
            read_staged(schema.STAGING_VARIANTS), intake.job.options.cycle_factors
        )
        catalog_keys = batch.part("catalog").select(*VEHICLE_DAY_KEY)
        return lookup(
            cleaned.drop("raw_json"),
            catalog_keys,
            VEHICLE_DAY_KEY,
            "left_semi",
            large=True,
        )

    def build_tax() -> DataFrame:
        lines = read_staged(schema.STAGING_TAX)
        return clean_tax_lines(lines.withColumn("verified", col("verified_cell")))

    def save(name: str, build_df: Callable[[], DataFrame]) -> None:
        batch.folder.save_part(name, build_df().withColumn("run_id", run_id))

    builders = {
        "events": lambda: clean_price_changes(
            read_staged(schema.STAGING_PRICE_CHANGES)
        ),
        "variants": build_variants,
        "brands": lambda: clean_brand_snapshots(read_staged(schema.STAGING_BRANDS)),
        "tax": build_tax,
        "files": lambda: intake.files,
    }
    run_concurrently(
        warehouse.spark, [partial(save, *item) for item in builders.items()]
    )
