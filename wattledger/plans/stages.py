"""The load stages of the daily job.

Each stage takes a persisted batch, can be run on its own, and is idempotent.
A multi-day batch loads in one pass, with the same result as loading its days sequentially.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wattledger.plans.batch import Batch, parse_optional_date, serialize_runs
from wattledger.runtime import run_concurrently
from wattledger.sources.feeds import TRACKER
from wattledger.warehouse import dimensions, schema
from wattledger.warehouse.manifest import upsert_manifest
from wattledger.warehouse.price_events import load_events
from wattledger.warehouse.runs import Run, RunStatus, close_runs, failing_runs
from wattledger.warehouse.snapshots import load_snapshots, load_variant_specs
from wattledger.warehouse.store import Warehouse

log = logging.getLogger(__name__)

DIMENSION_STAGES = ("dates", "brands", "vehicles", "tax")
FACT_STAGES = ("catalog_facts", "price_change_facts")
# Stages within a phase are independent of each other and depend on the whole previous phase.
PHASES = (DIMENSION_STAGES, FACT_STAGES, ("finalize",))

# Takes a stage name and a callable, executes the callable, and returns its result.
type Supervisor = Callable[[str, Callable[[], Any]], Any]


class StageNotReadyError(Exception):
    """A stage was started before its upstream stages finished, or the batch has nothing to load."""


def run_once[T](stage: str, work: Callable[[], T]) -> T:
    """Run `work` without retries. This is the default supervisor."""
    return work()


def run_stages(
    warehouse: Warehouse,
    batch_id: int,
    stage_names: Sequence[str],
    supervisor: Supervisor = run_once,
) -> None:
    """Run stages of one phase concurrently. If any fails, mark the batch's open runs as failed."""
    batch = Batch.open(warehouse, batch_id)
    if not batch.passing:
        raise StageNotReadyError(f"No day of batch {batch_id} passed the gate")
    for name in stage_names:
        if pending := unfinished_upstream_stages(batch, name):
            raise StageNotReadyError(
                f"Stage {name} has to wait for {', '.join(pending)}"
            )

    def run_stage(name: str) -> None:
        batch.folder.mark_done(name, supervisor(name, partial(STAGES[name], batch)))
        log.info("Batch %d: stage %s is done", batch_id, name)

    passing_runs = [run for run in batch.runs if run.as_of_date in batch.passing]
    with failing_runs(
        warehouse, [] if batch.folder.is_done("finalize") else passing_runs
    ):
        run_concurrently(
            warehouse.spark, [partial(run_stage, name) for name in stage_names]
        )


def unfinished_upstream_stages(batch: Batch, stage: str) -> list[str]:
    """Return the stages of earlier phases that haven't finished."""
    phase_index = next(index for index, phase in enumerate(PHASES) if stage in phase)
    folder = batch.folder
    return [
        name
        for phase in PHASES[:phase_index]
        for name in phase
        if not folder.is_done(name)
    ]


def load_dates(batch: Batch) -> None:
    """Add the run dates and event dates to the date dimension."""
    dimensions.load_dates(batch.warehouse, batch.part("files"), batch.part("events"))


def load_brands(batch: Batch) -> None:
    """Upsert the brand dimension."""
    dimensions.load_brands(batch.warehouse, batch.part("catalog"), batch.part("brands"))


def load_vehicles(batch: Batch) -> None:
    """Upsert the vehicle dimension."""
    dimensions.load_vehicles(batch.warehouse, batch.part("catalog"), batch.batch_id)


def load_tax(batch: Batch) -> None:
    """Upsert the provinces and their tax bands."""
    dimensions.load_tax(batch.warehouse, batch.part("tax"))


def load_catalog_facts(batch: Batch) -> dict[str, dict[str, int]]:
    """Upsert both snapshot fact tables and return row counts per day."""
    warehouse = batch.warehouse
    variants = batch.part("variants")
    vehicles = warehouse[schema.VEHICLES].read()
    brands = warehouse[schema.BRANDS].read()
    page_order = ["page_id", "position"]
    snapshot_result, variant_counts, _ = run_concurrently(
        warehouse.spark,
        [
            partial(load_snapshots, warehouse, batch.part("catalog"), vehicles, brands),
            partial(_count_rows_per_run, variants),
            partial(load_variant_specs, warehouse, variants, vehicles, page_order),
        ],
    )
    return {
        str(day): {
            "rows_catalog": snapshot_result.loaded.get(day, 0),
            "rows_details": variant_counts.get(run_id, 0),
        }
        for day, run_id in batch.passing.items()
    }


def load_price_change_facts(batch: Batch) -> dict[str, dict[str, Any]]:
    """Insert new price events, then save the cursor; return each day's event count and cursor."""
    warehouse = batch.warehouse
    events = batch.part("events")
    cursor_history = load_events(
        warehouse, events, vehicles_with_known_from(batch), batch.full_reload
    )
    # Count from the fact table so that a retry after the insert still reports the run's events.
    # Those events are later than the cursor the batch was prepared with.
    months = cursor_history.months_beyond(
        None if batch.full_reload else batch.runs[0].cursor_date
    )
    in_batch = col("run_id").isin(list(batch.passing.values()))
    stored_events = warehouse[schema.PRICE_EVENTS].read(
        months | cursor_history.months_beyond(cursor_history.start)
    )
    inserted_counts = _count_rows_per_run(stored_events.filter(in_batch))
    return {
        str(run.as_of_date): {
            "rows_price_chg": inserted_counts.get(run.run_id, 0),
            "cursor_date": cursor_history.after(run.as_of_date),
        }
        for run in batch.runs
    }


def vehicles_with_known_from(batch: Batch) -> DataFrame:
    """Return the vehicles, with `known_from` set to the first-seen date for those this batch added.

    An event must not join to a vehicle that first appears on a later day of the same batch.
    """
    added_by_batch = col("inserted_by") == batch.batch_id
    vehicles = batch.warehouse[schema.VEHICLES].read()
    return vehicles.withColumn(
        "known_from", when(added_by_batch, col("first_seen_date"))
    )


def finalize(batch: Batch) -> list[dict[str, Any]]:
    """Upsert price-list files into the manifest, then close the runs with both fact stages' counts."""
    catalog_result, price_result = (batch.folder.receipt(name) for name in FACT_STAGES)

    def finalize_run(run: Run) -> Run:
        event_metrics = price_result[str(run.as_of_date)]
        run = replace(
            run, cursor_date=parse_optional_date(event_metrics.pop("cursor_date"))
        )
        if run.status == RunStatus.FAILED:
            return run
        return replace(
            run,
            status=RunStatus.SUCCESS,
            **catalog_result[str(run.as_of_date)],
            **event_metrics,
        )

    tracker_files = batch.part("files").filter(col("dataset").isin(*TRACKER.datasets))
    upsert_manifest(batch.warehouse, tracker_files, ["as_of_date"])
    runs = [finalize_run(run) for run in batch.runs]
    close_runs(batch.warehouse, runs)
    return serialize_runs(runs)


def _count_rows_per_run(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("run_id").count().collect())


STAGES: dict[str, Callable[[Batch], Any]] = {
    "dates": load_dates,
    "brands": load_brands,
    "vehicles": load_vehicles,
    "tax": load_tax,
    "catalog_facts": load_catalog_facts,
    "price_change_facts": load_price_change_facts,
    "finalize": finalize,
}
