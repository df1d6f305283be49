"""The daily job that loads feeds and pages into the star schema."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from itertools import batched

from wattledger.plans.batch import Batch, deserialize_runs
from wattledger.plans.job import Job
from wattledger.plans.prepare import prepare_batch
from wattledger.plans.stages import PHASES, STAGES, Supervisor, run_once, run_stages
from wattledger.warehouse.runs import Run
from wattledger.warehouse.setup import initialise

log = logging.getLogger(__name__)

# Load long backfills a month at a time to limit reprocessing after a failure.
DAYS_PER_BATCH = 31


class DayRejectedError(Exception):
    """Raised when a scheduled run's data fails the quality gate."""


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed stage, and the delay between attempts."""

    retries: int = 2
    retry_delay_seconds: float = 300


@dataclass(frozen=True)
class ScheduledRun:
    """Result of a scheduled run, with per-stage attempts and status (success, failed or skipped)."""

    day: date
    statuses: dict[str, str]
    attempts: dict[str, int]
    batch: Batch | None
    error: str | None


def run_daily(job: Job, days: Iterable[date]) -> list[Run]:
    """Execute one run per day, oldest first, and return the run records.

    A rejected day changes no dimension, fact or cursor, and doesn't block later days. Exceptions
    don't block later days either: the batch is bisected to isolate the failing day, and the first
    such error is re-raised after all other days are processed.
    """
    if job.options.init_schema:
        initialise(job.warehouse)
    runs = []
    errors = []
    pending = list(batched(sorted(set(days)), DAYS_PER_BATCH))
    while pending:
        batch_days = pending.pop(0)
        try:
            runs += load_batch(prepare_batch(job, batch_days))
        except Exception as exc:
            log.warning(
                "The load of %s to %s stopped: %s", batch_days[0], batch_days[-1], exc
            )
            if midpoint := len(batch_days) // 2:
                pending[:0] = batch_days[:midpoint], batch_days[midpoint:]
            else:
                errors.append(exc)
    if errors:
        raise errors[0]
    return runs


def prepare_batches(job: Job, days: Iterable[date]) -> Iterator[Batch]:
    """Lazily prepare batches in date order."""
    return (
        prepare_batch(job, batch_days)
        for batch_days in batched(sorted(set(days)), DAYS_PER_BATCH)
    )


def load_batch(batch: Batch, supervisor: Supervisor = run_once) -> list[Run]:
    """Run all load stages for a prepared batch and return its closed runs."""
    if not batch.passing:
        return list(batch.runs)
    for phase in PHASES:
        run_stages(batch.warehouse, batch.batch_id, phase, supervisor)
    return deserialize_runs(batch.folder.receipt("finalize"))


def log_outcome(run: ScheduledRun) -> None:
    """Log an alert if the run failed, or a success message otherwise."""
    if run.error:
        log.error(
            "ALERT: the load of %s failed: %s %s", run.day, run.error, run.statuses
        )
    else:
        log.info("The load of %s succeeded", run.day)


def run_scheduled(
    job: Job,
    day: date,
    notify: Callable[[ScheduledRun], None] = log_outcome,
    policy: RetryPolicy = RetryPolicy(),
) -> ScheduledRun:
    """Load one day unattended, without backfilling, and report success or failure to `notify`.

    Failed stages are retried individually. Quality gate rejections are also retried, since the
    source may have corrected its data. Each prepare attempt gets its own run record.
    """
    statuses = dict.fromkeys(["prepare", *STAGES], "skipped")
    attempts, batch, error = dict.fromkeys(statuses, 0), None, None

    def run_with_retries[T](stage: str, stage_fn: Callable[[], T]) -> T:
        statuses[stage] = "failed"
        while True:
            attempts[stage] += 1
            try:
                job.on_progress(stage, "started")
                result = stage_fn()
                job.on_progress(stage, "written")
            except Exception as exc:
                if attempts[stage] > policy.retries:
                    raise
                log.warning(
                    "Attempt %d of stage %s failed: %s", attempts[stage], stage, exc
                )
                time.sleep(policy.retry_delay_seconds)
            else:
                statuses[stage] = "success"
                return result

    def prepare() -> None:
        nonlocal batch
        if job.options.init_schema:
            initialise(job.warehouse)
        batch = prepare_batch(job, [day])
        if not batch.passing:
            raise DayRejectedError(batch.runs[0].error_message)

    try:
        run_with_retries("prepare", prepare)
        load_batch(batch, run_with_retries)
    except Exception as exc:
        log.exception("The load of %s stopped", day)
        error = f"{type(exc).__name__}: {exc}"
    outcome = ScheduledRun(day, statuses, attempts, batch, error)
    notify(outcome)
    return outcome
