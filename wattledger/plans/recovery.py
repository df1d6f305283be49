"""Recovery drills: inject crashes and failures at critical points in the daily job, then recover."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from wattledger.plans.batch import Batch
from wattledger.plans.daily import RetryPolicy, ScheduledRun, run_daily, run_scheduled
from wattledger.plans.intake import Intake
from wattledger.plans.job import Job
from wattledger.plans.prepare import prepare_batch
from wattledger.plans.stages import (
    DIMENSION_STAGES,
    run_stages,
    vehicles_with_known_from,
)
from wattledger.warehouse.price_events import insert_events


class InjectedFaultError(Exception):
    """A failure deliberately injected by a recovery drill."""


def run_with_faults(
    job: Job, day: date, faults: Mapping[tuple[str, str], int]
) -> ScheduledRun:
    """Run the scheduled job with injected faults and no retry delay.

    `faults` maps each (stage, progress event) to the number of times it should fail.
    """
    remaining_faults = Counter(faults)

    def inject_fault(stage: str, event: str) -> None:
        if remaining_faults[stage, event]:
            remaining_faults[stage, event] -= 1
            raise InjectedFaultError(f"Stage {stage} was made to fail once {event}")

    policy = RetryPolicy(retry_delay_seconds=0)
    return run_scheduled(replace(job, on_progress=inject_fault), day, policy=policy)


def run_with_injected_faults(job: Job, days: Sequence[date]) -> None:
    """Load `days` with two simulated crashes, rerunning each interrupted day as a new attempt.

    The first passing day stops after its dimensions are written, and the last one between writing
    its price events and the cursor. As with a killed process, the interrupted run keeps its running
    status, and the next attempt sees only persisted state.
    """
    bounds = find_passing_day_bounds(job, days)
    if not bounds:
        run_daily(job, days)
        return
    first_day, last_day = bounds
    stop_after_dimensions(job, [day for day in days if day <= first_day])
    run_daily(job, [day for day in days if first_day <= day < last_day])
    stop_before_cursor(job, [last_day])
    run_daily(job, [day for day in days if day >= last_day])


def find_passing_day_bounds(job: Job, days: Sequence[date]) -> tuple[date, date] | None:
    """Return the first and last days that would pass the quality gate, or None if none would.

    Searches inwards from both ends, doubling the step each time, to avoid validating the days
    in between.
    """
    candidates, passed, step = sorted(set(days)), set(), 1
    while candidates and not {candidates[0], candidates[-1]} <= passed:
        unresolved_ends = [
            ordered[:step]
            for ordered in (candidates, candidates[::-1])
            if ordered[0] not in passed
        ]
        to_check = set().union(*unresolved_ends) - passed
        rejected = set(Intake.land(job, sorted(to_check)).dry_run())
        passed |= to_check - rejected
        candidates, step = [day for day in candidates if day not in rejected], 2 * step
    return (candidates[0], candidates[-1]) if candidates else None


def stop_after_dimensions(job: Job, days: Sequence[date]) -> Batch:
    """Prepare a batch for `days` and run only its dimension stages."""
    batch = prepare_batch(job, days)
    run_stages(job.warehouse, batch.batch_id, DIMENSION_STAGES)
    return batch


def stop_before_cursor(job: Job, days: Sequence[date]) -> None:
    """Load all dimensions and facts for `days` without advancing the cursor."""
    batch = stop_after_dimensions(job, days)
    run_stages(job.warehouse, batch.batch_id, ["catalog_facts"])
    insert_events(
        job.warehouse,
        batch.part("events"),
        vehicles_with_known_from(batch),
        batch.full_reload,
    )
