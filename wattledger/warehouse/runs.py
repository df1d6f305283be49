"""The ETL run audit log: one record per attempt to load a day."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit

from wattledger.operators.merge import upsert
from wattledger.runtime import create_local_df
from wattledger.warehouse.schema import RUNS
from wattledger.warehouse.store import Warehouse, now

log = logging.getLogger(__name__)

MAX_ERROR_LENGTH = 2000

_RUN_COLUMNS = """run_id bigint, as_of_date date, mode string, status string, failed_check string,
    error_message string, rows_catalog bigint, rows_details bigint, rows_price_chg bigint,
    cursor_date date, pages_fetched bigint, pages_cached bigint, pages_failed bigint"""


class LoadMode(StrEnum):
    """Whether a run applies the price-change watermark."""

    INCREMENTAL = "INCREMENTAL"
    FULL = "FULL"


class RunStatus(StrEnum):
    """The status of a run. A killed run remains `RUNNING`."""

    RUNNING = "running"
    SUCCESS = "success"
    FAILED = "failed"


@dataclass(frozen=True)
class Run:
    """An attempt to load one day."""

    run_id: int
    as_of_date: date
    mode: str
    status: str = RunStatus.RUNNING
    failed_check: str | None = None
    error_message: str | None = None
    rows_catalog: int | None = None
    rows_details: int | None = None
    rows_price_chg: int | None = None
    cursor_date: date | None = None
    pages_fetched: int = 0
    pages_cached: int = 0
    pages_failed: int = 0

    def failed(self, error: BaseException, check_name: str | None = None) -> "Run":
        """Return a copy of this run marked as failed with `error`."""
        return replace(
            self,
            status=RunStatus.FAILED,
            failed_check=check_name,
            error_message=f"{type(error).__name__}: {error}"[:MAX_ERROR_LENGTH],
            rows_catalog=0,
            rows_details=0,
            rows_price_chg=0,
        )


def start_runs(warehouse: Warehouse, days: Sequence[date], mode: LoadMode) -> list[Run]:
    """Record a new run with status `RUNNING` for each day."""
    table = warehouse[RUNS]
    runs = [
        Run(run_id, day, mode)
        for run_id, day in enumerate(days, start=table.last_key + 1)
    ]
    records = create_local_df(warehouse.spark, map(asdict, runs), _RUN_COLUMNS)
    table.append(records.withColumn("started_at", now()).coalesce(1))
    return runs


def close_runs(warehouse: Warehouse, runs: Sequence[Run]) -> None:
    """Record the final state and finish time of each run."""
    if not runs:
        return
    table = warehouse[RUNS]
    records = create_local_df(warehouse.spark, map(asdict, runs), _RUN_COLUMNS)
    table.replace(
        upsert(table.read(), records.withColumn("finished_at", now()), ["run_id"])
    )


@contextmanager
def failing_runs(warehouse: Warehouse, runs: Sequence[Run]) -> Iterator[None]:
    """Mark the runs as failed if the block raises, then re-raise the exception."""
    try:
        yield
    except Exception as error:
        try:
            close_runs(warehouse, [run.failed(error) for run in runs])
        except Exception:
            log.exception("The failure couldn't be recorded, so its runs stay running")
        raise


def run_id_for_date(runs: Sequence[Run]) -> Column:
    """Return a column that maps each row's `as_of_date` to its run ID."""
    pairs = [lit(value) for run in runs for value in (run.as_of_date, run.run_id)]
    return create_map(*pairs)[col("as_of_date")].cast("bigint")
