"""Prepared batches, which hold all state shared by the load stages outside the warehouse tables."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from wattledger.runtime import PARQUET_CODEC
from wattledger.sources.folders import HadoopDirectory
from wattledger.warehouse.runs import LoadMode, Run, RunStatus
from wattledger.warehouse.store import Warehouse


class BatchFolder(HadoopDirectory):
    """Directory holding a batch's Parquet datasets and a completion marker per finished stage."""

    def __init__(self, warehouse: Warehouse, batch_id: int):
        super().__init__(warehouse.spark, f"{warehouse.root}/batches/{batch_id}")

    def save_part(self, name: str, df: DataFrame) -> DataFrame:
        """Write a dataset to Parquet and return a DataFrame that reads the saved files."""
        df.write.parquet(f"{self.path}/{name}", compression=PARQUET_CODEC)
        self.write_json(f"{name}.schema.json", df.schema.toDDL())
        return self.read_part(name)

    def read_part(self, name: str) -> DataFrame:
        """Read a dataset using its saved schema, since an empty dataset may have no files."""
        schema_ddl = self.read_json(f"{name}.schema.json")
        return self.spark.read.schema(schema_ddl).parquet(f"{self.path}/{name}")

    def is_done(self, stage: str) -> bool:
        """Return whether a stage has finished."""
        return self.has(f"{stage}.done.json")

    def mark_done(self, stage: str, result: Any) -> None:
        """Write a stage's result to its completion marker. Reruns keep the original marker."""
        if not self.is_done(stage):
            self.write_json(f"{stage}.done.json", result)

    def receipt(self, stage: str) -> Any:
        """Read a finished stage's result from its completion marker."""
        return self.read_json(f"{stage}.done.json")


@dataclass(frozen=True)
class Batch:
    """Cleaned and validated input data for one or more days, with one run per day.

    Run ids are consecutive, and the first one serves as the batch id.
    """

    warehouse: Warehouse
    runs: Sequence[Run]

    @classmethod
    def open(cls, warehouse: Warehouse, batch_id: int) -> "Batch":
        """Open a batch that was prepared earlier, possibly by another process."""
        return cls(
            warehouse,
            deserialize_runs(BatchFolder(warehouse, batch_id).receipt("prepare")),
        )

    @property
    def batch_id(self) -> int:
        """The id that stages use to look up this batch."""
        return self.runs[0].run_id

    @property
    def folder(self) -> BatchFolder:
        """The directory where this batch is stored."""
        return BatchFolder(self.warehouse, self.batch_id)

    @property
    def full_reload(self) -> bool:
        """Whether to ignore the price-change cursor."""
        return self.runs[0].mode == LoadMode.FULL

    @property
    def passing(self) -> dict[date, int]:
        """The days that passed the quality gate, mapped to their run ids."""
        return {
            run.as_of_date: run.run_id
            for run in self.runs
            if run.status != RunStatus.FAILED
        }

    def part(self, name: str) -> DataFrame:
        """Read catalog, variants, brands, tax, events or files, filtered to the passing days."""
        return self.folder.read_part(name).filter(
            col("run_id").isin(list(self.passing.values()))
        )

    def judged_catalog(self) -> DataFrame:
        """Return the catalog for all days, including rejected ones, with each day's `failed_check`."""
        failed_checks = lit([run.failed_check for run in self.runs]).cast(
            "array<string>"
        )
        failed_check = get(failed_checks, (col("run_id") - self.batch_id).cast("int"))
        return self.folder.read_part("catalog").withColumn("failed_check", failed_check)


def serialize_runs(runs: Sequence[Run]) -> list[dict[str, Any]]:
    """Convert runs to dicts for a completion marker."""
    return [asdict(run) for run in runs]


def deserialize_runs(records: Sequence[Mapping[str, Any]]) -> list[Run]:
    """Rebuild runs from the records in a completion marker."""
    date_fields = ("as_of_date", "cursor_date")
    return [
        Run(**{**run, **{name: parse_optional_date(run[name]) for name in date_fields}})
        for run in records
    ]


def parse_optional_date(text: str | None) -> date | None:
    """Parse an ISO date from a completion marker, or return None if it is missing."""
    return date.fromisoformat(text) if text else None
