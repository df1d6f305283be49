"""Parquet tables with atomic writes.

Each write goes to a new directory and is committed by publishing a JSON manifest of the table's
directories. A job can therefore read a table while rewriting it, readers never see partial writes,
and no files are overwritten or deleted. Each table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from wattledger.operators.dedupe import last_per_key
from wattledger.runtime import PARQUET_CODEC, create_local_df
from wattledger.sources.folders import HadoopDirectory, VersionLog
from wattledger.warehouse.constraints import validate_key_constraints

_UNPARTITIONED_KEY = ""


@dataclass(frozen=True)
class TableSpec:
    """A table's name and fixed schema.

    key: the surrogate key column. grain: the columns that uniquely identify a row.
    partition_by: the date or integer partition column.
    checked: whether writes enforce foreign keys and the uniqueness of the key and the grain.
    references: foreign keys, as (column, referenced table) pairs.
    newest_by: merge-on-read ordering. Changes are appended; reads return the latest row per grain.
    """

    name: str
    columns: str
    key: str | None = None
    grain: tuple[str, ...] = ()
    partition_by: str | None = None
    checked: bool = False
    references: tuple[tuple[str, "TableSpec"], ...] = ()
    newest_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.columns)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select and cast the columns of `rows` to match the table schema.

        Missing nullable columns are filled with null. A null in a required column raises an error.
        """
        input_columns = set(rows.columns)

        def build_cast_expr(field: StructField) -> str:
            expr = field.name if field.name in input_columns else "NULL"
            if not field.nullable:
                expr = f"coalesce({field.name}, raise_error('{self.name}.{field.name} is null'))"
            return f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"

        return rows.selectExpr(*map(build_cast_expr, self.schema))


class Table:
    """A table stored in its own directory. Foreign keys resolve to sibling tables that exist."""

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        path: str,
        after_write: Callable[[str], None] = lambda name: None,
    ):
        self.spark = spark
        self.spec = spec
        self._path, self._after_write = path, after_write
        self._data = HadoopDirectory(spark, f"{path}/data")
        self._log = VersionLog(spark, f"{path}/versions")

    @property
    def last_key(self) -> int:
        """The highest surrogate key allocated so far."""
        return self._current()[1]["last_key"]

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._log.latest() is not None

    def create(self) -> "Table":
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._log.publish(
                0, {"columns": self.spec.columns, "last_key": 0, "folders": {}}
            )
        return self

    def partitions(self) -> list[str]:
        """Return the partition values as sorted strings."""
        return sorted(self._current()[1]["folders"])

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default), isolated from later writes."""
        folders = self._current()[1]["folders"]
        selected = (
            folders if partitions is None else {str(value) for value in partitions}
        )
        rows = self._scan(name for value in selected for name in folders.get(value, []))
        order_by = self.spec.newest_by
        return last_per_key(rows, self.spec.grain, order_by) if order_by else rows

    def append(self, rows: DataFrame) -> None:
        """Append rows. As with all writes, missing surrogate keys are generated."""
        self._write(rows, cleared=(), replace_written=False)

    def adopt(self, rows: DataFrame) -> None:
        """Append rows imported from another system, skipping key constraint validation."""
        self._write(rows, cleared=(), replace_written=False, trusted=True)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._write(rows, cleared=self.partitions(), replace_written=True)

    def replace_partitions(self, rows: DataFrame, cleared: Iterable[Any] = ()) -> None:
        """Overwrite only the partitions present in `rows` or listed in `cleared`."""
        self._write(rows, cleared, replace_written=True)

    def compact(self, max_folders: int = 1) -> None:
        """Compact partitions that appends have spread over more than `max_folders` directories."""
        folders = self._current()[1]["folders"]
        fragmented = [
            value for value, names in folders.items() if len(names) > max_folders
        ]
        if fragmented:
            columns = [self.spec.partition_by] if self.spec.partition_by else []
            self.replace_partitions(self.read(fragmented).hint("rebalance", *columns))

    def reserve_keys(self, max_key: int) -> None:
        """Exclude surrogate keys up to and including `max_key` from future allocation."""
        version, state = self._current()
        if max_key > state["last_key"]:
            self._log.publish(version + 1, {**state, "last_key": max_key})

    def superseded_folders(self) -> list[str]:
        """List data directories absent from the current manifest, for a retention job to expire.

        Expire them by age: they include in-progress writes, and readers may still be using others.
        """
        folders = self._current()[1]["folders"]
        active = {name.split("/")[0] for names in folders.values() for name in names}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in active
        ]

    def _current(self) -> tuple[int, dict[str, Any]]:
        current = self._log.latest()
        if current is None:
            raise FileNotFoundError(
                f"Table {self.spec.name} is missing; initialise the warehouse"
            )
        return current

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = sorted(f"{self._data.path}/{name}" for name in folders)
        if not paths:
            return create_local_df(self.spark, [], self.spec.columns)
        reader = self.spark.read.schema(self.spec.schema).option(
            "basePath", self._data.path
        )
        return reader.parquet(*paths).selectExpr(*self.spec.schema.names)

    def _write(
        self,
        rows: DataFrame,
        cleared: Iterable[Any],
        replace_written: bool,
        trusted: bool = False,
    ) -> None:
        version, state = self._current()
        folder = f"write=v{version + 1}-{uuid.uuid4().hex}"
        row_count, last_key = self._save(
            self.spec.conform(rows), folder, state["last_key"]
        )
        written = self._written_partitions(folder) if row_count else {}
        dropped = {str(value) for value in cleared} | (
            set(written) if replace_written else set()
        )
        folders = {
            value: names
            for value, names in state["folders"].items()
            if value not in dropped
        }
        if written and self.spec.checked and not trusted:
            self._check(
                written=written.values(),
                replaced=[
                    name
                    for value in dropped
                    for name in state["folders"].get(value, [])
                ],
                kept=[name for value in written for name in folders.get(value, [])],
            )
        for value, name in written.items():
            folders[value] = [*folders.get(value, []), name]
        if folders != state["folders"]:
            self._log.publish(
                version + 1, {**state, "last_key": last_key, "folders": folders}
            )
            self._after_write(self.spec.name)

    def _check(self, **folder_groups: Iterable[str]) -> None:
        """Validate key constraints, scanning only the affected partitions.

        This is sufficient because the grain determines the partition and generated keys are unique.
        """
        spec = self.spec
        root = self._path.rpartition("/")[0]
        tables = {
            fk: Table(self.spark, ref, f"{root}/{ref.name}")
            for fk, ref in spec.references
        }
        validate_key_constraints(
            spec.name,
            unique=[key for key in ((spec.key,), spec.grain) if any(key)],
            targets={
                fk: table.read() for fk, table in tables.items() if table.exists()
            },
            **{group: self._scan(folders) for group, folders in folder_groups.items()},
        )

    def _save(self, rows: DataFrame, folder: str, last_key: int) -> tuple[int, int]:
        """Write rows to a new directory and return the row count and highest allocated key."""
        key, observation = self.spec.key, Observation()
        if key:
            # Keys are generated in the write tasks, and Spark commits only one attempt per task,
            # so they stay unique across retries. They are not contiguous.
            new_key = monotonically_increasing_id() + (last_key + 1)
            rows = rows.withColumn(key, coalesce(key, new_key))
        metrics = count("*").alias("count"), F.max(key or lit(0)).alias("key")
        writer = rows.observe(observation, *metrics).write.option(
            "compression", PARQUET_CODEC
        )
        writer.parquet(
            f"{self._data.path}/{folder}", partitionBy=self.spec.partition_by
        )
        observed = observation.get
        return observed["count"], max(last_key, observed["key"] or 0)

    def _written_partitions(self, folder: str) -> dict[str, str]:
        if self.spec.partition_by is None:
            return {_UNPARTITIONED_KEY: folder}
        names = self._data.names(f"{folder}/{self.spec.partition_by}=*")
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}
