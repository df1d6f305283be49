"""File-based warehouse storage, with one subdirectory per table."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattledger.runtime import new_scratch_path
from wattledger.warehouse.table import Table, TableSpec

# Maps each session to the warehouse root it subscribes to and the listener to notify on writes.
_subscriptions: dict[SparkSession, tuple[str, Callable[[str], None]]] = {}
_lock = threading.Lock()


@dataclass(frozen=True)
class Warehouse:
    """A stateless handle to the tables under `root`. All state is stored in that directory."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, *specs: TableSpec) -> "Warehouse":
        """Create a warehouse with the given tables in the session's shared scratch directory."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"))
        for spec in specs:
            warehouse[spec].create()
        return warehouse

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, spec, f"{self.root}/{spec.name}", self._announce)

    def subscribe(self, listener: Callable[[str], None]) -> None:
        """Set the session's sole listener, which receives each table name this process writes."""
        with _lock:
            _subscriptions[self.spark] = self.root, listener

    def _announce(self, table_name: str) -> None:
        with _lock:
            for root, listener in _subscriptions.values():
                if root == self.root:
                    listener(table_name)


def now() -> Column:
    """Return the current UTC time as a literal, so retried tasks write the same timestamp."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def collect_partition_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct days or months in `column`. Their cardinality is safely low."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
