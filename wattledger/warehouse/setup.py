"""Initialise a warehouse and import tables exported from an existing one."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, spark_partition_id

from wattledger.functions.keys import event_month
from wattledger.runtime import run_concurrently
from wattledger.sources.tables import read_table
from wattledger.warehouse import schema
from wattledger.warehouse.dimensions import load_dates, load_kinds
from wattledger.warehouse.price_events import get_max_change_date, save_watermark
from wattledger.warehouse.store import Warehouse
from wattledger.warehouse.table import TableSpec
from wattledger.warehouse.views import create_views

# Rebalance an export by partition only if output files would otherwise average fewer rows.
MIN_ROWS_PER_FILE = 20_000


def initialise(warehouse: Warehouse, export_dir: str | None = None) -> None:
    """Idempotently create missing tables, seed the vehicle kinds and create the views.

    If `export_dir` is given, also import that export. This requires a new warehouse.
    """
    create_tables(warehouse)
    import_jobs = [partial(take_over, warehouse, export_dir)] if export_dir else []
    run_concurrently(warehouse.spark, [partial(load_kinds, warehouse), *import_jobs])
    create_views(warehouse)


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing core tables, leaving existing ones unchanged."""
    run_concurrently(
        warehouse.spark, [warehouse[spec].create for spec in schema.CORE_TABLES]
    )


def take_over(warehouse: Warehouse, export_dir: str) -> None:
    """Import a Parquet export into a new warehouse, preserving its surrogate keys.

    Exports have no date dimension or watermark, so both are derived from the facts. Keys referenced
    by the facts are reserved to prevent reuse, even if the parent row is missing from the export.
    """
    snapshots, events = (
        read_table(warehouse.spark, export_dir, fact.name)
        for fact in (schema.SNAPSHOTS, schema.PRICE_EVENTS)
    )
    referenced_specs = (schema.BRANDS, schema.VEHICLES, schema.RUNS)
    max_keys_df = snapshots.unionByName(events, allowMissingColumns=True).agg(
        *(F.max(spec.key) for spec in referenced_specs)
    )
    copy_jobs = _build_copy_jobs(warehouse, export_dir, schema.EXPORTED_TABLES)
    derive_dates = partial(load_dates, warehouse, snapshots, events)
    *_, max_keys = run_concurrently(
        warehouse.spark, [*copy_jobs, derive_dates, max_keys_df.first]
    )
    for spec, max_key in zip(referenced_specs, max_keys):
        warehouse[spec].reserve_keys(max_key or 0)


def import_tables(
    warehouse: Warehouse, export_dir: str, specs: Sequence[TableSpec]
) -> None:
    """Import the given tables from an export. Importing price events also sets the watermark."""
    run_concurrently(warehouse.spark, _build_copy_jobs(warehouse, export_dir, specs))


def row_counts(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table, with its name in `name_col` and its `row_count`."""
    counts = (
        df.agg(lit(table_name).alias(name_col), count("*").alias("row_count"))
        for table_name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def _build_copy_jobs(
    warehouse: Warehouse, export_dir: str, specs: Sequence[TableSpec]
) -> list[Callable[[], None]]:
    if non_empty := [spec.name for spec in specs if warehouse[spec].partitions()]:
        raise ValueError(
            f"Only unused tables can take over an export, not {', '.join(non_empty)}"
        )

    def copy_table(spec: TableSpec) -> None:
        df = read_table(warehouse.spark, export_dir, spec.name)
        if spec is schema.PRICE_EVENTS:
            df = df.withColumn("event_month", event_month())
        if spec.partition_by and _would_write_small_files(df, spec.partition_by):
            df = df.hint("rebalance", spec.partition_by)
        warehouse[spec].adopt(df)

    def initialise_watermark() -> None:
        events = read_table(warehouse.spark, export_dir, schema.PRICE_EVENTS.name)
        save_watermark(warehouse, get_max_change_date(events))

    copy_jobs = [partial(copy_table, spec) for spec in specs]
    return (
        [*copy_jobs, initialise_watermark]
        if schema.PRICE_EVENTS in specs
        else copy_jobs
    )


def _would_write_small_files(df: DataFrame, partition_by: str) -> bool:
    files = (
        df.withColumn("task", spark_partition_id())
        .groupBy("task", partition_by)
        .count()
    )
    return (files.agg(avg("count")).first()[0] or 0) < MIN_ROWS_PER_FILE
