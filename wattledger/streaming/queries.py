"""Queries that run the streaming jobs to completion over a directory of Parquet tables.

Each writes to a new warehouse in the session's scratch space, and reads its result from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from wattledger.sources.tables import table_path
from wattledger.streaming import catalog, price_changes
from wattledger.streaming.arrivals import read_file_stream
from wattledger.warehouse import schema
from wattledger.warehouse.queries import read_events_with_delivery_date
from wattledger.warehouse.setup import import_tables
from wattledger.warehouse.store import Warehouse


def stream_price_change_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price events that streaming ingestion adds to the exported fact table."""
    warehouse = _create_warehouse_with_events_and_vehicles(spark, data_dir)
    lines = _read_table_stream(spark, data_dir, "price_change_feed")
    price_changes.ingest_price_changes(warehouse, lines).awaitTermination()
    return read_events_with_delivery_date(warehouse).filter(isnotnull("delivered_on"))


def stream_weekly_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of distinct price rises and cuts per week and brand."""
    warehouse = Warehouse.scratch(spark)
    lines = _read_table_stream(spark, data_dir, "price_change_feed")
    price_changes.count_weekly_moves(warehouse, lines).awaitTermination()
    return warehouse[schema.WEEKLY_PRICE_MOVES].read().drop("week_month")


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each new price drop of at least 5% on a catalog vehicle."""
    warehouse = _create_warehouse_with_events_and_vehicles(spark, data_dir)
    lines = _read_table_stream(spark, data_dir, "price_change_feed")
    price_changes.alert_price_drops(warehouse, lines).awaitTermination()
    return warehouse[schema.PRICE_DROP_ALERTS].read().drop("event_month")


def stream_latest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest prices and specifications from the price-list stream."""
    warehouse = Warehouse.scratch(spark)
    lines = _read_table_stream(spark, data_dir, "tracker_feed")
    catalog.track_latest_catalog(warehouse, lines).awaitTermination()
    return warehouse[schema.LIVE_CATALOG].read()


def stream_page_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily variant specifications from a stream of fetched pages."""
    warehouse = Warehouse.scratch(spark)
    pages = _read_table_stream(spark, data_dir, "detail_pages")
    catalog.track_page_variants(warehouse, pages).awaitTermination()
    return warehouse[schema.LIVE_VARIANTS].read().drop("position")


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table using a glob, since a file source requires a plain path to be a directory."""
    return read_file_stream(spark, name, table_path(data_dir, f"{{{name}}}"))


def _create_warehouse_with_events_and_vehicles(
    spark: SparkSession, data_dir: str
) -> Warehouse:
    exported_tables = [schema.PRICE_EVENTS, schema.VEHICLES]
    warehouse = Warehouse.scratch(
        spark, *exported_tables, schema.WATERMARKS, schema.DATES
    )
    import_tables(warehouse, data_dir, exported_tables)
    return warehouse
