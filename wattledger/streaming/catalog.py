"""Streaming jobs for the price list and model pages. Results don't depend on arrival order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from wattledger.cleaning.catalog import CATALOG_MEASURE_COLUMNS, clean_catalog
from wattledger.cleaning.variants import clean_variants
from wattledger.pages.extraction import parse_pages, variant_rows
from wattledger.runtime import repartition_if_needed
from wattledger.streaming.arrivals import append_changes, start_stream
from wattledger.warehouse import schema
from wattledger.warehouse.dimensions import FEED_ORDER
from wattledger.warehouse.store import Warehouse


def track_latest_catalog(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain each vehicle's latest prices, specifications, first/last seen dates and line count.

    The state store holds one row per vehicle. Each micro-batch appends the full state of the
    vehicles it updated, so replaying it doesn't double-count lines.
    """
    table = warehouse[schema.LIVE_CATALOG].create()
    vehicle_states = (
        clean_catalog(lines)
        .groupBy("natural_key")
        .agg(
            F.min("as_of_date").alias("first_seen_date"),
            F.max("as_of_date").alias("last_seen_date"),
            count("*").alias("lines"),
            max_by(struct(*CATALOG_MEASURE_COLUMNS), struct(*FEED_ORDER)).alias(
                "newest"
            ),
        )
        .select("*", "newest.*")
    )
    process_batch = partial(append_changes, table)
    return start_stream(
        warehouse, "latest_catalog", vehicle_states, process_batch, interval
    )


def track_page_variants(
    warehouse: Warehouse, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of daily variants, taking each from the latest fetch that included it."""
    table = warehouse[schema.LIVE_VARIANTS].create()

    def process_batch(batch: DataFrame) -> None:
        append_changes(
            table,
            clean_variants(variant_rows(parse_pages(repartition_if_needed(batch)))),
        )

    return start_stream(warehouse, "page_variants", pages, process_batch, interval)
