"""Stage each run's input, partitioned by run ID, for audit and replay."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, struct, to_json, when

from wattledger.cleaning.brands import with_brand_kind
from wattledger.cleaning.price_changes import deduplicate_lines, has_invalid_date
from wattledger.functions.text import is_true_word, strip
from wattledger.operators.merge import find_new_rows
from wattledger.pages.extraction import VARIANT_COLUMNS
from wattledger.sources import feeds
from wattledger.sources.feeds import Feed
from wattledger.warehouse import schema
from wattledger.warehouse.store import Warehouse, now
from wattledger.warehouse.table import TableSpec


def get_staging_table(feed: Feed) -> TableSpec:
    """Return the spec of the feed's staging table."""
    return _FEED_STAGING[feed.name][0]


def stage_feed(
    warehouse: Warehouse, feed: Feed, lines: DataFrame, run_ids: Collection[int]
) -> DataFrame:
    """Overwrite the feed's staging partitions for `run_ids` with `lines`, which must have `run_id`.

    Rows from other runs are unchanged. Returns the staged rows, read back from the table.
    """
    spec, transform = _FEED_STAGING[feed.name]
    return _overwrite_staging_partitions(warehouse, spec, transform(lines), run_ids)


def stage_variants(
    warehouse: Warehouse, variants: DataFrame, run_ids: Collection[int]
) -> DataFrame:
    """Stage page variants in the same way as a feed, adding a JSON copy of each in `raw_json`."""
    raw_json = to_json(struct(*VARIANT_COLUMNS), {"ignoreNullFields": "false"})
    with_raw_json = variants.withColumn("raw_json", raw_json)
    return _overwrite_staging_partitions(
        warehouse, schema.STAGING_VARIANTS, with_raw_json, run_ids
    )


def set_aside_unreadable_dates(warehouse: Warehouse, lines: DataFrame) -> None:
    """Quarantine price-change lines with unparseable dates, without inserting duplicates."""
    table = warehouse[schema.PRICE_CHANGE_QUARANTINE].create()
    invalid_lines = deduplicate_lines(lines.filter(has_invalid_date()))
    table.append(find_new_rows(table.read(), invalid_lines, ["as_of_date", "line_id"]))


def _overwrite_staging_partitions(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, run_ids: Collection[int]
) -> DataFrame:
    table = warehouse[spec]
    table.replace_partitions(df.withColumn("loaded_at", now()), cleared=run_ids)
    return table.read(run_ids)


def _normalise_tracker(lines: DataFrame) -> DataFrame:
    """Trim names, replace null names with empty strings, and convert blank measures to null."""
    names = {
        name: coalesce(strip(name), lit("")) for name in ("kind", "brand", "model")
    }
    measures = {
        name: when(strip(name) != "", col(name))
        for name in feeds.TRACKER.columns
        if name not in names
    }
    return lines.withColumns({**names, **measures, "kind": lower(names["kind"])})


def _normalise_tax(lines: DataFrame) -> DataFrame:
    """Parse `verified` strictly, keeping the raw value because cleaning tolerates whitespace."""
    return lines.withColumns(
        {"verified_cell": col("verified"), "verified": is_true_word("verified")}
    )


_FEED_STAGING: dict[str, tuple[TableSpec, Callable[[DataFrame], DataFrame]]] = {
    feeds.TRACKER.name: (schema.STAGING_TRACKER, _normalise_tracker),
    feeds.PRICE_CHANGES.name: (schema.STAGING_PRICE_CHANGES, lambda lines: lines),
    feeds.BRANDS.name: (schema.STAGING_BRANDS, with_brand_kind),
    feeds.TAX.name: (schema.STAGING_TAX, _normalise_tax),
}
