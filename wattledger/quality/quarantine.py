"""Find and quarantine invalid price-list lines so that a rejected day can be repaired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from wattledger.cleaning.catalog import is_valid_vehicle, with_catalog_columns
from wattledger.cleaning.variants import VEHICLE_DAY_KEY
from wattledger.operators.joins import lookup
from wattledger.quality.gate import (
    has_implausible_spec,
    has_inverted_prices,
    has_negative_price,
)
from wattledger.runtime import materialize_as_parquet
from wattledger.settings import KINDS
from wattledger.sources.feeds import TRACKER
from wattledger.warehouse.schema import CATALOG_QUARANTINE
from wattledger.warehouse.store import Warehouse, collect_partition_values


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite each input day's quarantine partition with its invalid lines, and return them."""
    table = warehouse[CATALOG_QUARANTINE].create()
    # The lines are scanned three times, so materialize them to avoid reparsing the source files.
    lines = materialize_as_parquet(
        lines.select("line_id", "as_of_date", *TRACKER.columns)
    )
    days = collect_partition_values(lines, "as_of_date")
    table.replace_partitions(
        find_invalid_lines(lines).hint("rebalance", "as_of_date"), cleared=days
    )
    return table.read(days)


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return raw lines dropped by cleaning or failing the quality gate, one row per line and reason."""
    with_raw = lines.withColumn("raw", struct(*TRACKER.columns))
    is_dropped = ~is_valid_vehicle().eqNullSafe(True)
    typed_lines = with_catalog_columns(with_raw).withColumn("dropped", is_dropped)
    duplicate_keys = materialize_as_parquet(
        typed_lines.filter(is_valid_vehicle())
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(F.min("line_id").alias("first_line"), count("*").alias("lines"))
        .filter("lines > 1")
    )
    is_retained = ~col("dropped")
    violation_conditions = {
        "invalid_kind": isnull("kind_code") | ~col("kind_code").isin(*KINDS),
        "blank_brand": isnull("brand_name"),
        "blank_model": isnull("model_name"),
        "negative_price": is_retained & has_negative_price(),
        "price_lo_above_hi": is_retained & has_inverted_prices(),
        "repeated_key": is_retained & (col("line_id") > col("first_line")),
        "implausible_spec": is_retained & has_implausible_spec(),
    }
    reasons = array(
        *(when(condition, reason) for reason, condition in violation_conditions.items())
    )
    return (
        lookup(typed_lines, duplicate_keys, VEHICLE_DAY_KEY)
        .select(
            "line_id",
            explode(reasons).alias("reason"),
            "as_of_date",
            "dropped",
            "raw.*",
        )
        .filter(isnotnull("reason"))
    )
