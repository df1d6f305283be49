"""Resale values, from the share of the new price that each brand retains as it ages."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.functions.numbers import parse_number
from wattledger.functions.text import clean_text
from wattledger.operators.dedupe import last_per_key
from wattledger.runtime import materialize_as_parquet
from wattledger.settings import PERCENT_TYPE, RUPEES_TYPE


def get_latest_retention_rates(lines: DataFrame, order: Sequence[str]) -> DataFrame:
    """The `retained_pct` per brand and age, from the last complete resale line in `order`."""
    figures = {
        "brand_name": clean_text("brand"),
        "age_years": parse_number("age_years", "decimal(10,0)").try_cast("int"),
        "retained_pct": parse_number("retained_pct", PERCENT_TYPE),
    }
    complete = lines.withColumns(figures).dropna(subset=list(figures))
    return last_per_key(complete, ["brand_name", "age_years"], order).select(*figures)


def resale_values(models: DataFrame, shares: DataFrame) -> DataFrame:
    """One row per model and age known for its brand; the value is null if unknown or too large.

    The shares are stored first, so that they are broadcast if they prove small.
    """
    value = col("price_mid_npr") * col("retained_pct") * Decimal("0.01")
    return models.join(materialize_as_parquet(shares), "brand_name").select(
        "vehicle_key",
        "age_years",
        "natural_key",
        "price_mid_npr",
        "retained_pct",
        value.try_cast(RUPEES_TYPE).alias("resale_npr"),
    )
