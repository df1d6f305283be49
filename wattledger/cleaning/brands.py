"""Parse the source site's brand statistics into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from wattledger.functions.numbers import read_count, parse_number
from wattledger.functions.text import clean_text
from wattledger.settings import KINDS, RUPEES_TYPE


def with_brand_kind(lines: DataFrame) -> DataFrame:
    """Add a `kind` column derived from the dataset name, keeping only brand snapshot rows."""
    kind_exprs = [
        when(col("dataset") == f"{kind}_brand_snapshot", kind) for kind in KINDS
    ]
    return lines.withColumn("kind", coalesce(*kind_exprs)).filter(isnotnull("kind"))


def clean_brand_snapshots(lines: DataFrame) -> DataFrame:
    """Parse lines tagged with `kind` into typed rows, dropping those without a brand name."""
    price_cols = ("min_price", "median_price", "max_price")
    return lines.select(
        "line_id",
        "as_of_date",
        col("kind").alias("kind_code"),
        clean_text("brand").alias("brand_name"),
        clean_text("distributor").alias("distributor"),
        read_count("model_count").alias("model_count"),
        *(
            parse_number(col_name, RUPEES_TYPE).alias(col_name)
            for col_name in price_cols
        ),
    ).filter(isnotnull("brand_name"))
