"""Select the detail pages to fetch for each day's price list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    shiftright,
    zeroifnull,
)

from wattledger.functions.keys import natural_key, vehicle_names
from wattledger.functions.text import all_non_blank, clean_kind, slug
from wattledger.operators.dedupe import first_per_key
from wattledger.operators.ordering import SLICE, with_running_aggregate
from wattledger.settings import SITE_URL

# Only car pages contain details beyond those in the price list.
PAGE_KINDS = ("car",)
# Recommended page limit for a first run.
FIRST_RUN_PAGE_LIMIT = 15

# Line ids are unique within a day, so no task sorts more than 2 ** 18 of that day's lines.
_SLICE_BITS = 18


def first_lines_per_slice(
    lines: DataFrame, limit: int, kinds: Sequence[str] = PAGE_KINDS
) -> DataFrame:
    """Pre-filter for the daily limit: keep the first `limit` lines of `kinds` per day and slice."""
    projected = lines.select("line_id", "as_of_date", "kind", "brand", "model")
    sliced = projected.withColumn(SLICE, shiftright("line_id", _SLICE_BITS))
    filtered = sliced.filter(clean_kind("kind").isin(*kinds))
    return first_per_key(filtered, ["as_of_date", SLICE], ["line_id"], limit).drop(
        SLICE
    )


def page_candidates(
    lines: DataFrame,
    limit: int = 0,
    kinds: Sequence[str] = PAGE_KINDS,
    site_url: str = SITE_URL,
) -> DataFrame:
    """Return one row per price-list line that has a detail page, with its URL and cache name.

    `in_limited_run` flags each day's first `limit` lines of the given kinds. Lines with a blank
    brand or model count toward the limit. A limit of 0 means unlimited.
    """
    vehicles = lines.withColumns(vehicle_names()).filter(col("kind_code").isin(*kinds))
    within_limit = lit(True)
    if limit > 0:
        sliced = vehicles.withColumn(SLICE, shiftright("line_id", _SLICE_BITS))
        vehicles = with_running_aggregate(
            sliced, "earlier", F.sum, lit(1), order=["line_id"], group=["as_of_date"]
        )
        within_limit = zeroifnull("earlier") < limit

    path_parts = ("kind_code", slug("brand_name"), slug("model_name"))
    detail_url = format_string(
        "%s/new-%ss/%s/%s", lit(site_url.rstrip("/")), *path_parts
    )
    return vehicles.filter(all_non_blank("brand", "model")).select(
        "line_id",
        "as_of_date",
        natural_key().alias("natural_key"),
        detail_url.alias("detail_url"),
        concat_ws("__", *path_parts).alias("cache_name"),
        within_limit.alias("in_limited_run"),
        "kind_code",
        "brand_name",
        "model_name",
    )
