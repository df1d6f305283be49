"""Schemas for the site's CSV feeds and a reader that loads landed files as string columns."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_and, coalesce, col, expr, row_number, shiftleft

from wattledger.sources.landing import LandingZone


@dataclass(frozen=True)
class Feed:
    """A feed's fixed, all-string schema.

    `columns` maps each column to its header aliases. The first non-empty value among them is used.
    """

    name: str
    datasets: tuple[str, ...]
    columns: Mapping[str, tuple[str, ...]]


TRACKER = Feed(
    "tracker_feed",
    ("ev_tracker",),
    {
        "kind": ("kind",),
        "brand": ("brand",),
        "model": ("model",),
        "price_lo": ("priceLo", "price_lo"),
        "price_hi": ("priceHi", "price_hi"),
        "battery_kwh": ("batteryKwh", "battery_kwh"),
        "range_km": ("rangeKm", "range_km"),
        "motor_kw": ("motorKw", "motor_kw"),
    },
)
PRICE_CHANGES = Feed(
    "price_change_feed",
    ("price_changes",),
    {
        "change_date": ("date", "change_date"),
        "kind": ("kind",),
        "brand": ("brand",),
        "model": ("model",),
        "variant": ("variant",),
        "old_price": ("oldPrice", "old_price"),
        "new_price": ("newPrice", "new_price"),
        "pct_change": ("pct", "pct_change"),
    },
)
BRANDS = Feed(
    "brand_feed",
    ("car_brand_snapshot", "bike_brand_snapshot"),
    {
        "brand": ("brand",),
        "model_count": ("modelCount",),
        "min_price": ("minPrice",),
        "median_price": ("medianPrice",),
        "max_price": ("maxPrice",),
        "distributor": ("distributor",),
    },
)
TAX = Feed(
    "tax_feed",
    ("provincial_tax",),
    {
        "province": ("province",),
        "verified": ("verified",),
        "vehicle_type": ("vehicleType", "vehicle_type"),
        "band": ("band",),
        "annual_tax_npr": ("annualTaxNpr", "annual_tax_npr"),
    },
)
RESALE = Feed(
    "resale_feed",
    ("resale_by_brand",),
    {"brand": ("brand",), "age_years": ("ageYears",), "retained_pct": ("retainedPct",)},
)
FEEDS = (TRACKER, PRICE_CHANGES, BRANDS, TAX)

REQUIRED_DATASETS = tuple(dataset for feed in FEEDS for dataset in feed.datasets)
# Resale data is landed for analysis, but the daily job doesn't load it into a table.
DATASETS = (*REQUIRED_DATASETS, *RESALE.datasets)


class UnreadableFeedError(Exception):
    """Raised when a day is missing a dataset or has a file that isn't valid UTF-8."""

    check_name = "readable_feeds"


def assign_download_ids(files_df: DataFrame) -> DataFrame:
    """Assign a sequential `download_id` to each day's files, ordered by dataset and filename."""
    day_window = Window.partitionBy("as_of_date").orderBy("dataset", "filename")
    return files_df.withColumn("download_id", row_number().over(day_window))


def find_unreadable_days(
    files_df: DataFrame, days: Collection[date]
) -> dict[date, UnreadableFeedError]:
    """Return an error for each day on which a required dataset is missing or unreadable."""
    statuses = (
        files_df.groupBy("as_of_date", "dataset").agg(bool_and("is_readable")).collect()
    )
    readable = {
        (day, dataset) for day, dataset, all_readable in statuses if all_readable
    }
    errors = {}
    for day in days:
        if missing := ", ".join(
            name for name in REQUIRED_DATASETS if (day, name) not in readable
        ):
            errors[day] = UnreadableFeedError(
                f"Missing or unreadable on {day}: {missing}"
            )
    return errors


def read_feed(
    landing_zone: LandingZone,
    feed: Feed,
    files_df: DataFrame,
    days: Collection[date] | None = None,
    own_line_ids: bool = False,
) -> DataFrame:
    """Return one row per record in a feed's readable landed files, with empty values as null.

    All files are read positionally in one scan, then mapped to columns using each file's header.
    `line_id` orders a day's rows by `download_id` and position within the file. If `own_line_ids`
    is true, the file's own `line_id` column takes precedence.
    """
    files_df = files_df.filter(col("is_readable") & col("dataset").isin(*feed.datasets))
    column_aliases = {**feed.columns, "line_id": ("line_id",) if own_line_ids else ()}
    headers = [header for aliases in column_aliases.values() for header in aliases]
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}')) AS `{name}`" for name in headers
    )
    file_metadata_df = files_df.selectExpr(
        *("location", "download_id", "dataset", "as_of_date", "has_crlf"),
        "filename AS source_file",
        f"struct({positions_sql}) AS place",
    )
    num_columns = file_metadata_df.selectExpr("max(greatest(place.*))").first()[0] or 0

    def coalesce_aliases(aliases: tuple[str, ...]) -> Column:
        cell_template = r"nullif(trim(TRAILING if(has_crlf, '\r', '') FROM get(cells, place.`{}` - 1)), '')"
        return expr(
            f"coalesce({', '.join([*map(cell_template.format, aliases), 'NULL'])})"
        )

    records_df = (
        landing_zone.records(feed.datasets, num_columns, days)
        .filter("record_no > 0")
        .join(file_metadata_df, "location")
        .withColumns(
            {
                name: coalesce_aliases(aliases)
                for name, aliases in column_aliases.items()
            }
        )
        .drop("cells", "place", "has_crlf")
    )
    generated_id = shiftleft(col("download_id").cast("bigint"), 32) + col("record_no")
    return records_df.withColumn(
        "line_id", coalesce(col("line_id").try_cast("bigint"), generated_id)
    )
