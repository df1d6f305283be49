"""Natural keys that identify vehicles and price events across deliveries."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    nullifzero,
    regexp_replace,
    regexp_substr,
    replace,
)

from wattledger.functions.text import clean_kind, clean_text

UNKNOWN = "(unknown)"


def vehicle_names() -> dict[str, Column]:
    """Return expressions that clean the raw kind, brand and model columns."""
    return {
        "kind_code": clean_kind("kind"),
        "brand_name": clean_text("brand"),
        "model_name": clean_text("model"),
    }


def brand_labels() -> dict[str, Column]:
    """Return an event's kind and brand as report labels, replacing nulls with `UNKNOWN`."""
    return {name: coalesce(name, lit(UNKNOWN)) for name in ("kind_code", "brand_name")}


def natural_key(
    kind_code: Column | str = "kind_code",
    brand_name: Column | str = "brand_name",
    model_name: Column | str = "model_name",
) -> Column:
    """Build the kind|brand|model key from cleaned names. The key is null if any part is null."""
    separator = lit("|")
    return concat(kind_code, separator, brand_name, separator, model_name)


def natural_event_key() -> Column:
    """Build the date|kind|brand|model|variant|old price|new price key of a cleaned event.

    Null parts become empty strings.
    """
    key_parts = [
        col("change_date").cast("string"),
        "kind_code",
        "brand_name",
        "model_name",
        "variant_name",
        _format_key_price("old_price_npr"),
        _format_key_price("new_price_npr"),
    ]
    return array_join(array(*key_parts), "|", null_replacement="")


def event_month(event_key: Column | str = "natural_event_key") -> Column:
    """Extract the leading month of an event key as yyyymm, or 0 if there is none.

    Event tables are partitioned by this value, so a key lookup only needs to scan one partition.
    """
    month = regexp_substr(event_key, lit("^[0-9]{4}-[0-9]{2}"))
    return coalesce(replace(month, lit("-")).cast("int"), lit(0))


def _format_key_price(price_col: str) -> Column:
    """Format a price for use in a key, e.g. 12500000.0, 12.5 or 12.25. Zero is treated as null."""
    return regexp_replace(nullifzero(price_col).cast("string"), "0$", "")
