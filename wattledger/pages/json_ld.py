"""Extract variants from a page's embedded JSON-LD.

The structure varies too much between pages for `from_json`, and Spark's VARIANT type corrupts
non-ASCII text on a JVM whose default encoding isn't UTF-8. A small Python UDF therefore normalizes
the scripts to one schema. Elements with an unexpected structure are skipped and the rest are kept.
"""

import json
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    lower,
    ltrim,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

from wattledger.functions.markup import json_ld_scripts
from wattledger.functions.numbers import extract_number_text
from wattledger.functions.text import empty_to_null
from wattledger.pages.specs import build_variant_struct
from wattledger.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_NAME = "Standard"

_PROPERTY_TYPE = pa.struct({"name": pa.string(), "value": pa.string()})
_VARIANTS_TYPE = pa.list_(
    pa.struct(
        {
            "name": pa.string(),
            "price": pa.string(),
            "properties": pa.list_(_PROPERTY_TYPE),
        }
    )
)


def listed_variants(html: Column | str) -> Column:
    """Return the variants listed in a page's JSON-LD, in document order."""
    variants = arrow_udf(_parse_page_variants, from_arrow_type(_VARIANTS_TYPE))(
        json_ld_scripts(html)
    )
    return transform(
        variants,
        lambda variant: build_variant_struct(
            name=coalesce(empty_to_null(variant["name"]), lit(DEFAULT_NAME)),
            battery_kwh=_unsigned_number_text(_last_property(variant, "battery")),
            range_km=_unsigned_number_text(_last_property(variant, "range")),
            price_npr=_unsigned_number_text(variant["price"]),
        ),
    )


def _last_property(variant: Column, keyword: str) -> Column:
    matches = F.filter(
        variant["properties"], lambda prop: lower(prop["name"]).contains(keyword)
    )
    return try_element_at(matches, lit(-1))["value"]


def _unsigned_number_text(text: Column) -> Column:
    return ltrim(extract_number_text(text), lit("-"))


def _parse_page_variants(pages: pa.Array) -> pa.Array:
    variants = [
        [v for script in page or () for v in _parse_script_variants(script)]
        for page in pages.to_pylist()
    ]
    return pa.array(variants, _VARIANTS_TYPE)


def _parse_script_variants(script: str) -> Iterator[dict]:
    try:
        # NaN and Infinity are not valid JSON; parse_constant=int rejects them.
        document = json.loads(
            script, parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
        nodes = _filter_objects(_as_list(document))
    except (ValueError, ArithmeticError, RecursionError):
        return
    for variant in (
        item for node in nodes for item in _filter_objects(node.get("hasVariant"))
    ):
        (first_offer,) = _filter_objects(_as_list(variant.get("offers"))[:1]) or [{}]
        yield {
            "name": _text(variant.get("name")),
            "price": _format_scalar(first_offer.get("price")),
            "properties": [
                {
                    "name": _text(prop.get("name")),
                    "value": _format_scalar(prop.get("value")),
                }
                for prop in _filter_objects(variant.get("additionalProperty"))
            ],
        }


def _as_list(value: Any) -> list:
    return value if isinstance(value, list) else [value]


def _filter_objects(value: Any) -> list[dict]:
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def _text(value: Any) -> str | None:
    """Replace lone surrogates, which JSON allows but UTF-8 can't encode. Non-strings return None."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _format_scalar(value: Any) -> str | None:
    """Format a string or number as text, without scientific notation.

    Magnitudes below 1e-38 return "0", and those of 1e38 or more return None.
    """
    if not isinstance(value, Decimal):
        return _text(value)
    if not value or value.adjusted() < -38:
        return "0"
    return f"{value:f}" if value.adjusted() < 38 else None
