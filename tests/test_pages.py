"""Test page extraction against a reference parser and on markup edge cases."""

import html
import json
from collections import Counter
from decimal import Decimal
from html.entities import html5

import pytest

from tests.page_reader import Page
from tests.support import assert_same_rows, executed_plan, create_df, records
from wattledger.cleaning.sql import CATALOG_CLEAN
from wattledger.functions.markup import visible_text
from wattledger.functions.sql import raw_vehicle_natural_key
from wattledger.pages import extraction, queries
from wattledger.sources.deliveries import PAGE_COLUMNS
from wattledger.sources.queries import variant_staging

REFERENCE_PARSERS = {
    queries.page_visible_text: lambda page: [{"page_text": page.text}],
    queries.page_level_specs: lambda page: [page.specs],
    queries.page_jsonld_variants: Page.listed_variants,
    queries.page_text_variants: Page.text_variants,
    queries.page_variant_extract: Page.variants,
}
BATTERY_RANGE_SCHEMA = "battery_kwh decimal(10,3), range_km decimal(10,2)"
POWER_SEATING_SCHEMA = "motor_kw decimal(10,3), dc_charge_kw decimal(10,3), seating int"
OUTPUT_SCHEMAS = {
    queries.page_visible_text: "page_text string",
    queries.page_level_specs: f"range_cycle string, body_type string, {POWER_SEATING_SCHEMA}, drivetrain string",
    queries.page_jsonld_variants: f"""position int, variant_name string, price_npr decimal(14,2),
        {BATTERY_RANGE_SCHEMA}""",
    queries.page_text_variants: f"""position int, tier string, variant_name string, {BATTERY_RANGE_SCHEMA},
        range_cycle string""",
    queries.page_variant_extract: f"""position int, as_of_date date, kind string, brand string,
        model string, detail_url string, tier string, variant_name string, {BATTERY_RANGE_SCHEMA},
        range_cycle string, {POWER_SEATING_SCHEMA}, body_type string, drivetrain string,
        price_npr decimal(14,2)""",
}


def parse_all_pages(data_dir, parser):
    pages = records(
        data_dir, "SELECT *, url AS detail_url FROM detail_pages WHERE html NOT NULL"
    )
    return [page | row for page in pages for row in parser(Page(page["html"]))]


def parse(spark, *pages):
    rows = [
        (index, None, "car", "b", "m", "u", page) for index, page in enumerate(pages)
    ]
    return extraction.parse_pages(create_df(spark, PAGE_COLUMNS, *rows))


@pytest.mark.parametrize("query", REFERENCE_PARSERS)
def test_query_matches_brute_force(spark, data_dir, query):
    actual_df = query(spark, data_dir)
    assert (
        actual_df.dtypes
        == create_df(spark, f"page_id bigint, {OUTPUT_SCHEMAS[query]}").dtypes
    )
    columns = actual_df.columns
    expected = [
        [row[name] for name in columns]
        for row in parse_all_pages(data_dir, REFERENCE_PARSERS[query])
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_staged_json_contains_all_variant_columns(spark, data_dir):
    staged = {
        (row.page_id, row.position): json.loads(row.raw_json, parse_float=Decimal)
        for row in variant_staging(spark, data_dir).collect()
    }
    expected = {
        (row["page_id"], row["position"]): {
            name: row[name] for name in extraction.VARIANT_COLUMNS
        }
        | {"as_of_date": str(row["as_of_date"])}
        for row in parse_all_pages(data_dir, Page.variants)
    }
    assert staged == expected


def test_extraction_status_matches_brute_force(spark, data_dir):
    cars = records(
        data_dir,
        f"""SELECT as_of_date, count(page_id) AS attempts, arg_max(html, page_id) AS html
        FROM (SELECT DISTINCT as_of_date, natural_key FROM ({CATALOG_CLEAN})
              WHERE kind_code = 'car')
        LEFT JOIN (SELECT *, {raw_vehicle_natural_key()} AS natural_key FROM detail_pages)
            USING (as_of_date, natural_key)
        GROUP BY as_of_date, natural_key""",
    )
    counts_by_day = {
        row["as_of_date"]: Counter() for row in records(data_dir, "FROM tracker_feed")
    }
    for car in cars:
        outcomes = ["failed" if car["attempts"] else "not_fetched"]
        if car["html"] is not None:
            variants = Page(car["html"]).variants()
            tier = variants[0]["tier"].removesuffix("s")
            outcomes = ["parsed", f"{tier}_pages", *["variants"] * len(variants)]
        counts_by_day[car["as_of_date"]].update(["cars", *outcomes])
    actual_df = queries.detail_extract_status(spark, data_dir)
    expected = [
        (day, *(counts[name] for name in actual_df.columns[1:]))
        for day, counts in counts_by_day.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_character_references_decode_per_html5_spec(spark):
    code_points = [0, 9, 39, 128, 150, 160, 0xD800, 0xFEFF, 0x1F697, 0x110000, 10**12]
    texts = [f"a&{name} b" for name in html5]
    texts += [
        template.format(n)
        for n in code_points
        for template in ("&#{};", "&#x{:x}z", "&#00{}")
    ]
    texts += [
        "&",
        "&&amp;",
        "&#;",
        "&#x;",
        "AT&T",
        "&amp;amp;",
        "300&nbspkm",
        "&notit;",
    ]
    df = create_df(spark, "text string", *zip(texts)).select(
        "text", visible_text("text")
    )
    assert dict(df.collect()) == {text: html.unescape(text).strip() for text in texts}


def test_decodes_very_long_numeric_character_references(spark):
    df = create_df(spark, "html string", (f"&#{'9' * 5000};&#{'0' * 5000}65;",))
    assert df.select(visible_text("html")).first()[0] == "\N{REPLACEMENT CHARACTER}A"


@pytest.mark.parametrize(
    "opening", ["<a b='", "<!--", "<script>", "<a ", "<", "&", "9", "<a b=1 "]
)
def test_long_unclosed_markup_parses_without_hanging(spark, opening):
    assert extraction.variant_rows(parse(spark, opening * 200_000)).count() == 1


def test_long_page_is_not_truncated(spark):
    page = "<p>filler &amp; more</p>" * 50_000 + "<p>60 kWh for 410 kmWLTP</p>"
    (variant,) = extraction.variant_rows(parse(spark, page)).collect()
    assert (variant.battery_kwh, variant.range_km, variant.range_cycle) == (
        60,
        410,
        "WLTP",
    )


def test_parses_json_numbers_in_scientific_notation(spark):
    document = (
        '{"hasVariant": [{"offers": {"price": 4.5e6}}, {"offers": {"price": 1e40}}]}'
    )
    page = f'<script type="application/ld+json">{document}</script>'
    prices = [
        row.price_npr for row in extraction.variant_rows(parse(spark, page)).collect()
    ]
    assert prices == [4_500_000, None]


def test_json_parsing_preserves_unicode_and_tolerates_pathological_input(spark):
    names = ["Tourér", "नाम", chr(0xD800)]
    escaped = json.dumps({"hasVariant": [{"name": name} for name in names]})
    scripts = [
        "[" * 100_000,
        "1e99999999999999999999",
        '{"hasVariant": [{"name": "é"}]}',
        escaped,
    ]
    page = "".join(
        f'<script type="application/ld+json">{script}</script>' for script in scripts
    )
    actual = [
        row.variant_name
        for row in extraction.variant_rows(parse(spark, page)).collect()
    ]
    assert actual == ["é", "Tourér", "नाम", "?"]


def test_extraction_counts_pages_and_variants(spark):
    parsed_df = parse(spark, None, "", "40 kWh 300 km, 50 kWh 380 km")
    assert extraction.count_extraction(parsed_df) == extraction.ExtractionCounts(
        2, 1, 3
    )


def test_visible_text_is_null_for_failed_fetch(spark):
    assert (
        create_df(spark, "html string", (None,)).select(visible_text("html")).first()[0]
        is None
    )


def test_pages_are_parsed_once(spark, small_dir):
    parsed_df = extraction.parse_pages(queries.fetched_pages(spark, small_dir))
    plan = executed_plan(extraction.variant_rows(parsed_df))
    assert plan.count("split(html") == plan.count("regexp_extract_all(html") == 1
    assert plan.count("ArrowEvalPython") == 1
