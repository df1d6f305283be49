"""Tests for the data cleaning functions on hand-picked input values."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import create_df
from wattledger.functions import dates, keys, measures, numbers, text
from wattledger.settings import RUPEES_TYPE

RULE_CASES = {
    "number": (
        lambda column: numbers.parse_number(column, RUPEES_TYPE).cast("string"),
        {
            "45,00,000": "4500000.00",
            "Rs. 45 lakh": "45.00",
            "10-20": "10.00",
            "a-2.675": "-2.68",
            "0.125": "0.13",
            "१२.५": "12.50",
            "999999999999.994": "999999999999.99",
            "999999999999.995": None,
            "N/A": None,
            "-": None,
            None: None,
        },
    ),
    "count": (
        numbers.read_count,
        {"7.7": 7, "-7.7": -7, "१,200": 1200, "2147483648": 0, None: 0},
    ),
    "text": (
        text.clean_text,
        {
            "\xa0 a  b\t\N{EM SPACE}": "a  b",
            " \n": None,
            "": None,
            "\x1fa": "\x1fa",
            None: None,
        },
    ),
    "flag": (
        text.is_true_word,
        {"YES": True, "1": True, "true ": False, "no": False, None: False},
    ),
    "slug": (
        text.slug,
        {" E_Drive  (Pro+) ": "e-drive-pro", "A - Ö": "a---ö", "+": "", "का": "क"},
    ),
    "folded name": (text.fold_name, {"É-Tron 5": "étron5", "+++": None}),
    "date": (
        dates.read_date,
        {
            "2024-02-29T23:45": date(2024, 2, 29),
            "2026-02-29": None,
            " 2026-03-01": None,
            "2026-3-1": None,
            "0000-01-01": None,
        },
    ),
    "event month": (keys.event_month, {"2026-02-03|car": 202602, "odd": 0}),
}


@pytest.mark.parametrize("name", RULE_CASES)
def test_cleaning_rule_returns_expected_values(spark, name):
    rule, expected = RULE_CASES[name]
    input_df = create_df(spark, "cell string", *zip(expected))
    assert dict(input_df.select("cell", rule("cell")).collect()) == expected


def test_event_key_uses_plain_decimal_prices_and_keeps_empty_fields(spark):
    schema_ddl = f"""change_date date, kind_code string, brand_name string, model_name string,
        variant_name string, old_price_npr {RUPEES_TYPE}, new_price_npr {RUPEES_TYPE}"""
    events = create_df(
        spark,
        schema_ddl,
        (date(2026, 1, 2), "car", "B", "M", None, Decimal(0), Decimal(12_500_000)),
        (date(2026, 1, 2), None, None, None, "V", Decimal("12.50"), Decimal("12.25")),
    )
    assert [key for (key,) in events.select(keys.natural_event_key()).collect()] == [
        "2026-01-02|car|B|M|||12500000.0",
        "2026-01-02||||V|12.5|12.25",
    ]


def test_unit_price_is_rounded_only_once(spark):
    # The quotient is 0.00004999999999999..., which double rounding would turn into 0.0001.
    price = Decimal("499.99")
    amount = Decimal("9999800.001")
    input_df = create_df(
        spark, f"price {RUPEES_TYPE}, amount decimal(10,3)", (price, amount)
    )
    assert input_df.select(measures.unit_price("price", "amount")).first()[0] == 0
