"""Synthetic test cases with hand-calculated results, independent of the library's constants."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import create_df
from wattledger.analytics.resale import resale_values, get_latest_retention_rates
from wattledger.cleaning.catalog import clean_catalog
from wattledger.cleaning.variants import (
    clean_variants,
    enrich_catalog,
    with_value_measures,
)
from wattledger.runtime import create_local_df
from wattledger.streaming.arrivals import STREAM_COLUMNS
from wattledger.warehouse.schema import STAGING_VARIANTS

CAR = {"as_of_date": date(2026, 3, 1), "kind": "car", "brand": "B", "model": "M"}


@pytest.mark.parametrize(
    ("ranges", "expected"),
    [
        ([(300, "CLTC"), (400, None), (350, "WLTP")], (400, "CLTC", 328, "12195.1220")),
        ([(400, "WLTP")], (400, "WLTP", 400, "10000")),
        ([(400, "nedc")], (400, "nedc", 312, "12820.5128")),
        ([(400, "MIDC")], (400, "MIDC", 352, "11363.6364")),
        ([(400, "ARA")], (400, "ARA", 360, "11111.1111")),
        ([(400, "EPA")], (400, "EPA", None, "10000")),
        ([], (250, None, None, "16000")),
    ],
)
def test_computes_wltp_range_estimate_and_price_per_km(spark, ranges, expected):
    raw_fields = {
        "price_lo": "Rs. 35,00,000",
        "price_hi": "4500000",
        "range_km": "250-270",
    }
    feed_df = create_local_df(spark, [CAR | raw_fields], STREAM_COLUMNS["tracker_feed"])
    variants = [
        CAR | {"position": position, "range_km": Decimal(km), "range_cycle": cycle}
        for position, (km, cycle) in enumerate(ranges)
    ]
    staged_df = create_local_df(
        spark, variants, STAGING_VARIANTS.columns.replace("NOT NULL", "")
    )
    enriched_df = enrich_catalog(
        clean_catalog(feed_df), clean_variants(staged_df), "position"
    )
    car_df = with_value_measures(enriched_df)
    actual = car_df.select(
        "range_km", "range_cycle", "range_km_wltp_est", "npr_per_km"
    ).first()
    assert tuple(actual) == (*expected[:3], Decimal(expected[3]))


def test_resale_values_round_half_away_from_zero_and_use_latest_valid_rate(spark):
    rates = [(1, "B", "2", "90"), (2, " B", "1.5 years", "50%"), (3, "B", "2", "n/a")]
    rates = create_df(
        spark, "turn int, brand string, age_years string, retained_pct string", *rates
    )
    schema = "vehicle_key long, natural_key string, brand_name string, price_mid_npr decimal(14,2)"
    models_df = create_df(
        spark, schema, (1, "k", "B", Decimal("100.01")), (2, "l", "b", Decimal(1))
    )
    resale_df = resale_values(models_df, get_latest_retention_rates(rates, ["turn"]))
    assert resale_df.collect() == [(1, 2, "k", Decimal("100.01"), 50, Decimal("50.01"))]
    assert resale_df.schema.simpleString() == (
        "struct<vehicle_key:bigint,age_years:int,natural_key:string,price_mid_npr:decimal(14,2),"
        "retained_pct:decimal(10,4),resale_npr:decimal(14,2)>"
    )
