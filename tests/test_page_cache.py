"""Test that the page cache is compact and lossless. All pages are synthetic."""

import hashlib
import io
from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from tests.support import create_df, collect_sorted
from wattledger.pages.candidates import page_candidates
from wattledger.settings import SITE_URL
from wattledger.sources import page_cache
from wattledger.sources.recording import RecordedSite
from wattledger.sources.site import HttpClient, _fetch_batches

DAYS = [date(2026, 3, day) for day in (1, 2, 3)]
LINES_SCHEMA = (
    "line_id bigint, as_of_date date, kind string, brand string, model string"
)
RESPONSES_SCHEMA = "response_id long, url string, served_from timestamp_ntz, http_status int, body string"


def make_recorded_site(spark, cache_dir, *responses):
    """Build a RecordedSite from (model, hours since start of first day, status, body) tuples."""
    start = datetime(2026, 3, 1)
    rows = [
        (
            response_id,
            f"{SITE_URL}/new-cars/b/m{model}",
            start + timedelta(hours=hour),
            status,
            body,
        )
        for response_id, (model, hour, status, body) in enumerate(responses)
    ]
    return RecordedSite(
        spark, str(cache_dir), responses=create_df(spark, RESPONSES_SCHEMA, *rows)
    )


def make_candidates_factory(spark, num_models, days):
    cars = [
        (day, "car", "B", f"M{model}") for day in days for model in range(num_models)
    ]
    return lambda: page_candidates(
        create_df(spark, LINES_SCHEMA, *((n, *car) for n, car in enumerate(cars)))
    )


def test_cache_stores_many_pages_in_few_compact_files(spark, tmp_path):
    pages = [
        f"<h1>É {model}</h1>" + "<p>50 kWh for 400 km</p>" * 100 for model in range(200)
    ]
    site = make_recorded_site(
        spark, tmp_path, *((model, 0, 200, page) for model, page in enumerate(pages))
    )
    attempts_df = site.pages(
        DAYS, make_candidates_factory(spark, len(pages), DAYS), force=False
    )
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(files) <= 8
    assert sum(path.stat().st_size for path in files) < sum(map(len, pages)) / 4
    assert collect_sorted(attempts_df, "page_id", "status", "html", "checksum") == [
        (page_id, "fetched", page, hashlib.sha256(page.encode()).digest())
        for page_id, page in enumerate(pages * len(DAYS))
    ]


def test_forced_fetch_overwrites_only_successfully_fetched_pages(spark, tmp_path):
    responses = (
        (0, 0, 200, "old"),
        (1, 0, 200, ""),
        (0, 33, 200, "new"),
        (1, 33, 503, "busy"),
    )
    morning_site = make_recorded_site(spark, tmp_path, *responses)
    noon_site = replace(morning_site, time_of_day=timedelta(hours=12))

    def fetch(site, days, force=False):
        attempts_df = site.pages(days, make_candidates_factory(spark, 2, days), force)
        return [
            row[1:] for row in collect_sorted(attempts_df, "page_id", "status", "html")
        ]

    assert fetch(morning_site, DAYS[:2]) == [("fetched", "old"), ("fetched", "")] * 2
    refetched = [("fetched", "new"), ("failed", None)]
    assert fetch(noon_site, DAYS[1:2], force=True) == refetched
    assert (
        fetch(noon_site, DAYS)
        == [("cached", page) for page in ("old", "", "new", "")] + refetched
    )


@pytest.mark.parametrize("limit, value", [("PACK_BYTES", 2), ("PACK_PAGES", 2)])
def test_interrupted_fetch_persists_downloaded_pages(
    spark, tmp_path, monkeypatch, limit, value
):
    class FailingClient(HttpClient):
        def open(self, request):
            if request["cache_name"] == "d":
                raise RuntimeError("broken off")
            return io.BytesIO(request["cache_name"].encode())

    monkeypatch.setattr(page_cache, limit, value)
    cache = page_cache.PageCache(spark, str(tmp_path), DAYS[:1])
    requests = pa.record_batch({"cache_name": list("abcd"), "as_of_date": DAYS[:1] * 4})
    with pytest.raises(RuntimeError, match="broken off"):
        list(_fetch_batches(FailingClient(pause_seconds=0), cache.writer(), [requests]))
    assert len(list(tmp_path.rglob("*.parquet"))) == 2
    cached_df = cache.entries().join(cache.bodies(), "body_id")
    assert collect_sorted(cached_df, "cache_name", "html") == [
        (name, name) for name in "abc"
    ]


def test_unchanged_page_is_parsed_once_across_fetch_attempts(spark, tmp_path):
    site = make_recorded_site(
        spark, tmp_path, (0, 0, 200, "same"), (1, 0, 200, "not asked for")
    )
    attempts_df = site.pages(
        DAYS, make_candidates_factory(spark, 3, DAYS), force=False, with_html=False
    )
    parsed_bodies = []

    def parse_pages(pages_df):
        parsed_bodies.extend(collect_sorted(pages_df, "html"))
        return pages_df.withColumn("size", length("html")).drop("html")

    actual_df = site.read_pages(DAYS, attempts_df.filter("model != 'M1'"), parse_pages)
    assert collect_sorted(actual_df, "as_of_date", "model", "size") == [
        (day, "M0", 4) for day in DAYS
    ]
    assert parsed_bodies == [("same",)]
