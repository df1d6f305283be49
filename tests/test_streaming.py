"""Test that streaming output matches batch output regardless of file batching or restarts."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.page_reader import Page
from tests.support import assert_matches_sql, assert_same_rows, records
from wattledger.functions.sql import raw_vehicle_natural_key
from wattledger.quality.sql import PRICE_CHANGE_QUARANTINE
from wattledger.streaming import catalog, price_changes, queries, sql
from wattledger.streaming.arrivals import read_file_stream
from wattledger.warehouse import schema, setup
from wattledger.warehouse.queries import read_events_with_delivery_date
from wattledger.warehouse.store import Warehouse
from wattledger.warehouse.table import Table

VARIANT_KEY = ("as_of_date", "natural_key", "variant_name")
VARIANT_SPECS = (
    "battery_kwh",
    "range_km",
    "range_cycle",
    "motor_kw",
    "seating",
    "price_npr",
)
VARIANT_COLUMNS = (*VARIANT_KEY, "page_id", *VARIANT_SPECS)


@pytest.fixture
def warehouse(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark, *schema.CORE_TABLES)
    setup.import_tables(warehouse, awkward_dir, [schema.PRICE_EVENTS, schema.VEHICLES])
    return warehouse


@pytest.fixture
def run_with_crash(spark, warehouse, awkward_dir, tmp_path, monkeypatch):
    """Provide a helper that streams a table as four files, crashes after a write and restarts."""

    def run(start_stream, table_name, crash_after, split_by_day=False):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        parts = [table.take(list(range(n, len(table), 4))) for n in range(4)]
        if split_by_day:
            days = sorted(set(table["as_of_date"].to_pylist()))
            date_ranges = (days[:1], days[1:5], days[5:6], days[6:])
            parts = [
                table.filter(pc.field("as_of_date").isin(dates))
                for dates in date_ranges
            ]

        def ingest_parts(*indices):
            for index in indices:
                pq.write_table(parts[index], tmp_path / f"{index}.parquet")
                os.utime(tmp_path / f"{index}.parquet", (0, 1_700_000_000 + index))
            start_stream(
                warehouse, read_file_stream(spark, table_name, str(tmp_path), 1)
            ).awaitTermination()

        def write_and_crash(self, *args, original_write=Table._write, **kwargs):
            original_write(self, *args, **kwargs)
            if self.spec is crash_after:
                raise OSError("made-up crash")

        ingest_parts(0)
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up"):
                ingest_parts(1)
        ingest_parts(2, 3)

    return run


def expected_variants(data_dir):
    pages = records(
        data_dir,
        f"""SELECT *, {raw_vehicle_natural_key()} AS natural_key FROM detail_pages
        WHERE html IS NOT NULL AND natural_key IS NOT NULL ORDER BY page_id""",
    )
    rows = [
        page | variant | {"variant_name": variant["variant_name"].strip() or "Model"}
        for page in pages
        for variant in Page(page["html"]).variants()
    ]
    values = [tuple(row[name] for name in VARIANT_COLUMNS) for row in rows]
    return {row[:3]: row for row in values}.values()


@pytest.mark.parametrize("crash_after", [schema.PRICE_EVENTS, schema.WATERMARKS])
def test_ingest_resumes_after_crash(
    warehouse, awkward_dir, run_with_crash, crash_after
):
    run_with_crash(
        price_changes.ingest_price_changes, "price_change_feed", crash_after, True
    )
    inserted_df = read_events_with_delivery_date(warehouse).filter(
        "delivered_on IS NOT NULL"
    )
    assert_matches_sql(inserted_df, awkward_dir, sql.STREAM_PRICE_CHANGE_INGEST)
    quarantined_df = warehouse[schema.PRICE_CHANGE_QUARANTINE].read()
    assert_matches_sql(quarantined_df, awkward_dir, PRICE_CHANGE_QUARANTINE)


def test_weekly_counts_resume_after_crash(warehouse, awkward_dir, run_with_crash):
    run_with_crash(
        price_changes.count_weekly_moves, "price_change_feed", schema.SEEN_PRICE_MOVES
    )
    weekly_df = warehouse[schema.WEEKLY_PRICE_MOVES].read().drop("week_month")
    assert_matches_sql(weekly_df, awkward_dir, sql.STREAM_WEEKLY_PRICE_MOVES)


def test_alerts_resume_after_crash(warehouse, awkward_dir, run_with_crash):
    run_with_crash(
        price_changes.alert_price_drops, "price_change_feed", schema.PRICE_DROP_ALERTS
    )
    alerts_df = warehouse[schema.PRICE_DROP_ALERTS].read().drop("event_month")
    assert_matches_sql(alerts_df, awkward_dir, sql.STREAM_PRICE_DROP_ALERTS)


def test_latest_catalog_resumes_after_crash(warehouse, awkward_dir, run_with_crash):
    run_with_crash(catalog.track_latest_catalog, "tracker_feed", schema.LIVE_CATALOG)
    vehicles_df = warehouse[schema.LIVE_CATALOG].read()
    assert_matches_sql(vehicles_df, awkward_dir, sql.STREAM_LATEST_CATALOG)


def test_page_variants_resume_after_crash(warehouse, awkward_dir, run_with_crash):
    run_with_crash(catalog.track_page_variants, "detail_pages", schema.LIVE_VARIANTS)
    variants_df = warehouse[schema.LIVE_VARIANTS].read().select(*VARIANT_COLUMNS)
    assert_same_rows(variants_df.collect(), expected_variants(awkward_dir))


@pytest.mark.parametrize(
    ("start", "name", "spec"),
    [
        (catalog.track_latest_catalog, "tracker_feed", schema.LIVE_CATALOG),
        (catalog.track_page_variants, "detail_pages", schema.LIVE_VARIANTS),
        (
            price_changes.count_weekly_moves,
            "price_change_feed",
            schema.WEEKLY_PRICE_MOVES,
        ),
    ],
)
def test_single_vehicle_micro_batch_writes_one_row(
    spark, small_dir, tmp_path, start, name, spec
):
    warehouse = Warehouse.scratch(spark)
    table = pq.read_table(f"{small_dir}/{name}.parquet")
    # Values for a synthetic record, covering the fields required by all three sources.
    overrides = {
        "kind": "car",
        "brand": "B",
        "model": "M",
        "html": "",
        "change_date": "2026-02-24",
    }
    files_by_run = []
    for batch in (
        table,
        pa.Table.from_pylist([table.to_pylist()[0] | overrides], table.schema),
    ):
        pq.write_table(batch, tmp_path / f"{len(files_by_run)}.parquet")
        start(
            warehouse, read_file_stream(spark, name, str(tmp_path))
        ).awaitTermination()
        files_by_run.append(set(warehouse[spec].read().inputFiles()))
    assert files_by_run[0] < files_by_run[1]
    assert spark.read.parquet(*(files_by_run[1] - files_by_run[0])).count() == 1


def test_page_variants_match_brute_force(spark, data_dir):
    variants_df = queries.stream_page_variants(spark, data_dir).select(*VARIANT_COLUMNS)
    assert_same_rows(variants_df.collect(), expected_variants(data_dir))
