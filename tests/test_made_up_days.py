"""Tests for the daily job on small synthetic deliveries whose results can be verified by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tests.support import create_df, collect_sorted
from wattledger.plans import stages
from wattledger.plans.daily import RetryPolicy, run_daily, run_scheduled
from wattledger.plans.job import Job, Options
from wattledger.plans.prepare import prepare_batch
from wattledger.sources.deliveries import PAGE_COLUMNS, DirectorySource
from wattledger.sources.feeds import REQUIRED_DATASETS
from wattledger.sources.landing import LandingZone
from wattledger.streaming.arrivals import STREAM_COLUMNS, read_file_stream
from wattledger.streaming.price_changes import ingest_price_changes
from wattledger.warehouse import schema, setup, views
from wattledger.warehouse.maintenance import restate_estimates
from wattledger.warehouse.store import Warehouse
from wattledger.warehouse.table import Table

FIRST, SECOND, THIRD = DAYS = [date(2026, 3, day) for day in (1, 2, 3)]
# Extra tracker rows and price changes for each day. The second day's change is a late-arriving
# event for a vehicle that only appears in the tracker on the third day.
FEED_LINES_BY_DAY = {
    FIRST: ("", "2025-01-05,car,B,M0,7\n2026-03-01,car,B,M0,8\n"),
    SECOND: ("", "2026-02-20,car,B,NEW,9\n"),
    THIRD: ("car,B,NEW,9\n", "2026-03-03,car,B,M1,6\n"),
}


@pytest.fixture
def job(spark, tmp_path):
    tracker_csv = "kind,brand,model,priceLo\n" + "".join(
        f"car,B,M{n},4100000\n" for n in range(50)
    )
    for day, (extra_tracker_lines, price_change_lines) in FEED_LINES_BY_DAY.items():
        files = dict.fromkeys(REQUIRED_DATASETS, "brand\n") | {
            "ev_tracker": tracker_csv + extra_tracker_lines,
            "price_changes": "date,kind,brand,model,newPrice\n" + price_change_lines,
        }
        for dataset, content in files.items():
            (tmp_path / f"in/{dataset}/as_of_date={day}").mkdir(parents=True)
            (tmp_path / f"in/{dataset}/as_of_date={day}/all.csv").write_text(content)
    pages = create_df(
        spark, PAGE_COLUMNS, (1, THIRD, "car", "B", "M0", "u", "50 kWh 500 km CLTC")
    )
    warehouse = Warehouse.scratch(spark)
    setup.initialise(warehouse)
    source = DirectorySource(spark, f"{tmp_path}/in", pages)
    return Job(warehouse, source, LandingZone(spark, f"{tmp_path}/raw"))


def test_date_range_reload_links_late_events_and_prunes_month_partitions(
    job, monkeypatch
):
    def track_partition_reads(table, partitions=None, original_read=Table.read):
        if table.spec is schema.PRICE_EVENTS:
            months_read.update(table.partitions() if partitions is None else partitions)
        return original_read(table, partitions)

    months_read = set()
    assert [run.rows_price_chg for run in run_daily(job, DAYS)] == [2, 0, 1]
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", track_partition_reads)
        run_daily(replace(job, options=Options(full_reload=True)), [SECOND, THIRD])
    assert months_read == {202602, 202603}
    late_event_sql = """SELECT natural_key FROM fact_price_change JOIN dim_vehicle USING (vehicle_key)
        WHERE change_date = '2026-02-20'"""
    assert collect_sorted(views.sql(job.warehouse, late_event_sql)) == [("car|B|NEW",)]


def test_registered_views_reflect_runs_stages_streams_and_restatements(
    spark, job, tmp_path
):
    def collect_estimates(picks_df):
        return collect_sorted(picks_df, "range_km_wltp_est", "npr_per_km")

    warehouse = job.warehouse
    views.register_views(warehouse)
    run_scheduled(job, FIRST, policy=RetryPolicy(retries=0))
    assert spark.table("v_latest_catalog").count() == 50

    batch_id = prepare_batch(job, [THIRD]).batch_id
    stages.run_stages(warehouse, batch_id, stages.DIMENSION_STAGES)
    stages.run_stages(warehouse, batch_id, ["catalog_facts"])
    assert collect_estimates(spark.table("v_buyer_value_picks")) == [
        (Decimal(410), Decimal(10_000))
    ]

    line = (1, THIRD, "2026-03-03", "car", "B", "M2")
    create_df(spark, STREAM_COLUMNS["price_change_feed"], line).write.parquet(
        f"{tmp_path}/stream"
    )
    stream_df = read_file_stream(spark, "price_change_feed", f"{tmp_path}/stream")
    ingest_price_changes(warehouse, stream_df).awaitTermination()
    assert spark.table("v_price_movers").count() == 3

    restate_estimates(warehouse, {"CLTC": "0.4"})
    new_session_df = views.read(
        Warehouse(spark.newSession(), warehouse.root), "v_buyer_value_picks"
    )
    expected = [(Decimal(200), Decimal(20_500))]
    assert (
        collect_estimates(spark.table("v_buyer_value_picks"))
        == collect_estimates(new_session_df)
        == expected
    )


def test_failed_day_does_not_block_other_days(job, monkeypatch):
    def fail_on_first_day(source, days, original_downloads=DirectorySource.downloads):
        if FIRST in days:
            raise OSError("made-up outage")
        return original_downloads(source, days)

    monkeypatch.setattr(DirectorySource, "downloads", fail_on_first_day)
    with pytest.raises(OSError, match="made-up outage"):
        run_daily(job, DAYS)
    latest_status_sql = (
        "SELECT as_of_date, max_by(status, run_id) FROM etl_runs GROUP BY as_of_date"
    )
    statuses = dict(collect_sorted(views.sql(job.warehouse, latest_status_sql)))
    assert statuses == {FIRST: "failed", SECOND: "success", THIRD: "success"}
