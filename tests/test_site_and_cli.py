"""Test the CLI against a fake site served from a local directory through file: URLs."""

import json
import time
from datetime import date

import pyarrow as pa
import pytest

from tests.support import create_df, collect_sorted
from wattledger.cli import main
from wattledger.pages.candidates import page_candidates
from wattledger.plans.dashboard import read_dashboard
from wattledger.plans.stages import STAGES
from wattledger.sources.site import HttpClient, SiteSource
from wattledger.warehouse import schema
from wattledger.warehouse.store import Warehouse

PRICE_LIST = "kind,brand,model,priceLo,priceHi\n" + "".join(
    f'car,Élan,M {number},"40,00,000",5000000\n' for number in range(50)
)
SITE_FILES = {
    "data/ev_tracker.csv": PRICE_LIST,
    "data/price_changes.csv": "date,kind,brand,model,newPrice\n2026-03-01,car,Élan,M 1,8",
    "data/car_brand_snapshot.csv": "brand,distributor\nÉlan,Acme\n",
    "data/bike_brand_snapshot.csv": "brand\n",
    "data/provincial_tax.csv": "province,vehicleType,band,annualTaxNpr\nP,electric car,0+ kW,5\n",
    "data/resale_by_brand.csv": "brand\n",
    "new-cars/élan/m-1": "<p>50 kWh for 400 km, CLTC</p>",
}


@pytest.fixture
def site(tmp_path):
    for name, content in SITE_FILES.items():
        (tmp_path / "site" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "site" / name).write_text(content)
    return tmp_path / "site"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run(spark, warehouse, site, capsys):
    """Provide a helper that runs a CLI command, checks its exit code and returns its stdout."""

    def run_command(command, *args, day=None, code=0):
        source_args = (
            ["--site", site.as_uri(), "--pause-seconds", "0", "--as-of", day]
            if day
            else []
        )
        assert (
            main([command, "--warehouse", warehouse.root, *source_args, *args], spark)
            == code
        )
        return capsys.readouterr().out

    return run_command


def test_pages_are_cached_per_day_and_failures_are_skipped(spark, site, tmp_path):
    day = date(2026, 3, 1)
    base_schema = "line_id int, as_of_date date, kind string, brand string"
    model_names = ["M 1", "M 1", "m_1", "gone " * 80]
    rows = [
        (line_id, day, "car", "Élan", name) for line_id, name in enumerate(model_names)
    ]
    feed_df = create_df(spark, f"{base_schema}, model string", *rows)
    candidates_df = page_candidates(feed_df, site_url=site.as_uri())
    source = SiteSource(
        spark,
        str(tmp_path / "cache"),
        site.as_uri(),
        client=HttpClient(pause_seconds=0),
    )

    def fetch(force):
        return collect_sorted(
            source.pages([day], lambda: candidates_df, force),
            "page_id",
            "status",
            "html",
        )

    old_html = SITE_FILES["new-cars/élan/m-1"]
    failed_row = (3, "failed", None)
    cache_hits = [(1, "cached", old_html), (2, "cached", old_html)]
    assert fetch(force=False) == [(0, "fetched", old_html), *cache_hits, failed_row]
    (site / "new-cars/élan/m-1").write_text("new")
    assert fetch(force=False) == [(0, "cached", old_html), *cache_hits, failed_row]
    assert fetch(force=True) == [
        *((page_id, "fetched", "new") for page_id in range(3)),
        failed_row,
    ]


def test_every_request_is_followed_by_a_pause(monkeypatch):
    events = []
    monkeypatch.setattr(time, "sleep", events.append)
    for request in HttpClient(pause_seconds=0.6).in_turn(
        pa.record_batch({"url": ["a", "b"]})
    ):
        events.append(request["url"])
    assert events == ["a", 0.6, "b", 0.6]


def test_end_to_end_from_site_to_dashboard(spark, run, tmp_path):
    run_record = json.loads(
        run("run", "--init-schema", "--cycle-factors=cltc=0.5", day="2026-03-01")
    )
    counts = [
        run_record[name] for name in ("rows_catalog", "rows_details", "rows_price_chg")
    ]
    assert (run_record["status"], run_record["cursor_date"]) == (
        "success",
        "2026-03-01",
    )
    assert counts == [50, 1, 1]
    estimate_query = "SELECT range_km_wltp_est FROM v_buyer_value_picks"
    assert "200.00" in run("sql", estimate_query)
    run("restate", "--cycle-factors=CLTC=0.75")
    assert "300.00" in run("sql", estimate_query)
    for command in ("audit", "delist", "relink", "compact"):
        run(command)
    run("dashboard", "--output", str(tmp_path / "dashboard"), "--min-range-km", "301")
    dashboard = read_dashboard(spark, tmp_path / "dashboard")
    assert collect_sorted(dashboard["market_kpis"]) == [(50, 1, 45.0, 300.0)]
    assert dashboard["buyer_finder"].isEmpty()


def test_stages_can_run_individually(run, warehouse):
    run("init")
    batch_id = json.loads(run("prepare", "--skip-details", day="2026-03-01"))["run_id"]
    for stage in STAGES:
        run("stage", stage, f"--batch={batch_id}")
    assert collect_sorted(warehouse[schema.RUNS].read(), "status", "rows_catalog") == [
        ("success", 50)
    ]
    assert not warehouse[schema.VARIANT_SPECS].partitions()


def test_failed_quality_check_exits_nonzero_and_reports_quarantine_reasons(run, site):
    (site / "data/ev_tracker.csv").write_text(PRICE_LIST + "car,Élan,M 1,-5,\n")
    run_record = json.loads(
        run("run", "--init-schema", "--skip-details", day="2026-03-01", code=1)
    )
    assert run_record["failed_check"] == "prices_non_negative"
    reasons = run("quarantine", f"--run={run_record['run_id']}")
    assert "negative_price" in reasons and "repeated_key" in reasons


def test_failed_download_fails_the_run_and_both_retries(run, warehouse):
    args = (
        "--init-schema",
        "--dataset-paths=ev_tracker=moved.csv",
        "--retry-delay-seconds=0",
    )
    assert (
        json.loads(run("scheduled", *args, day="2026-03-01", code=1))["prepare"]
        == "failed"
    )
    assert collect_sorted(warehouse[schema.RUNS].read(), "status") == [("failed",)] * 3
