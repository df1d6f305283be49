"""Loads avoid unnecessary scans, broadcasts and rewrites. All test data is synthetic."""

from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

from tests.support import executed_plan, create_df, collect_sorted
from wattledger.analytics import views as analytics
from wattledger.operators.joins import lookup
from wattledger.plans import recovery
from wattledger.plans.intake import Intake
from wattledger.plans.job import Job, Options
from wattledger.plans.prepare import prepare_batch
from wattledger.plans.repair import _repair_price_changes
from wattledger.quality.gate import price_change_checks
from wattledger.quality.quarantine import quarantine_lines
from wattledger.runtime import compilable_methods
from wattledger.sources import feeds
from wattledger.sources.deliveries import PAGE_COLUMNS, DirectorySource
from wattledger.sources.landing import LandingZone
from wattledger.warehouse import schema, setup, views
from wattledger.warehouse.constraints import KeyViolationError, validate_key_constraints
from wattledger.warehouse.dimensions import with_vehicle_key
from wattledger.warehouse.price_events import _deduplicate_new_events
from wattledger.warehouse.store import Warehouse, now

DAYS = [date(2026, 3, day) for day in range(1, 13)]


def create_feed_df(spark, feed, *rows):
    """Create a feed DataFrame from rows that start with line_id, as_of_date and dataset."""
    columns_ddl = ", ".join(f"{name} string" for name in feed.columns)
    return create_df(
        spark, f"line_id bigint, as_of_date date, dataset string, {columns_ddl}", *rows
    )


def write_feed_delivery(spark, directory, models):
    """Write one day of compressed feeds, empty except for the tracker, and return the source."""
    source = DirectorySource(spark, str(directory), numbers_lines=True, compressed=True)
    tracker_rows = [
        (n, DAYS[0], "ev_tracker", "car", "É", model) for n, model in enumerate(models)
    ]
    tables = {feed.name: create_feed_df(spark, feed) for feed in feeds.FEEDS}
    source.deliver(
        tables | {"tracker_feed": create_feed_df(spark, feeds.TRACKER, *tracker_rows)},
        DAYS[:1],
    )
    return source


def test_compressed_deliveries_land_uncompressed(spark, tmp_path):
    models = ["A", 'B, "2"\nlong']
    source = write_feed_delivery(spark, tmp_path / "in", models)
    zone = LandingZone(spark, tmp_path / "zone")
    downloads = source.downloads(DAYS[:1]).withColumn("forced", lit(False))
    files = feeds.assign_download_ids(zone.land(downloads))
    lines = feeds.read_feed(zone, feeds.TRACKER, files, own_line_ids=True)
    assert collect_sorted(lines, "line_id", "model") == list(enumerate(models))
    assert list((tmp_path / "in").rglob("*.gz")) and not list(
        (tmp_path / "zone").rglob("*.gz")
    )


def test_large_lookup_returns_same_rows_without_broadcast(spark):
    input_df = create_df(
        spark, "a string, b int", ("x", 1), ("x", 1), (None, 2), ("", 2), ("y", None)
    )
    lookup_df = create_df(
        spark, "a string, b bigint, value int", ("x", 1, 7), (None, 2, 8), ("y", 0, 9)
    )
    for how in ("left", "left_semi"):
        result = lookup(input_df, lookup_df, ["a", "b"], how, large=True)
        assert collect_sorted(result) == collect_sorted(
            lookup(input_df, lookup_df, ["a", "b"], how)
        )
        assert "Broadcast" not in executed_plan(result)


@pytest.mark.parametrize("max_keys", [0, 10])
def test_read_relations_matches_individual_views_and_shares_snapshot_scan(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(analytics, "MAX_BROADCAST_KEYS", max_keys)
    warehouse = Warehouse.scratch(spark)
    setup.create_tables(warehouse)
    views.create_views(warehouse)
    string_columns = (
        "source_system",
        "kind_code",
        "brand_name",
        "model_name",
        "natural_key",
        "spec_source",
    )
    numeric_columns = (
        "date_key",
        "brand_key",
        "is_active",
        "price_mid_npr",
        "range_km",
    )
    defaults = dict.fromkeys(string_columns, lit("x")) | dict.fromkeys(
        numeric_columns, lit(1)
    )
    defaults |= dict.fromkeys(("updated_at", "loaded_at"), now())
    warehouse[schema.VEHICLES].adopt(
        spark.range(1, 4).toDF("vehicle_key").withColumns(defaults)
    )
    snapshot_rows = [
        (1, DAYS[0], 5),
        (1, DAYS[2], 6),
        (2, DAYS[0], 7),
        (2, DAYS[1], 8),
        (9, DAYS[2], 9),
    ]
    snapshots = create_df(
        spark, "vehicle_key int, as_of_date date, npr_per_km int", *snapshot_rows
    )
    warehouse[schema.SNAPSHOTS].adopt(snapshots.withColumns(defaults))

    relations = views.read_relations(
        warehouse, ["v_latest_catalog", "v_buyer_value_picks"]
    )
    for name, view_df in relations.items():
        assert collect_sorted(view_df, "vehicle_key", "npr_per_km") == [(1, 6), (2, 8)]
        assert collect_sorted(view_df) == collect_sorted(views.read(warehouse, name))
        assert not any(schema.SNAPSHOTS.name in path for path in view_df.inputFiles())


def test_hash_collisions_are_not_duplicate_keys(spark):
    def validate_rows(*rows):
        written_df = create_df(spark, "a int, b int", *rows)
        empty_df = written_df.limit(0)
        validate_key_constraints(
            "pairs",
            [("a", "b")],
            {},
            written=written_df,
            replaced=empty_df,
            kept=empty_df,
        )

    validate_rows((1, None), (None, 1), (None, None), (None, None))
    with pytest.raises(KeyViolationError, match="1 rows repeat"):
        validate_rows((1, None), (None, 1), (1, None))


@pytest.mark.parametrize(
    "passing, most_tried",
    [(DAYS, 2), (DAYS[2:], 4), (DAYS[5:6], 12), (DAYS[1:9:7], 10), ([], 12)],
)
def test_find_passing_day_bounds_checks_only_outer_days(
    monkeypatch, passing, most_tried
):
    checked_days = []

    def fake_land(job, days):
        checked_days.extend(days)
        return Mock(dry_run=lambda: dict.fromkeys(set(days) - set(passing)))

    monkeypatch.setattr(recovery.Intake, "land", fake_land)
    assert recovery.find_passing_day_bounds(Mock(), DAYS) == (
        (passing[0], passing[-1]) if passing else None
    )
    assert len(set(checked_days)) == len(checked_days) <= most_tried


def test_event_deduplication_sorts_by_hash_and_compares_full_keys(spark):
    keys = spark.range(300_000).selectExpr(
        "concat('2026-03-01|', md5(string(id))) AS key"
    )
    keys_by_hash = keys.groupBy(F.hash("key")).agg(collect_list("key").alias("keys"))
    existing_key, new_key = keys_by_hash.filter("size(keys) = 2").first()["keys"]
    schema_ddl = "natural_event_key string, as_of_date date, line_id int"
    events = create_df(
        spark,
        schema_ddl,
        (existing_key, DAYS[0], 1),
        (new_key, DAYS[1], 2),
        (new_key, DAYS[0], 3),
    )
    result = _deduplicate_new_events(
        events, create_df(spark, "natural_event_key string", (existing_key,))
    )
    assert collect_sorted(result) == [(new_key, DAYS[0], 3)]
    sort_nodes = [
        line for line in executed_plan(result).splitlines() if "Sort [" in line
    ]
    assert sort_nodes and all("Sort [_hash" in line for line in sort_nodes)


def test_price_change_checks_count_each_line_id_once(spark):
    line_ids = [None, -(2**63), -1, 0, 31, 32, 63, 64, 2**63 - 1]
    rows = [(n, DAYS[0], "2026-03-01") for n in line_ids * 2] + [
        (5, DAYS[0], "soon")
    ] * 2
    lines = create_df(
        spark, "line_id bigint, as_of_date date, change_date string", *rows
    )
    report = price_change_checks(lines, create_df(spark, "as_of_date date", DAYS[:1]))
    assert collect_sorted(report, "check_no", "observed") == [
        (1, len(line_ids)),
        (2, 1),
    ]


def test_huge_method_limit_override_is_temporary_and_respects_explicit_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.set(config_key, "9000")
    with compilable_methods(session):
        assert session.conf.get(config_key) == "9000"
    session.conf.unset(config_key)
    with compilable_methods(session):
        assert session.conf.get(config_key) == "8000"
    assert session.conf.get(config_key, None) is None


def test_repair_does_not_rewrite_valid_price_change_partitions(spark):
    warehouse = Warehouse.scratch(spark, schema.STAGING_PRICE_CHANGES)
    table = warehouse[schema.STAGING_PRICE_CHANGES]
    rows = (
        (1, 1, DAYS[0], "2026-03-01"),
        (2, 2, DAYS[1], "soon"),
        (3, 2, DAYS[1], "2026-03-01"),
    )
    lines = create_df(
        spark, "line_id int, run_id int, as_of_date date, change_date string", *rows
    )
    lineage_columns = dict.fromkeys(("download_id", "record_no", "source_file"), lit(1))
    table.append(lines.withColumns({**lineage_columns, "loaded_at": now()}))
    original_files = table.read([1]).inputFiles()
    _repair_price_changes(Mock(job=Mock(warehouse=warehouse)), [1, 2])
    assert table.read([1]).inputFiles() == original_files
    assert collect_sorted(table.read(), "line_id") == [(1,), (3,)]
    assert collect_sorted(
        warehouse[schema.PRICE_CHANGE_QUARANTINE].read(), "line_id"
    ) == [(2,)]


def test_quarantine_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = create_feed_df(
        spark, feeds.TRACKER, *((n, DAYS[0], "", "car", "B", "M") for n in (1, 2))
    )
    quarantined_df = quarantine_lines(
        Warehouse.scratch(spark), lines.mapInArrow(count_rows, lines.schema)
    )
    assert (collect_sorted(quarantined_df, "line_id", "reason"), rows_read.value) == (
        [(2, "repeated_key")],
        2,
    )


def test_neither_vehicles_nor_stored_events_are_broadcast(spark):
    schema_ddl = (
        "natural_event_key string, natural_key string, as_of_date date, line_id int"
    )
    events = create_df(
        spark, schema_ddl, ("old", "a", DAYS[0], 1), ("new", "a", DAYS[0], 2)
    )
    stored_events = create_df(spark, "natural_event_key string", ("old",))
    vehicles = create_df(
        spark, "natural_key string, vehicle_key bigint", ("a", 8), ("a", 7)
    )
    result = with_vehicle_key(_deduplicate_new_events(events, stored_events), vehicles)
    assert collect_sorted(result, "line_id", "vehicle_key") == [(2, 7)]
    assert "Broadcast" not in executed_plan(result)


def test_detail_page_limit_does_not_reread_tracker_feed(spark, tmp_path, monkeypatch):
    feeds_read, original_lines = [], Intake.lines

    def track_feed_reads(intake, feed):
        feeds_read.append(feed.name)
        return original_lines(intake, feed)

    monkeypatch.setattr(Intake, "lines", track_feed_reads)
    pages = [
        (n, DAYS[0], "car", "É", model, "url", "<p>SUV</p>")
        for n, model in enumerate("ABC")
    ]
    source = write_feed_delivery(spark, tmp_path / "in", ["A", " ", " B", "C"])
    source = replace(source, fetched_pages=create_df(spark, PAGE_COLUMNS, *pages))
    warehouse = Warehouse.scratch(spark, *schema.CORE_TABLES)
    job = Job(
        warehouse, source, LandingZone(spark, tmp_path / "zone"), Options(details_max=3)
    )
    prepare_batch(job, DAYS[:1])
    assert collect_sorted(warehouse[schema.STAGING_VARIANTS].read(), "model") == [
        ("A",),
        ("B",),
    ]
    assert feeds_read.count(feeds.TRACKER.name) == 1
