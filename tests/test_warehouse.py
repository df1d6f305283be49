"""Tests for atomic table writes and idempotent loads and corrections."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import assert_matches_sql, create_df, collect_sorted
from wattledger.analytics.panels import DashboardFilters
from wattledger.analytics.sql import MODELS_SUBQUERY
from wattledger.cleaning.queries import price_events
from wattledger.plans.dashboard import read_dashboard, refresh_dashboard
from wattledger.plans.sql import DASHBOARD_RESULTS
from wattledger.quality import gate
from wattledger.quality.queries import catalog_quality_gate
from wattledger.sources.folders import HadoopDirectory, VersionLog
from wattledger.sources.tables import read_table
from wattledger.warehouse import maintenance, schema, setup
from wattledger.warehouse.constraints import KeyViolationError
from wattledger.warehouse.dimensions import load_dates
from wattledger.warehouse.price_events import insert_events, load_events, read_cursor
from wattledger.warehouse.queries import (
    REVISED_CYCLE_FACTORS,
    read_events_with_delivery_date,
)
from wattledger.warehouse.sql import (
    PRICE_CHANGE_FULL_RELOAD,
    PRICE_CHANGE_INCREMENTAL_LOAD,
)
from wattledger.warehouse.store import Warehouse
from wattledger.warehouse.table import Table, TableSpec

NOTES_SPEC = TableSpec(
    "notes", "id bigint, part int NOT NULL, note string", "id", partition_by="part"
)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, NOTES_SPEC, str(tmp_path)).create()
    table.append(notes(spark, (1, "a"), (2, "b")))
    return table


@pytest.fixture
def warehouse(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark)
    setup.initialise(warehouse, awkward_dir)
    return warehouse


def notes(spark, *rows):
    return create_df(spark, "part int, note string", *rows)


def test_replace_partitions_preserves_other_partitions_and_existing_readers(
    spark, table
):
    before = table.read()
    untouched_files = table.read([1]).inputFiles()
    table.replace_partitions(notes(spark, (2, "c"), (3, "d")))
    assert collect_sorted(table.read(), "part", "note") == [
        (1, "a"),
        (2, "c"),
        (3, "d"),
    ]
    assert collect_sorted(before, "part", "note") == [(1, "a"), (2, "b")]
    assert table.read([1]).inputFiles() == untouched_files


def test_compact_rewrites_only_fragmented_partitions(spark, table):
    table.append(notes(spark, (2, "c")))
    before = collect_sorted(table.read())
    untouched_files = table.read([1]).inputFiles()
    table.compact()
    assert collect_sorted(table.read()) == before
    assert len(table.read([2]).inputFiles()) == 1
    assert table.read([1]).inputFiles() == untouched_files


def test_failed_write_leaves_table_unchanged(spark, table):
    before = collect_sorted(table.read())
    note = when(col("id") == 99, raise_error("made-up failure")).otherwise("x")
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(spark.range(100).select(lit(1).alias("part"), note.alias("note")))
    assert collect_sorted(table.read()) == before


def test_surrogate_keys_are_unique_and_never_reused(spark, table):
    old_keys = set(collect_sorted(table.read(), "id"))
    table.replace(spark.range(0, 100, 1, 5).selectExpr("id % 3 AS part"))
    assert len(set(collect_sorted(table.read(), "id")) - old_keys) == 100
    assert len(table.superseded_folders()) == 1


def test_task_retries_do_not_duplicate_rows_or_keys(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    table = Table(
        spark, TableSpec("numbers", "id bigint, n bigint", "id"), str(tmp_path)
    ).create()
    table.append(
        spark.range(0, 60_000, 1, 2)
        .toDF("n")
        .mapInArrow(fail_first_attempt, "n bigint")
    )
    counts = ("count(*)", "count(DISTINCT id)", "count(DISTINCT n)")
    totals = table.read().selectExpr(*counts, "max(id)")
    assert collect_sorted(totals) == [(60_000, 60_000, 60_000, table.last_key)]


def test_append_enforces_not_null_constraint(spark, table):
    with pytest.raises(Exception, match="part"):
        table.append(notes(spark, (None, "no partition")))
    assert table.read().count() == 2


def test_publishing_existing_version_fails(spark, tmp_path):
    VersionLog(spark, tmp_path).publish(1, "first")
    with pytest.raises(FileExistsError):
        VersionLog(spark, tmp_path).publish(1, "second")
    assert VersionLog(spark, tmp_path).latest() == (1, "first")


def test_finds_latest_version_without_listing_directory(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(HadoopDirectory, "names")
    log = VersionLog(spark, tmp_path)
    assert log.latest() is None
    for version in range(20):
        log.publish(version, "document")
        assert log.latest() == (version, "document")


def test_write_rejects_new_key_violations_atomically_and_allows_imported_ones(spark):
    warehouse = Warehouse.scratch(spark, schema.PROVINCES, schema.TAX_BANDS)
    warehouse[schema.PROVINCES].adopt(
        create_df(spark, schema.PROVINCES.columns, (1, "known"))
    )
    table = warehouse[schema.TAX_BANDS]
    columns = schema.TAX_BANDS.columns
    table.adopt(
        create_df(
            spark, columns, (1, 1, "car", "a"), (2, 1, "car", "a"), (3, 8, "car", "a")
        )
    )
    table.replace(table.read())
    invalid_rows = [(3, 1, "car", "b"), (None, 1, "car", "a")]
    invalid_rows += [(None, 8, "car", "b"), (None, 9, "car", "b")]
    with pytest.raises(
        KeyViolationError, match="dim_tax_band.*2 rows have an unknown"
    ) as exc_info:
        table.append(
            create_df(spark, columns, *invalid_rows, (None, 1, "car", "sound"))
        )
    assert exc_info.value.repeated == {("tax_band_key",): 1, schema.TAX_BANDS.grain: 1}
    assert table.read().count() == 3


def test_reimporting_export_fails(warehouse, awkward_dir):
    with pytest.raises(ValueError, match="dim_brand"):
        setup.take_over(warehouse, awkward_dir)


@pytest.mark.parametrize("full_reload", [False, True])
def test_event_load_is_idempotent_after_interruption(
    spark, warehouse, awkward_dir, full_reload
):
    load_args = (
        price_events(spark, awkward_dir),
        warehouse[schema.VEHICLES].read(),
        full_reload,
    )
    with pytest.raises(KeyViolationError, match="unknown date_key"):
        insert_events(warehouse, *load_args)
    load_dates(warehouse, load_args[0], load_args[0])
    cursor_history = insert_events(warehouse, *load_args)
    assert read_cursor(warehouse) == cursor_history.start
    for _ in range(2):
        load_events(warehouse, *load_args)
    assert read_cursor(warehouse) == cursor_history.after() > cursor_history.start
    expected = (
        PRICE_CHANGE_FULL_RELOAD if full_reload else PRICE_CHANGE_INCREMENTAL_LOAD
    )
    assert_matches_sql(read_events_with_delivery_date(warehouse), awkward_dir, expected)


def test_delist_vehicles_updates_only_delisted_rows(warehouse):
    table = warehouse[schema.VEHICLES]
    snapshots = warehouse[schema.SNAPSHOTS].read()
    before = table.read()
    delisted = collect_sorted(
        maintenance.delist_vehicles(warehouse, snapshots), "vehicle_key"
    )
    changed = table.read().exceptAll(before)
    assert (
        delisted
        and collect_sorted(changed.filter("NOT is_active"), "vehicle_key") == delisted
    )
    assert (changed.count(), table.read().count()) == (len(delisted), before.count())
    assert maintenance.delist_vehicles(warehouse, snapshots).isEmpty()


def test_restate_estimates_updates_only_estimate_columns(warehouse):
    table = warehouse[schema.SNAPSHOTS]
    estimate_cols = ("range_km_wltp_est", "npr_per_km")
    before = table.read()
    changes = maintenance.restate_estimates(warehouse, REVISED_CYCLE_FACTORS)
    updated = table.read().exceptAll(before)
    assert collect_sorted(updated, "snapshot_key", *estimate_cols) == collect_sorted(
        changes, "snapshot_key", *estimate_cols
    )
    assert collect_sorted(table.read().drop(*estimate_cols)) == collect_sorted(
        before.drop(*estimate_cols)
    )
    assert maintenance.restate_estimates(warehouse, REVISED_CYCLE_FACTORS).isEmpty()


def test_relink_events_backfills_only_matched_vehicle_keys(warehouse):
    table = warehouse[schema.PRICE_EVENTS]
    key_cols = ("price_change_key", "vehicle_key")
    before = table.read()
    outcomes = maintenance.relink_events(warehouse, warehouse[schema.VEHICLES].read())
    linked = collect_sorted(outcomes.filter("outcome = 'linked'"), *key_cols)
    assert (
        linked and collect_sorted(table.read().exceptAll(before), *key_cols) == linked
    )
    assert collect_sorted(table.read().drop("vehicle_key")) == collect_sorted(
        before.drop("vehicle_key")
    )


def test_quality_gate_reports_first_failed_check_and_observed_count(spark, small_dir):
    report = catalog_quality_gate(spark, small_dir)
    blocking = collect_sorted(
        report.filter("blocks_load"), "as_of_date", "check_name", "observed"
    )
    errors = gate.collect_rejections(report)
    assert len(errors) == len(blocking) > 0
    for day, check_name, observed in blocking:
        assert f"{check_name} (observed: {observed})" in str(errors[day])
    assert not gate.collect_rejections(report.filter("passed"))


def test_quality_gate_detects_invalid_rows_missed_by_cleaning(spark):
    columns = """as_of_date date, natural_key string, kind_code string, brand_name string,
        model_name string, price_lo_npr int, price_hi_npr int, price_mid_npr int, battery_kwh int,
        range_km int, motor_kw int"""
    day = date(2026, 3, 1)
    catalog = create_df(
        spark, columns, (day, "van|b|m", "van", "b", "m"), (day, None, None)
    )
    report = gate.catalog_checks(
        catalog, catalog.select("as_of_date").distinct(), min_rows=2
    )
    assert collect_sorted(
        report.filter("NOT passed"), "check_name", "observed", "blocks_load"
    ) == [
        ("required_natural_keys", 1, True),
        ("valid_kind", 2, False),
    ]


def test_dashboard_refresh_replaces_previous_results(spark, awkward_dir, tmp_path):
    specs = (schema.SNAPSHOTS, schema.VEHICLES, schema.PRICE_EVENTS)
    tables = [read_table(spark, awkward_dir, spec.name) for spec in specs]
    assert read_dashboard(spark, tmp_path) == {}
    refresh_dashboard(tmp_path, *tables)
    published = read_dashboard(spark, tmp_path)
    for name, sql in DASHBOARD_RESULTS.items():
        assert_matches_sql(published[name], awkward_dir, sql)

    filters = DashboardFilters(
        kinds=["bike"], budget_lakh=2.5, min_range_km=0, min_battery_kwh=1.5
    )
    refresh_dashboard(tmp_path, *tables, filters)
    assert_matches_sql(
        read_dashboard(spark, tmp_path)["buyer_finder"].select("vehicle_key"),
        awkward_dir,
        f"""SELECT vehicle_key FROM {MODELS_SUBQUERY}
        WHERE kind_code = 'bike' AND coalesce(price_lakh, 0) <= 2.5 AND battery_kwh >= 1.5""",
    )
