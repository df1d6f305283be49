"""The daily job matches the row-by-row reference model across run modes, retries and restarts."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.day_by_day import VEHICLE_VALUE_COLUMNS, DayByDay, read_warehouse_state
from tests.support import assert_same_rows, records, collect_sorted
from wattledger.functions.sql import raw_vehicle_natural_key
from wattledger.plans import queries, stages
from wattledger.plans.batch import Batch
from wattledger.plans.daily import RetryPolicy, load_batch, run_daily, run_scheduled
from wattledger.plans.job import Options
from wattledger.plans.prepare import prepare_batch
from wattledger.quality.sql import CATALOG_QUARANTINE, PRICE_CHANGE_QUARANTINE
from wattledger.sources.sql import DETAIL_PAGE_FETCH
from wattledger.warehouse import schema, views

NO_RETRIES = RetryPolicy(retries=0)
QUERY_SETTINGS = {
    queries.daily_etl_incremental: (Options(), True),
    queries.daily_etl_full_reload: (Options(full_reload=True), True),
    queries.daily_etl_first_load: (Options(details_max=15), False),
}


@pytest.fixture
def jobs(monkeypatch):
    """Capture the jobs that queries create so that tests can inspect their warehouses."""
    created_jobs = []
    original_replay_job = queries.replay_job

    def capture_job(*args, **kwargs):
        created_jobs.append(original_replay_job(*args, **kwargs))
        return created_jobs[-1]

    monkeypatch.setattr(queries, "replay_job", capture_job)
    return created_jobs


@pytest.fixture(scope="module")
def good_day(small_dir):
    reference = DayByDay(small_dir)
    return max(day for day in reference.days if day not in reference.failed_checks)


@pytest.fixture
def job(spark, small_dir, good_day):
    return queries.replay_job(spark, small_dir, [good_day])


def collect_job_runs(job, *columns):
    runs = job.warehouse[schema.RUNS].read().filter("as_of_date IS NOT NULL")
    return [row[1:] for row in collect_sorted(runs, "run_id", *columns)]


@pytest.mark.parametrize("query", QUERY_SETTINGS)
def test_runs_and_warehouse_match_reference(spark, data_dir, jobs, query):
    expected = DayByDay(data_dir, *QUERY_SETTINGS[query]).run()
    assert_same_rows(query(spark, data_dir).collect(), expected.runs)
    assert read_warehouse_state(jobs[0].warehouse) == expected.state


def test_prepared_catalog_matches_reference(spark, data_dir, jobs):
    reference = DayByDay(data_dir)
    result = queries.batch_prepare(spark, data_dir)
    value_columns = result.columns[:-1]
    expected = [
        (
            *(row[name] for name in value_columns),
            reference.failed_checks.get(row["as_of_date"]),
        )
        for row in reference.rows("FROM catalog")
    ]
    assert_same_rows(result.collect(), expected)
    statuses = [
        ("failed" if day in reference.failed_checks else "running",)
        for day in reference.days
    ]
    assert collect_job_runs(jobs[0], "status") == statuses
    for part in (
        ("catalog", "variants", "brands", "tax", "events") if reference.days else ()
    ):
        prepared_days = (
            Batch.open(jobs[0].warehouse, 1).part(part).select("as_of_date").distinct()
        )
        assert not {day for (day,) in prepared_days.collect()} & set(
            reference.failed_checks
        )


def test_restarted_job_matches_uninterrupted_run(spark, awkward_dir, jobs):
    reference = DayByDay(awkward_dir).run()
    tables = reference.state.tables
    facts = ("snapshots", "variants", "events")
    counts = [
        Counter(row["natural_key"] for row in tables[fact].values()) for fact in facts
    ]
    expected = [
        (
            key,
            *(vehicle[name] for name in VEHICLE_VALUE_COLUMNS[:4]),
            *(count[key] for count in counts),
        )
        for (key,), vehicle in tables["vehicles"].items()
    ]
    assert_same_rows(queries.daily_etl_restart(spark, awkward_dir).collect(), expected)
    assert read_warehouse_state(jobs[0].warehouse) == reference.state

    passing_days = [day for day in reference.days if day not in reference.failed_checks]
    finished_runs = [(day, status) for day, _, status, *_ in reference.runs]
    interrupted_runs = [(passing_days[0], "running"), (passing_days[-1], "running")]
    assert_same_rows(
        collect_job_runs(jobs[0], "as_of_date", "status"),
        finished_runs + interrupted_runs,
    )


def test_restart_without_deliveries_returns_no_rows(spark, empty_dir):
    assert queries.daily_etl_restart(spark, empty_dir).isEmpty()


def test_scheduled_run_loads_only_latest_day(spark, data_dir):
    reference, expected = DayByDay(data_dir), []
    for day in reference.days[-1:]:
        row_counts = {
            name: len(rows) for name, rows in reference.run([day]).state.tables.items()
        }
        orphan_snapshots = reference.rows(
            "FROM fact_catalog_snapshot ANTI JOIN dim_vehicle USING (vehicle_key)"
        )
        table_rows = {
            "prepare": len(reference.rows(f"FROM catalog WHERE as_of_date = '{day}'")),
            **{name: row_counts[name] for name in ("dates", "brands", "vehicles")},
            "tax": row_counts["bands"],
            "catalog_facts": row_counts["snapshots"] + len(orphan_snapshots),
            "price_change_facts": row_counts["events"],
            "finalize": len(reference.rows("FROM etl_runs")) + 1,
        }
        for stage, row_count in table_rows.items():
            rejected_status = "failed" if stage == "prepare" else "skipped"
            status = rejected_status if day in reference.failed_checks else "success"
            expected.append((stage, day, status, row_count))
    assert_same_rows(queries.daily_etl_scheduled(spark, data_dir).collect(), expected)


def test_job_with_page_fetch_matches_reference(spark, data_dir, jobs):
    first_fetch_sql = f"(FROM ({DETAIL_PAGE_FETCH}) WHERE run_no = 1)"
    pages_sql = f"""SELECT line_id AS page_id, as_of_date, kind, brand, model, detail_url AS url, html
        FROM {first_fetch_sql} JOIN tracker_feed USING (line_id, as_of_date)
        JOIN (SELECT DISTINCT coalesce(body, '') AS html FROM site_responses)
        ON page_sha256 = sha256(html)"""
    reference = DayByDay(data_dir, detail_pages=pages_sql).run()
    fetch_counts = Counter(
        (row["as_of_date"], row["status"])
        for row in reference.rows(f"FROM {first_fetch_sql}")
    )
    enriched_rows = reference.rows("FROM catalog WHERE spec_source = 'detail'")
    enriched_counts = Counter(row["as_of_date"] for row in enriched_rows)
    expected = [
        (
            day,
            status,
            check,
            *(
                fetch_counts[day, outcome]
                for outcome in ("fetched", "cached", "failed")
            ),
        )
        + (row_count, row_count and enriched_counts[day], *rest)
        for day, _, status, check, row_count, *rest in reference.runs
    ]
    assert_same_rows(queries.daily_etl_with_fetch(spark, data_dir).collect(), expected)
    assert read_warehouse_state(jobs[0].warehouse) == reference.state


def test_backfill_matches_reference_without_quarantined_rows(spark, data_dir, jobs):
    initial = DayByDay(data_dir).run()
    quarantine_sql = {
        "tracker_feed": CATALOG_QUARANTINE,
        "price_change_feed": PRICE_CHANGE_QUARANTINE,
    }
    valid_feed_sql = {
        name: f"FROM {name} ANTI JOIN ({sql}) USING (line_id)"
        for name, sql in quarantine_sql.items()
    }
    out_of_range_rows = DayByDay(data_dir, **valid_feed_sql).rows(
        """SELECT as_of_date, md5(as_of_date || natural_key) AS car FROM catalog
        WHERE least(battery_kwh, range_km, motor_kw) <= 0
           OR greatest(4 * battery_kwh, range_km, motor_kw) >= 2000"""
    )
    key_sql = f"md5(as_of_date || {raw_vehicle_natural_key()})"
    invalid_keys = [row["car"] for row in out_of_range_rows]
    backfill = DayByDay(
        data_dir,
        **valid_feed_sql,
        detail_pages=f"FROM detail_pages WHERE {key_sql} NOT IN {invalid_keys}",
    )
    backfill.state = initial.state
    line_queries = [
        f"SELECT DISTINCT as_of_date, line_id FROM ({sql})"
        for sql in quarantine_sql.values()
    ]
    quarantined_rows = [*map(initial.rows, line_queries), out_of_range_rows]
    quarantined_counts = [
        Counter(row["as_of_date"] for row in rows) for rows in quarantined_rows
    ]
    backfill.run([day for day in initial.days if day in initial.failed_checks])
    expected = [
        (
            day,
            initial.failed_checks[day],
            *(count[day] for count in quarantined_counts),
            *outcome,
        )
        for day, _, *outcome in backfill.runs
    ]
    assert_same_rows(queries.rejected_day_backfill(spark, data_dir).collect(), expected)
    assert read_warehouse_state(jobs[0].warehouse) == backfill.state


def test_retries_recover_from_transient_failures_and_isolate_persistent_ones(
    spark, small_dir, good_day, jobs
):
    reference = DayByDay(small_dir).run([good_day])
    result = queries.scheduled_stage_retries(spark, small_dir)
    affected_stages = result.filter("attempts != 1 OR status != 'success'")
    assert collect_sorted(
        affected_stages, "trigger_no", "stage", "attempts", "status"
    ) == [
        (1, "finalize", 0, "skipped"),
        (1, "prepare", 2, "success"),
        (1, "price_change_facts", 3, "failed"),
        (2, "price_change_facts", 2, "success"),
        (2, "vehicles", 3, "success"),
    ]
    event_counts = len(records(small_dir, "FROM fact_price_change")), len(
        reference.state.tables["events"]
    )
    row_counts = collect_sorted(
        result.filter("stage = 'price_change_facts'"), "trigger_no", "table_rows"
    )
    assert (result.count(), row_counts) == (16, list(enumerate(event_counts, start=1)))
    expected_runs = [
        ("failed", 0),
        ("failed", 0),
        ("success", event_counts[1] - event_counts[0]),
    ]
    assert collect_job_runs(jobs[0], "status", "rows_price_chg") == expected_runs
    assert read_warehouse_state(jobs[0].warehouse) == reference.state


def test_registered_views_reflect_loads_and_restatements(spark, awkward_dir):
    def summarize_latest_snapshots(reference):
        latest_by_key = {
            key: row
            for (_, key), row in sorted(reference.state.tables["snapshots"].items())
        }
        return len(latest_by_key), sum(
            row["npr_per_km"] or 0 for row in latest_by_key.values()
        )

    view_stats = {
        row[:2]: row[2:]
        for row in queries.warehouse_live_views(spark, awkward_dir).collect()
    }
    reference = DayByDay(awkward_dir)
    assert len(view_stats) == 20 and view_stats[
        "initial", "latest_catalog"
    ] == summarize_latest_snapshots(reference)
    assert view_stats["loaded", "latest_catalog"] == summarize_latest_snapshots(
        reference.run()
    )
    assert (
        view_stats["restated", "latest_catalog"]
        != view_stats["loaded", "latest_catalog"]
    )
    assert view_stats["loaded", "price_movers"][0] == len(
        reference.state.tables["events"]
    )
    assert all(
        view_stats["reopened", view] == view_stats["restated", view]
        for _, view in view_stats
    )


def test_runs_and_stages_are_idempotent(spark, job, good_day):
    def collect_table_keys():
        specs = [
            spec for spec in schema.CORE_TABLES if spec.key and spec is not schema.RUNS
        ]
        return [collect_sorted(job.warehouse[spec].read(), spec.key) for spec in specs]

    views.register_views(job.warehouse)
    (first_run,) = run_daily(job, [good_day])
    state = read_warehouse_state(job.warehouse)
    first_keys = collect_table_keys()
    assert load_batch(Batch.open(job.warehouse, first_run.run_id)) == [first_run]
    (second_run,) = run_daily(job, [good_day])

    assert (read_warehouse_state(job.warehouse), collect_table_keys()) == (
        state,
        first_keys,
    )
    assert all(len(set(table_keys)) == len(table_keys) for table_keys in first_keys)
    assert first_run.rows_price_chg > 0
    assert second_run == replace(
        first_run, run_id=first_run.run_id + 1, rows_price_chg=0
    )
    assert collect_sorted(
        spark.sql("SELECT max(as_of_date) FROM v_latest_catalog")
    ) == [(good_day,)]
    staged_count = (
        job.warehouse[schema.STAGING_TRACKER].read([first_run.run_id]).count()
    )
    entries = collect_sorted(
        job.warehouse[schema.MANIFEST].read(), "dataset", "as_of_date", "row_count"
    )
    assert entries == [("ev_tracker", good_day, staged_count)]


def test_only_full_reload_rewrites_unchanged_files(job, good_day):
    def prepare_and_get_written_flags(options):
        batch = prepare_batch(replace(job, options=options), [good_day])
        return {flag for (flag,) in collect_sorted(batch.part("files"), "written")}

    assert prepare_and_get_written_flags(Options(skip_details=True)) == {True}
    assert prepare_and_get_written_flags(Options(skip_details=True)) == {False}
    assert prepare_and_get_written_flags(
        Options(skip_details=True, full_reload=True)
    ) == {True}


def test_missing_or_undecodable_feed_fails_run(job, good_day):
    initial_state = read_warehouse_state(job.warehouse)
    partition_dir = Path(
        job.source.root.removeprefix("file:"), f"provincial_tax/as_of_date={good_day}"
    )
    # Synthetic bytes that are not valid UTF-8.
    (partition_dir / "garbled.csv").write_bytes(b"province\n\xff\xfe\n")
    outcomes = []
    for day in (good_day, date(2030, 1, 1)):
        run_scheduled(job, day, outcomes.append, NO_RETRIES)
    assert (
        collect_job_runs(job, "status", "failed_check")
        == [("failed", "readable_feeds")] * 2
    )
    assert (
        "provincial_tax" in outcomes[0].error and "ev_tracker" not in outcomes[0].error
    )
    assert outcomes[1].statuses == {
        "prepare": "failed",
        **dict.fromkeys(stages.STAGES, "skipped"),
    }
    assert read_warehouse_state(job.warehouse) == initial_state


def test_failed_stage_fails_run_and_blocks_fact_loads(job, good_day, monkeypatch):
    def failing_stage(batch):
        raise OSError("disk full " * 500)

    with monkeypatch.context() as patch:
        patch.setitem(stages.STAGES, "tax", failing_stage)
        outcome = run_scheduled(job, good_day, policy=NO_RETRIES)
    assert Counter(outcome.statuses.values()) == {
        "success": 4,
        "failed": 1,
        "skipped": 3,
    }
    ((status, message),) = collect_job_runs(job, "status", "error_message")
    assert (status, len(message)) == ("failed", 2000)
    with pytest.raises(stages.StageNotReadyError, match="wait for tax"):
        stages.run_stages(job.warehouse, outcome.batch.batch_id, ["catalog_facts"])

    for stage in ("tax", "price_change_facts", "catalog_facts", "finalize"):
        stages.run_stages(job.warehouse, outcome.batch.batch_id, [stage])
    assert collect_job_runs(job, "status", "error_message") == [("success", None)]
