"""Landing, the manifest and CSV staging match a sequential Python reference implementation."""

import csv
import hashlib
import io
import random
from datetime import date, datetime
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    configured,
    connect_duckdb,
    create_df,
    records,
    collect_sorted,
)
from wattledger.analytics.sql import MODELS_SUBQUERY
from wattledger.functions.sql import number, text
from wattledger.sources import feeds, queries
from wattledger.sources.deliveries import DirectorySource
from wattledger.sources.landing import (
    DOWNLOAD_ORDER,
    LandingZone,
    add_download_metadata,
)
from wattledger.sources.tables import read_table
from wattledger.warehouse import manifest, schema
from wattledger.warehouse.staging import stage_feed
from wattledger.warehouse.store import Warehouse

DAY = date(2026, 3, 8)
FEED_BY_STAGING_QUERY = {
    queries.tracker_csv_staging: feeds.TRACKER,
    queries.price_change_csv_staging: feeds.PRICE_CHANGES,
    queries.brand_csv_staging: feeds.BRANDS,
    queries.tax_csv_staging: feeds.TAX,
}


def read_csv(content):
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


def iter_downloads(data_dir):
    for row in records(
        data_dir, "FROM feed_downloads ORDER BY fetched_at, download_id"
    ):
        yield row | {
            "path": "{dataset}/{as_of_date}/{filename}".format(**row),
            "checksum_sha256": hashlib.sha256(row["content"].encode()).hexdigest(),
            "row_count": len(read_csv(row["content"])[1:]),
        }


def downloads(spark, *contents, forced=False, filename="list.csv"):
    schema_ddl = """download_id bigint, dataset string, as_of_date date, filename string,
        fetched_at timestamp_ntz, forced boolean, content string"""
    metadata = ("ev_tracker", DAY, filename, datetime(2026, 3, 8), forced)
    return create_df(
        spark,
        schema_ddl,
        *((index, *metadata, content) for index, content in enumerate(contents)),
    )


def assert_has_rows(result, columns, expected):
    assert result.columns == columns.split()
    assert_same_rows(
        result.collect(), [[row[name] for name in columns.split()] for row in expected]
    )


def test_landing_matches_sequential_reference(spark, data_dir):
    latest_by_path, history = {}, []
    for download in iter_downloads(data_dir):
        is_unchanged = (
            latest_by_path.get(download["path"], {}).get("content")
            == download["content"]
        )
        history.append(download | {"skipped": is_unchanged and not download["forced"]})
        latest_by_path[download["path"]] = history[-1]
    expected = [
        entry | {"is_current": latest_by_path[entry["path"]] is entry}
        for entry in history
    ]
    columns = "download_id path checksum_sha256 row_count skipped is_current"
    assert_has_rows(queries.feed_landing(spark, data_dir), columns, expected)


def test_manifest_matches_sequential_reference(spark, data_dir):
    entries = {}
    for download in iter_downloads(data_dir):
        previous = entries.get(download["filename"], {})
        is_duplicate = previous.get("content") == download["content"]
        entries[download["filename"]] = download | {
            "dataset": previous.get("dataset", download["dataset"]),
            "downloads": previous.get("downloads", 0) + 1,
            "already_processed": previous.get("already_processed", 0) + is_duplicate,
        }
    columns = "filename dataset checksum_sha256 row_count as_of_date downloads already_processed"
    assert_has_rows(
        queries.file_manifest_upsert(spark, data_dir), columns, entries.values()
    )


def expected_staged_values(feed, dataset, record):
    values = {
        column: next(filter(None, map(record.get, headers)), None)
        for column, headers in feed.columns.items()
    }
    if feed is feeds.TRACKER:
        key_values = {
            name: (values[name] or "").strip() for name in ("kind", "brand", "model")
        }
        measures = {
            name: value if value and value.strip() else None
            for name, value in values.items()
        }
        return measures | key_values | {"kind": key_values["kind"].lower()}
    if feed is feeds.TAX:
        return values | {
            "verified": str(values["verified"]).lower() in ("true", "1", "yes")
        }
    return {"kind": dataset.split("_")[0]} | values


@pytest.mark.parametrize("query", FEED_BY_STAGING_QUERY)
def test_staging_matches_python_csv_reader(spark, data_dir, query):
    feed, expected = FEED_BY_STAGING_QUERY[query], []
    files = {
        d["path"]: d for d in iter_downloads(data_dir) if d["dataset"] in feed.datasets
    }
    for file in files.values():
        header, *lines = read_csv(file["content"]) or [[]]
        for record_no, line in enumerate(lines, start=1):
            values = expected_staged_values(
                feed, file["dataset"], dict(zip(header, line))
            )
            expected.append(
                file
                | values
                | {"record_no": record_no, "source_file": file["filename"]}
            )
    lineage_columns = "download_id record_no as_of_date source_file" + " kind" * (
        feed is feeds.BRANDS
    )
    assert_has_rows(
        query(spark, data_dir), " ".join([lineage_columns, *feed.columns]), expected
    )


def test_resale_values_match_sequential_reference(spark, data_dir):
    files = {
        d["path"]: d
        for d in iter_downloads(data_dir)
        if d["dataset"] == "resale_by_brand"
    }
    lines = []
    for file in sorted(files.values(), key=itemgetter("as_of_date", *DOWNLOAD_ORDER)):
        header, *rows = read_csv(file["content"]) or [[]]
        lines += [dict(zip(header, row)) for row in rows]
    arrow_schema = pa.schema(
        dict.fromkeys(["brand", "ageYears", "retainedPct"], pa.string())
    )
    connection = connect_duckdb(data_dir)
    row_numbers = pa.array(range(len(lines)), pa.int64())
    connection.register(
        "lines",
        pa.Table.from_pylist(lines, arrow_schema).append_column("turn", row_numbers),
    )
    expected = connection.sql(
        f"""WITH shares AS (
            SELECT {text("brand")} AS brand_name, {number("ageYears", "DECIMAL(9,0)")} AS age,
                   arg_max({number("retainedPct", "DECIMAL(10,4)")}, turn) AS pct
            FROM lines GROUP BY ALL
        )
        SELECT vehicle_key, age::INTEGER, natural_key, price_mid_npr, pct,
               try_cast(price_mid_npr::DECIMAL(24,2) * pct * 0.01 AS DECIMAL(14,2))
        FROM {MODELS_SUBQUERY} JOIN shares USING (brand_name) WHERE age + pct IS NOT NULL"""
    )
    assert_same_rows(
        queries.resale_value_by_model(spark, data_dir).collect(), expected.fetchall()
    )


def test_csv_round_trip(spark, tmp_path):
    rng = random.Random(3)
    zone = LandingZone(spark, tmp_path)
    contents = []
    expected = []

    def random_field():
        # Generate text from characters that CSV readers handle specially.
        return "".join(rng.choices([*'a ,"\n\\é#', "\r\n", "\ra"], k=rng.randrange(4)))

    for download_id in range(300):
        rows = [
            [random_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(8))
        ]
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows([["kind", "brand", "model"], *rows])
        contents.append(buffer.getvalue())
        for record_no, fields in enumerate(rows, start=1):
            expected.append(
                (
                    download_id,
                    record_no,
                    *(field or None for field in [*fields, "", ""][:3]),
                )
            )
    files = zone.land(
        downloads(spark, *contents).withColumn("filename", F.hex("download_id"))
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        lines = feeds.read_feed(zone, feeds.TRACKER, files)
        actual = collect_sorted(
            lines, "download_id", "record_no", "kind", "brand", "model"
        )
    assert_same_rows(actual, expected)


def test_exported_lines_are_read_back_unchanged(spark, empty_dir, tmp_path):
    rng, feed = random.Random(5), feeds.PRICE_CHANGES

    def random_field():
        # Generate text from characters that CSV writers handle specially.
        return "".join(rng.choices("a ,\"'\r\n\t\\#\0é", k=rng.randrange(4))) or None

    lines = [
        (line_id, DAY, *(random_field() for _ in feed.columns))
        for line_id in range(2000)
    ]
    tables = {
        spec.name: read_table(spark, empty_dir, spec.name) for spec in feeds.FEEDS
    }
    tables[feed.name] = create_df(spark, tables[feed.name].schema.toDDL(), *lines)
    source = DirectorySource(spark, f"{tmp_path}/in")
    zone = LandingZone(spark, tmp_path / "raw")
    source.deliver(tables, [DAY])
    files = zone.land(source.downloads([DAY]).withColumn("forced", lit(False)))
    result = feeds.read_feed(
        zone, feed, feeds.assign_download_ids(files), own_line_ids=True
    )
    assert_same_rows(result.select(*tables[feed.name].columns).collect(), lines)


@pytest.mark.parametrize("method", [LandingZone.land, LandingZone.land_history])
def test_unchanged_file_is_rewritten_only_if_forced(spark, tmp_path, method):
    zone = LandingZone(spark, tmp_path / "raw files")
    file = tmp_path / "raw files/ev_tracker/2026-03-08/list.csv"
    content = "kind\r\ncar é\n"
    method(zone, downloads(spark, content))
    assert file.read_bytes() == content.encode()
    checksum = file.with_name("list.csv.sha256").read_text().strip()
    assert checksum == hashlib.sha256(content.encode()).hexdigest()

    initial_mtime = file.stat().st_mtime_ns
    method(zone, downloads(spark, content))
    assert file.stat().st_mtime_ns == initial_mtime
    method(zone, downloads(spark, content, forced=True))
    assert file.stat().st_mtime_ns > initial_mtime


def test_large_file_records_are_numbered_in_order_ignoring_source_line_ids(
    spark, tmp_path
):
    source_file = tmp_path / f"in box/ev_tracker/as_of_date={DAY}/a 100%.csv"
    row_count = 300_000
    source_file.parent.mkdir(parents=True)
    source_file.write_text(
        "line_id,model\n" + "".join(f"1,{n + 1}\n" for n in range(row_count))
    )
    source = DirectorySource(spark, f"{tmp_path}/in box")
    zone = LandingZone(spark, tmp_path / "raw")
    files = zone.land(source.downloads([DAY]).withColumn("forced", lit(False)))
    checksum = hashlib.sha256(source_file.read_bytes()).hexdigest()
    assert collect_sorted(files, "row_count", "checksum_sha256") == [
        (row_count, checksum)
    ]
    lines = feeds.read_feed(zone, feeds.TRACKER, feeds.assign_download_ids(files))
    totals = lines.selectExpr("count_if(model = record_no)", "count(DISTINCT line_id)")
    assert collect_sorted(totals) == [(row_count, row_count)]


def test_land_history_resumes_from_previously_landed_files(spark, tmp_path):
    zone = LandingZone(spark, tmp_path)
    zone.land(downloads(spark, "a"))
    history = zone.land_history(downloads(spark, "a", "b", "b", "a"))
    assert collect_sorted(history, "download_id", "skipped") == list(
        enumerate([True, False, True, False])
    )
    assert (tmp_path / "ev_tracker/2026-03-08/list.csv").read_text() == "a"


def test_landing_prevents_filename_path_traversal(spark, tmp_path):
    LandingZone(spark, tmp_path / "raw").land(
        downloads(spark, "x", filename="../../../escaped")
    )
    directories = {path.parent for path in tmp_path.rglob("*") if path.is_file()}
    assert directories == {tmp_path / "raw/ev_tracker/2026-03-08"}


def test_stored_manifest_detects_already_processed_file(spark):
    warehouse = Warehouse.scratch(spark, schema.MANIFEST)
    manifest.upsert_manifest(
        warehouse, add_download_metadata(downloads(spark, "a")), DOWNLOAD_ORDER
    )
    incoming_df = add_download_metadata(downloads(spark, "a", "b"))
    manifest_df = warehouse[schema.MANIFEST].read()
    assert collect_sorted(
        manifest.filter_already_processed(incoming_df, manifest_df), "download_id"
    ) == [(0,)]
    assert collect_sorted(
        manifest.count_duplicate_downloads(incoming_df, manifest_df, DOWNLOAD_ORDER)
    ) == [("list.csv", 2, 1)]


def test_restaging_run_overwrites_only_its_rows(spark, tmp_path):
    warehouse = Warehouse.scratch(spark, schema.STAGING_TRACKER)
    zone = LandingZone(spark, tmp_path)

    def stage_and_collect(run_id, content):
        lines = feeds.read_feed(
            zone, feeds.TRACKER, zone.land(downloads(spark, content))
        )
        stage_feed(
            warehouse, feeds.TRACKER, lines.withColumn("run_id", lit(run_id)), [run_id]
        )
        return collect_sorted(
            warehouse[schema.STAGING_TRACKER].read(), "run_id", "model"
        )

    stage_and_collect(1, "\N{BYTE ORDER MARK}model\na\n")
    assert stage_and_collect(2, "model\nb\nc\n") == [(1, "a"), (2, "b"), (2, "c")]
    assert stage_and_collect(2, "model\nd\n") == [(1, "a"), (2, "d")]
    assert stage_and_collect(2, "model\n") == [(1, "a")]
