"""Row-by-row reference implementation of the daily job, used to validate the set-based job."""

from dataclasses import dataclass, field
from datetime import date

import pyarrow as pa

from tests.page_reader import Page
from tests.support import connect_duckdb
from wattledger.analytics.views import SNAPSHOT_VALUES
from wattledger.cleaning import sql as cleaning
from wattledger.cleaning.price_changes import EVENT_VALUE_COLUMNS
from wattledger.functions.sql import estimate, raw_vehicle_natural_key
from wattledger.pages.sql import DETAIL_PAGE_CANDIDATES
from wattledger.plans.job import Options
from wattledger.quality.sql import PRICE_CHANGE_QUALITY_GATE, catalog_checks_sql
from wattledger.warehouse import schema
from wattledger.warehouse.price_events import read_cursor
from wattledger.warehouse.sql import STORED_DATES

VEHICLE_VALUE_COLUMNS = (
    "first_seen_date",
    "last_seen_date",
    "detail_url",
    "body_type",
    "is_active",
)
VARIANT_VALUE_COLUMNS = (
    "battery_kwh",
    "range_km",
    "range_cycle",
    "range_km_wltp_est",
    "price_npr",
)

# Natural key and value columns to compare per table. Surrogate keys and timestamps are excluded.
TABLE_LAYOUTS = {
    "dates": (("full_date",), ()),
    "brands": (("kind_code", "brand_name"), ("distributor",)),
    "vehicles": (("natural_key",), VEHICLE_VALUE_COLUMNS),
    "bands": (
        ("province_name", "vehicle_type", "band"),
        ("annual_tax_npr", "verified"),
    ),
    "snapshots": (("as_of_date", "natural_key"), SNAPSHOT_VALUES),
    "variants": (("as_of_date", "natural_key", "variant_name"), VARIANT_VALUE_COLUMNS),
    "events": (
        ("natural_event_key",),
        ("natural_key", "change_date", *EVENT_VALUE_COLUMNS),
    ),
}


@dataclass
class WarehouseState:
    """In-memory warehouse tables, stored as dictionaries indexed by natural key."""

    tables: dict = field(default_factory=lambda: {name: {} for name in TABLE_LAYOUTS})
    cursor: date | None = None

    def get(self, table: str, row: dict) -> dict:
        return self.tables[table].get(
            tuple(row[name] for name in TABLE_LAYOUTS[table][0]), {}
        )

    def put(self, table: str, *rows: dict) -> None:
        key_cols, value_cols = TABLE_LAYOUTS[table]
        for row in rows:
            key = tuple(row[name] for name in key_cols)
            self.tables[table][key] = {
                name: row.get(name) for name in (*key_cols, *value_cols)
            }


def read_warehouse_state(warehouse) -> WarehouseState:
    """Load a persisted warehouse into memory and assert that natural keys are unique."""
    vehicles_df = warehouse[schema.VEHICLES].read()
    key_lookup_df = vehicles_df.select("vehicle_key", "natural_key")
    provinces_df = warehouse[schema.PROVINCES].read()
    table_dfs = {
        "dates": warehouse[schema.DATES].read(),
        "brands": warehouse[schema.BRANDS].read(),
        "vehicles": vehicles_df,
        "bands": warehouse[schema.TAX_BANDS].read().join(provinces_df, "province_key"),
        "snapshots": warehouse[schema.SNAPSHOTS]
        .read()
        .join(key_lookup_df, "vehicle_key"),
        "variants": warehouse[schema.VARIANT_SPECS]
        .read()
        .join(key_lookup_df, "vehicle_key"),
        "events": warehouse[schema.PRICE_EVENTS]
        .read()
        .join(key_lookup_df, "vehicle_key", "left"),
    }
    state = WarehouseState(cursor=read_cursor(warehouse))
    for name, df in table_dfs.items():
        rows = df.toArrow().to_pylist()
        state.put(name, *rows)
        assert len(state.tables[name]) == len(rows), f"{name} repeats a key"
    return state


class DayByDay:
    """Reference job that processes days sequentially, tracking run records and the final `state`.

    `table_overrides` maps input table names to SQL queries that replace them.
    """

    def __init__(
        self,
        data_dir: str,
        options: Options = Options(),
        from_export: bool = True,
        **table_overrides: str,
    ):
        self._database = connect_duckdb(data_dir)
        self._options = options
        for name, sql in table_overrides.items():
            self._database.sql(f"CREATE TABLE other_{name} AS {sql}")
            self._database.sql(f"CREATE OR REPLACE VIEW {name} AS FROM other_{name}")
        self.state, self.runs = WarehouseState(), []
        self._extract_pages()
        self._database.sql(
            f"CREATE TABLE catalog AS {cleaning.enriched_catalog('variants')}"
        )
        self._database.sql(f"CREATE TABLE moves AS {cleaning.PRICE_CHANGE_CLEAN}")
        catalog_checks = catalog_checks_sql("FROM catalog", options.min_catalog_rows)
        self.failed_checks = {
            row["as_of_date"]: row["check_name"]
            for checks_sql in (PRICE_CHANGE_QUALITY_GATE, catalog_checks)
            for row in self.rows(
                f"FROM ({checks_sql}) WHERE NOT passed ORDER BY check_no DESC"
            )
        }
        self.days = sorted(
            {row["as_of_date"] for row in self.rows("FROM tracker_feed")}
        )
        if from_export:
            self._take_over()

    def rows(self, sql: str) -> list[dict]:
        relation = self._database.sql(sql)
        return [dict(zip(relation.columns, row)) for row in relation.fetchall()]

    def run(self, days: list[date] | None = None) -> "DayByDay":
        mode = "FULL" if self._options.full_reload else "INCREMENTAL"
        for day in self.days if days is None else days:
            failed_check = self.failed_checks.get(day)
            counts = (
                (0, 0, 0)
                if failed_check
                else (*self._load_catalog(day), self._load_events(day))
            )
            status = "failed" if failed_check else "success"
            self.runs.append(
                (day, mode, status, failed_check, *counts, self.state.cursor)
            )
        return self

    def _extract_pages(self) -> None:
        predicate = (
            "in_limited_run"
            if self._options.details_max
            else not self._options.skip_details
        )
        candidates_sql = f"FROM ({DETAIL_PAGE_CANDIDATES}) WHERE {predicate}"
        pages = self.rows(
            f"""SELECT DISTINCT ON (as_of_date, natural_key) *, url AS detail_url
            FROM (SELECT *, {raw_vehicle_natural_key()} AS natural_key FROM detail_pages)
            SEMI JOIN ({candidates_sql}) USING (as_of_date, natural_key)
            WHERE html IS NOT NULL ORDER BY page_id DESC"""
        )
        variants = [
            page | variant | {"record_id": variant["position"]}
            for page in pages
            for variant in Page(page["html"]).variants()
        ]
        variant_schema = (
            self._database.sql("FROM staged_variants").to_arrow_table().schema
        )
        self._database.register(
            "variants", pa.Table.from_pylist(variants, variant_schema)
        )

    def _take_over(self) -> None:
        join_clause = (
            "(SELECT vehicle_key, natural_key FROM dim_vehicle) USING (vehicle_key)"
        )
        events = self.rows(f"FROM fact_price_change LEFT JOIN {join_clause}")
        self.state.put("events", *events)
        self.state.put(
            "snapshots", *self.rows(f"FROM fact_catalog_snapshot JOIN {join_clause}")
        )
        self.state.put("dates", *self.rows(STORED_DATES))
        self.state.put("brands", *self.rows("FROM dim_brand"))
        self.state.put("vehicles", *self.rows("FROM dim_vehicle"))
        self.state.cursor = max(
            (event["change_date"] for event in events), default=None
        )

    def _of_day(self, sql: str, day: date, order_by: str = "line_id") -> list[dict]:
        return self.rows(f"FROM ({sql}) WHERE as_of_date = '{day}' ORDER BY {order_by}")

    def _load_catalog(self, day: date) -> tuple[int, int]:
        state, catalog = self.state, self._of_day("FROM catalog", day)
        for row in catalog + self._of_day(cleaning.BRAND_SNAPSHOT_CLEAN, day):
            state.put("brands", state.get("brands", row) | _drop_null_values(row))
        for row in catalog:
            existing = state.get("vehicles", row) or {"first_seen_date": day}
            state.put(
                "vehicles",
                existing
                | _drop_null_values(row)
                | {"last_seen_date": day, "is_active": True},
            )
        cleaned_sql = cleaning.clean_variants("variants")
        variants_sql = (
            f"SELECT *, {estimate()} AS range_km_wltp_est FROM ({cleaned_sql})"
        )
        variants = self._of_day(variants_sql, day, "record_id")
        state.put("bands", *self._of_day(cleaning.TAX_BAND_CLEAN, day))
        state.put("snapshots", *catalog)
        state.put("variants", *variants)
        return len(catalog), len(variants)

    def _load_events(self, day: date) -> int:
        state, events = self.state, self._of_day("FROM moves", day)
        state.put(
            "dates",
            {"full_date": day},
            *({"full_date": e["change_date"]} for e in events),
        )
        if state.cursor and not self._options.full_reload:
            events = [event for event in events if event["change_date"] > state.cursor]
        count_before = len(state.tables["events"])
        for event in events:
            if not state.get("events", event):
                vehicle = state.get("vehicles", event)
                state.put("events", event | {"natural_key": vehicle.get("natural_key")})
        state.cursor = max(
            (event["change_date"] for event in events), default=state.cursor
        )
        return len(state.tables["events"]) - count_before


def _drop_null_values(row: dict) -> dict:
    return {name: value for name, value in row.items() if value is not None}
