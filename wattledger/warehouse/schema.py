"""Warehouse table definitions."""

from wattledger.settings import (
    DISTANCE_KM_TYPE,
    POWER_KW_TYPE,
    ENERGY_KWH_TYPE,
    PERCENT_TYPE,
    RUPEES_TYPE,
    UNIT_PRICE_TYPE,
)
from wattledger.warehouse.table import TableSpec

_AUDIT_COLUMNS = "run_id bigint, loaded_at timestamp_ntz NOT NULL"
_LINEAGE_COLUMNS = """download_id bigint NOT NULL, record_no bigint NOT NULL, line_id bigint NOT NULL,
    as_of_date date NOT NULL, source_file string NOT NULL"""
_TRACKER_RAW_COLUMNS = """kind string, brand string, model string, price_lo string, price_hi string,
    battery_kwh string, range_km string, motor_kw string"""
_PRICE_CHANGE_RAW_COLUMNS = """change_date string, kind string, brand string, model string,
    variant string, old_price string, new_price string, pct_change string"""
_PRICE_COLUMNS = f"price_lo_npr {RUPEES_TYPE}, price_hi_npr {RUPEES_TYPE}, price_mid_npr {RUPEES_TYPE}"
_SPEC_COLUMNS = f"""battery_kwh {ENERGY_KWH_TYPE}, range_km {DISTANCE_KM_TYPE}, range_cycle string, range_km_wltp_est {DISTANCE_KM_TYPE},
    motor_kw {POWER_KW_TYPE}, dc_charge_kw {POWER_KW_TYPE}, seating int"""

# Staging tables: the raw input of each run, as text.

STAGING_TRACKER = TableSpec(
    "staging_ev_tracker",
    f"{_LINEAGE_COLUMNS}, {_TRACKER_RAW_COLUMNS}, {_AUDIT_COLUMNS}",
    partition_by="run_id",
)
STAGING_PRICE_CHANGES = TableSpec(
    "staging_price_changes",
    f"{_LINEAGE_COLUMNS}, {_PRICE_CHANGE_RAW_COLUMNS}, {_AUDIT_COLUMNS}",
    partition_by="run_id",
)
STAGING_BRANDS = TableSpec(
    "staging_brand_snapshot",
    f"""{_LINEAGE_COLUMNS}, kind string NOT NULL, brand string, model_count string, min_price string,
    median_price string, max_price string, distributor string, {_AUDIT_COLUMNS}""",
    partition_by="run_id",
)
STAGING_TAX = TableSpec(
    "staging_provincial_tax",
    f"""{_LINEAGE_COLUMNS}, province string, verified boolean NOT NULL, verified_cell string,
    vehicle_type string, band string, annual_tax_npr string, {_AUDIT_COLUMNS}""",
    partition_by="run_id",
)
STAGING_VARIANTS = TableSpec(
    "staging_model_details",
    f"""page_id bigint NOT NULL, position int NOT NULL, as_of_date date NOT NULL, kind string,
    brand string, model string, detail_url string, variant_name string, battery_kwh {ENERGY_KWH_TYPE},
    range_km {DISTANCE_KM_TYPE}, range_cycle string, motor_kw {POWER_KW_TYPE}, dc_charge_kw {POWER_KW_TYPE}, seating int,
    body_type string, drivetrain string, price_npr {RUPEES_TYPE}, raw_json string NOT NULL,
    {_AUDIT_COLUMNS}""",
    partition_by="run_id",
)

# Control tables.

RUNS = TableSpec(
    "etl_runs",
    """run_id bigint, started_at timestamp_ntz NOT NULL, finished_at timestamp_ntz,
    mode string NOT NULL, status string NOT NULL, rows_catalog bigint, rows_details bigint,
    rows_price_chg bigint, error_message string, as_of_date date, failed_check string,
    cursor_date date, pages_fetched bigint, pages_cached bigint, pages_failed bigint""",
    key="run_id",
)
WATERMARKS = TableSpec(
    "etl_watermark",
    """watermark_name string NOT NULL, watermark_value date NOT NULL,
    updated_at timestamp_ntz NOT NULL""",
    grain=("watermark_name",),
)
MANIFEST = TableSpec(
    "processed_files",
    """filename string NOT NULL, dataset string NOT NULL, checksum_sha256 string NOT NULL,
    row_count bigint, as_of_date date, processed_at timestamp_ntz NOT NULL""",
    grain=("filename",),
)

# Dimension tables.

DATES = TableSpec(
    "dim_date",
    """date_key int NOT NULL, full_date date NOT NULL, year int, quarter int, month int,
    month_name string, week_of_year int, day_of_week int, day_name string, is_weekend boolean""",
    grain=("date_key",),
    checked=True,
)
VEHICLE_KINDS = TableSpec(
    "dim_vehicle_kind",
    "kind_key bigint, kind_code string NOT NULL, kind_label string NOT NULL",
    key="kind_key",
    grain=("kind_code",),
    checked=True,
)
BRANDS = TableSpec(
    "dim_brand",
    """brand_key bigint, kind_code string NOT NULL, brand_name string NOT NULL, distributor string,
    source_system string NOT NULL, updated_at timestamp_ntz NOT NULL""",
    key="brand_key",
    grain=("kind_code", "brand_name"),
    checked=True,
    references=(("kind_code", VEHICLE_KINDS),),
)
# inserted_by is the ID of the batch that inserted the vehicle, or null for imported rows.
VEHICLES = TableSpec(
    "dim_vehicle",
    """vehicle_key bigint, source_system string NOT NULL, kind_code string NOT NULL,
    brand_name string NOT NULL, model_name string NOT NULL, natural_key string NOT NULL,
    detail_url string, body_type string, is_active boolean NOT NULL, first_seen_date date,
    last_seen_date date, updated_at timestamp_ntz NOT NULL, inserted_by bigint""",
    key="vehicle_key",
    grain=("natural_key",),
    checked=True,
    references=(("kind_code", VEHICLE_KINDS),),
)
PROVINCES = TableSpec(
    "dim_province",
    "province_key bigint, province_name string NOT NULL",
    key="province_key",
    grain=("province_name",),
    checked=True,
)
TAX_BANDS = TableSpec(
    "dim_tax_band",
    f"""tax_band_key bigint, province_key bigint NOT NULL, vehicle_type string NOT NULL,
    band string NOT NULL, annual_tax_npr {RUPEES_TYPE}, verified boolean""",
    key="tax_band_key",
    grain=("province_key", "vehicle_type", "band"),
    checked=True,
    references=(("province_key", PROVINCES),),
)

# Fact tables.

SNAPSHOTS = TableSpec(
    "fact_catalog_snapshot",
    f"""snapshot_key bigint, as_of_date date NOT NULL, date_key int NOT NULL,
    vehicle_key bigint NOT NULL, brand_key bigint NOT NULL, kind_code string NOT NULL, {_PRICE_COLUMNS},
    {_SPEC_COLUMNS}, npr_per_km {UNIT_PRICE_TYPE}, npr_per_kwh {UNIT_PRICE_TYPE}, spec_source string NOT NULL,
    {_AUDIT_COLUMNS}""",
    key="snapshot_key",
    grain=("as_of_date", "vehicle_key"),
    partition_by="as_of_date",
    checked=True,
    references=(("date_key", DATES), ("brand_key", BRANDS), ("vehicle_key", VEHICLES)),
)
VARIANT_SPECS = TableSpec(
    "fact_variant_spec",
    f"""variant_spec_key bigint, as_of_date date NOT NULL, vehicle_key bigint NOT NULL,
    variant_name string NOT NULL, {_SPEC_COLUMNS}, drivetrain string, price_npr {RUPEES_TYPE},
    detail_url string, {_AUDIT_COLUMNS}""",
    key="variant_spec_key",
    grain=("as_of_date", "vehicle_key", "variant_name"),
    partition_by="as_of_date",
    checked=True,
    references=(("vehicle_key", VEHICLES),),
)
PRICE_EVENTS = TableSpec(
    "fact_price_change",
    f"""price_change_key bigint, change_date date NOT NULL, date_key int NOT NULL,
    vehicle_key bigint, kind_code string, brand_name string, model_name string,
    variant_name string, old_price_npr {RUPEES_TYPE}, new_price_npr {RUPEES_TYPE}, pct_change {PERCENT_TYPE},
    natural_event_key string NOT NULL, {_AUDIT_COLUMNS}, delivered_on date,
    event_month int NOT NULL""",
    key="price_change_key",
    grain=("natural_event_key",),
    partition_by="event_month",
    checked=True,
    references=(("date_key", DATES), ("vehicle_key", VEHICLES)),
)

CORE_TABLES = (
    STAGING_TRACKER,
    STAGING_PRICE_CHANGES,
    STAGING_BRANDS,
    STAGING_TAX,
    STAGING_VARIANTS,
    RUNS,
    WATERMARKS,
    MANIFEST,
    DATES,
    VEHICLE_KINDS,
    BRANDS,
    VEHICLES,
    PROVINCES,
    TAX_BANDS,
    SNAPSHOTS,
    VARIANT_SPECS,
    PRICE_EVENTS,
)

# Tables included in an export of a previous warehouse.
EXPORTED_TABLES = (BRANDS, VEHICLES, SNAPSHOTS, PRICE_EVENTS, RUNS)

# Tables created on first use by the job that writes them.

CATALOG_QUARANTINE = TableSpec(
    "quarantine_catalog",
    f"""line_id bigint NOT NULL, reason string NOT NULL, as_of_date date NOT NULL,
    dropped boolean NOT NULL, {_TRACKER_RAW_COLUMNS}""",
    partition_by="as_of_date",
)
PRICE_CHANGE_QUARANTINE = TableSpec(
    "quarantine_price_changes",
    f"line_id bigint NOT NULL, as_of_date date NOT NULL, {_PRICE_CHANGE_RAW_COLUMNS}",
    partition_by="as_of_date",
)
PAGE_QUARANTINE = TableSpec(
    "quarantine_pages",
    """as_of_date date NOT NULL, natural_key string NOT NULL, reason string NOT NULL,
    page_id bigint NOT NULL, position int NOT NULL, raw_json string NOT NULL""",
    partition_by="as_of_date",
)
LIVE_CATALOG = TableSpec(
    "live_catalog",
    f"""natural_key string NOT NULL, first_seen_date date NOT NULL, last_seen_date date NOT NULL,
    lines bigint NOT NULL, {_PRICE_COLUMNS}, battery_kwh {ENERGY_KWH_TYPE}, range_km {DISTANCE_KM_TYPE}, motor_kw {POWER_KW_TYPE}""",
    grain=("natural_key",),
    newest_by=("lines",),
)
LIVE_VARIANTS = TableSpec(
    "live_variants",
    f"""as_of_date date NOT NULL, natural_key string NOT NULL, variant_name string NOT NULL,
    page_id bigint NOT NULL, position int NOT NULL, {_SPEC_COLUMNS}, drivetrain string,
    price_npr {RUPEES_TYPE}""",
    grain=("as_of_date", "natural_key", "variant_name"),
    partition_by="as_of_date",
    newest_by=("page_id", "position"),
)
_BRAND_WEEK_COLUMNS = (
    "week_start date NOT NULL, kind_code string NOT NULL, brand_name string NOT NULL"
)
SEEN_PRICE_MOVES = TableSpec(
    "seen_price_moves",
    f"""{_BRAND_WEEK_COLUMNS}, natural_event_key string NOT NULL, move_npr {RUPEES_TYPE},
    week_month date NOT NULL""",
    partition_by="week_month",
)
WEEKLY_PRICE_MOVES = TableSpec(
    "weekly_price_moves",
    f"""{_BRAND_WEEK_COLUMNS}, events bigint NOT NULL, rises bigint NOT NULL, cuts bigint NOT NULL,
    largest_cut_npr {RUPEES_TYPE}, week_month date NOT NULL""",
    grain=("week_month", "week_start", "kind_code", "brand_name"),
    partition_by="week_month",
    newest_by=("events",),
)
PRICE_DROP_ALERTS = TableSpec(
    "price_drop_alerts",
    f"""natural_event_key string NOT NULL, change_date date NOT NULL, vehicle_key bigint NOT NULL,
    variant_name string, old_price_npr {RUPEES_TYPE}, new_price_npr {RUPEES_TYPE}, saving_npr {RUPEES_TYPE},
    detail_url string, event_month int NOT NULL""",
    partition_by="event_month",
)
