"""Generate edge-case copies of the sample tables. All corrupted values are synthetic.

Only the invariants that jobs may rely on are preserved: IDs are unique, required columns are
populated, and warehouse tables keep their grain. One vehicle gets a third of the rows to add skew.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"

BLANKS = [None, "", " "]
NAMES = [
    *BLANKS,
    f"{IDEOGRAPHIC_SPACE}Ünï{NO_BREAK_SPACE}",
    "a|b",
    'say "hi", ok',
    "two\r\nlines",
    "+++",
]
KINDS = [None, "", " CAR\t", "Bike", "truck"]
NUMBERS = [
    *BLANKS,
    "0",
    "-0.001",
    "2.675",
    "-12.3456",
    "1e5",
    "१२.५",
    "9" * 13,
    "1,2.3.4",
    "x",
]
DATES = [None, "", "2026-02-25T10:00", "2026-03-04", "1999-12-31", "2024-02-29 "]
INVALID_DATES = [" ", "2026-02-30", "0000-01-01", "2026-3-1", " 2026-03-01"]
AMOUNTS = [
    None,
    Decimal(0),
    Decimal("0.01"),
    Decimal("-5.55"),
    Decimal("333.33"),
    Decimal(9999999),
]
CYCLES = [None, "", "cltc", " NEDC", "EPA", "WLTP"]

HTML_PAGES = [
    "",
    """<script type="application/ld+json">{"hasVariant": [{"offers": {"price": NaN}}]}</script>
    <p>50 kWh 400 km</p>""",
    "no markup, Motor 1.2345 kW & SUVs, seating 99999999999",
    "<p title='a > b'>Motor: 90 kW</p><!-- <p>AWD</p> --><style>p>b{}</style>x < y &amp;lt; &#x41;",
    f"<li>1.2.3 kWh gives 300{NO_BREAK_SPACE}kmcltc and 50 KWH, 99999999999 km</li><b>éWLTP</b> nedc 4WD",
    "<p>DC\nfast charging up to 80.5\nkW<br>Claimed range: about 310.555<br>Battery 41 kWh coupe",
    """<script data-type="application/ld+json">{"hasVariant": [{"name": "decoy"}]}</script>
    <!-- <script type="application/ld+json">{"hasVariant": [{"name": "decoy"}]}</script> -->
    <script type="application/ld+json">{"hasVariant": [{"name": "trailing"}]} x</script>
    <SCRIPT TYPE=application/ld+json>[1, null, [{"hasVariant": [{}]}], {"hasVariant": {}},
      {"hasVariant": [null, "x", {}, {"name": 7, "offers": ["9"]}, {"name": "a", "name": " b "},
        {"name": "&amp;", "offers": {"price": true}, "additionalProperty": {"name": "range"}},
        {"offers": [{"price": "-१,२००.555"}], "additionalProperty": [3,
          {"name": "BATTERY range", "value": -40.5}, {"name": ["range"], "value": 1},
          {"name": "Range", "value": "n/a"}]}]}]</SCRIPT >MIDC &copy; &#150; &nosuch; &#0;""",
]

CSV_CONTENTS = [
    "",
    "\n\r\n",
    "kind,brand,date,province\n",
    '\r\n\nline_id,retainedPct,brand,ageYears\r\n1,"9,9.5",Quorvanth,"2.5"\r\n'
    "\r\n1,-1e9,Quorvanth ,1\r\n",
    'brand,extra,kind,price_lo,priceLo,verified\r\n"a\r\nb",,CAR ,5, ,TRUE\n\n \n""\n,,,,,,,,x',
    'model,band,variant,distributor\n15" rim,"say ""hi""",back\\slash,"x,y"\n',
]


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write an empty copy of each source table, preserving its schema."""
    for path in Path(source_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), target_dir / path.name)
    return str(target_dir)


def write_edge_case_tables(source_dir: str, target_dir: Path, seed: int = 7) -> str:
    """Write each catalog table in random order with nulls, outliers, duplicates and a hot key."""
    rng = random.Random(seed)
    for name, mutate in _TABLE_MUTATORS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        mutate(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _inject_values(rows, chance, probability=0.08, **choices):
    for row in rows:
        for column, values in choices.items():
            if chance.random() < probability:
                row[column] = chance.choice(values)


def _inject_hot_key(rows, chance, *columns):
    hot_key = {column: rows[0][column] for column in columns}
    for row in chance.sample(rows, len(rows) // 3):
        row.update(hot_key)


def _days(rows):
    return sorted({row["as_of_date"] for row in rows})


def _mutate_tracker_feed(rows, chance):
    """Corrupt two days. Later days only gain edge-case names, so they can pass the quality gate."""
    days = _days(rows)
    corrupt_rows = [row for row in rows if row["as_of_date"] in (days[0], days[2])]
    _inject_hot_key(corrupt_rows, chance, "kind", "brand", "model")
    numeric_cols = ("price_lo", "price_hi", "battery_kwh", "range_km", "motor_kw")
    _inject_values(
        corrupt_rows,
        chance,
        kind=KINDS,
        brand=NAMES,
        model=NAMES,
        **dict.fromkeys(numeric_cols, NUMBERS),
    )
    for day in days[3:]:
        for name in NAMES:
            new_row = {
                "as_of_date": day,
                "kind": "car",
                "brand": name,
                "model": f"new on {day}",
            }
            rows.append(
                {
                    **new_row,
                    "line_id": -len(rows),
                    "price_lo": "0.005",
                    "price_hi": "0.02",
                }
            )


def _mutate_price_change_feed(rows, chance):
    """Corrupt rows before duplicating them, since rows sharing a `line_id` must stay identical."""
    days = _days(rows)
    rows[:] = {row["line_id"]: row for row in rows}.values()
    _inject_hot_key(
        rows, chance, "kind", "brand", "model", "variant", "old_price", "new_price"
    )
    numeric_choices = dict.fromkeys(("old_price", "new_price", "pct_change"), NUMBERS)
    _inject_values(
        rows,
        chance,
        0.04,
        kind=KINDS,
        brand=NAMES,
        model=NAMES,
        variant=NAMES,
        **numeric_choices,
    )
    _inject_values(
        [row for row in rows if row["as_of_date"] >= days[6]], chance, change_date=DATES
    )
    _inject_values(
        [row for row in rows if row["as_of_date"] == days[2]],
        chance,
        change_date=INVALID_DATES,
    )
    # Late-arriving dimension: a price change for a vehicle that joins the catalog on the last day.
    early_event = {
        "as_of_date": days[1],
        "change_date": str(days[1]),
        "kind": "car",
        "brand": "+++",
    }
    rows.append(
        {**early_event, "line_id": -1, "model": f"new on {days[-1]}", "new_price": "1"}
    )
    rows += chance.sample(rows, 100) + [rows[5]] * 200


def _mutate_brand_feed(rows, chance):
    numeric_choices = dict.fromkeys(
        ("model_count", "min_price", "median_price", "max_price"), NUMBERS
    )
    datasets = ["resale_by_brand", "CAR_BRAND_SNAPSHOT"]
    _inject_values(
        rows,
        chance,
        dataset=datasets,
        brand=NAMES,
        distributor=NAMES,
        **numeric_choices,
    )


def _mutate_tax_feed(rows, chance):
    bands = [None, " ", "40-300 kW", "40.0+ kW", "1-2 kw", "x-2 kW", "9-1 kW"]
    _inject_values(
        rows, chance, province=NAMES, band=bands, annual_tax_npr=NUMBERS, verified=NAMES
    )


def _mutate_downloads(rows, chance):
    filenames = [
        "same.csv",
        "../up.csv",
        "_hidden",
        "a b:c*.csv.gz",
        "same.csv.sha256",
        "",
    ]
    for base_row in list(rows) * 8:
        fetched_at = datetime(2026, 3, 9, chance.randrange(3))
        file = {
            "filename": chance.choice(filenames),
            "content": chance.choice(CSV_CONTENTS),
        }
        rows.append(
            {
                **base_row,
                **file,
                "download_id": 1000 + len(rows),
                "fetched_at": fetched_at,
            }
        )


def _pages(rows, chance):
    first_day_rows = [row for row in rows if row["as_of_date"] == _days(rows)[0]]
    for html in [None, *HTML_PAGES] * 2:
        rows.append(
            {**chance.choice(first_day_rows), "page_id": 1000 + len(rows), "html": html}
        )
    _inject_values(rows, chance, kind=KINDS[1:], brand=NAMES[1:], url=["", " x "])


def _mutate_responses(rows, chance):
    _inject_hot_key(rows, chance, "url")
    timestamps = [
        datetime(2026, 3, 2, 6),
        datetime(2026, 3, 2, 6, 0, 1),
        datetime(2026, 3, 3, 12),
    ]
    _inject_values(
        rows,
        chance,
        served_from=timestamps,
        http_status=[None, 204, 404],
        body=[None, *HTML_PAGES],
    )


def _mutate_variants(rows, chance):
    _inject_hot_key(rows, chance, "as_of_date", "kind", "brand", "model")
    spec_choices = dict.fromkeys(
        ("battery_kwh", "range_km", "motor_kw", "dc_charge_kw"), AMOUNTS
    )
    _inject_values(
        rows,
        chance,
        0.2,
        range_cycle=CYCLES,
        variant_name=NAMES,
        body_type=NAMES,
        **spec_choices,
    )
    _inject_values(
        rows, chance, kind=KINDS[1:], model=NAMES[1:], detail_url=["", " x "]
    )


def _mutate_dim_brand(rows, chance):
    rows.pop()
    rows[-1]["kind_code"] = "truck"


def _mutate_dim_vehicle(rows, chance):
    del rows[-3:]
    urls = [None, "", *(row["detail_url"] for row in rows[:4])]
    _inject_values(
        rows, chance, 0.2, detail_url=urls, model_name=["+++", "Z-1", "z 1", "Ž1"]
    )
    date_choices = dict.fromkeys(
        ("first_seen_date", "last_seen_date"), [None, date(2030, 1, 1)]
    )
    _inject_values(
        rows,
        chance,
        kind_code=["Car"],
        brand_name=NAMES[1:],
        is_active=[False],
        **date_choices,
    )


def _mutate_snapshots(rows, chance):
    _inject_hot_key(
        rows, chance, "price_mid_npr", "battery_kwh", "range_km", "range_km_wltp_est"
    )
    measures = [
        name
        for name in rows[0]
        if "npr" in name or name.endswith(("_kw", "_kwh", "_km"))
    ]
    _inject_values(rows, chance, range_cycle=CYCLES, **dict.fromkeys(measures, AMOUNTS))
    _inject_values(
        rows,
        chance,
        0.03,
        kind_code=["van"],
        run_id=[None, -1],
        date_key=[1],
        brand_key=[-1],
    )
    rows[:] = chance.sample(rows, len(rows) * 9 // 10)


def _mutate_events(rows, chance):
    rows.sort(key=lambda row: row["vehicle_key"] is None)
    _inject_hot_key(rows, chance, "vehicle_key", "variant_name", "pct_change")
    days = [date(2026, 2, 22) - timedelta(offset) for offset in range(20)]
    _inject_values(
        rows,
        chance,
        0.4,
        old_price_npr=AMOUNTS,
        new_price_npr=AMOUNTS,
        change_date=days,
    )
    labels = [None, "(unknown)", "(all)"]
    _inject_values(
        rows, chance, kind_code=labels, brand_name=labels, vehicle_key=[None, -1]
    )
    _inject_values(rows, chance, pct_change=AMOUNTS[:-1])


def _mutate_runs(rows, chance):
    _inject_values(rows, chance, mode=["full"], status=["SUCCESS"], rows_catalog=[None])


_TABLE_MUTATORS = {
    "tracker_feed": _mutate_tracker_feed,
    "price_change_feed": _mutate_price_change_feed,
    "brand_feed": _mutate_brand_feed,
    "tax_feed": _mutate_tax_feed,
    "feed_downloads": _mutate_downloads,
    "detail_pages": _pages,
    "staged_variants": _mutate_variants,
    "dim_brand": _mutate_dim_brand,
    "dim_vehicle": _mutate_dim_vehicle,
    "fact_catalog_snapshot": _mutate_snapshots,
    "fact_price_change": _mutate_events,
    "etl_runs": _mutate_runs,
    "site_responses": _mutate_responses,
}
