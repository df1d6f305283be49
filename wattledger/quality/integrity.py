"""Integrity checks for constraints that a relational database would enforce but Parquet doesn't."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from wattledger.functions.dates import date_key
from wattledger.functions.keys import natural_key
from wattledger.settings import KINDS
from wattledger.warehouse import schema
from wattledger.warehouse.runs import LoadMode, RunStatus
from wattledger.warehouse.store import Warehouse
from wattledger.warehouse.table import TableSpec

# Foreign keys to or from tables that aren't exported: (rule, table, referenced table, column).
_INNER_FOREIGN_KEYS = (
    ("snapshot_date", schema.SNAPSHOTS, schema.DATES, "date_key"),
    ("event_date", schema.PRICE_EVENTS, schema.DATES, "date_key"),
    ("variant_vehicle", schema.VARIANT_SPECS, schema.VEHICLES, "vehicle_key"),
    ("band_province", schema.TAX_BANDS, schema.PROVINCES, "province_key"),
)


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Evaluate all rules across the warehouse. The output schema matches `integrity_report`."""
    tables = {
        spec: warehouse[spec].read()
        for spec in schema.CORE_TABLES
        if spec.key or spec.grain
    }
    foreign_key_results = [
        _check_foreign_key(rule, tables[table], tables[referenced], column)
        for rule, table, referenced, column in _INNER_FOREIGN_KEYS
    ]
    exported_report = integrity_report(
        *(tables[spec] for spec in schema.EXPORTED_TABLES)
    )
    return exported_report.union(_build_rule_report(foreign_key_results)).union(
        uniqueness_report(tables)
    )


def uniqueness_report(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Check each table for duplicates, with one rule for its surrogate key and one for its grain."""
    results = [
        _check_unique(f"{spec.name}({', '.join(columns)})", df, *columns)
        for spec, df in tables.items()
        for columns in ([spec.key], spec.grain)
        if any(columns)
    ]
    return _build_rule_report(results)


def integrity_report(
    brands: DataFrame,
    vehicles: DataFrame,
    snapshots: DataFrame,
    events: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Return one row per rule with its `checked` and `violations` counts and a `passed` flag."""
    unknown_kind = ~col("kind_code").isin(*KINDS)
    successful_runs = runs.filter(col("status") == RunStatus.SUCCESS.value)
    results = [
        _check_foreign_key("snapshot_vehicle", snapshots, vehicles, "vehicle_key"),
        _check_foreign_key("snapshot_brand", snapshots, brands, "brand_key"),
        _check_foreign_key("snapshot_run", snapshots, successful_runs, "run_id"),
        _check_row_rules(
            snapshots, snapshot_date_key=col("date_key") != date_key("as_of_date")
        ),
        _check_foreign_key(
            "event_vehicle", events, vehicles, "vehicle_key", nullable=True
        ),
        _check_row_rules(
            events, event_date_key=col("date_key") != date_key("change_date")
        ),
        _check_row_rules(
            vehicles,
            vehicle_kind=unknown_kind,
            vehicle_natural_key=col("natural_key") != natural_key(),
        ),
        _check_unique(
            "vehicle_repeated", vehicles, "kind_code", "brand_name", "model_name"
        ),
        _check_row_rules(brands, brand_kind=unknown_kind),
        _check_row_rules(
            runs,
            run_mode=~col("mode").isin([mode.value for mode in LoadMode]),
            run_status=~col("status").isin([status.value for status in RunStatus]),
        ),
    ]
    return _build_rule_report(results)


def _build_rule_report(results: list[DataFrame]) -> DataFrame:
    report = reduce(DataFrame.unionByName, results).fillna(0)
    return report.withColumn("passed", col("violations") == 0)


def _check_row_rules(df: DataFrame, **violation_conditions: Column) -> DataFrame:
    counts = [
        count_if(condition).alias(rule)
        for rule, condition in violation_conditions.items()
    ]
    totals = df.agg(count("*").alias("checked"), *counts)
    return totals.unpivot("checked", list(violation_conditions), "rule", "violations")


def _check_foreign_key(
    rule: str, df: DataFrame, referenced: DataFrame, key: str, nullable: bool = False
) -> DataFrame:
    """Count orphaned rows, aggregating by key before the join to avoid skew from hot keys."""
    referenced_keys = referenced.select(key, lit(True).alias("known"))
    is_orphan = isnull("known") & isnotnull(key) if nullable else isnull("known")
    key_counts = df.groupBy(key).count().join(referenced_keys, key, "left")
    return _aggregate_violations(rule, key_counts, when(is_orphan, col("count")))


def _check_unique(rule: str, df: DataFrame, *columns: str) -> DataFrame:
    return _aggregate_violations(rule, df.groupBy(*columns).count(), col("count") - 1)


def _aggregate_violations(
    rule: str, key_counts: DataFrame, violations: Column
) -> DataFrame:
    return key_counts.agg(
        lit(rule).alias("rule"),
        F.sum("count").alias("checked"),
        F.sum(violations).alias("violations"),
    )
