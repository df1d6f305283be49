"""Quarantine invalid rows so rejected days can pass the quality gate. No values are corrected."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, lit

from wattledger.cleaning.price_changes import has_invalid_date
from wattledger.cleaning.variants import VEHICLE_DAY_KEY
from wattledger.functions.keys import natural_key, vehicle_names
from wattledger.operators.merge import find_new_rows
from wattledger.plans.intake import Intake
from wattledger.quality.gate import has_implausible_spec
from wattledger.quality.quarantine import quarantine_lines
from wattledger.runtime import materialize_as_parquet, run_concurrently
from wattledger.sources.feeds import TRACKER
from wattledger.warehouse import schema
from wattledger.warehouse.dimensions import FEED_ORDER
from wattledger.warehouse.staging import set_aside_unreadable_dates
from wattledger.warehouse.store import Warehouse, collect_partition_values

_QUARANTINE_TARGETS = {
    "tracker_lines_removed": (schema.CATALOG_QUARANTINE, "line_id"),
    "price_lines_removed": (schema.PRICE_CHANGE_QUARANTINE, "line_id"),
    "pages_removed": (schema.PAGE_QUARANTINE, "natural_key"),
}


def repair_staged(intake: Intake, run_ids: Sequence[int]) -> None:
    """Move invalid rows staged by `run_ids` to quarantine. Source files and pages are unchanged."""
    repairs = (_repair_catalog, _repair_price_changes)
    run_concurrently(
        intake.job.warehouse.spark,
        [partial(repair, intake, run_ids) for repair in repairs],
    )


def with_removal_counts(warehouse: Warehouse, days: DataFrame) -> DataFrame:
    """Add daily counts of quarantined lines from both feeds and of quarantined vehicle pages."""
    for name, (spec, key_col) in _QUARANTINE_TARGETS.items():
        quarantined_by_day = warehouse[spec].create().read().groupBy("as_of_date")
        days = days.join(
            quarantined_by_day.agg(count_distinct(key_col).alias(name)),
            "as_of_date",
            "left",
        )
    return days.fillna(0, list(_QUARANTINE_TARGETS))


def _repair_catalog(intake: Intake, run_ids: Sequence[int]) -> None:
    """Quarantine invalid tracker lines, then the pages that cause implausible specifications.

    Once invalid lines are removed, an implausible value can only come from the vehicle's page.
    """
    warehouse = intake.job.warehouse
    tracker = warehouse[schema.STAGING_TRACKER]
    variants = warehouse[schema.STAGING_VARIANTS]
    invalid_lines = quarantine_lines(warehouse, intake.lines(TRACKER))
    tracker.replace_partitions(
        find_new_rows(invalid_lines, tracker.read(run_ids), FEED_ORDER), run_ids
    )

    def filter_by_vehicles(df: DataFrame, vehicles: DataFrame) -> DataFrame:
        return _with_natural_key(df).join(vehicles, VEHICLE_DAY_KEY, "semi")

    implausible_variants = _with_natural_key(
        variants.read(run_ids).filter(has_implausible_spec())
    )
    flagged_keys = materialize_as_parquet(
        implausible_variants.select(*VEHICLE_DAY_KEY, "run_id").distinct()
    )
    affected_run_ids = collect_partition_values(flagged_keys, "run_id")
    staged = variants.read(affected_run_ids)
    enriched = intake.catalog(
        filter_by_vehicles(tracker.read(affected_run_ids), flagged_keys),
        filter_by_vehicles(staged, flagged_keys),
    )
    invalid_vehicles = enriched.filter(has_implausible_spec())
    rejected_variants = filter_by_vehicles(staged, invalid_vehicles).withColumn(
        "reason", lit("implausible_spec")
    )
    page_quarantine = warehouse[schema.PAGE_QUARANTINE].create()
    page_quarantine.replace_partitions(
        rejected_variants.hint("rebalance", "as_of_date"), intake.days
    )
    if affected_run_ids:
        retained_variants = find_new_rows(
            page_quarantine.read(intake.days),
            _with_natural_key(staged),
            VEHICLE_DAY_KEY,
        )
        variants.replace_partitions(retained_variants, affected_run_ids)


def _repair_price_changes(intake: Intake, run_ids: Sequence[int]) -> None:
    """Quarantine price changes with invalid dates, rewriting only the affected run partitions."""
    table = intake.job.warehouse[schema.STAGING_PRICE_CHANGES]
    affected_run_ids = collect_partition_values(
        table.read(run_ids).filter(has_invalid_date()), "run_id"
    )
    set_aside_unreadable_dates(intake.job.warehouse, table.read(affected_run_ids))
    if affected_run_ids:
        table.replace_partitions(
            table.read(affected_run_ids).filter(~has_invalid_date()), affected_run_ids
        )


def _with_natural_key(df: DataFrame) -> DataFrame:
    return df.withColumn("natural_key", natural_key(**vehicle_names()))
