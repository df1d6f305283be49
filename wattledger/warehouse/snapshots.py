"""Load the two daily snapshot fact tables, reading and rewriting only the affected partitions."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    isnotnull,
    monotonically_increasing_id,
)

from wattledger.cleaning.variants import VEHICLE_DAY_KEY
from wattledger.functions.dates import date_key
from wattledger.operators.dedupe import last_per_key
from wattledger.operators.joins import lookup
from wattledger.operators.merge import upsert
from wattledger.runtime import materialize
from wattledger.warehouse import schema
from wattledger.warehouse.dimensions import with_dimension_keys, with_vehicle_key
from wattledger.warehouse.store import Warehouse, now, collect_partition_values

log = logging.getLogger(__name__)

# Each task writes one file per day. Above this limit, files get small enough to justify a shuffle.
MAX_DAYS_PER_TASK = 31


@dataclass(frozen=True)
class SnapshotLoadResult:
    """Daily counts of catalog rows loaded and of rows dropped for a missing dimension key."""

    loaded: dict[date, int]
    dropped: dict[date, int]


def load_snapshots(
    warehouse: Warehouse, catalog: DataFrame, vehicles: DataFrame, brands: DataFrame
) -> SnapshotLoadResult:
    """Upsert enriched catalog rows, keeping the last line per key. Rows must include `run_id`."""
    table = warehouse[schema.SNAPSHOTS]
    joined = with_dimension_keys(catalog, vehicles, brands)
    fact_columns = [name for name in joined.columns if name in table.spec.schema.names]
    keyed = materialize(joined.select("line_id", *fact_columns))
    has_keys = isnotnull("vehicle_key") & isnotnull("brand_key")
    counts = (
        keyed.groupBy("as_of_date")
        .agg(count_if(has_keys), count_if(~has_keys))
        .collect()
    )
    result = SnapshotLoadResult(
        loaded={day: loaded for day, loaded, _ in counts if loaded},
        dropped={day: dropped for day, _, dropped in counts if dropped},
    )
    if result.dropped:
        log.warning(
            "%d catalog rows lack a vehicle or brand", sum(result.dropped.values())
        )

    deduplicated = last_per_key(keyed.filter(has_keys), table.spec.grain, ["line_id"])
    incoming = deduplicated.withColumns(
        {"date_key": date_key("as_of_date"), "loaded_at": now()}
    )
    merged = upsert(
        table.read(result.loaded), incoming, table.spec.grain, keep=["date_key"]
    )
    table.replace_partitions(_rebalance_for_write(merged, len(result.loaded)))
    return result


def build_snapshot_rows(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Build snapshot fact rows for a plain insert, without merging or dropping catalog rows.

    An unmatched vehicle or brand gets a unique, unused key so that the row fails the foreign key
    check. If several vehicles share a natural key, one with a snapshot on that date is preferred.
    """
    vehicles = warehouse[schema.VEHICLES]
    brands = warehouse[schema.BRANDS]
    existing = warehouse[schema.SNAPSHOTS].read(
        collect_partition_values(catalog, "as_of_date")
    )
    existing_keys = (
        existing.join(vehicles.read(), "vehicle_key")
        .groupBy(*VEHICLE_DAY_KEY)
        .agg(F.min("vehicle_key").alias("used_key"))
    )
    keyed = with_dimension_keys(catalog, vehicles.read(), brands.read())
    unused_key = monotonically_increasing_id() + (
        max(vehicles.last_key, brands.last_key) + 1
    )
    return lookup(keyed, existing_keys, VEHICLE_DAY_KEY).withColumns(
        {
            "vehicle_key": coalesce("used_key", "vehicle_key", unused_key),
            "brand_key": coalesce("brand_key", unused_key),
            "date_key": date_key("as_of_date"),
            "loaded_at": now(),
        }
    )


def load_variant_specs(
    warehouse: Warehouse, variants: DataFrame, vehicles: DataFrame, order: Sequence[str]
) -> None:
    """Upsert cleaned variants that match a vehicle, keeping the last row per key by `order`."""
    days = collect_partition_values(variants, "as_of_date")
    if not days:
        return
    table = warehouse[schema.VARIANT_SPECS]
    keyed = with_vehicle_key(variants, vehicles).filter(isnotnull("vehicle_key"))
    incoming = last_per_key(keyed, table.spec.grain, order).withColumn(
        "loaded_at", now()
    )
    merged = upsert(table.read(days), incoming, table.spec.grain)
    table.replace_partitions(_rebalance_for_write(merged, len(days)))


def _rebalance_for_write(df: DataFrame, num_days: int) -> DataFrame:
    return df if num_days <= MAX_DAYS_PER_TASK else df.hint("rebalance", "as_of_date")
