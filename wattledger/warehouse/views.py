"""Persist analytical view definitions in the warehouse so any session can read them by name.

Each definition names a builder function and its input tables or views. Inputs are resolved at read
time, so a view reflects the latest committed write to each and needs no metastore.
"""

import re
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame

from wattledger.analytics import views
from wattledger.sources.folders import VersionLog
from wattledger.warehouse import schema
from wattledger.warehouse.store import Warehouse

# Maps each view to its builder in `analytics.views` and its inputs. Listed in dependency order.
VIEW_DEFINITIONS = {
    "v_latest_catalog": ["latest_catalog", schema.SNAPSHOTS.name, schema.VEHICLES.name],
    "v_brand_market_summary": ["brand_market_summary", "v_latest_catalog"],
    "v_spec_completeness": ["spec_completeness", "v_latest_catalog"],
    "v_price_movers": ["price_movers", schema.PRICE_EVENTS.name],
    "v_buyer_value_picks": ["buyer_value_picks", "v_latest_catalog"],
}

_TABLES = {spec.name: spec for spec in schema.CORE_TABLES}
# Builders that materialise their result for reuse by downstream views.
_MATERIALISED_BUILDERS = {"latest_catalog": views.kept_latest_catalog}


def create_views(warehouse: Warehouse) -> None:
    """Create or replace the five views."""
    version, stored_definitions = _log(warehouse).latest() or (0, None)
    if stored_definitions != VIEW_DEFINITIONS:
        _log(warehouse).publish(version + 1, VIEW_DEFINITIONS)


def read(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current snapshot of a table or view by name."""
    if name in _TABLES:
        return warehouse[_TABLES[name]].read()
    builder, *inputs = _load_view_definitions(warehouse)[name]
    return getattr(views, builder)(
        *(read(warehouse, input_name) for input_name in inputs)
    )


def read_relations(warehouse: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read current snapshots of the named tables or views, computing shared dependencies once."""
    definitions = _load_view_definitions(warehouse)

    @cache
    def resolve(name: str) -> DataFrame:
        if name in _TABLES:
            return read(warehouse, name)
        builder, *inputs = definitions[name]
        return _MATERIALISED_BUILDERS.get(builder, getattr(views, builder))(
            *map(resolve, inputs)
        )

    return {name: resolve(name) for name in names}


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL against the current tables and views, including commits by other processes.

    Temp views are registered in an isolated session, so none go stale in the caller's session.
    """
    reader = Warehouse(warehouse.spark.newSession(), warehouse.root)
    for name in {*_TABLES, *_load_view_definitions(reader)} & set(
        re.findall(r"\w+", statement.lower())
    ):
        read(reader, name).createOrReplaceTempView(name)
    return reader.spark.sql(statement)


def register_views(warehouse: Warehouse) -> None:
    """Register the views as temp views that refresh when this process writes to their inputs."""
    definitions = _load_view_definitions(warehouse)

    def refresh_dependent_views(*table_names: str) -> None:
        changed = set(table_names)
        for name, (_, *inputs) in definitions.items():
            if changed.intersection(inputs):
                changed.add(name)
                read(warehouse, name).createOrReplaceTempView(name)

    warehouse.subscribe(refresh_dependent_views)
    refresh_dependent_views(*_TABLES)


def _log(warehouse: Warehouse) -> VersionLog:
    return VersionLog(warehouse.spark, f"{warehouse.root}/views")


def _load_view_definitions(warehouse: Warehouse) -> dict[str, list[str]]:
    if latest_entry := _log(warehouse).latest():
        return latest_entry[1]
    raise FileNotFoundError("The views are missing; initialise the warehouse")
