"""Publish analytical views and panels for the dashboard to read."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.analytics.panels import DashboardFilters, dashboard_panels
from wattledger.analytics.views import analytical_views, latest_catalog
from wattledger.runtime import materialize, run_concurrently
from wattledger.sources.folders import VersionLog


def refresh_dashboard(
    root: str,
    snapshots: DataFrame,
    vehicles: DataFrame,
    events: DataFrame,
    filters: DashboardFilters = DashboardFilters(),
) -> None:
    """Compute all results from a consistent warehouse state and publish them atomically.

    Results go to a new directory, which replaces the previous version only after all are written.
    """
    spark = snapshots.sparkSession
    version_log = VersionLog(spark, f"{root}/versions")
    previous_version, _ = version_log.latest() or (0, None)
    folder = f"edition-{previous_version + 1}-{uuid.uuid4().hex}"

    def write_result(name: str, build_df: Callable[[], DataFrame]) -> tuple[str, str]:
        result = build_df()
        result.write.parquet(f"{root}/{folder}/{name}")
        return name, result.schema.toDDL()

    models = materialize(latest_catalog(snapshots, vehicles))
    builders = analytical_views(models, events) | dashboard_panels(
        models, events, filters
    )
    schemas = run_concurrently(
        spark, [partial(write_result, *item) for item in builders.items()]
    )
    version_log.publish(
        previous_version + 1, {"folder": folder, "results": dict(schemas)}
    )


def read_dashboard(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Return the latest published results by name, or an empty dict before the first refresh."""
    _, manifest = VersionLog(spark, f"{root}/versions").latest() or (0, {"results": {}})
    return {
        name: spark.read.schema(schema_ddl).parquet(
            f"{root}/{manifest['folder']}/{name}"
        )
        for name, schema_ddl in manifest["results"].items()
    }
