"""Spark session setup, shared scratch storage and job execution utilities."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# zstd compresses names and URLs much better than the default codec.
PARQUET_CODEC = "zstd"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds one row per vehicle and may not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # These two settings let the daily job's hundreds of short stages reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM won't JIT-compile larger methods, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site costs a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the default config and any `overrides`."""
    config = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("wattledger").config(map=config).getOrCreate()


@contextmanager
def compilable_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap generated method size at the JIT limit, unless a limit is already set.

    Cleaning many columns at once exceeds that size, and externally created sessions lack the
    setting.
    """
    config_key = "spark.sql.codegen.hugeMethodLimit"
    is_configured = spark.conf.get(config_key, None) is not None
    if not is_configured:
        spark.conf.set(config_key, SESSION_DEFAULTS[config_key])
    try:
        yield
    finally:
        if not is_configured:
            spark.conf.unset(config_key)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which every executor can reach, made ready for use.

    Only a local session may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so that the planner has accurate size statistics.

    A checkpoint inherits its plan's size estimate. That prevents broadcasting a small aggregate of
    a large input, and in iterative joins the estimate compounds until planning takes longer than
    execution.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition an input that would leave most cores idle during expensive per-row work.

    Large inputs already have enough partitions and aren't shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism / 2
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows and a DDL schema. Missing values become null."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently, waiting for all before raising the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
