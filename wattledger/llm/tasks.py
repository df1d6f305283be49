"""Run this package's NumPy code inside Spark tasks, on slices of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from wattledger.llm.arrays import lengths_to_offsets, run_offsets
from wattledger.runtime import ensure_checkpoint_dir
from wattledger.sources.folders import HadoopDirectory

SLICE_BYTES = 4 << 20
BATCH_BYTES = 2 * SLICE_BYTES
# Large slices help when pre-aggregating before a shuffle. Elsewhere they mostly cost memory.
MAPPED_SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at `BATCH_BYTES` if no limit is set.

    A worker holds several copies of a batch, so Spark's default would use most of a gigabyte.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, once per application.

    Unlike code pickled with a task, imported modules keep their caches across tasks.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    directory = HadoopDirectory(spark, ensure_checkpoint_dir(spark))
    name = f"wattledger-{uuid.uuid4().hex}.zip"
    directory.write_bytes(name, buffer.getvalue())
    sc.addPyFile(f"{directory.uri}/{name}")
    _shipped_app_ids.add(sc.applicationId)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return contiguous row slices, each holding at most `slice_bytes` plus one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = run_offsets(starts // slice_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def concat_slices(arrays: list[pa.Array]) -> pa.Array:
    """Release unused Arrow memory, then concatenate a batch's per-slice results."""
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(arrays)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = MAPPED_SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one slice of rows at a time."""
    prepare_session(SparkSession.active())

    def map_slices(texts: pa.Array) -> pa.Array:
        return concat_slices(
            [func(texts[rows]) for rows in text_slices(texts, slice_bytes)]
        )

    return arrow_udf(map_slices, result_type)(sanitize_text(text))
