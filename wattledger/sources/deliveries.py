"""The daily job's source interface and a directory-based implementation."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)

from wattledger.runtime import create_local_df, run_concurrently, repartition_if_needed
from wattledger.settings import SITE_URL
from wattledger.sources.feeds import DATASETS, FEEDS, Feed
from wattledger.sources.folders import HadoopDirectory

# Each file is read by a single task, so cap the number of records per exported file.
RECORDS_PER_FILE = 250_000
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

DOWNLOAD_COLUMNS = "dataset string, as_of_date date, filename string, uri string"
PAGE_COLUMNS = """page_id bigint, as_of_date date, kind string, brand string, model string,
    url string, html string"""

# Lazily returns the candidate pages for the requested days, for sources that need them.
type Candidates = Callable[[], DataFrame]
# Replaces the `html` column with its parsed fields, without depending on any other column.
type PageReader = Callable[[DataFrame], DataFrame]


class Source(Protocol):
    """Provider of feed files and pages for the daily job.

    If `numbers_lines` is true, its files have a `line_id` column that orders each day's rows.
    """

    site_url: str
    numbers_lines: bool

    def downloads(self, days: Sequence[date]) -> DataFrame:
        """Return one row of `DOWNLOAD_COLUMNS` per file for the given days."""

    def pages(
        self,
        days: Sequence[date],
        get_candidates: Candidates,
        force: bool,
        with_html: bool = True,
    ) -> DataFrame:
        """Return fetch attempts covering at least the candidate pages.

        The result has `PAGE_COLUMNS`, `status` and `error`. If `with_html` is false, a source may
        defer loading the `html` column to `read_pages`.
        """

    def read_pages(
        self, days: Sequence[date], attempts_df: DataFrame, parse: PageReader
    ) -> DataFrame:
        """Apply `parse` to the given days' fetch attempts that returned a page."""


@dataclass(frozen=True)
class DirectorySource:
    """CSV files under `root`/DATASET/as_of_date=DAY/.

    The pages come from a table of those fetched elsewhere, or from a `page_source`. If the folder
    is `compressed`, it exports files as NAME.gz, and any such file is unpacked and lands as NAME.
    """

    spark: SparkSession
    root: str
    fetched_pages: DataFrame | None = None
    site_url: str = SITE_URL
    numbers_lines: bool = False
    page_source: Source | None = None
    compressed: bool = False

    def downloads(self, days: Sequence[date]) -> DataFrame:
        """Return the files delivered for the given days, listing only those partitions."""
        root_dir = HadoopDirectory(self.spark, self.root)
        partitions = [
            _partition_path(dataset, day) for dataset in DATASETS for day in days
        ]
        paths = [
            f"{root_dir.path}/{partition}"
            for partition in partitions
            if root_dir.has(partition)
        ]
        if not paths:
            return create_local_df(self.spark, [], DOWNLOAD_COLUMNS)
        parts = split(substring_index("path", "/", -3), "/(?:as_of_date=)?")
        is_gzipped = lit(self.compressed) & parts[2].endswith(".gz")
        filename = when(is_gzipped, regexp_replace(parts[2], r"\.gz$", "")).otherwise(
            parts[2]
        )
        return self.spark.read.load(paths, format="binaryFile").select(
            parts[0].alias("dataset"),
            parts[1].cast("date").alias("as_of_date"),
            filename.alias("filename"),
            col("_metadata.file_path").alias("uri"),
            when(is_gzipped, "gzip").alias("compression"),
        )

    def pages(
        self,
        days: Sequence[date],
        get_candidates: Candidates,
        force: bool,
        with_html: bool = True,
    ) -> DataFrame:
        """Return all page fetch attempts for the given days."""
        if self.page_source:
            return self.page_source.pages(days, get_candidates, force, with_html)
        pages_df = self.fetched_pages or create_local_df(self.spark, [], PAGE_COLUMNS)
        is_failed = isnull("html")
        status_cols = {
            "status": when(is_failed, "failed").otherwise("fetched"),
            "error": when(is_failed, "no page was delivered"),
        }
        return pages_df.filter(col("as_of_date").isin(list(days))).withColumns(
            status_cols
        )

    def read_pages(
        self, days: Sequence[date], attempts_df: DataFrame, parse: PageReader
    ) -> DataFrame:
        """Apply `parse` to the fetch attempts that returned a page."""
        if self.page_source:
            return self.page_source.read_pages(days, attempts_df, parse)
        return parse(repartition_if_needed(attempts_df.filter(isnotnull("html"))))

    def deliver(self, feeds: Mapping[str, DataFrame], days: Sequence[date]) -> None:
        """Export archived feed tables, keyed by name, as CSVs with `line_id` for the given days."""
        export_jobs = [
            partial(self._export, feeds[feed.name], feed, dataset, days)
            for feed in FEEDS
            for dataset in feed.datasets
        ]
        run_concurrently(self.spark, export_jobs)

    def _export(
        self, feed_df: DataFrame, feed: Feed, dataset: str, days: Sequence[date]
    ) -> None:
        if "dataset" in feed_df.columns:
            feed_df = feed_df.filter(col("dataset") == dataset)
        headers = {"line_id": "line_id"} | {
            name: aliases[0] for name, aliases in feed.columns.items()
        }
        export_df = feed_df.filter(col("as_of_date").isin(list(days))).select(
            "as_of_date", *headers
        )
        writer = export_df.withColumnsRenamed(headers).write.partitionBy("as_of_date")
        if self.compressed:
            writer = writer.options(**_FAST_GZIP_OPTIONS)
        writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
            f"{self.root}/{dataset}",
            header=True,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        # Write a header-only file for days with no records, since a missing file fails the run.
        root_dir = HadoopDirectory(self.spark, self.root)
        for partition in (_partition_path(dataset, day) for day in days):
            if not root_dir.has(partition):
                header_line = ",".join(headers.values()) + "\n"
                root_dir.write_bytes(f"{partition}/{dataset}.csv", header_line.encode())


def _partition_path(dataset: str, day: date) -> str:
    return f"{dataset}/as_of_date={day}"
