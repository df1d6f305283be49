"""Ingest and validate the daily job's inputs without accessing the warehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wattledger.cleaning.catalog import clean_catalog
from wattledger.cleaning.variants import (
    VEHICLE_DAY_KEY,
    clean_variants,
    enrich_catalog,
    with_value_measures,
)
from wattledger.functions.keys import natural_key, vehicle_names
from wattledger.functions.text import clean_kind
from wattledger.operators.joins import lookup
from wattledger.operators.merge import find_new_rows
from wattledger.pages.candidates import first_lines_per_slice, page_candidates
from wattledger.pages.extraction import parse_pages, variant_rows
from wattledger.plans.job import Job
from wattledger.quality import gate
from wattledger.runtime import create_local_df, materialize_as_parquet, run_concurrently
from wattledger.sources import feeds
from wattledger.warehouse.schema import STAGING_VARIANTS

type Faults = dict[date, gate.DataQualityError | feeds.UnreadableFeedError]


@dataclass(frozen=True)
class Intake:
    """Landed source files for a set of days. `files` holds their metadata."""

    job: Job
    days: Sequence[date]
    files: DataFrame

    @classmethod
    def land(cls, job: Job, days: Sequence[date]) -> "Intake":
        """Download the given days' files from the job's source into the landing zone."""
        downloads = job.source.downloads(days).withColumn(
            "forced", lit(job.options.full_reload)
        )
        return cls(
            job,
            days,
            materialize_as_parquet(feeds.assign_download_ids(job.zone.land(downloads))),
        )

    def lines(self, feed: feeds.Feed) -> DataFrame:
        """Read a feed's lines, skipping unreadable files."""
        job = self.job
        return feeds.read_feed(
            job.zone, feed, self.files, self.days, job.source.numbers_lines
        )

    def fetch(self, tracker_lines: DataFrame) -> DataFrame:
        """Fetch pages up to the job's limit. Return one row per attempt, with vehicle and status."""
        source = self.job.source
        options = self.job.options

        @cache
        def get_candidates() -> DataFrame:
            limit = options.details_max
            kinds = options.page_kinds
            if limit <= 0:
                return page_candidates(tracker_lines, limit, kinds, source.site_url)
            first_lines = materialize_as_parquet(
                first_lines_per_slice(tracker_lines, limit, kinds)
            )
            candidates = page_candidates(first_lines, limit, kinds, source.site_url)
            return materialize_as_parquet(candidates.filter("in_limited_run"))

        attempts = (
            source.pages(
                self.days, get_candidates, options.full_reload, with_html=False
            )
            .drop("checksum", "cache_name", "first_line")
            .filter(clean_kind("kind").isin(*options.page_kinds))
            .withColumn("natural_key", natural_key(**vehicle_names()))
        )
        if options.details_max > 0:
            attempts = lookup(
                attempts,
                get_candidates().select(*VEHICLE_DAY_KEY),
                VEHICLE_DAY_KEY,
                "left_semi",
            )
        return (
            attempts if "html" in attempts.columns else materialize_as_parquet(attempts)
        )

    def variants(self, attempts: DataFrame, outcomes: DataFrame) -> DataFrame:
        """Extract variants from the latest successful fetch per vehicle and day.

        `outcomes` holds the attempts without HTML and is used to skip parsing superseded pages.
        """
        successful = outcomes.filter("status != 'failed'").select(
            *VEHICLE_DAY_KEY, "page_id"
        )
        latest = successful.groupBy(*VEHICLE_DAY_KEY).agg(
            F.max("page_id").alias("last_page"), count("*").alias("pages")
        )
        duplicate_keys = materialize_as_parquet(latest.filter("pages > 1"))
        superseded = lookup(successful, duplicate_keys, VEHICLE_DAY_KEY).filter(
            "page_id < last_page"
        )
        attempt_key = ["as_of_date", "page_id"]
        pages = find_new_rows(
            materialize_as_parquet(superseded.select(*attempt_key)),
            attempts,
            attempt_key,
        )
        pages_to_parse = pages.withColumnRenamed("url", "detail_url")
        return variant_rows(
            self.job.source.read_pages(self.days, pages_to_parse, parse_pages)
        )

    def catalog(self, tracker_lines: DataFrame, variants: DataFrame) -> DataFrame:
        """Build the cleaned catalog, enriched with variant data and value measures."""
        catalog = enrich_catalog(
            clean_catalog(tracker_lines), clean_variants(variants), "position"
        )
        return with_value_measures(catalog, self.job.options.cycle_factors).drop(
            "date_key"
        )

    def faults(
        self, build_catalog: Callable[[], DataFrame], price_lines: DataFrame
    ) -> Faults:
        """Return each failing day's first error, in order of precedence: files, catalog, price changes.

        The catalog is validated after enrichment, so implausible page data can cause a day to be
        rejected even when its feed is valid.
        """
        spark = self.files.sparkSession
        min_rows = self.job.options.min_catalog_rows
        days = create_local_df(
            spark, [{"as_of_date": day} for day in self.days], "as_of_date date"
        )
        file_errors, catalog_errors, price_errors = run_concurrently(
            spark,
            [
                lambda: feeds.find_unreadable_days(self.files, self.days),
                lambda: gate.collect_rejections(
                    gate.catalog_checks(build_catalog(), days, min_rows)
                ),
                lambda: gate.collect_rejections(
                    gate.price_change_checks(price_lines, days)
                ),
            ],
        )
        return price_errors | catalog_errors | file_errors

    def dry_run(self) -> Faults:
        """Return the validation errors without starting a run or staging any data."""

        def build_catalog() -> DataFrame:
            variants = create_local_df(
                self.files.sparkSession, [], STAGING_VARIANTS.columns
            )
            lines = self.lines(feeds.TRACKER)
            if not self.job.options.skip_details:
                attempts = self.fetch(lines)
                variants = self.variants(attempts, attempts)
            return self.catalog(lines, variants)

        return self.faults(build_catalog, self.lines(feeds.PRICE_CHANGES))
