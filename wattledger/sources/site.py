"""Catalog site source for the daily job. All HTTP requests run on the executors."""

import time
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from http.client import HTTPException
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.operators.joins import lookup
from wattledger.operators.merge import find_new_rows
from wattledger.runtime import (
    create_local_df,
    materialize,
    materialize_as_parquet,
    register_pickle_by_value,
)
from wattledger.settings import SITE_URL
from wattledger.sources.deliveries import DOWNLOAD_COLUMNS, Candidates, PageReader
from wattledger.sources.feeds import DATASETS
from wattledger.sources.files import SharedFileStore
from wattledger.sources.folders import HadoopDirectory
from wattledger.sources.page_cache import CACHE_KEY, PackWriter, PageCache

register_pickle_by_value(__name__)

_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "cache_name": pa.string(),
        "as_of_date": pa.date32(),
        "first_line": pa.int64(),
        "checksum": pa.binary(),
        "body_id": pa.string(),
        "error": pa.string(),
    }
)
_FETCH_ERRORS = (OSError, HTTPException, ValueError)


@dataclass(frozen=True)
class HttpClient:
    """Rate-limited client: at most `connections` concurrent requests, with a delay after each."""

    connections: int = 1
    pause_seconds: float = 0.6
    timeout_seconds: float = 30
    user_agent: str = "wattledger/0.1"

    def open(self, request: Mapping) -> BinaryIO:
        """Open the request's `url` and return the response stream."""
        url = urllib.parse.quote(request["url"], safe="%/:?=&@[]")
        http_request = urllib.request.Request(
            url, headers={"User-Agent": self.user_agent}
        )
        return urllib.request.urlopen(http_request, timeout=self.timeout_seconds)

    def in_turn(self, requests: pa.RecordBatch) -> Iterator[dict]:
        """Yield the requests, sleeping after each one whether or not it succeeds."""
        for request in requests.to_pylist():
            yield request
            if self.pause_seconds:
                time.sleep(self.pause_seconds)


@dataclass(frozen=True)
class SiteSource:
    """Fetches the site's datasets and model pages, caching both per day under `cache_root`.

    A dataset is served at data/DATASET.csv, unless overridden in `dataset_paths`.
    """

    spark: SparkSession
    cache_root: str
    site_url: str = SITE_URL
    dataset_paths: Mapping[str, str] = field(default_factory=dict)
    client: HttpClient = HttpClient()

    numbers_lines = False

    def downloads(self, days: Sequence[date]) -> DataFrame:
        """Eagerly download every dataset for a single day, as the site only serves current data."""
        if len(days) != 1:
            raise ValueError("The site can't deliver several days in one run")
        paths = {
            name: self.dataset_paths.get(name, f"data/{name}.csv") for name in DATASETS
        }
        rows = [
            {
                "dataset": name,
                "as_of_date": days[0],
                "url": f"{self.site_url.rstrip('/')}/{path}",
            }
            for name, path in paths.items()
        ]
        requests = create_local_df(
            self.spark, rows, "dataset string, as_of_date date, url string"
        )
        download = partial(
            _download_batches,
            self.client,
            HadoopDirectory(self.spark, self.cache_root).uri,
        )
        return materialize(
            self._dispatched(requests).mapInArrow(download, DOWNLOAD_COLUMNS)
        )

    def pages(
        self,
        days: Sequence[date],
        get_candidates: Candidates,
        force: bool,
        with_html: bool = True,
    ) -> DataFrame:
        """Fetch pages for `days` and return each candidate's `status`: cached, fetched or failed.

        Pages in the day's cache are reused unless `force` is set, and candidates with the same URL
        share one request. A failure leaves `html` and its SHA-256 `checksum` null, sets `error`,
        and doesn't modify the cache. Only requests are throttled; cache reads run at full
        parallelism. Pages are written directly to the cache and read back only if `with_html`.
        """
        cache = self._cache(days)
        candidates = materialize_as_parquet(
            get_candidates().select(
                col("line_id").cast("bigint").alias("page_id"),
                col("kind_code").alias("kind"),
                col("brand_name").alias("brand"),
                col("model_name").alias("model"),
                col("detail_url").alias("url"),
                *CACHE_KEY,
            )
        )
        requests = candidates.groupBy(*CACHE_KEY, "url").agg(
            F.min("page_id").alias("first_line")
        )
        # Hint a sort-merge join: entries compress so well that Spark would wrongly broadcast them.
        cached = cache.entries().where(lit(not force))
        cache_misses = self._dispatched(
            find_new_rows(cached.hint("merge"), requests, CACHE_KEY)
        )
        fetch = partial(_fetch_batches, self.client, cache.writer())
        fetched = materialize_as_parquet(
            cache_misses.mapInArrow(fetch, from_arrow_schema(_FETCH_RESULT_SCHEMA))
        )
        results = fetched.unionByName(cached, allowMissingColumns=True)
        status = (
            when(isnull("body_id"), "failed")
            .when(lit(force) | (col("page_id") == col("first_line")), "fetched")
            .otherwise("cached")
        )
        attempts = lookup(candidates, results, CACHE_KEY, large=True).withColumn(
            "status", status
        )
        if with_html:
            return lookup(attempts, cache.bodies(), ["body_id"], large=True)
        return attempts

    def read_pages(
        self, days: Sequence[date], attempts: DataFrame, parse: PageReader
    ) -> DataFrame:
        """Join successful attempts to the output of `parse`, parsing each shared body only once."""
        successful = attempts.where(isnotnull("body_id"))
        body_ids = successful.select("body_id").distinct().hint("merge")
        bodies = self._cache(days).bodies().join(body_ids, "body_id", "left_semi")
        return lookup(successful, parse(bodies), ["body_id"], large=True)

    def _cache(self, days: Sequence[date]) -> PageCache:
        return PageCache(self.spark, f"{self.cache_root}/packs", days)

    def _dispatched(self, requests: DataFrame) -> DataFrame:
        """Repartition the requests by URL into one partition per connection."""
        return requests.repartition(self.client.connections, "url")


def _download_batches(
    client: HttpClient, cache_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for request in (request for batch in batches for request in client.in_turn(batch)):
        dataset = request["dataset"]
        day = request["as_of_date"]
        with client.open(request) as response:
            SharedFileStore(cache_uri).copy(f"{day}/{dataset}.csv", response)
            filename = response.headers.get_filename() or f"{dataset}_{day}.csv"
        file_info = {"filename": filename, "uri": f"{cache_uri}/{day}/{dataset}.csv"}
        yield pa.RecordBatch.from_pylist(
            [{"dataset": dataset, "as_of_date": day, **file_info}]
        )


def _fetch_batches(
    client: HttpClient, cache: PackWriter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    try:
        for batch in batches:
            results = []
            for request in client.in_turn(batch):
                results.append(request | _fetch_page(client, cache, request))
                if cache.is_due():
                    cache.flush()
            yield pa.RecordBatch.from_pylist(results, _FETCH_RESULT_SCHEMA)
    finally:
        cache.flush()


def _fetch_page(client: HttpClient, cache: PackWriter, request: Mapping) -> dict:
    try:
        with client.open(request) as response:
            body = response.read()
    except _FETCH_ERRORS as error:
        return {"error": str(error)}
    return cache.add(request, body.decode(errors="ignore"))
