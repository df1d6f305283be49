"""Replay recorded site responses to dry-run or backtest a job offline."""

import io
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, to_date, when

from wattledger.operators.dedupe import last_per_key
from wattledger.operators.joins import lookup_as_of
from wattledger.runtime import register_pickle_by_value
from wattledger.sources.site import HttpClient, SiteSource

register_pickle_by_value(__name__)

MORNING_OFFSET = timedelta(hours=6)


@dataclass(frozen=True)
class ReplayClient(HttpClient):
    """Replays recorded responses. It makes no network calls, so it needs no rate limiting."""

    pause_seconds: float = 0

    def open(self, request: Mapping) -> BinaryIO:
        """Return the recorded body. A URL with no recorded response yet is treated as a 404."""
        status = 404 if request["response_id"] is None else request["http_status"]
        if status is None:
            raise TimeoutError("timed out")
        if status >= 400:
            raise OSError(f"HTTP Error {status}")
        return io.BytesIO((request["body"] or "").encode())


@dataclass(frozen=True, kw_only=True)
class RecordedSite(SiteSource):
    """Replays the site as of `time_of_day` on each request's date.

    A row of `responses` (`response_id`, `url`, `served_from`, `http_status`, `body`) is valid until
    the next row for the same URL. Timestamp ties are broken by the highest `response_id`.
    """

    responses: DataFrame
    time_of_day: timedelta = MORNING_OFFSET
    client: ReplayClient = ReplayClient()

    def _dispatched(self, requests: DataFrame) -> DataFrame:
        """As-of join requests to responses. Replay needs no repartitioning by connection."""
        prior_day = to_date(
            col("served_from") - (self.time_of_day + timedelta.resolution)
        )
        success_body = when(col("http_status") < 400, col("body"))
        dated = self.responses.withColumns(
            {"first_day": date_add(prior_day, 1), "body": success_body}
        )
        latest_per_day = last_per_key(
            dated, ["url", "first_day"], ["served_from", "response_id"]
        )
        responses = latest_per_day.select(
            "url", "first_day", "response_id", "http_status", "body"
        )
        joined = lookup_as_of(
            requests, responses, "url", "as_of_date", "first_day", daily=True
        )
        return joined.drop("first_day")
