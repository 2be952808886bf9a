"""Download from the paginated payments API on the executors, producing the request log read by `api_log`."""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paycohort.runtime import materialise
from paycohort.schema import INPUT_SCHEMAS, STATE
from paycohort.sources.api_log import DOWNLOAD_KEYS, parse_page_metadata

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (dataset year, state, offset, limit) -> response body, or None if the request failed.
PageFetcher = Callable[[int, str, int, int], str | None]

# The public Open Payments API and its "General Payments" dataset IDs by program year.
OPEN_PAYMENTS_URL = "https://openpaymentsdata.cms.gov/api/1"
GENERAL_PAYMENT_DATASETS = {
    2022: "df01c2f8-dc1f-4e79-96cb-8208beaf143c",
    2023: "fb3a65aa-c901-4a38-a813-b04b00dfa2a9",
    2024: "e6b17c6a-2534-4207-a4a1-6746a14911ff",
}


@dataclass(frozen=True)
class HttpPageFetcher:
    """A `PageFetcher` that queries the API over HTTP with a server-side state filter."""

    base_url: str = OPEN_PAYMENTS_URL
    datasets: Mapping[int, str] = field(
        default_factory=lambda: GENERAL_PAYMENT_DATASETS
    )
    timeout_seconds: float = 120

    def url(self, year: int, state: str, offset: int, limit: int) -> str:
        condition = {"property": STATE, "value": state, "operator": "="}
        query = {"limit": limit, "offset": offset} | {
            f"conditions[0][{key}]": value for key, value in condition.items()
        }
        return f"{self.base_url}/datastore/query/{self.datasets[year]}/0?{urlencode(query)}"

    def __call__(self, year: int, state: str, offset: int, limit: int) -> str | None:
        try:
            with urlopen(
                self.url(year, state, offset, limit), timeout=self.timeout_seconds
            ) as response:
                return response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None


@dataclass(frozen=True)
class Downloader:
    """Splits downloads into offset ranges and fetches them in parallel across `connections` tasks."""

    fetch: PageFetcher
    page_size: int = 500
    pages_per_stretch: int = 20
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 2.0

    def download(self, downloads: DataFrame, first_page_id: int = 0) -> DataFrame:
        """Fetch each download from its `resume_offset` and return the request log, including failed requests.

        The first page reports the total record count, which allows the rest to be fetched in parallel.
        Responses are materialised so that actions on the log do not call the API again.
        """
        start = F.col("resume_offset")
        first_pages = self._fetch(
            downloads.select(
                *DOWNLOAD_KEYS,
                start.alias("start"),
                F.lit(None).cast("long").alias("end"),
            )
        )
        range_size = self.page_size * self.pages_per_stretch
        next_offset = F.col("page_offset") + F.col("n_records")
        announced_count = F.col("announced_count")
        offset_ranges = (
            parse_page_metadata(first_pages)
            .where((F.col("n_records") > 0) & (next_offset < announced_count))
            .withColumn(
                "start",
                F.explode(
                    F.sequence(next_offset, announced_count - 1, F.lit(range_size))
                ),
            )
            .select(
                *DOWNLOAD_KEYS,
                "start",
                F.least(F.col("start") + range_size, announced_count).alias("end"),
            )
        )
        request_log = first_pages.unionByName(self._fetch(offset_ranges))
        return request_log.withColumn(
            "page_id", F.monotonically_increasing_id() + first_page_id
        )

    def _fetch(self, offset_ranges: DataFrame) -> DataFrame:
        log_schema = INPUT_SCHEMAS["api_pages"]
        worker = _DownloadWorker(
            self.fetch,
            self.page_size,
            self.attempts,
            self.pause_seconds,
            log_schema.names,
        )
        return materialise(
            offset_ranges.repartition(self.connections).mapInPandas(
                worker.log, log_schema
            )
        )


@dataclass(frozen=True)
class _DownloadWorker:
    """Fetches the offset ranges in one partition and logs every request."""

    fetch: PageFetcher
    page_size: int
    attempts: int
    pause_seconds: float
    log_columns: list[str]

    def log(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for download_id, year, state, start, end in batch.itertuples(index=False):
                rows = [
                    (
                        0,
                        download_id,
                        year,
                        state,
                        offset,
                        datetime.now(UTC).replace(tzinfo=None),
                        body,
                    )
                    for offset, body in self._replies(
                        year, state, start, None if pd.isna(end) else int(end)
                    )
                ]
                yield pd.DataFrame(rows, columns=self.log_columns)

    def _replies(
        self, year: int, state: str, offset: int, end: int | None
    ) -> Iterator[tuple[int, str | None]]:
        """Fetch pages up to `end` (one page if None), retrying failures and continuing after partial pages."""
        failures = 0
        while failures < self.attempts:
            time.sleep(self.pause_seconds * failures)
            body = self.fetch(
                year,
                state,
                offset,
                self.page_size if end is None else min(self.page_size, end - offset),
            )
            yield offset, body
            n_records = _count_records(body)
            if n_records is None:
                failures += 1
            elif end is None or not 0 < n_records < end - offset:
                return
            else:
                offset, failures = offset + n_records, 0


def _count_records(body: str | None) -> int | None:
    try:
        results = json.loads(body)["results"]
    except (TypeError, ValueError, KeyError):
        return None
    return len(results) if isinstance(results, list) else None
