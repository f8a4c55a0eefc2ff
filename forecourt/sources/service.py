"""Clients for the registry's paginated API: live over HTTP or replayed from recorded responses."""

import logging
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from forecourt.layers.pages import PAGE_KEY, parse_responses
from forecourt.operators.keyed import first_per_key, null_safe_join
from forecourt.schemas import API_PROBES_SCHEMA, to_ddl
from forecourt.session import ship_library
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table

log = logging.getLogger(__name__)

REQUEST_COLUMNS = (*PAGE_KEY, "uf", "ingestion_date")
ANSWER_COLUMNS = (
    "attempt",
    "response_id",
    "fetched_at",
    "http_status",
    "outcome",
    "records",
)

# Timeouts in seconds for a run's initial probe and for each page request.
PROBE_TIMEOUT = 30
PAGE_TIMEOUT = 60

Transport = Callable[[str, Mapping[str, object], float], tuple[int, str]]


class PageSource(Protocol):
    """The API client interface that downloads depend on.

    Page responses have `REQUEST_COLUMNS` and `ANSWER_COLUMNS`.
    """

    spark: SparkSession

    def probe(self) -> DataFrame:
        """Return each run's initial response: (run_id, uf, started_at, http_status, body)."""

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Request each page once and return one response per page, including failures."""

    def retry(self, failed_df: DataFrame) -> DataFrame:
        """Retry failed pages until they return a record or retries are exhausted.

        Takes each page's latest response and returns the new latest for pages that received one.
        """


@dataclass(frozen=True)
class RecordedService:
    """Replays a response log, serving each page's responses in `response_id` order."""

    spark: SparkSession
    probes: DataFrame
    pages: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "RecordedService":
        """Create a service that replays the `api_probes` and `api_pages` tables in `data_dir`."""
        return cls(
            spark,
            read_table(spark, data_dir, "api_probes"),
            read_table(spark, data_dir, "api_pages"),
        )

    def probe(self) -> DataFrame:
        """Return the recorded probe responses."""
        return self.probes

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return each page's first recorded response, with outcome 'missing' if there is none."""
        first_responses_df = first_per_key(
            self.pages.drop("uf"), PAGE_KEY, "response_id"
        )
        responses_df = parse_responses(
            requests_df.join(first_responses_df, list(PAGE_KEY), "left")
        )
        attempts_df = responses_df.withColumn(
            "attempt", isnotnull("response_id").cast("int")
        )
        return attempts_df.select(*REQUEST_COLUMNS, *ANSWER_COLUMNS)

    def retry(self, failed_df: DataFrame) -> DataFrame:
        """Return each page's next response that has a record, falling back to its last response.

        A page may have any number of responses, so all are evaluated at once, not one per pass.
        """
        response_id = col("response_id")
        requests_df = failed_df.select(
            *REQUEST_COLUMNS, "attempt", response_id.alias("seen")
        )
        recorded_df = null_safe_join(self.pages.drop("uf"), requests_df, PAGE_KEY)
        unseen_df = recorded_df.filter("seen IS NULL OR response_id > seen")
        responses_df = materialize(
            parse_responses(first_per_key(unseen_df, ["response_id"]))
        )

        final_id = coalesce(
            F.min(when(col("outcome") == "ok", response_id)), F.max(response_id)
        )
        retry_counts_df = (
            null_safe_join(
                responses_df,
                responses_df.groupBy(*PAGE_KEY).agg(final_id.alias("final_id")),
                PAGE_KEY,
            )
            .filter("response_id <= final_id")
            .groupBy(col("final_id").alias("response_id"))
            .agg(count("*").cast("int").alias("tries"))
        )
        final_responses_df = responses_df.join(
            retry_counts_df, "response_id"
        ).withColumn("attempt", expr("attempt + tries"))
        return final_responses_df.select(*REQUEST_COLUMNS, *ANSWER_COLUMNS)


def http_get(
    url: str,
    parameters: Mapping[str, object],
    timeout: float,
    headers: Mapping[str, str] | None = None,
) -> tuple[int, str]:
    """Send a GET request and return its status code and body. This is the default transport."""
    request_url = f"{url}?{urllib.parse.urlencode(parameters)}"
    request_headers = {"Accept": "application/json", **(headers or {})}
    request = urllib.request.Request(request_url, headers=request_headers)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """Client for the live API, with one run per state. Requests are sent from the executors.

    At most `connections` requests run concurrently. Pass a custom `transport` to add
    authentication, headers or a proxy. A transport exception fails only the requested page.
    """

    spark: SparkSession
    url: str
    states: Sequence[str]
    transport: Transport = http_get
    connections: int = 8
    retries: int = 2
    retry_pause: float = 5.0

    def probe(self) -> DataFrame:
        """Request the first page for each state."""
        runs_df = self.spark.createDataFrame(
            [(run_id, state, 1) for run_id, state in enumerate(self.states, 1)],
            "run_id bigint, uf string, page_no int",
        )
        responses_df = self._send(runs_df, PROBE_TIMEOUT).withColumnRenamed(
            "fetched_at", "started_at"
        )
        return materialize(responses_df.select(*API_PROBES_SCHEMA))

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Request each page once. Requests are sent lazily, so materialize the result first."""
        return self._ask(requests_df.withColumn("attempt", lit(0)))

    def retry(self, failed_df: DataFrame) -> DataFrame:
        """Retry each page up to `retries` times with exponential backoff."""
        responses_df = materialize(self._ask(failed_df))
        for retry_index in range(self.retries - 1):
            still_failing_df = responses_df.filter("outcome <> 'ok'")
            if still_failing_df.isEmpty():
                break
            time.sleep(self.retry_pause * 2**retry_index)
            responses_df = responses_df.filter("outcome = 'ok'").union(
                materialize(self._ask(still_failing_df))
            )
        return responses_df

    def _ask(self, requests_df: DataFrame) -> DataFrame:
        attempts_df = requests_df.select(
            *REQUEST_COLUMNS, expr("attempt + 1 AS attempt")
        )
        with_ids_df = attempts_df.withColumn(
            "response_id", xxhash64(*REQUEST_COLUMNS, "attempt")
        )
        return parse_responses(self._send(with_ids_df, PAGE_TIMEOUT)).select(
            *REQUEST_COLUMNS, *ANSWER_COLUMNS
        )

    def _send(self, requests_df: DataFrame, timeout: float) -> DataFrame:
        """Send requests, adding `fetched_at` plus `http_status` and `body` (null if no response)."""
        url, transport = self.url, self.transport
        ship_library(self.spark)

        def fetch_page(state: str, page_no: int) -> tuple[int | None, str | None]:
            try:
                return transport(url, {"numeropagina": page_no, "uf": state}, timeout)
            except Exception as error:
                log.warning("No answer for page %d of %s: %r", page_no, state, error)
                return None, None

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Yield one response at a time so a task never holds more than one body in memory.
            for request in (
                batch.slice(offset, 1)
                for batch in batches
                for offset in range(len(batch))
            ):
                status, body = fetch_page(
                    request["uf"][0].as_py(), request["page_no"][0].as_py()
                )
                yield (
                    request.append_column(
                        "fetched_at", pa.array([datetime.now(timezone.utc)])
                    )
                    .append_column("http_status", pa.array([status], pa.int32()))
                    .append_column("body", pa.array([body], pa.string()))
                )

        schema = f"{to_ddl(dict(requests_df.dtypes))}, fetched_at timestamp, http_status int, body string"
        return requests_df.repartition(self.connections).mapInArrow(
            fetch_partition, schema
        )
