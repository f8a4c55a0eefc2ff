"""Streaming download monitors: failure rates per state and progress per run."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    size,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions import json_text
from forecourt.functions.dates import utc_date
from forecourt.operators.keyed import null_safe_join
from forecourt.sources.merge import upsert
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import cached, scratch_path
from forecourt.sources.tables import stream_table
from forecourt.streaming import batches
from forecourt.streaming.repeats import deduplicate_stream

DEFAULT_DEADLINE = timedelta(minutes=5)

_FAILURE_COLUMNS = ("timeouts", "http_errors", "empty_answers")
_HEALTH_SCHEMA = {
    "window_start": "timestamp",
    "uf": "string",
    "answers": "bigint",
    "timeouts": "bigint",
    "http_errors": "bigint",
    "empty_answers": "bigint",
    "failure_rate": "double",
    "day": "date",
}
_EVENTS_SCHEMA = {
    "run_id": "bigint",
    "uf": "string",
    "response_id": "bigint",
    "good_page": "int",
    "happened_at": "timestamp",
    "day": "date",
    "batch": "bigint",
}
_PROGRESS_SCHEMA = {
    "run_id": "bigint",
    "uf": "string",
    "answers": "bigint",
    "pages_ok": "bigint",
    "last_answer_at": "timestamp",
    "day": "date",
}


def start_fetch_health(
    answers: DataFrame,
    root: str,
    interval: str | None = None,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    max_delay: str | None = None,
) -> StreamingQuery:
    """Count timeouts, HTTP errors and empty 200 responses per state (`uf`) in sliding windows.

    Late responses are always counted, unless `max_delay` sets a watermark to bound streaming state.
    Responses are classified before the shuffle, so only IDs and counters are kept, not bodies.
    """
    status = col("http_status")
    has_data = size(json_text.object_elements(col("body"), "data")) > 0
    failure_type = (
        when(status.isNull(), "timeouts")
        .when(status != 200, "http_errors")
        .when(has_data, None)
        .otherwise("empty_answers")
    )
    classified_df = answers.select(
        "response_id", "uf", "fetched_at", failure_type.alias("fault")
    )
    window_counts_df = (
        deduplicate_stream(classified_df, ["response_id"], "fetched_at", max_delay)
        .groupBy(window("fetched_at", length, slide), "uf")
        .agg(
            count("*").alias("answers"),
            *(count_if(col("fault") == name).alias(name) for name in _FAILURE_COLUMNS),
            (count("fault") / count("*")).alias("failure_rate"),
        )
        .withColumns(
            {"window_start": col("window.start"), "day": utc_date("window.start")}
        )
    )
    table = fetch_health_table(answers.sparkSession, root)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert(table, batch_df, ["day", "window_start", "uf"])

    return batches.start(window_counts_df, upsert_batch, f"{root}/checkpoint", interval)


def fetch_health_table(spark: SparkSession, root: str) -> ParquetTable:
    """Return the sink table of response and failure counts per window and state."""
    return ParquetTable(spark, f"{root}/windows", _HEALTH_SCHEMA, ("day",))


def start_run_progress(
    probes: DataFrame,
    answers: DataFrame,
    root: str,
    interval: str | None = None,
    deadline: timedelta = DEFAULT_DEADLINE,
) -> StreamingQuery:
    """Join each run to the responses within `deadline` of its start, regardless of arrival order.

    A stream-stream join without a watermark would keep every row in state and send all of a run's
    responses to one task. Instead, both streams are written to an event log partitioned by day,
    and each micro-batch recomputes only the days whose runs it can affect.
    """
    spark = probes.sparkSession
    event_log = ParquetTable(spark, f"{root}/events", _EVENTS_SCHEMA, ("day", "batch"))
    run_starts_df = probes.selectExpr("run_id", "uf", "started_at AS happened_at")
    responses_df = answers.selectExpr(
        "run_id",
        "response_id",
        "if(http_status = 200, page_no, NULL) AS good_page",
        "fetched_at AS happened_at",
    )
    event_time = col("happened_at")

    def read_events_between(
        df: DataFrame, start_date: Column, end_date: Column
    ) -> DataFrame:
        days_df = df.select(explode(sequence(start_date, end_date)).alias("day"))
        return event_log.read_partitions(days_df)

    def update_progress(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.withColumns({"day": utc_date(event_time), "batch": lit(batch_id)})
        ) as events_df:
            event_log.replace_partitions(events_df)
            # An event affects runs that started up to `deadline` earlier. Those days are fully
            # recomputed, which requires responses from up to `deadline` after they end.
            first_day = utc_date(_shift_timestamp(event_time, -deadline))
            run_events_df = read_events_between(events_df, first_day, col("day"))
            response_events_df = read_events_between(
                events_df, first_day, date_add("day", deadline.days + 1)
            )
        run_progress_table(spark, root).replace_partitions(
            _count_responses_within_deadline(
                run_events_df, response_events_df, deadline
            )
        )

    event_stream = run_starts_df.unionByName(responses_df, allowMissingColumns=True)
    return batches.start(event_stream, update_progress, f"{root}/checkpoint", interval)


def run_progress_table(spark: SparkSession, root: str) -> ParquetTable:
    """Return the sink table of each started run's response counts within its deadline."""
    return ParquetTable(spark, f"{root}/progress", _PROGRESS_SCHEMA, ("day",))


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by local clock changes such as DST."""
    return timestamp_micros(
        unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def _count_responses_within_deadline(
    run_events_df: DataFrame, response_events_df: DataFrame, deadline: timedelta
) -> DataFrame:
    """Aggregate each run's responses within `deadline`. Run start events have no `response_id`."""
    runs_df = run_events_df.filter("response_id IS NULL").selectExpr(
        "run_id", "uf", "day", "happened_at AS started_at"
    )
    responses_df = (
        response_events_df.filter("response_id IS NOT NULL")
        .drop("uf", "day", "batch")
        .distinct()
    )
    started_at = col("started_at")
    counts_df = (
        null_safe_join(responses_df, runs_df, ["run_id"])
        .filter(
            col("happened_at").between(
                started_at, _shift_timestamp(started_at, deadline)
            )
        )
        .groupBy("run_id")
        .agg(
            count("*").alias("answers"),
            count_distinct("good_page").alias("pages_ok"),
            F.max("happened_at").alias("last_answer_at"),
        )
    )
    return runs_df.join(counts_df, "run_id", "left").fillna(0, ["answers", "pages_ok"])


def query_stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `api_pages` and return the failure counts for each window."""
    root = scratch_path(spark, "health")
    start_fetch_health(
        stream_table(spark, data_dir, "api_pages"), root
    ).awaitTermination()
    return fetch_health_table(spark, root).read().drop("day")


def query_stream_run_progress(
    spark: SparkSession, data_dir: str, deadline: timedelta = DEFAULT_DEADLINE
) -> DataFrame:
    """Stream `api_probes` and `api_pages` and return each run's progress within `deadline`."""
    root = scratch_path(spark, "progress")
    probes_df, responses_df = (
        stream_table(spark, data_dir, name) for name in ("api_probes", "api_pages")
    )
    start_run_progress(
        probes_df, responses_df, root, deadline=deadline
    ).awaitTermination()
    return run_progress_table(spark, root).read().drop("day")
