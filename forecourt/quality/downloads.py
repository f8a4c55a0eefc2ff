"""Download audits: fetch outcomes per page and record completeness per run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    min_by,
    size,
    struct,
    when,
)

from forecourt.functions import json_text
from forecourt.functions.aggregates import station_count
from forecourt.layers.pages import (
    PAGE_KEY,
    explode_page_records,
    plan_pages,
    plan_runs,
    parse_responses,
)
from forecourt.operators.keyed import first_per_key, null_safe_join
from forecourt.sources.tables import read_table


def page_fetch_report(probes: DataFrame, pages: DataFrame) -> DataFrame:
    """Report each planned page's first fetch outcome and whether a retry recovered it."""
    responses = parse_responses(pages).select(
        *PAGE_KEY,
        "response_id",
        "outcome",
        "http_status",
        size("records").alias("record_count"),
    )
    page_stats = (
        responses.distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("attempts"),
            min_by(
                struct("outcome", "http_status", "record_count"), "response_id"
            ).alias("first"),
            bool_or(col("outcome") == "ok").alias("succeeded"),
        )
    )
    return (
        plan_pages(plan_runs(probes))
        .join(page_stats, list(PAGE_KEY), "left")
        .selectExpr(
            *PAGE_KEY,
            "coalesce(attempts, 0) AS attempts",
            "coalesce(first.outcome, 'missing') AS outcome",
            "first.http_status",
            "coalesce(first.record_count, 0) AS record_count",
            "coalesce(succeeded AND first.outcome <> 'ok', false) AS recovered",
        )
    )


def ingest_completeness(probes: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare each run's record count from planned pages, excluding retries, to the API's total."""
    runs = plan_runs(probes)
    first_responses = parse_responses(first_per_key(pages, PAGE_KEY, "response_id"))
    records = explode_page_records(first_responses).select(
        *PAGE_KEY, "position", json_text.member("record", "cnpj").alias("cnpj")
    )
    ingested_counts = (
        null_safe_join(records, runs.select("run_id", "pages"), ["run_id"])
        .filter("page_no BETWEEN 1 AND pages")
        .groupBy("run_id")
        .agg(
            count_if(col("position") == 0).alias("pages_landed"),
            count("*").alias("records"),
            station_count().alias("stations"),
        )
    )
    diff = col("records") - col("announced").cast("decimal(20)")
    status = when(diff < 0, "short").when(diff == 0, "complete").when(diff > 0, "over")
    return (
        runs.select("run_id", "uf", "announced")
        .join(ingested_counts, "run_id", "left")
        .fillna(0, ["pages_landed", "records", "stations"])
        .withColumn("verdict", status.otherwise("unknown"))
    )


def query_page_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch outcome of every planned page in the recorded runs."""
    return page_fetch_report(
        read_table(spark, data_dir, "api_probes"),
        read_table(spark, data_dir, "api_pages"),
    )


def query_ingest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recorded run ingested the number of records reported by the API."""
    return ingest_completeness(
        read_table(spark, data_dir, "api_probes"),
        read_table(spark, data_dir, "api_pages"),
    )
