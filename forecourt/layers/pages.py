"""Convert paginated API responses to bronze lines: plan pages, explode records and add lineage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    json_array_length,
    json_object_keys,
    least,
    lit,
    nullifzero,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from forecourt.functions import json_text
from forecourt.functions.dates import utc_date, format_utc_iso
from forecourt.operators.keyed import evaluate_once, repartition_full_width
from forecourt.sources.tables import read_table

PAGE_KEY = ("run_id", "page_no")

# Fallback values for when a run's first response has no usable pagination metadata.
PAGES_AFTER_ERROR = 100
PAGES_WITHOUT_TOTALS = 500
DEFAULT_PAGE_SIZE = 100

_PAGES_PER_BLOCK = 256
_MAX_PAGE_NO = 2**31 - 1
_TOTALS_SCHEMA = "totalPagina string, totalRegistro string, tamanhoPagina string"


def plan_runs(probes: DataFrame) -> DataFrame:
    """Plan each run from its first response: (run_id, uf, ingestion_date, announced, basis, pages).

    `basis` records how `pages` was derived: the reported page count ('pages'), the reported record
    count divided by the page size ('records'), or a fallback if neither is reported ('default') or
    the probe failed ('error'). `announced` is the record count reported by a successful response.
    """
    body, paging = col("body"), col("paging")
    responses = evaluate_once(
        probes,
        readable=json_text.is_object(body),
        paging=json_text.member_skeleton(body, "searchPageFilter"),
    )
    responses = evaluate_once(responses, totals=json_text.parse(paging, _TOTALS_SCHEMA))

    def has_key(name: str) -> Column:
        return array_contains(json_object_keys(body), name)

    def get_total(name: str) -> Column:
        return nullifzero(json_text.integer(col(f"totals.{name}")))

    def build_plan(basis: str, page_count: Column | int) -> Column:
        return struct(
            lit(basis).alias("basis"), lit(page_count).cast("bigint").alias("pages")
        )

    has_invalid_paging = (json_text.kind(paging) != "object") & has_key(
        "searchPageFilter"
    )
    failed = (
        expr("http_status IS NULL OR http_status >= 400 OR NOT readable")
        | has_invalid_paging
    )
    data = json_text.member(json_text.skeleton(body), "data")
    page_size = coalesce(
        get_total("tamanhoPagina"),
        nullifzero(json_array_length(data)),
        when(data.isNotNull() | ~has_key("data"), DEFAULT_PAGE_SIZE),
    )
    plan = (
        when(failed, build_plan("error", PAGES_AFTER_ERROR))
        .when(
            get_total("totalPagina").isNotNull(),
            build_plan("pages", get_total("totalPagina")),
        )
        .when(
            get_total("totalRegistro").isNull(),
            build_plan("default", PAGES_WITHOUT_TOTALS),
        )
        .when(page_size.isNull(), build_plan("error", PAGES_AFTER_ERROR))
        .otherwise(build_plan("records", ceil(get_total("totalRegistro") / page_size)))
    )
    reported_count = when(
        expr("http_status = 200 AND readable"),
        json_text.integer(col("totals.totalRegistro")),
    )
    return responses.select(
        "run_id",
        "uf",
        utc_date("started_at").alias("ingestion_date"),
        reported_count.alias("announced"),
        inline(array(plan)),
    )


def plan_pages(runs: DataFrame) -> DataFrame:
    """Return one row per page of each planned run: (run_id, page_no, uf, ingestion_date, basis).

    Pages are repartitioned in blocks so that a very long run is split across tasks.
    """
    first_page = col("first_page")
    last_page = least("pages", lit(_MAX_PAGE_NO))
    block_starts = explode(sequence(lit(1), last_page, lit(_PAGES_PER_BLOCK)))
    blocks = repartition_full_width(
        runs.filter("pages >= 1").withColumn("first_page", block_starts),
        "run_id",
        first_page,
    )
    page_numbers = sequence(
        first_page, least(first_page + _PAGES_PER_BLOCK - 1, last_page)
    ).cast("array<int>")
    return blocks.select(
        "run_id",
        explode(page_numbers).alias("page_no"),
        "uf",
        "ingestion_date",
        "basis",
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's `body` with its `records` (JSON strings) and classify its `outcome`.

    Only a valid JSON object with status 200 yields records, and extraction stops at the first
    non-object element of `data`. A null `fetched_at` means the page never received a response.
    """
    body = col("body")
    status = col("http_status")
    records = col("found")
    outcome = (
        when(col("fetched_at").isNull(), "missing")
        .when(status.isNull(), "timeout")
        .when(status != 200, "http_error")
        .when(size(records) > 0, "ok")
        .when(json_text.is_object(body), "empty")
        .otherwise("invalid")
    )
    parsed = evaluate_once(
        responses, found=when(status == 200, json_text.leading_objects(body, "data"))
    )
    classified = parsed.withColumns(
        {"outcome": outcome, "records": coalesce(records, array())}
    )
    return classified.drop("body", "found")


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode `parse_responses` output into one row per `record`, with a zero-based `position`."""
    return pages.select("*", posexplode("records").alias("position", "record")).drop(
        "records"
    )


def with_lineage(records: DataFrame, **extra_fields: Column) -> DataFrame:
    """Convert each `record` to a `raw_line` with its ingestion timestamp and source page added."""
    lineage = {
        "ingestion_timestamp": format_utc_iso("fetched_at"),
        "source_page": col("page_no"),
    }
    line = json_text.with_members(col("record"), lineage | extra_fields)
    return records.withColumn("raw_line", line).drop("record")


def query_page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages each recorded run should fetch, with the basis for its page count."""
    pages = plan_pages(plan_runs(read_table(spark, data_dir, "api_probes")))
    return pages.select(*PAGE_KEY, "uf", "basis")
