"""Jobs that ingest the paginated API into bronze."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    inline,
    json_object_keys,
    size,
    struct,
)

from forecourt.functions import json_text
from forecourt.functions.cleaning import parse_instant
from forecourt.layers.pages import (
    PAGE_KEY,
    explode_page_records,
    plan_pages,
    plan_runs,
    with_lineage,
)
from forecourt.operators.keyed import first_per_key
from forecourt.schemas import to_ddl
from forecourt.sources import bronze_files
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.service import PageSource, RecordedService
from forecourt.sources.storage import Folder, materialize, scratch_path

log = logging.getLogger(__name__)

_PAGE_REPORT_SCHEMA = {
    "ingestion_date": "date",
    "run_id": "bigint",
    "page_no": "int",
    "uf": "string",
    "outcome": "string",
    "http_status": "int",
}


class EmptyDownloadError(RuntimeError):
    """Pages were requested, but none returned any records."""


class StateScopeMismatchError(RuntimeError):
    """A download would overwrite a bronze day containing states that it did not request."""


def fetch_planned_pages(source: PageSource) -> DataFrame:
    """Plan each run's pages from its first response, and request each page once."""
    return source.fetch(plan_pages(plan_runs(source.probe())))


def ingest_to_bronze(
    source: PageSource, bronze_root: str, protect_other_states: bool = False
) -> DataFrame:
    """Request each planned page once and land its records. Returns each page's `outcome`.

    A failed page does not stop the others. Only days that receive records are overwritten.
    Outcomes are also written to `_reports/pages` in the bronze root. With `protect_other_states`,
    `StateScopeMismatchError` is raised instead of overwriting another state's lines.
    """
    runs = plan_runs(source.probe())
    if protect_other_states:
        _require_same_states(runs, bronze_root)
    # Materialize eagerly so that neither a second action nor a lost executor repeats the requests.
    responses = materialize(source.fetch(plan_pages(runs)))
    bronze_files.replace_days(
        with_lineage(explode_page_records(responses)), bronze_root
    )
    report_path = f"{bronze_root}/_reports/pages"
    report = ParquetTable(
        source.spark, report_path, _PAGE_REPORT_SCHEMA, ("ingestion_date",)
    )
    report.replace_partitions(responses)
    return _report_page_outcomes(responses)


def _require_same_states(runs: DataFrame, bronze_root: str) -> None:
    """Raise if `runs` omits a state that a regular or resumable download landed on the same day."""
    root = Folder(runs.sparkSession, bronze_root)
    date_col = "ingestion_date"
    for pattern in ("_reports/pages", "_downloads/*/pass-*/*.parquet"):
        if not root.has_match(pattern):
            continue
        pages = runs.sparkSession.read.schema(to_ddl(_PAGE_REPORT_SCHEMA)).parquet(
            f"{bronze_root}/{pattern}"
        )
        landed = pages.filter("outcome = 'ok'").join(runs, date_col, "semi")
        if (
            conflicts := landed.join(runs, [date_col, "uf"], "anti")
            .select(date_col, "uf")
            .distinct()
            .take(30)
        ):
            details = ", ".join(sorted(f"{state} on {day}" for day, state in conflicts))
            raise StateScopeMismatchError(
                f"This download would remove {details} from bronze."
            )


def require_records(outcomes: DataFrame) -> None:
    """Raise `EmptyDownloadError` if every page failed, so an outage is not reported as success."""
    if outcomes.filter("outcome = 'ok'").isEmpty() and not outcomes.isEmpty():
        raise EmptyDownloadError(
            "No page gave a record; bronze has the records that it had."
        )


class ResumableDownload:
    """A download that checkpoints completed pages so it can be restarted at any time.

    Each call to `run` is one pass. Its responses are staged before they land in bronze, and each
    pass lands as a separate load, so an interruption never loses or duplicates a page.
    """

    def __init__(self, source: PageSource, bronze_root: str, name: str) -> None:
        self._source = source
        self._bronze_root = bronze_root
        self._name = name
        self._progress = Folder(source.spark, f"{bronze_root}/_downloads/{name}")

    def run(self) -> DataFrame:
        """Request all pages on the first pass, and retry only incomplete pages on later passes.

        Returns each page's latest `outcome`, which is 'ok' once the page is complete.
        """
        self._land_fetched_passes()
        fetched_passes = self._passes("fetched")
        if fetched_passes:
            responses = self._source.retry(
                self._last_answers().filter("outcome <> 'ok'")
            )
        else:
            responses = fetch_planned_pages(self._source)
        current_pass = f"pass-{len(fetched_passes) + 1}"
        responses.write.parquet(
            f"{self._progress.path}/{current_pass}", mode="overwrite"
        )
        self._progress.mark(f"{current_pass}.fetched")
        self._land_fetched_passes()
        return _report_page_outcomes(self._last_answers())

    def _passes(self, status: str) -> set[str]:
        markers = (name.partition(".") for name in self._progress.names())
        return {name for name, _, suffix in markers if suffix == status}

    def _answers(self, *passes: str) -> DataFrame:
        return self._source.spark.read.parquet(
            *(f"{self._progress.path}/{name}" for name in passes)
        )

    def _last_answers(self) -> DataFrame:
        responses = self._answers(*self._passes("fetched")).drop("records")
        return first_per_key(responses, PAGE_KEY, desc("attempt"))

    def _land_fetched_passes(self) -> None:
        for name in sorted(self._passes("fetched") - self._passes("landed")):
            request = struct("run_id", "position", "response_id", "attempt")
            lines = with_lineage(
                explode_page_records(self._answers(name)), source_request=request
            )
            bronze_files.add_load(lines, self._bronze_root, f"{self._name}-{name}")
            self._progress.mark(f"{name}.landed")


def trace_line_lineage(lines: DataFrame) -> DataFrame:
    """Extract the response lineage and `cnpj` from bronze lines that have a `source_request`."""
    request_type = (
        "struct<run_id: bigint, position: int, response_id: bigint, attempt: int>"
    )
    fields = json_text.parse(
        "raw_line", f"source_page int, source_request {request_type}, cnpj string"
    )
    return (
        lines.select(inline(array(fields)))
        .selectExpr("source_request.*", "source_page AS page_no", "cnpj")
        .select(*PAGE_KEY, "position", "response_id", "attempt", "cnpj")
    )


def _report_page_outcomes(responses: DataFrame) -> DataFrame:
    """Log the number of pages without records by outcome, and return every page's outcome."""
    failure_counts = dict(
        responses.filter("outcome <> 'ok'").groupBy("outcome").count().collect()
    )
    if failure_counts:
        log.warning("Pages without records, by outcome: %s", failure_counts)
    return responses.select(*_PAGE_REPORT_SCHEMA)


def query_ingest_api_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded service into scratch bronze, and return each line with its metadata."""
    root = scratch_path(spark, "bronze")
    ingest_to_bronze(RecordedService.from_folder(spark, data_dir), root)
    fields = json_text.parse(
        "raw_line", "source_page int, ingestion_timestamp string, cnpj string"
    )
    lines = bronze_files.read_days(spark, root).select("*", inline(array(fields)))
    return lines.select(
        "ingestion_date",
        "source_page",
        parse_instant(col("ingestion_timestamp")).alias("ingestion_at"),
        "cnpj",
        size(array_distinct(json_object_keys("raw_line"))).alias("field_count"),
        "raw_line",
    )


def query_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a download, resume it once for incomplete pages, and return each line's lineage."""
    root = scratch_path(spark, "bronze")
    download = ResumableDownload(
        RecordedService.from_folder(spark, data_dir), root, "replay"
    )
    download.run()
    download.run()
    return trace_line_lineage(bronze_files.read_days(spark, root))


def query_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request each planned page once from the recorded service, and summarize each response."""
    return fetch_planned_pages(RecordedService.from_folder(spark, data_dir)).select(
        *PAGE_KEY,
        "uf",
        "response_id",
        "fetched_at",
        "http_status",
        "outcome",
        size("records").alias("record_count"),
    )


def query_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched record as JSON text, preserving unknown fields."""
    records = explode_page_records(
        fetch_planned_pages(RecordedService.from_folder(spark, data_dir))
    )
    return records.select(*PAGE_KEY, "position", "record")


def query_record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the download, and return each line it would write along with its source page."""
    records = explode_page_records(
        fetch_planned_pages(RecordedService.from_folder(spark, data_dir))
    )
    return with_lineage(records).select(
        *PAGE_KEY, "position", "ingestion_date", "raw_line"
    )
