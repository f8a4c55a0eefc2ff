"""Test ingestion into bronze. The API and its responses are mocked, so no network calls are made."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from datetime import timezone

import pytest
from pyspark import TaskContext

from forecourt import cli, schemas
from forecourt.plans import ingest
from forecourt.sources import bronze_files
from forecourt.sources.service import HttpService, RecordedService, http_get
from forecourt.sources.storage import Folder
from tests.support import (
    JAN,
    SimulatedCrash,
    assert_rows_equal,
    collect_dicts,
    make_df,
    run_reference_sql,
    stopping,
)

FAILED = "outcome <> 'ok'"


def get_expected_first_response_records(data_dir) -> list[dict]:
    """Return the records in each planned page's first response, with expected bronze `fields`."""
    runs = {
        run["run_id"]: run
        for run in run_reference_sql(data_dir, "planned_runs").to_pylist()
    }
    expected = []
    for row in run_reference_sql(data_dir, "answer_records").to_pylist():
        run = runs.get(row["run_id"])
        if run and row["attempt"] == 1 and 1 <= row["page_no"] <= run["pages"]:
            fetched_at = row["fetched_at"].astimezone(timezone.utc).replace(tzinfo=None)
            lineage = {
                "ingestion_timestamp": fetched_at.isoformat(),
                "source_page": row["page_no"],
            }
            expected.append(row | run | {"fields": json.loads(row["record"]) | lineage})
    return expected


def canonical(text: str) -> str:
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def create_flaky_service(spark, request_log_dir: str) -> HttpService:
    """Mock four pages per state: page 2 times out once, 3 fails twice and 4 always fails."""

    def transport(url, params, timeout):
        state, page = params["uf"], params["numeropagina"]
        with open(f"{request_log_dir}/{state}-{page}", "a") as log_file:
            log_file.write(".")
            attempt = log_file.tell()
        if page == 2 and attempt == 1:
            raise TimeoutError
        body = {
            "data": [{"cnpj": f"{state}-{page}"}],
            "searchPageFilter": {"totalPagina": 4},
        }
        return 503 if page == 4 or (page == 3 and attempt < 3) else 200, json.dumps(
            body
        )

    return HttpService(
        spark, "https://registry.invalid", ["AL", "SP"], transport, 2, retry_pause=0
    )


def count_landed_ids(spark, root: str) -> Counter:
    lines = collect_dicts(bronze_files.read_days(spark, root))
    return Counter(json.loads(line["raw_line"])["cnpj"] for line in lines)


def test_ingests_every_record_with_all_fields_and_lineage(spark, tables):
    bronze_rows = collect_dicts(ingest.query_ingest_api_to_bronze(spark, str(tables)))
    expected = [
        (
            row["ingestion_date"],
            row["page_no"],
            row["fetched_at"],
            row["cnpj"],
            len(row["fields"]),
            canonical(json.dumps(row["fields"])),
        )
        for row in get_expected_first_response_records(tables)
    ]
    assert expected
    assert Counter(
        tuple((row | {"raw_line": canonical(row["raw_line"])}).values())
        for row in bronze_rows
    ) == Counter(expected)


def test_records_and_lines_can_be_traced_to_source_pages(spark, odd):
    def index_by_position(rows: list[dict], column: str) -> dict:
        return {
            (row["run_id"], row["page_no"], row["position"]): json.loads(row[column])
            for row in rows
        }

    expected = [
        row | {"raw_line": json.dumps(row["fields"])}
        for row in get_expected_first_response_records(odd)
    ]
    records = collect_dicts(ingest.query_page_records(spark, str(odd)))
    lines = collect_dicts(ingest.query_record_lineage(spark, str(odd)))
    assert len(records) == len(lines) == len(expected)
    assert index_by_position(records, "record") == index_by_position(expected, "record")
    assert index_by_position(lines, "raw_line") == index_by_position(
        expected, "raw_line"
    )


def test_failed_pages_are_reported_and_rerun_overwrites_only_its_date_partition(
    spark, tmp_path
):
    root = str(tmp_path / "bronze")
    service = create_flaky_service(spark, str(tmp_path))
    bronze_files.replace_days(
        make_df(spark, schemas.BRONZE_LINES_SCHEMA, [(1, JAN, '{"cnpj":\n"old"}')]),
        root,
    )

    failed_df = (
        ingest.ingest_to_bronze(service, root).filter(FAILED).filter("uf = 'AL'")
    )
    assert_rows_equal(
        failed_df.select("page_no", "outcome", "http_status"),
        [(2, "timeout", None), (3, "http_error", 503), (4, "http_error", 503)],
    )
    assert (tmp_path / "AL-4").read_text() == "."
    assert count_landed_ids(spark, root) == Counter(["old", "AL-1", "SP-1"])

    ingest.ingest_to_bronze(service, root)
    assert count_landed_ids(spark, root) == Counter(
        ["old", "AL-1", "SP-1", "AL-2", "SP-2"]
    )
    assert spark.read.parquet(f"{root}/_reports/pages").count() == 8


def test_resume_requests_only_unfinished_pages(spark, tmp_path):
    root = str(tmp_path / "bronze")
    download = ingest.ResumableDownload(
        create_flaky_service(spark, str(tmp_path)), root, "today"
    )
    assert download.run().filter(FAILED).count() == 6
    assert_rows_equal(
        download.run().filter(FAILED).select("uf", "page_no"), [("AL", 4), ("SP", 4)]
    )
    # Page 1 is requested twice: once to plan the run, and once to fetch its records.
    assert [len((tmp_path / f"AL-{page}").read_text()) for page in (1, 2, 3, 4)] == [
        2,
        2,
        3,
        3,
    ]
    assert count_landed_ids(spark, root) == Counter(
        f"{uf}-{page}" for uf in ("AL", "SP") for page in (1, 2, 3)
    )


@pytest.mark.parametrize("marker", [1, 2, 4])
def test_crash_before_checkpoint_does_not_duplicate_pages(spark, odd, tmp_path, marker):
    root = str(tmp_path)
    download = ingest.ResumableDownload(
        RecordedService.from_folder(spark, str(odd)), root, "today"
    )
    with stopping(Folder, "mark", marker), pytest.raises(SimulatedCrash):
        download.run()
        download.run()
    download.run()
    download.run()
    assert_rows_equal(
        ingest.trace_line_lineage(bronze_files.read_days(spark, root)),
        run_reference_sql(odd, "ingest_resume"),
    )


def test_retried_task_ingests_pages_exactly_once(spark, tmp_path):
    def transport(url, params, timeout):
        page = params["numeropagina"]
        if page == 7 and TaskContext.get().attemptNumber() == 0:
            raise SystemExit("the worker is lost on purpose")
        return 200, json.dumps(
            {"data": [{"cnpj": page}], "searchPageFilter": {"totalPagina": 20}}
        )

    service = HttpService(
        spark, "https://registry.invalid", ["AL"], transport, connections=2
    )
    assert ingest.ingest_to_bronze(service, str(tmp_path)).filter(FAILED).isEmpty()
    assert count_landed_ids(spark, str(tmp_path)) == Counter(range(1, 21))


def test_transport_error_fails_only_affected_page(spark, tmp_path):
    def transport(url, params, timeout):
        if (page := params["numeropagina"]) == 2:
            raise ValueError("fails on purpose")
        return 200, json.dumps(
            {"data": [{"cnpj": page}], "searchPageFilter": {"totalPagina": 3}}
        )

    service = HttpService(spark, "https://registry.invalid", ["AL"], transport)
    failed_df = ingest.ingest_to_bronze(service, str(tmp_path)).filter(FAILED)
    assert_rows_equal(failed_df.select("page_no"), [(2,)])
    assert count_landed_ids(spark, str(tmp_path)) == Counter([1, 3])


@pytest.mark.parametrize("first", ["download", "resume-download"])
def test_commands_send_headers_and_require_replace_to_drop_states(
    spark, tmp_path, monkeypatch, first
):
    def transport(url, params, timeout, headers):
        echo_record = {"cnpj": f"{params['uf']} {headers['X-One']} {headers['X-Two']}"}
        return 200, json.dumps(
            {"data": [echo_record], "searchPageFilter": {"totalPagina": 1}}
        )

    def run_cli(command: str, *extra_args: str) -> Counter:
        header_args = ["--header", "X-One=1", "--header", "X-Two=a=b"]
        cli.main(
            [
                command,
                "--lake",
                str(tmp_path),
                "--url",
                "https://x.invalid",
                *header_args,
                *extra_args,
            ]
        )
        return count_landed_ids(spark, f"{tmp_path}/bronze")

    monkeypatch.setattr(cli, "http_get", transport)
    assert run_cli(first, "--states", "AL") == Counter(["AL 1 a=b"])
    with pytest.raises(ingest.StateScopeMismatchError, match="would remove AL"):
        run_cli("download", "--states", "SP")
    assert run_cli("download", "--states", "AL", "SP") == Counter(
        ["AL 1 a=b", "SP 1 a=b"]
    )
    assert run_cli("download", "--states", "SP", "--replace") == Counter(["SP 1 a=b"])


def test_default_transport_returns_http_error_responses(monkeypatch):
    def raise_http_error(request, timeout):
        referer = request.get_header("Referer")
        body = io.BytesIO(f"{request.full_url} {timeout} {referer} ç".encode())
        raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, body)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    params = {"numeropagina": 2, "uf": "AL"}
    response = http_get("https://registry.invalid", params, 60, {"Referer": "r"})
    assert response == (503, "https://registry.invalid?numeropagina=2&uf=AL 60 r ç")
