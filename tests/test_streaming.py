"""Streams produce the expected rows regardless of batching, arrival order and restarts."""

import json
import random
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt import schemas
from forecourt.plans.ingest import trace_line_lineage
from forecourt.plans.silver_loads import SUMMARY_COLUMNS, bronze_to_silver, silver_table
from forecourt.sources import bronze_files
from forecourt.sources.tables import stream_table
from forecourt.streaming import batches, download_monitors, lake_feeds, station_monitors
from forecourt.streaming.deltas import KeyedDeltas
from forecourt.streaming.repeats import deduplicate_within_arrow_batches
from tests import odd_tables
from tests.support import (
    FEB,
    JAN,
    MAR,
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    make_df,
    get_physical_plan,
    record,
    run_reference_sql,
    parse_utc,
    write_table,
)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Feed each edge-case table to a stream as three files of shuffled rows.

    The stream crashes after writing its second micro-batch but before committing it, so the
    restart replays that batch. The last file arrives while the stream is down.
    """
    original_start = batches.start

    def start_with_crash(
        stream_df: DataFrame, process_batch: Callable, *args
    ) -> StreamingQuery:
        def process_then_crash(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise SimulatedCrash("stopped on purpose")

        return original_start(stream_df, process_then_crash, *args)

    def run(
        start_query: Callable[..., StreamingQuery], names: list[str], *paths: str
    ) -> None:
        tables = odd_tables.build()
        for name in names:
            random.Random(1).shuffle(tables[name])
            for part in (0, 1):
                write_table(tmp_path, name, tables[name][part::3])
        streams = [
            stream_table(spark, str(tmp_path), name, files_per_batch=1)
            for name in names
        ]
        with monkeypatch.context() as patch:
            patch.setattr(batches, "start", start_with_crash)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_query(*streams, *paths).awaitTermination()
        for name in names:
            write_table(tmp_path, name, tables[name][2::3])
        start_query(*streams, *paths).awaitTermination()

    return run


@pytest.fixture
def deliver(spark, tmp_path, root):
    """Append one file of station records and run a stream until it has been processed."""

    def run(start_query: Callable[..., StreamingQuery], *records: dict) -> None:
        write_table(tmp_path, "station_records", records)
        start_query(
            stream_table(spark, str(tmp_path), "station_records"), root
        ).awaitTermination()

    return run


def test_pages_to_bronze(spark, odd, replay, root):
    replay(lake_feeds.start_pages_to_bronze, ["api_pages"], root, f"{root}-checkpoint")
    bronze_df = trace_line_lineage(bronze_files.read_days(spark, root)).drop(
        "response_id", "attempt"
    )
    assert_rows_equal(bronze_df, run_reference_sql(odd, "stream_pages_to_bronze"))


def test_bronze_to_silver(spark, odd, replay, root):
    replay(
        lake_feeds.start_bronze_to_silver, ["bronze_lines"], root, f"{root}-checkpoint"
    )
    silver_df = silver_table(spark, root).read().select(*SUMMARY_COLUMNS)
    assert_rows_equal(silver_df, run_reference_sql(odd, "stream_bronze_to_silver"))


def test_snapshot_trend(spark, odd, replay, root):
    replay(lake_feeds.start_snapshot_trend, ["station_records"], root)
    totals_df = lake_feeds.snapshot_totals_table(spark, root).read()
    assert_rows_equal(totals_df, run_reference_sql(odd, "stream_snapshot_trend"))


def test_fetch_health(spark, odd, replay, root):
    replay(download_monitors.start_fetch_health, ["api_pages"], root)
    windows_df = download_monitors.fetch_health_table(spark, root).read().drop("day")
    assert_rows_equal(windows_df, run_reference_sql(odd, "stream_fetch_health"))


def test_run_progress(spark, odd, replay, root):
    replay(download_monitors.start_run_progress, ["api_probes", "api_pages"], root)
    progress_df = download_monitors.run_progress_table(spark, root).read().drop("day")
    assert_rows_equal(progress_df, run_reference_sql(odd, "stream_run_progress"))


def test_brand_changes(spark, odd, replay, root):
    replay(station_monitors.start_brand_changes, ["station_records"], root)
    changes_df = station_monitors.brand_changes(spark, root)
    assert_rows_equal(changes_df, run_reference_sql(odd, "stream_brand_changes"))


def test_silent_stations(spark, odd, replay, root):
    replay(station_monitors.start_silent_stations, ["station_records"], root)
    silent_df = station_monitors.silent_stations(spark, root)
    assert_rows_equal(silent_df, run_reference_sql(odd, "stream_silent_stations"))


def test_late_records_update_then_retract_brand_change(spark, deliver, root):
    def make_record(record_id: int, month: int, brand: str) -> dict:
        return record(
            "a",
            record_id=record_id,
            dataobtencao=f"06/0{month}/2025",
            distribuidora=brand,
        )

    read_changes = partial(station_monitors.brand_changes, spark, root)
    deliver(
        station_monitors.start_brand_changes,
        make_record(1, 1, "alfa"),
        make_record(2, 3, "beta"),
    )
    assert_rows_equal(read_changes(), [("a", MAR, JAN, "ALFA", "BETA")])
    deliver(station_monitors.start_brand_changes, make_record(3, 2, "beta"))
    assert_rows_equal(read_changes(), [("a", FEB, JAN, "ALFA", "BETA")])
    deliver(station_monitors.start_brand_changes, make_record(4, 1, "beta"))
    assert_rows_equal(read_changes(), [])


def test_reappearing_station_is_no_longer_silent(spark, deliver, root):
    deliver(station_monitors.start_silent_stations, record("a", record_id=1))
    assert_rows_equal(
        station_monitors.silent_stations(spark, root), [("a", "AL", JAN, 329)]
    )
    deliver(
        station_monitors.start_silent_stations,
        record("a", record_id=2, dataobtencao="30/11/2025"),
    )
    deliver(station_monitors.start_silent_stations, record("a", record_id=3))
    assert_rows_equal(station_monitors.silent_stations(spark, root), [])


@pytest.mark.parametrize(
    ("start", "result", "expected"),
    [
        ("start_brand_changes", "brand_changes", ("0", FEB, JAN, "ALFA", "BETA")),
        ("start_silent_stations", "silent_stations", ("0", "AL", FEB, 298)),
    ],
)
def test_micro_batch_does_not_read_stored_history(
    spark, deliver, root, start, result, expected
):
    def make_record(cnpj: int, month: int, brand: str) -> dict:
        day = f"06/0{month}/2025"
        return record(
            str(cnpj),
            record_id=10 * cnpj + month,
            dataobtencao=day,
            distribuidora=brand,
        )

    history = [make_record(cnpj, 1, "alfa") for cnpj in range(50)] + [
        make_record(1, 2, "beta")
    ]
    deliver(getattr(station_monitors, start), *history)
    backups = {
        Path(root, name): Path(root, name).read_bytes()
        for name in list_data_files(root)
    }
    for path in backups:
        path.write_text("corrupted on purpose, so that reading it fails")
    deliver(getattr(station_monitors, start), make_record(0, 2, "beta"))
    for path, content in backups.items():
        path.write_bytes(content)
    assert backups and len(list_data_files(root)) == len(backups) + 1
    assert_rows_equal(
        getattr(station_monitors, result)(spark, root).filter("cnpj = '0'"), [expected]
    )


def test_deltas_are_compacted_and_batch_replay_is_idempotent(spark, root):
    columns = {"key": "int", "value": "int"}
    deltas = KeyedDeltas(spark, root, columns, "key", fan_in=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        deltas.add(
            make_df(spark, columns, [(batch_id, 0), (batch_id % 2, batch_id)]), batch_id
        )
    assert_rows_equal(deltas.read(), [(0, 4), (1, 3), (2, 0), (3, 0), (4, 0)])
    assert {name.split("/")[0] for name in list_data_files(root)} == {
        "batch=3",
        "batch=4",
    }


def test_batch_and_stream_preserve_states_unsafe_for_partition_paths(spark, root):
    states = ["AL", "X" * 300, "Ç/" * 40, "A\0B", "__HIVE_DEFAULT_PARTITION__"]
    records = (
        {"cnpj": str(n), "uf": uf, "produtos": [{}]} for n, uf in enumerate(states)
    )
    lines_df = make_df(
        spark,
        schemas.BRONZE_LINES_SCHEMA,
        ((0, JAN, json.dumps(payload)) for payload in records),
    )
    bronze_files.replace_days(lines_df, f"{root}/bronze")
    bronze_to_silver(spark, f"{root}/bronze", JAN, f"{root}/batch")
    for run in ("first", "again"):
        stream_df = bronze_files.stream_days(spark, f"{root}/bronze")
        query = lake_feeds.start_bronze_to_silver(
            stream_df, f"{root}/stream", f"{root}/{run}"
        )
        query.awaitTermination()
    for name in ("batch", "stream"):
        silver_df = silver_table(spark, f"{root}/{name}").read()
        assert_rows_equal(silver_df.selectExpr("int(cnpj)", "uf"), enumerate(states))


def test_watermark_drops_only_responses_beyond_max_delay(spark, tmp_path, root):
    def process_responses(*responses: tuple[int, str]) -> None:
        rows = (
            {
                "response_id": response_id,
                "uf": "AL",
                "fetched_at": parse_utc(f"2026-01-05T{time}"),
            }
            for response_id, time in responses
        )
        write_table(tmp_path, "api_pages", rows)
        stream_df = stream_table(spark, str(tmp_path), "api_pages")
        download_monitors.start_fetch_health(
            stream_df, root, max_delay="1 hour"
        ).awaitTermination()

    process_responses((1, "12:00"))
    process_responses((1, "12:00"), (2, "11:30"), (3, "09:00"))
    windows_df = (
        download_monitors.fetch_health_table(spark, root)
        .read()
        .select("window_start", "answers")
    )
    window_starts = ("11:20", "11:25", "11:30", "11:50", "11:55", "12:00")
    assert_rows_equal(
        windows_df, [(parse_utc(f"2026-01-05T{start}"), 1) for start in window_starts]
    )


def test_deduplicates_within_arrow_batches_before_shuffle(spark):
    df = spark.range(900, numPartitions=3).selectExpr("if(id % 3 = 0, NULL, id) AS key")
    deduplicated_df = deduplicate_within_arrow_batches(df, ["key"])
    assert_rows_equal(
        deduplicated_df, [(None,)] * 3 + [(key,) for key in range(900) if key % 3]
    )


def test_stateless_micro_batches_use_adaptive_query_execution(spark, odd, root):
    plans = []

    def capture_plan(batch_df: DataFrame, _: int) -> None:
        plans.append(get_physical_plan(batch_df.distinct()))

    batches.start(
        stream_table(spark, str(odd), "state_bounds"), capture_plan, root
    ).awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")
