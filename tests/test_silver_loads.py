"""Test silver load jobs for idempotency, crash recovery and preservation of unaffected files."""

from datetime import date

import pytest

from forecourt import schemas
from forecourt.plans import silver_loads
from forecourt.plans.silver_loads import silver_table
from forecourt.sources.storage import Folder
from forecourt.sources.tables import read_table
from tests.support import (
    FEB,
    JAN,
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    make_df,
    record,
    run_reference_sql,
    stopping,
)


def records(spark, *rows):
    return make_df(spark, schemas.STATION_RECORDS_SCHEMA, rows)


def stored(spark, path):
    return (
        silver_table(spark, path)
        .read()
        .select("cnpj", "uf", "data_obtencao_anp", "tancagem_volume")
    )


def test_single_day_load_matches_reference_sql(spark, tables):
    silver_df = silver_loads.query_bronze_to_silver(spark, str(tables))
    assert_rows_equal(
        silver_df.drop("processed_at"), run_reference_sql(tables, "silver_of_one_day")
    )


def test_backfill_is_order_independent_and_resumable(spark, odd, tmp_path):
    bronze_df = read_table(spark, str(odd), "station_records")
    path = str(tmp_path)
    first_day, second_day, third_day = (date(2025, 12, day) for day in (2, 6, 10))

    assert silver_loads.backfill_silver(bronze_df, path, first_day=third_day) == [
        third_day
    ]
    with stopping(silver_loads, "keep_best_copies", call=2, after=True), pytest.raises(
        SimulatedCrash
    ):
        silver_loads.backfill_silver(bronze_df, path, days_per_step=1)
    assert Folder(spark, f"{path}/_loaded_days").names() == {
        str(first_day),
        str(third_day),
    }
    assert silver_loads.backfill_silver(bronze_df, path) == [second_day]
    assert silver_loads.backfill_silver(bronze_df, path) == []

    assert_rows_equal(
        silver_table(spark, path).read().drop("processed_at"),
        run_reference_sql(odd, "loaded_silver"),
    )


@pytest.mark.parametrize("order", [1, -1])
def test_tie_breaking_is_consistent_within_and_across_loads(spark, tmp_path, order):
    products_with_gnv_second = [None, {"produto": "gnv", "tancagem": 1.0}]
    # A null state sorts before an empty string, although both share a partition directory.
    preferred_rows = [record("by position", 9.0), record("by state", 9.0, uf=None)]
    duplicate_rows = [
        record("by position", produtos=products_with_gnv_second),
        record("by state", 1.0, uf=""),
    ]
    for batch in [preferred_rows, duplicate_rows][::order]:
        silver_loads.keep_best_copies(records(spark, *batch), str(tmp_path))
    assert_rows_equal(
        stored(spark, str(tmp_path)).filter("tancagem_volume IS NOT NULL"),
        [("by position", "AL", JAN, 9.0), ("by state", None, JAN, 9.0)],
    )


def test_merge_preserves_tie_breakers_for_later_backfills(spark, tmp_path):
    path = str(tmp_path)
    products_with_gnv_second = [None, {"produto": "gnv", "tancagem": 1.0}]
    silver_loads.keep_best_copies(
        records(spark, record("a", produtos=products_with_gnv_second)), path
    )
    silver_loads.merge_into_silver(records(spark, record("unrelated")), path)
    silver_loads.keep_best_copies(records(spark, record("a", 9.0)), path)
    assert_rows_equal(
        stored(spark, path).filter("cnpj = 'a'").dropna(), [("a", "AL", JAN, 9.0)]
    )


def test_merge_updates_row_only_for_newer_ingestion_timestamp(spark, tmp_path):
    path = str(tmp_path)
    null_timestamp = {"ingestion_timestamp": None}
    existing_rows = [
        record(name) for name in ("later", "equal", "earlier", "untimed", "absent")
    ]
    silver_loads.merge_into_silver(
        records(spark, *existing_rows, record(None, **null_timestamp)), path
    )
    updates_df = records(
        spark,
        record("later", 20.0, hour=11, uf="PE"),
        record("equal", 5.0),
        record("earlier", 20.0, hour=9),
        record("untimed", 20.0, **null_timestamp),
        record(None, 20.0),
    )
    silver_loads.merge_into_silver(updates_df, path)
    unchanged_rows = [
        (name, "AL", JAN, 10.0) for name in ("equal", "earlier", "untimed", "absent")
    ]
    assert_rows_equal(
        stored(spark, path),
        [*unchanged_rows, ("later", "PE", JAN, 20.0), (None, "AL", JAN, 20.0)],
    )


def test_reload_overwrites_only_affected_partitions(spark, tmp_path):
    path = str(tmp_path)
    february = {"dataobtencao": "06/02/2025"}
    existing_df = records(
        spark, record("a"), record("b"), record("c", uf="SP"), record("a", **february)
    )
    silver_loads.merge_into_silver(existing_df, path)
    files_before = list_data_files(path)

    reload_df = records(
        spark, record("a", 20.0, hour=1), record("a", 20.0, hour=23, **february)
    )
    for _ in range(2):
        silver_loads.reload_snapshot(reload_df, path, JAN)

    assert_rows_equal(
        stored(spark, path),
        [("a", "AL", JAN, 20.0), ("c", "SP", JAN, 10.0), ("a", "AL", FEB, 10.0)],
    )
    assert len(files_before & list_data_files(path)) == 2
