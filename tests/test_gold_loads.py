"""Test the gold load and publish jobs: validation, retries, pruning and incremental refreshes."""

import uuid
from dataclasses import replace
from functools import partial

import pytest

from forecourt import schemas
from forecourt.layers import gold
from forecourt.plans import chain, gold_loads, serving
from forecourt.plans.ingest import EmptyDownloadError
from forecourt.plans.silver_loads import (
    keep_best_copies,
    merge_into_silver,
    reload_snapshot,
    replace_silver,
    silver_table,
)
from forecourt.sources import catalog
from forecourt.sources.lake import Lake
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.service import RecordedService
from tests.support import (
    FEB,
    JAN,
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    make_df,
    write_corrupt_file,
    record,
    run_reference_sql,
    stopping,
)


def add(spark, lake: Lake, *rows: dict) -> None:
    merge_into_silver(make_df(spark, schemas.STATION_RECORDS_SCHEMA, rows), lake.silver)


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(str(tmp_path))
    add(
        spark,
        lake,
        record("a"),
        record("b", uf="SP"),
        record("c", uf="PE"),
        record("d", uf=""),
    )
    return lake


@pytest.fixture
def database():
    return f"test_{uuid.uuid4().hex}"


def test_written_gold_tables_match_their_definitions(spark, odd, tmp_path):
    silver_path = f"{odd}/station_products.parquet"
    gold_tables = gold_loads.silver_to_gold(spark, silver_path, str(tmp_path))
    gold_tables |= gold_loads.silver_to_market_gold(spark, silver_path, str(tmp_path))

    assert len(gold_tables) == 7
    for definition, table in gold_tables.items():
        assert_rows_equal(
            table.read(), definition.build(gold_loads.read_silver(spark, silver_path))
        )
    state_partitioned_tables = {
        partition_dir.parent.name for partition_dir in tmp_path.glob("*/uf=AL")
    }
    assert state_partitioned_tables == {
        "tb_gold_posto",
        "tb_gold_capacidade_produto",
        "tb_gold_distribuidora",
    }


def test_daily_refresh_retries_once_and_publishes_new_rows(spark, lake, database):
    serving.daily_refresh(spark, lake.root, "SP", database)
    stations_view = f"{database}.vw_looker_postos_sp"
    assert_rows_equal(spark.table(stations_view).select("cnpj"), [("b",)])

    add(spark, lake, record("c", 30.0, hour=11, uf="SP"))
    with stopping(ParquetTable, "overwrite", call=3):
        serving.daily_refresh(spark, lake.root, "SP", database, retry_delay=0)

    assert_rows_equal(spark.table(stations_view).select("cnpj"), [("b",), ("c",)])
    assert_rows_equal(
        spark.table(f"{database}.vw_looker_temporal_sp"), [(JAN, 4, 60.0, 0)]
    )
    assert spark.table(f"{database}.tb_gold_posto").filter("uf = 'PE'").isEmpty()
    for view in ("postos", "capacidade", "distribuidoras"):
        (input_file,) = spark.table(f"{database}.vw_looker_{view}_sp").inputFiles()
        assert "/uf=SP/" in input_file


def test_empty_silver_leaves_gold_and_views_unchanged(spark, lake, database, caplog):
    serving.daily_refresh(spark, lake.root, database=database)
    files_before = list_data_files(lake.gold)
    silver_table(spark, lake.silver).overwrite(
        make_df(spark, schemas.SILVER_SCHEMA, [])
    )

    with pytest.raises(gold_loads.EmptySilverError):
        serving.daily_refresh(spark, lake.root, database=database, retry_delay=0)
    with pytest.raises(gold_loads.EmptySilverError):
        gold_loads.refresh_capacity(spark, lake.silver, lake.gold)

    assert "failed twice" in caplog.text
    assert list_data_files(lake.gold) == files_before
    assert_rows_equal(
        spark.table(f"{database}.vw_looker_postos_al").select("cnpj"), [("a",)]
    )


@pytest.mark.parametrize(
    "job",
    [
        gold_loads.silver_to_gold,
        gold_loads.silver_to_market_gold,
        gold_loads.refresh_capacity,
    ],
)
def test_nonexistent_silver_path_is_reported_as_missing_table(spark, tmp_path, job):
    with pytest.raises(gold_loads.EmptySilverError, match="no silver table"):
        job(spark, f"{tmp_path}/sliver", f"{tmp_path}/gold")
    assert not list(tmp_path.iterdir())


def test_no_view_is_published_unless_all_tables_are_written(spark, lake, database):
    first_attempt_crash, retry_crash = (
        stopping(ParquetTable, "overwrite", call) for call in (2, 8)
    )
    with first_attempt_crash, retry_crash, pytest.raises(SimulatedCrash):
        serving.daily_refresh(spark, lake.root, database=database, retry_delay=0)
    assert not spark.catalog.databaseExists(database)


def test_external_table_discovers_new_partitions_and_keeps_data_on_drop(
    spark, lake, database
):
    table = silver_table(spark, lake.silver)
    table_name = catalog.qualified(database, "silver")
    catalog.create_database(spark, database, lake.catalog)
    catalog.register_table(table, table_name)
    add(
        spark,
        lake,
        record("e", dataobtencao="06/02/2025"),
        record("f", dataobtencao=None),
    )
    catalog.register_table(table, table_name)

    state_df = spark.table(table_name).filter("uf = 'AL'")
    assert_rows_equal(
        state_df.select("cnpj", "data_obtencao_anp"),
        [("a", JAN), ("e", FEB), ("f", None)],
    )
    assert len(state_df.inputFiles()) == 3
    with pytest.raises(ValueError, match="not an external table at"):
        catalog.register_table(silver_table(spark, lake.gold), table_name)
    spark.sql(f"DROP TABLE {table_name}")
    assert table.read().count() == 6


def test_capacity_refresh_rewrites_only_partitions_changed_by_merges(spark, lake):
    files_before = list_data_files(
        gold_loads.refresh_capacity(spark, lake.silver, lake.gold).path
    )
    add(spark, lake, record("c", 30.0, hour=11))
    add(spark, lake, record("e", uf=None, municipio="Penedo"))
    with stopping(ParquetTable, "_empty_partition"), pytest.raises(SimulatedCrash):
        gold_loads.refresh_capacity(spark, lake.silver, lake.gold)
    table = gold_loads.refresh_capacity(spark, lake.silver, lake.gold)

    assert_rows_equal(
        table.read(), gold.product_capacity(silver_table(spark, lake.silver).read())
    )
    files_after = list_data_files(table.path)
    assert {path.split("/")[0] for path in files_before & files_after} == {"uf=SP"}
    gold_loads.refresh_capacity(spark, lake.silver, lake.gold)
    assert list_data_files(table.path) == files_after


@pytest.mark.parametrize(
    "load",
    [replace_silver, keep_best_copies, partial(reload_snapshot, snapshot=JAN)],
    ids=["replace", "backfill", "reload"],
)
def test_capacity_refresh_detects_non_merge_loads(spark, lake, load):
    gold_loads.refresh_capacity(spark, lake.silver, lake.gold)
    load(
        make_df(spark, schemas.STATION_RECORDS_SCHEMA, [record("e", 30.0)]), lake.silver
    )
    table = gold_loads.refresh_capacity(spark, lake.silver, lake.gold)
    assert_rows_equal(
        table.read(), gold.product_capacity(silver_table(spark, lake.silver).read())
    )


def test_capacity_refresh_reads_only_partitions_changed_by_merges(spark, lake):
    gold_loads.refresh_capacity(spark, lake.silver, lake.gold)
    add(spark, lake, record("e", 30.0))
    write_corrupt_file(f"{lake.silver}/uf=SP/data_obtencao_anp={JAN}")
    table = gold_loads.refresh_capacity(spark, lake.silver, lake.gold)
    assert_rows_equal(
        table.read().filter("uf = 'AL'"), [("AL", None, "GNV", 2, 40.0, 20.0)]
    )


def test_pipeline_resumes_from_failed_stage(spark, odd, tmp_path):
    source = RecordedService.from_folder(spark, str(odd))
    lake = Lake(str(tmp_path))
    with stopping(chain, "replace_silver"), pytest.raises(SimulatedCrash):
        chain.api_to_gold(source, lake.root)
    bronze_paths = list_data_files(lake.bronze)
    assert bronze_paths and not list_data_files(lake.gold)

    with stopping(chain, "silver_to_gold"), pytest.raises(SimulatedCrash):
        chain.api_to_gold(source, lake.root)
    assert chain.api_to_gold(source, lake.root) == ["gold"]
    assert chain.api_to_gold(source, lake.root) == []
    assert list_data_files(lake.bronze) == bronze_paths
    assert_rows_equal(
        gold_loads.PROFILE.stored(spark, lake.gold).read(),
        run_reference_sql(odd, "api_to_gold"),
    )


def test_api_outage_fails_pipeline_at_bronze_stage(spark, odd, tmp_path):
    source = RecordedService.from_folder(spark, str(odd))
    unavailable_source = replace(source, pages=source.pages.filter("http_status = 503"))
    with pytest.raises(EmptyDownloadError):
        chain.api_to_gold(unavailable_source, str(tmp_path))
    assert chain.api_to_gold(source, str(tmp_path)) == ["bronze", "silver", "gold"]
