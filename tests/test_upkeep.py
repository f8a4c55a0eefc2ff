"""Tests for the table maintenance jobs: compaction, snapshot repair and curation."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt import schemas
from forecourt.plans import compaction, curation, snapshot_repair
from forecourt.sources.parquet_table import ParquetTable
from tests.odd_tables import STATES
from tests.support import (
    JAN,
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    make_df,
    run_sql,
    make_silver_df,
    stopping,
)


def test_compaction_minimizes_files_recovers_from_crash_and_skips_compact_partitions(
    spark, tmp_path
):
    columns = {"state": "string", "id": "int"}
    table = ParquetTable(spark, str(tmp_path), columns, ("state",))
    loads = [
        {"small": 2, "large": 25, "compact": 10, None: 7},
        {"small": 1, "compact": 3, None: 7},
    ]
    loads.append({None: 5})
    batches = [
        [(state, n) for state, size in load.items() for n in range(size)]
        for load in loads
    ]
    for batch in batches:
        table.append(make_df(spark, columns, batch).coalesce(1))
    files_before = list_data_files(tmp_path)

    with stopping(ParquetTable, "_write"), pytest.raises(SimulatedCrash):
        compaction.compact(table, 10)
    compaction.compact(table, 10)

    assert_rows_equal(table.read(), sum(batches, []))
    files_after = list_data_files(tmp_path)
    row_counts = defaultdict(list)
    for name in files_after:
        row_counts[Path(name).parent].append(pq.read_metadata(tmp_path / name).num_rows)
    assert all(
        max(counts) <= 10 and len(counts) == math.ceil(sum(counts) / 10)
        for counts in row_counts.values()
    )
    assert Counter(name.split("/")[0] for name in files_before & files_after) == {
        "state=compact": 2
    }
    compaction.compact(table, 10)
    assert list_data_files(tmp_path) == files_after


def test_silver_compaction_preserves_partition_totals(spark, tables):
    report = compaction.query_silver_compaction(
        spark, str(tables), rows_per_file=200
    ).toArrow()
    expected = run_sql(
        tables,
        """SELECT nullif(uf, ''), data_obtencao_anp, count(*), count(DISTINCT cnpj),
            sum(tancagem_volume), count(DISTINCT epoch_us(processed_at) // 86400000000),
            ceil(count(*) / 200)::BIGINT
        FROM station_products GROUP BY 1, 2""",
    )
    assert_rows_equal(report.drop_columns("files_before"), expected)
    assert all(row["files_before"] >= row["load_days"] for row in report.to_pylist())


def test_missing_snapshots_are_forward_filled_idempotently_from_recent_source_rows(
    spark, tmp_path
):
    weeks = [date(2025, 10, 1) + timedelta(weeks=offset) for offset in range(8)]
    # AL downloads are missing for weeks 2 to 5, during which one of its stations appears under SP.
    observations = [(f"al{n}", "AL", week) for n in range(5) for week in (0, 1, 6, 7)]
    observations += [("sp", "SP", week) for week in range(8)] + [
        ("al0", "SP", 3),
        ("gone", "AL", 0),
    ]
    table = snapshot_repair.weekly_table(spark, str(tmp_path))
    rows = (
        {"cnpj": cnpj, "uf": uf, "data_obtencao_anp": weeks[week]}
        for cnpj, uf, week in observations
    )
    table.overwrite(make_df(spark, table.columns, rows))
    rounds_df = make_df(
        spark, schemas.WEEKLY_ROUNDS_SCHEMA, [(week, "full") for week in weeks]
    )
    states_df = make_df(spark, schemas.STATE_BOUNDS_SCHEMA, STATES)
    files_before = list_data_files(tmp_path)

    snapshot_repair.repair_lost_snapshots(table, rounds_df, states_df)
    expected = [(f"al{n}", gap, 1) for n in range(1, 5) for gap in (2, 3, 4)]
    expected += [("al0", 2, 1), ("gone", 2, 0), ("gone", 3, 0)]
    filled_df = (
        table.read().select("cnpj", "data_obtencao_anp", "carried_from").dropna()
    )
    assert_rows_equal(
        filled_df, [(cnpj, weeks[gap], weeks[source]) for cnpj, gap, source in expected]
    )
    files_after = list_data_files(tmp_path)
    assert files_before < files_after
    snapshot_repair.repair_lost_snapshots(table, rounds_df, states_df)
    assert list_data_files(tmp_path) == files_after


def test_curated_registry_applies_repairs_in_sequence(spark):
    def make_station(
        cnpj: str, latitude: str | None, longitude: str | None, **overrides
    ) -> dict:
        defaults = {
            "uf": "AL",
            "municipio": "MACEIÓ",
            "cep": "57000000",
            "tancagem_volume": 2000.0,
        }
        return (
            defaults
            | dict(
                zip(schemas.RAW_COORDINATE_COLUMNS, (latitude, longitude)), cnpj=cnpj
            )
            | overrides
        )

    rows = [
        make_station(
            "11.222.333/0001-81", "-09:15:00", "-35:15:00", unidade_medida_tancagem="L"
        ),
        make_station("swapped", "-35:45:00", "-09:15:00"),
        make_station("elsewhere", "-30:00:00", "-51:00:00"),
        make_station("misfiled", "09:15:00", "-35:30:00", uf="SP", municipio="MACEIO"),
        make_station("unknown", None, None, uf="", cep=None),
    ]
    curated_df = curation.curated_registry(
        make_silver_df(spark, rows), make_df(spark, schemas.STATE_BOUNDS_SCHEMA, STATES)
    )
    assert_rows_equal(
        curated_df.drop("cnpj", "bairro", "distribuidora"),
        [
            ("11222333000181", "AL", "MACEIÓ", JAN, -9.25, -35.25, "inside", 2.0),
            (None, "AL", "MACEIÓ", JAN, -9.25, -35.75, "swapped", None),
            (None, "AL", "MACEIÓ", JAN, -9.25, -35.5, "municipio", None),
            (None, "AL", "MACEIÓ", JAN, -9.25, -35.5, "sign_flipped", None),
            (None, None, "MACEIÓ", JAN, None, None, "none", None),
        ],
    )
