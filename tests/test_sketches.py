"""Test that sketch estimates stay within error bounds, even when inputs exceed sketch capacity."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.sketches import distributions, station_sets
from tests.brute_force import group_rows
from tests.support import (
    FEB,
    JAN,
    assert_rows_equal,
    collect_dicts,
    run_sql,
    write_table,
)


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write synthetic rows for 100,000 stations in one state, with Zipf-distributed positions."""
    data_dir = tmp_path_factory.mktemp("crowded")
    rng = np.random.default_rng(1)
    rows = [
        {
            "cnpj": str(index % 100_000),
            "uf": "SP",
            "data_obtencao_anp": JAN if index < 80_000 else FEB,
            "tancagem_volume": rng.lognormal(),
            "latitude_anp4c_original": str(rng.zipf(1.1)),
            "longitude_anp4c_original": "",
        }
        for index in range(150_000)
    ]
    for part in range(4):
        write_table(data_dir, "station_products", rows[part::4])
    return data_dir


@pytest.fixture(scope="module", params=["large_sample", "odd", "crowded"])
def tables(request):
    return request.getfixturevalue(request.param)


def exact(tables, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(tables, sql).to_pylist()]


def test_station_counts(spark, tables):
    sql = """
        SELECT ['brand', 'state', NULL, 'all'][grouping(uf, distribuidora) + 1], uf, distribuidora,
            count(*), count(DISTINCT cnpj)
        FROM station_products WHERE cnpj IS NOT NULL GROUP BY ROLLUP (uf, distribuidora)
    """
    expected = {tuple(key): station_count for *key, station_count in exact(tables, sql)}
    rows = station_sets.query_approx_station_counts(spark, str(tables)).collect()
    estimates = {tuple(key): station_count for *key, station_count in rows}
    assert len(rows) == len(expected)
    assert estimates == pytest.approx(expected, rel=0.03, abs=1)


def test_storing_summaries_for_same_date_is_idempotent(spark, odd, tmp_path):
    silver_df = spark.read.parquet(f"{odd}/station_products.parquet")
    initial_counts = station_sets.estimate_station_counts(
        station_sets.store_station_summaries(silver_df, str(tmp_path))
    ).collect()
    rerun_summaries_df = station_sets.store_station_summaries(
        silver_df.filter(col("data_obtencao_anp") == JAN), str(tmp_path)
    )
    assert_rows_equal(
        station_sets.estimate_station_counts(rerun_summaries_df), initial_counts
    )


def test_station_turnover(spark, tables):
    sql = """
        SELECT uf, date_trunc('month', data_obtencao_anp)::DATE, list(DISTINCT cnpj)
        FROM station_products WHERE cnpj IS NOT NULL AND data_obtencao_anp IS NOT NULL GROUP BY ALL
    """
    ids_by_state_month = {
        (uf, month): set(ids) for uf, month, ids in exact(tables, sql)
    }
    rows = collect_dicts(station_sets.query_approx_station_turnover(spark, str(tables)))
    estimates = group_rows(rows, "uf", "month_start")
    for (uf, month), current_ids in ids_by_state_month.items():
        if previous_ids := ids_by_state_month.get(
            (uf, (month - timedelta(days=1)).replace(day=1))
        ):
            (row,) = estimates.pop((uf, month))
            expected = (
                len(previous_ids & current_ids),
                len(current_ids - previous_ids),
                len(previous_ids - current_ids),
            )
            tolerance = 0.03 * len(previous_ids | current_ids)
            assert (row["stayed"], row["appeared"], row["dropped"]) == pytest.approx(
                expected, abs=tolerance
            )
    assert rows and not estimates


def test_capacity_quantiles(spark, tables):
    sql = """
        SELECT uf, produto_nome, list(tancagem_volume)
        FROM station_products WHERE isfinite(tancagem_volume) GROUP BY ALL
    """
    volumes_by_group = {
        (uf, fuel): np.array(volumes) for uf, fuel, volumes in exact(tables, sql)
    }
    rows = distributions.query_approx_capacity_quantiles(spark, str(tables)).collect()
    for uf, fuel, count, *estimates in rows:
        volumes = volumes_by_group.pop((uf, fuel))
        assert count == len(volumes) and estimates == sorted(estimates)
        for probability, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in volumes
            assert (volumes < estimate).sum() <= (probability + 0.002) * count + 1
            assert (volumes <= estimate).sum() >= (probability - 0.002) * count - 1
    assert not volumes_by_group


def test_placeholder_positions(spark, tables):
    sql = (
        "SELECT latitude_anp4c_original, longitude_anp4c_original FROM station_products"
    )
    exact_counts = Counter(coord for coord in exact(tables, sql) if None not in coord)
    rows = distributions.query_approx_placeholder_positions(
        spark, str(tables)
    ).collect()
    estimates = {tuple(coord): count for *coord, count in rows}
    tolerance = exact_counts.total() / 4000
    assert len(estimates) == len(rows)
    assert {
        coord for coord, count in exact_counts.items() if count >= 2 * tolerance
    } <= estimates.keys()
    for coord, estimate in estimates.items():
        assert (
            exact_counts[coord] >= tolerance
            and abs(estimate - exact_counts[coord]) <= tolerance
        )
