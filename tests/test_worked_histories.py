"""Tests on a small synthetic station history with hand-computed expected results."""

from datetime import date

import pytest

from forecourt.history import brand_moves, monthly_trends, station_changes
from forecourt.market import competition
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_rows_equal,
    make_silver_df,
    run_reference_sql,
    collect_tuples,
)

COLUMNS = (
    "cnpj data_obtencao_anp produto_nome tancagem_volume uf municipio distribuidora status_sigaf"
).split()
# Within a station snapshot, empty fuel names sort first and nulls last. The first row supplies the
# attributes, so "a" resolves to AL with BETA and "b" to AL with ALFA, regardless of other rows.
ROWS = [
    ("a", JAN, "GNV", 10.0, "AL", "MACEIÓ", "ALFA", None),
    ("a", FEB, "GNV", 15.0, "AL", "MACEIÓ", "ALFA", "CLOSED"),
    ("a", APR, None, 1.0, "PE", "RECIFE", "GAMA", None),
    ("a", APR, "", 2.0, "AL", "MACEIÓ", "BETA", " "),
    ("a", APR, "ETANOL", 4.0, "SP", "SANTOS", "GAMA", None),
    ("b", FEB, None, 8.0, "PE", "RECIFE", "GAMA", None),
    ("b", FEB, "GNV", 16.0, "AL", "MACEIÓ", "ALFA", "SEALED"),
    ("c", MAR, None, 32.0, None, "PENEDO", "ALFA", None),
    ("d", MAR, "GNV", 64.0, "AL", "MACEIÓ", "BANDEIRA BRANCA", None),
    ("e", APR, "GNV", None, "AL", "MACEIÓ", "ALFA", None),
    ("f", APR, "GNV", None, "AL", "PENEDO", "ALFA", None),
    (None, JAN, "GNV", 128.0, "RS", "OSÓRIO", "ALFA", None),
]


def month(number: int) -> date:
    return date(2025, number, 1)


@pytest.fixture(scope="module")
def silver(spark):
    return make_silver_df(spark, (dict(zip(COLUMNS, row)) for row in ROWS))


def test_station_base_growth(silver):
    by_state = {
        "AL": [(1, 0, 1, 1), (1, 1, 2, 2), (1, 1, 2, 3), (2, 3, 3, 5)],
        None: [(0, 0, 0, 0), (0, 0, 0, 0), (1, 1, 1, 1), (0, 0, 0, 1)],
    }
    expected = [
        (uf, month(n), *row) for uf in by_state for n, row in enumerate(by_state[uf], 1)
    ]
    assert_rows_equal(monthly_trends.station_base_growth(silver), expected)


def test_station_base_growth_reference_sql_is_deterministic(odd):
    assert (
        len(
            {
                tuple(collect_tuples(run_reference_sql(odd, "station_base_growth")))
                for _ in range(40)
            }
        )
        == 1
    )


def test_station_history(silver):
    versions_df = station_changes.station_history(silver).filter("cnpj IN ('a', 'b')")
    assert_rows_equal(
        versions_df.drop("razao_social", "uf", "municipio", "classe_posto"),
        [
            ("a", 1, "ALFA", JAN, APR, 2),
            ("a", 2, "BETA", APR, None, 1),
            ("b", 1, "ALFA", FEB, None, 1),
        ],
    )


def test_interdiction_periods(silver):
    assert_rows_equal(
        station_changes.interdiction_periods(silver),
        [
            ("a", FEB, FEB, APR, 1, "CLOSED", 15.0),
            ("b", FEB, FEB, None, 1, "SEALED", 24.0),
        ],
    )


def test_product_changes(silver):
    assert_rows_equal(
        station_changes.product_changes(silver).drop("old_nozzles", "new_nozzles"),
        [
            ("a", FEB, "GNV", JAN, "changed", 10.0, 15.0),
            ("a", APR, "GNV", FEB, "removed", 15.0, None),
            ("a", APR, "", FEB, "added", None, 2.0),
            ("a", APR, "ETANOL", FEB, "added", None, 4.0),
        ],
    )


def test_brand_switch_flows(silver):
    assert_rows_equal(
        brand_moves.brand_switch_flows(silver), [(month(4), "ALFA", "BETA", 1, 1, 7.0)]
    )


def test_market_concentration(silver):
    assert_rows_equal(
        competition.market_concentration(silver),
        [
            ("AL", "MACEIÓ", 4, 3, 50.0, 3750.0),
            ("AL", "PENEDO", 1, 1, 100.0, 10_000.0),
            (None, "PENEDO", 1, 1, 100.0, 10_000.0),
        ],
    )


def test_distributor_overlap(silver):
    assert_rows_equal(
        competition.distributor_overlap(silver), [("ALFA", "BETA", 2, 1, 1, 0.5)]
    )
