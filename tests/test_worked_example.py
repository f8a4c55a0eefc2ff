"""Trace seven bronze lines through silver and every gold table against hand-computed results.

The records are synthetic, and the last line is intentionally truncated.
"""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from forecourt import schemas
from forecourt.layers import gold
from forecourt.market.dashboard import market_share
from forecourt.plans.silver_loads import bronze_to_silver
from tests.support import assert_rows_equal, list_data_files, make_silver_df

FIRST = date(2025, 12, 1)
SECOND = date(2025, 12, 2)
DOWNLOADED = date(2025, 12, 31)


def line(cnpj: str, ingestion_time: str, *products: tuple, **fields) -> str:
    defaults = {
        "cnpj": cnpj,
        "uf": "AL",
        "municipio": "Maceió",
        "distribuidora": "alfa",
        "dataVinculacao": "01/12/2025",
        "dataObtencao": "01/12/2025",
        "latitude_ANP4C": "-09:30:00,0",
        "longitude_ANP4C": "-35:45:00,0",
        "estimativaAcuracia": "10",
        "ingestion_timestamp": f"2025-12-31T{ingestion_time}",
        "produtos": [
            dict(zip(("produto", "tancagem", "qtdeBicos"), item)) for item in products
        ],
    }
    return json.dumps(defaults | fields, ensure_ascii=False)


LATER_SNAPSHOT_FIELDS = {"dataObtencao": "02/12/2025", "distribuidora": "beta"}
MALFORMED_FIELDS = {
    "dataVinculacao": "31/02/2020",
    "latitude_ANP4C": "-09:30",
    "estimativaAcuracia": "12,5",
}
OTHER_LOCATION_FIELDS = {
    "uf": "pe",
    "municipio": "recife",
    "latitude_ANP4C": "-00:30:00",
    "longitude_ANP4C": "34:15:36,0",
    "estimativaAcuracia": None,
}
RAW_LINES = [
    line("001", "10:00:00", ("gasolina", 30, 4), ("etanol", 15, 2), uf=" al"),
    line("001", "11:00:00.123456", (" Gasolina ", 40, 6)),
    line(
        "001",
        "10:00:01",
        ("gasolina", 20, 2),
        estimativaAcuracia="12.7",
        **LATER_SNAPSHOT_FIELDS,
    ),
    line(
        "002", "10:00:02", ("gasolina", 10, 1), ("gasolina", 99, 9), **MALFORMED_FIELDS
    ),
    line("003", "10:00:03"),
    line(
        "004", "10:00:04", ("diesel",), **LATER_SNAPSHOT_FIELDS, **OTHER_LOCATION_FIELDS
    ),
    '{"cnpj":',
]


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    root = tmp_path_factory.mktemp("lake")
    for day, lines in {
        DOWNLOADED: RAW_LINES,
        SECOND: [line("999", "09:00:00", ("gnv",))],
    }.items():
        partition_dir = root / f"bronze/ingestion_date={day}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "records.json").write_text(
            "\r\n".join(lines), encoding="utf-8"
        )
    return root


@pytest.fixture(scope="module")
def silver(spark, lake):
    bronze_to_silver(spark, f"{lake}/bronze", SECOND, f"{lake}/silver")
    return bronze_to_silver(spark, f"{lake}/bronze", DOWNLOADED, f"{lake}/silver")


def test_silver_deduplicates_by_latest_download_then_first_entry(silver):
    assert silver.dtypes == list(schemas.SILVER_SCHEMA.items())
    assert silver.select("processed_at").dropna().distinct().count() == 1
    assert_rows_equal(
        silver.select(*schemas.SILVER_KEY, "tancagem_volume", "quantidade_bicos"),
        [
            ("001", "ETANOL", FIRST, 15.0, 2),
            ("001", "GASOLINA", FIRST, 40.0, 6),
            ("001", "GASOLINA", SECOND, 20.0, 2),
            ("002", "GASOLINA", FIRST, 10.0, 1),
            ("004", "DIESEL", SECOND, None, None),
        ],
    )


def test_silver_has_one_snappy_file_per_state_and_date(silver, lake):
    files = sorted(list_data_files(lake / "silver"))
    assert [name.rpartition("/")[0] for name in files] == [
        "uf=AL/data_obtencao_anp=2025-12-01",
        "uf=AL/data_obtencao_anp=2025-12-02",
        "uf=PE/data_obtencao_anp=2025-12-02",
    ]
    footer = pq.read_metadata(lake / "silver" / files[0])
    assert footer.row_group(0).column(0).compression == "SNAPPY"


def test_station_profile_takes_column_maxima_and_sums_across_dates(silver):
    expected = [
        ("001", -9.5, -35.75, "BETA", 75.0, 10, "ETANOL, GASOLINA", SECOND),
        ("002", None, -35.75, "ALFA", 10.0, 1, "GASOLINA", FIRST),
        ("004", -0.5, 34.26, "BETA", None, None, "DIESEL", SECOND),
    ]
    ignored_columns = ("razao_social", "uf", "municipio", "bairro", "classe_posto")
    assert_rows_equal(gold.station_profile(silver).drop(*ignored_columns), expected)


def test_product_capacity(silver):
    expected = [
        ("AL", "MACEIÓ", "ETANOL", 1, 15.0, 15.0),
        ("AL", "MACEIÓ", "GASOLINA", 2, 70.0, 35.0),
        ("PE", "RECIFE", "DIESEL", 1, None, None),
    ]
    assert_rows_equal(gold.product_capacity(silver), expected)


def test_distributor_footprint_divides_nozzles_by_stations(silver):
    expected = [
        ("ALFA", "AL", "MACEIÓ", 2, 65.0, 4.5, "ETANOL, GASOLINA"),
        ("BETA", "AL", "MACEIÓ", 1, 20.0, 2.0, "GASOLINA"),
        ("BETA", "PE", "RECIFE", 1, None, None, "DIESEL"),
    ]
    assert_rows_equal(gold.distributor_footprint(silver), expected)


def test_distributor_market_averages_nozzles_over_rows(silver):
    expected = [
        ("ALFA", "ETANOL", 1, 15.0, 2.0),
        ("ALFA", "GASOLINA", 2, 50.0, 3.5),
        ("BETA", "DIESEL", 1, None, None),
        ("BETA", "GASOLINA", 1, 20.0, 2.0),
    ]
    assert_rows_equal(gold.distributor_market(silver).drop(*schemas.CITY_KEY), expected)


def test_geo_quality(silver):
    expected = [
        ("AL", "MACEIÓ", 2, 1, 32 / 3, 50.0),
        ("PE", "RECIFE", 1, 1, None, 100.0),
    ]
    assert_rows_equal(gold.geo_quality(silver), expected)


def test_snapshot_trend(silver):
    assert_rows_equal(
        gold.snapshot_trend(silver), [(FIRST, 2, 65.0, 1), (SECOND, 2, 20.0, 0)]
    )


def test_station_geography_has_one_row_per_brand(silver):
    assert_rows_equal(
        gold.station_geography(silver).select(
            "cnpj", "distribuidora", "tancagem_total_posto"
        ),
        [
            ("001", "ALFA", 55.0),
            ("001", "BETA", 20.0),
            ("002", "ALFA", 10.0),
            ("004", "BETA", None),
        ],
    )


def test_ratios_are_zero_for_group_without_stations(spark):
    silver_df = make_silver_df(spark, [{"produto_nome": None, "tancagem_volume": 5.0}])
    assert_rows_equal(
        gold.product_capacity(silver_df), [(None, None, None, 0, 5.0, 0.0)]
    )
    assert_rows_equal(
        gold.distributor_footprint(silver_df), [(None, None, None, 0, 5.0, 0.0, "")]
    )
    assert_rows_equal(gold.geo_quality(silver_df), [(None, None, 0, 0, None, 0.0)])
    assert_rows_equal(market_share(silver_df), [(None, None, 0, 5.0, 0.0, 100.0)])
