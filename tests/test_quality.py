"""Test that the silver and gold data quality checks detect injected errors."""

import pytest

from forecourt import schemas
from forecourt.cli import main
from forecourt.plans.silver_loads import merge_into_silver
from forecourt.quality.capacity_checks import capacity_spikes
from forecourt.quality.identity_checks import find_name_variants
from forecourt.quality.load_checks import check_load_volumes
from forecourt.quality.record_checks import validate_records
from forecourt.sources.tables import read_table
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    assert_rows_equal,
    make_df,
    record,
    make_silver_df,
)


@pytest.mark.parametrize(
    ("sizes", "findings"),
    [
        ({"AL": [1000, 100, 1000, 90]}, [(FEB, "AL", "partial")]),
        (
            {"SP": [900, 450, 900, 90], "AL": [100, 99, 101, 10]},
            [(FEB, "SP", "partial")],
        ),
        (
            {"SP": [900, 600, 900, 90], "AL": [100, 70, 2, 10], "PE": [50, 50, 0, 5]},
            [(FEB, "SP", "partial"), (FEB, "AL", "partial")]
            + [(MAR, "AL", "lost"), (MAR, "PE", "lost")],
        ),
        (
            {"SP": [0, 900, 900, 90], "AL": [0, 1, 1, 0]},
            [(JAN, "SP", "lost"), (JAN, "AL", "lost")],
        ),
    ],
    ids=["lone state", "dominant state", "most states", "whole round"],
)
def test_distinguishes_incomplete_loads_from_small_rounds(spark, sizes, findings):
    calendar = {JAN: "full", FEB: "full", MAR: "full", APR: "highway"}
    rows = (
        {"cnpj": f"{uf}{index}", "uf": uf, "data_obtencao_anp": day}
        for uf, round_sizes in sizes.items()
        for day, size in zip(calendar, round_sizes)
        for index in range(size)
    )
    rounds_df = make_df(spark, schemas.WEEKLY_ROUNDS_SCHEMA, calendar.items())
    states_df = make_df(spark, {"uf": "string"}, zip([*sizes, "never any"]))
    flagged_df = check_load_volumes(
        make_silver_df(spark, rows), rounds_df, states_df
    ).filter("verdict <> 'usual'")
    assert_rows_equal(flagged_df.select("data_obtencao_anp", "uf", "verdict"), findings)


def test_capacity_spikes_ignore_rebuilt_tanks_and_unit_changes(spark):
    readings_by_cnpj = {
        "mistyped": [(15.0, "M3"), (15_000.0, "M3"), (15.0, "M³")],
        "in litres": [(15.0, "M3"), (15_000.0, "L"), (15.0, "M3")],
        "rebuilt": [(15.0, "M3"), (200.0, "M3"), (200.0, "M3")],
    }
    rows = (
        {
            "cnpj": cnpj,
            "data_obtencao_anp": day,
            "tancagem_volume": volume,
            "unidade_medida_tancagem": unit,
        }
        for cnpj, readings in readings_by_cnpj.items()
        for day, (volume, unit) in zip((JAN, FEB, MAR), readings)
    )
    assert_rows_equal(
        capacity_spikes(make_silver_df(spark, rows)),
        [("mistyped", "GNV", FEB, 15_000.0, 15.0)],
    )


def test_most_frequent_spelling_is_canonical(spark):
    names = ["ÔMEGA SUL", "ÔMEGA SUL", "OMEGA  SUL", "OMEGA NORTE", None]
    silver_df = make_silver_df(
        spark, ({"cnpj": str(n), "distribuidora": name} for n, name in enumerate(names))
    )
    assert_rows_equal(
        find_name_variants(silver_df, "distribuidora").select(
            "distribuidora", "canonical"
        ),
        [
            ("ÔMEGA SUL", "ÔMEGA SUL"),
            ("OMEGA  SUL", "ÔMEGA SUL"),
            ("OMEGA NORTE", "OMEGA NORTE"),
        ],
    )


def test_each_record_is_written_unchanged_to_exactly_one_table(spark, odd, tmp_path):
    records_df = read_table(spark, str(odd), "station_records")
    result = validate_records(
        records_df, read_table(spark, str(odd), "state_bounds"), str(tmp_path)
    )
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/verdict={name}") for name in result._fields
    )
    assert accepted_df.count() == result.accepted.count() > 0
    assert quarantined_df.count() == result.quarantined.count() > 0
    assert accepted_df.filter("size(broken_rules) > 0").isEmpty()
    assert quarantined_df.filter("size(broken_rules) = 0").isEmpty()
    assert_rows_equal(
        quarantined_df.unionByName(accepted_df).select(records_df.columns),
        records_df.distinct(),
    )


@pytest.mark.parametrize(
    ("change", "stale"),
    [
        (
            {"cnpj": "b"},
            "distribuidora, tb_gold_geo_qualidade, tb_gold_posto, tb_gold_temporal",
        ),
        ({"uf": "SP"}, "distribuidora, tb_gold_geo_qualidade, tb_gold_posto"),
        ({"distribuidora": "BETA"}, "distribuidora, tb_gold_posto"),
    ],
    ids=["new station", "other state", "other brand"],
)
def test_check_gold_reports_stale_tables(spark, tmp_path, change, stale):
    def merge_record(row: dict) -> None:
        merge_into_silver(
            make_df(spark, schemas.STATION_RECORDS_SCHEMA, [row]), f"{tmp_path}/silver"
        )

    def run_cli(command: str) -> None:
        main([command, "--lake", str(tmp_path)])

    merge_record(record("a"))
    run_cli("build-gold")
    run_cli("check-gold")
    merge_record(record("a", hour=11) | change)
    run_cli("refresh-capacity")
    with pytest.raises(SystemExit) as exc_info:
        run_cli("check-gold")
    reported_tables = exc_info.value.code.partition(": ")[2]
    assert (
        reported_tables == f"geografia_postos, mercado_distribuidoras, tb_gold_{stale}"
    )
