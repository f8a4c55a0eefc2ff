"""End-to-end CLI tests, from recorded API responses to published views."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from forecourt.cli import main
from forecourt.plans import gold_loads
from forecourt.registry import find_queries
from forecourt.sources.lake import Lake
from tests.support import assert_rows_equal, list_data_files, run_reference_sql

SILVER_LOAD_COMMANDS = [
    [["backfill-silver", "--last-day", "2026-01-05"], ["backfill-silver"]],
    [["stream-silver", "--files-per-batch", "1"]],
    [["load-silver", "--day", "2026-01-05"], ["merge-silver", "--day", "2026-01-06"]],
]


@pytest.mark.parametrize(
    "commands", SILVER_LOAD_COMMANDS, ids=lambda commands: commands[-1][0]
)
def test_all_silver_load_modes_produce_same_gold(spark, odd, tmp_path, commands):
    lake = Lake(str(tmp_path))
    for command in (["download", "--replay", str(odd)], *commands, ["build-gold"]):
        main([*command, "--lake", lake.root])
    assert_rows_equal(
        gold_loads.PROFILE.stored(spark, lake.gold).read(),
        run_reference_sql(odd, "api_to_gold"),
    )


def test_maintenance_commands_run_on_populated_lake(spark, odd, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    for command in (
        ["run-all", "--replay", str(odd)],
        ["resume-download", "--replay", str(odd)],
        ["daily-refresh", "--database", database, "--state", "SP"],
    ):
        main([*command, "--lake", str(tmp_path)])
    expected = [
        row.values()
        for row in run_reference_sql(odd, "api_to_gold").to_pylist()
        if row["uf"] == "SP"
    ]
    assert_rows_equal(spark.table(f"{database}.vw_looker_postos_sp"), expected)


def test_reload_snapshot_writes_only_requested_date_partition(spark, odd, tmp_path):
    lake_args = ["--lake", str(tmp_path)]
    main(["download", "--replay", str(odd), *lake_args])
    main(
        [
            "reload-snapshot",
            "--day",
            "2026-01-05",
            "--snapshot",
            "2025-12-01",
            *lake_args,
        ]
    )
    date_partitions = {
        path.split("/")[1] for path in list_data_files(tmp_path / "silver")
    }
    assert date_partitions == {"data_obtencao_anp=2025-12-01"}


def test_query_writes_output_only_to_new_path(spark, odd, tmp_path):
    command = [
        "query",
        "state_capacity",
        "--data",
        str(odd),
        "--output",
        f"{tmp_path}/result",
    ]
    main(command)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        run_reference_sql(odd, "state_capacity"),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(find_queries())
    assert all(line.endswith(".") for line in lines)
