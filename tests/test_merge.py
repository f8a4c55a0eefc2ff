"""Test overwrite failure safety and the storage and cleanup of materialized intermediate tables."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import expr
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import (
    materialize,
    release_materialized,
    shared_root,
    tidy,
)
from tests.support import (
    FEB,
    JAN,
    assert_rows_equal,
    make_df,
)

COLUMNS = {"id": "string", "state": "string", "day": "date", "version": "int"}
MERGE_KEY = ["id", "day"]
SPECIAL_CHARS_STATE = "a/b='%20 ç"
TARGET_ROWS = [
    ("stays", "AL", JAN, 2),
    ("corrected", "AL", JAN, 1),
    ("moves", SPECIAL_CHARS_STATE, JAN, 1),
    ("untouched", "SP", JAN, 1),
    (None, None, None, 1),
]
SOURCE_ROWS = [
    ("stays", "SP", JAN, 2),
    ("corrected", "AL", JAN, 2),
    ("moves", "AL", JAN, 2),
    ("new", "", FEB, 1),
    (None, "01", None, 2),
]
EXPECTED_ROWS = [
    ("stays", "AL", JAN, 2),
    ("corrected", "AL", JAN, 2),
    ("moves", "AL", JAN, 2),
    ("untouched", "SP", JAN, 1),
    ("new", None, FEB, 1),
    (None, "01", None, 2),
]


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), COLUMNS, ("state", "day"))
    table.overwrite(make_df(spark, COLUMNS, TARGET_ROWS))
    return table


@pytest.mark.parametrize("partition_by", [(), ("state", "day")])
def test_failed_overwrite_preserves_existing_rows(spark, tmp_path, partition_by):
    table = ParquetTable(spark, str(tmp_path), COLUMNS, partition_by)
    table.overwrite(make_df(spark, COLUMNS, TARGET_ROWS))
    table.notes("loaded").mark("yesterday")
    failing_expr = expr("if(id = 'new', raise_error('fails on purpose'), version)")
    source_df = make_df(spark, COLUMNS, SOURCE_ROWS).repartition(2)
    with pytest.raises(SparkRuntimeException, match="fails on purpose"):
        table.overwrite(
            source_df, derive=lambda df: df.withColumn("version", failing_expr)
        )
    assert_rows_equal(table.read(), TARGET_ROWS)
    assert table.notes("loaded").names() == {"yesterday"}

    table.overwrite(source_df)
    assert_rows_equal(table.read(), table.as_stored(source_df))
    assert not table.notes("loaded").names()


def test_materialize_writes_under_shared_root(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(3))
    data_dir = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(str(data_dir)))
    release_materialized(materialized_df)
    assert not data_dir.exists()


def test_cleanup_deletes_intermediates_and_keeps_input_and_result(spark):
    tracked_files = {}

    def track_file(name, df):
        tracked_files[name] = Path(df.inputFiles()[0].removeprefix("file:"))
        return df

    @tidy
    def double(df):
        return track_file("inner work", materialize(df)).selectExpr("2 * id AS id")

    @tidy
    def double_and_add(df, amount):
        return track_file(f"doubled for {amount}", double(df)).selectExpr(
            f"id + {amount} AS id"
        )

    input_df = track_file("input", materialize(spark.range(3)))
    assert_rows_equal(
        track_file("result", double_and_add(input_df, 1)), [(1,), (3,), (5,)]
    )
    with pytest.raises(AnalysisException):
        double_and_add(input_df, "no_such_column")
    assert len(tracked_files) == 5
    assert {name for name, file in tracked_files.items() if file.exists()} == {
        "input",
        "result",
    }
