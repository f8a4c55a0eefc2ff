"""Test that an upsert identifies unchanged rows without shuffling the full target rows."""

from forecourt.operators.keyed import null_safe_join, colocated_left_join
from forecourt.plans.silver_loads import import_silver, merge_into_silver, silver_table
from tests import wide_rows
from tests.support import assert_rows_equal, make_df, settings, measure_shuffle_bytes


def test_upsert_limits_shuffle_when_keys_exceed_broadcast_threshold(spark, tmp_path):
    path = str(tmp_path)
    updates_df = wide_rows.records(spark, 100)
    import_silver(wide_rows.products(spark), path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: merge_into_silver(updates_df, path)
        )
    assert shuffle_bytes / wide_rows.TOTAL_TEXT_BYTES < 3
    expected = [
        (str(station), str(fuel), 2.0 if station < 100 else 1.0)
        for station in range(wide_rows.STATIONS)
        for fuel in range(wide_rows.FUELS)
    ]
    merged_df = silver_table(spark, path).read()
    assert_rows_equal(
        merged_df.select("cnpj", "produto_nome", "tancagem_volume"), expected
    )


def test_colocated_left_join_matches_null_safe_left_join(spark):
    key_schema = {"a": "string", "b": "int"}
    left_rows = [("x", 1, 1), ("x", 1, 2), ("x", 2, 3), (None, None, 4), ("y", None, 5)]
    right_rows = [("x", 1, 6), ("x", 1, None), (None, None, 7), ("z", 1, 8)]
    left_df = make_df(spark, key_schema | {"left": "int"}, left_rows)
    right_df = make_df(spark, key_schema | {"right": "int"}, right_rows)
    joined_df = colocated_left_join(left_df, right_df, list(key_schema), ["a"])
    assert_rows_equal(
        joined_df, null_safe_join(left_df, right_df, list(key_schema), "left")
    )
