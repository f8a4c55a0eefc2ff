"""Test that repartitioning and compaction preserve wide rows and bound task and shuffle sizes."""

from pyspark.sql.functions import count_distinct, spark_partition_id

from forecourt.operators.regroup import repartition_by_group
from forecourt.plans import compaction
from forecourt.plans.silver_loads import silver_change_log
from forecourt.sources.tables import read_table
from tests import wide_rows
from tests.support import assert_rows_equal, list_data_files, measure_shuffle_bytes


def test_repartition_by_group_preserves_rows(spark, odd):
    silver_df = read_table(spark, str(odd), "station_products")
    assert_rows_equal(
        repartition_by_group(silver_df, ["uf"], ["cnpj"], rows_per_task=200), silver_df
    )


def test_repartition_by_group_splits_only_large_groups(spark):
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id < 6000, NULL, id % 30) AS key"
    )
    repartitioned_df = repartition_by_group(
        skewed_df, ["key"], ["id"], rows_per_task=1000
    )
    repartitioned_df = repartitioned_df.withColumn("task", spark_partition_id())
    partitions_per_key = dict(
        repartitioned_df.groupBy("key").agg(count_distinct("task")).collect()
    )
    assert partitions_per_key == {None: 6} | dict.fromkeys(range(30), 1)
    assert (
        max(size for _, size in repartitioned_df.groupBy("task").count().collect())
        < 1200
    )


def test_compaction_shuffles_station_text_once_per_write(spark, tmp_path):
    table = silver_change_log(spark, str(tmp_path)).table

    def import_and_compact() -> None:
        compaction.import_by_load_day(wide_rows.products(spark), table)
        compaction.compact(table)

    assert (
        0
        < measure_shuffle_bytes(spark, import_and_compact)
        < 2 * wide_rows.TOTAL_TEXT_BYTES
    )
    assert table.read().count() == wide_rows.STATIONS * wide_rows.FUELS
    assert len(list_data_files(tmp_path)) == 1
