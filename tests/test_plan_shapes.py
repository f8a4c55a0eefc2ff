"""Test the physical plan properties needed to scale to large inputs."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from forecourt.layers.pages import plan_pages
from forecourt.market import competition
from forecourt.operators.keyed import first_per_key, join_in_blocks, null_safe_join
from forecourt.quality.identity_checks import find_duplicate_station_candidates
from forecourt.registry import find_queries
from tests.support import JAN, make_df, get_physical_plan, settings, make_silver_df

QUERIES = find_queries()
EXPECTED_SHUFFLE_COUNTS = {
    "page_manifest": 1,
    "flatten_rename": 1,
    "dedup_snapshots": 1,
    "geo_enrich": 0,
    "station_profile": 2,
    "product_capacity": 2,
    "distributor_footprint": 2,
    "geo_quality": 3,
    "snapshot_trend": 2,
    "station_geography": 1,
    "distributor_market": 2,
    "current_registry": 2,
    "station_history": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_layer_plans_are_jvm_only_with_single_scan(spark, odd, name):
    plan = get_physical_plan(QUERIES[name](spark, str(odd)))
    assert not re.search("Python|Pandas|Arrow|Join|Cartesian|SinglePartition", plan)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]


def test_scan_prunes_unused_columns(spark, odd):
    plan = get_physical_plan(QUERIES["state_capacity"](spark, str(odd)))
    assert "ReadSchema: struct<cnpj:string,uf:string,tancagem_volume:double>" in plan


def test_partially_deduplicates_before_shuffle(spark):
    duplicates_df = spark.range(100).withColumn("key", col("id") % 3)
    pre_shuffle_plan = get_physical_plan(
        first_per_key(duplicates_df, ["key"], "id")
    ).partition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_to_own_aggregate_splits_skewed_partition(spark, how):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.shuffle.partitions": 64,
    }
    with settings(spark, skew_join_conf):
        skewed_df = spark.range(90_000, numPartitions=8).withColumn(
            "key", expr("if(id % 3 = 0, NULL, id)")
        )
        joined_df = null_safe_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], how
        )
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture
def no_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def assert_no_task_skew(df, expected_count: int) -> None:
    """Assert the row count and that no partition exceeds twice its share of an even 8-way split."""
    partition_counts = Counter(dict(df.groupBy(spark_partition_id()).count().collect()))
    assert partition_counts.total() == expected_count
    assert max(partition_counts.values()) <= 2 * expected_count / 8


def test_candidate_pairs_for_single_address_have_no_task_skew(spark, no_broadcast):
    address = {
        "uf": "AL",
        "municipio": "MACEIÓ",
        "cep": "57000000",
        "endereco": "RUA DO SOL, 1",
    }
    silver_df = make_silver_df(spark, (address | {"cnpj": str(n)} for n in range(3000)))
    assert_no_task_skew(find_duplicate_station_candidates(silver_df), 3000 * 2999 // 2)


def test_brand_pairs_for_single_city_have_no_task_skew(
    spark, no_broadcast, monkeypatch
):
    join_results = []

    def spy_join_in_blocks(*args):
        join_results.append(join_in_blocks(*args))
        return join_results[-1]

    monkeypatch.setattr(competition, "join_in_blocks", spy_join_in_blocks)
    city = {"uf": "AL", "municipio": "MACEIÓ"}
    rows = (city | {"cnpj": str(n), "distribuidora": str(n)} for n in range(2000))
    competition.distributor_overlap(make_silver_df(spark, rows))
    assert_no_task_skew(join_results[0], 2000 * 2000)


def test_pages_for_single_large_run_have_no_task_skew(spark):
    columns = {
        "run_id": "bigint",
        "uf": "string",
        "ingestion_date": "date",
        "basis": "string",
    }
    run_df = make_df(
        spark, columns | {"pages": "bigint"}, [(1, "AL", JAN, "pages", 5_000_000)]
    )
    assert_no_task_skew(plan_pages(run_df), 5_000_000)
