"""Jobs that write gold: full rebuilds, and an incremental refresh after merges into silver."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, nullif

from forecourt.layers import gold
from forecourt.operators.keyed import null_safe_join
from forecourt.plans.silver_loads import (
    merge_into_silver,
    silver_change_log,
    silver_table,
    create_silver_working_copy,
)
from forecourt.schemas import CITY_KEY, SILVER_SCHEMA, SNAPSHOT_DATE
from forecourt.sources.merge import replace_groups
from forecourt.sources.parquet_table import ParquetTable, create_empty_df
from forecourt.sources.storage import (
    Folder,
    cached,
    materialize,
    release_materialized,
    scratch_path,
)
from forecourt.sources.tables import read_table, table_path


class EmptySilverError(RuntimeError):
    """Silver has no rows, so a rebuild would wipe out gold."""


@dataclass(frozen=True)
class GoldTable:
    """A gold table definition: its builder, keys, partitioning and headline metric columns."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    stations: str | None = None
    capacity: str | None = None

    def target(self, df: DataFrame, gold_root: str) -> ParquetTable:
        """Return the target table, taking its schema from `df`, the output of `build`."""
        path = f"{gold_root}/{self.name}"
        return ParquetTable(df.sparkSession, path, dict(df.dtypes), self.partition_by)

    def stored(self, spark: SparkSession, gold_root: str) -> ParquetTable:
        """Return the stored table, deriving its schema without any input data."""
        return self.target(self.build(create_empty_df(spark, SILVER_SCHEMA)), gold_root)


# The dashboards depend on these table names.
PROFILE = GoldTable(
    "tb_gold_posto",
    gold.station_profile,
    keys=("cnpj", *CITY_KEY, "distribuidora_principal"),
    partition_by=("uf",),
    capacity="tancagem_total_posto",
)
CAPACITY = GoldTable(
    "tb_gold_capacidade_produto",
    gold.product_capacity,
    keys=(*CITY_KEY, "produto_nome"),
    partition_by=("uf",),
    stations="qtd_postos",
    capacity="capacidade_estatica_total",
)
FOOTPRINT = GoldTable(
    "tb_gold_distribuidora",
    gold.distributor_footprint,
    keys=(*CITY_KEY, "distribuidora"),
    partition_by=("uf",),
    stations="qtd_postos",
    capacity="capacidade_total",
)
GEO_QUALITY = GoldTable(
    "tb_gold_geo_qualidade", gold.geo_quality, CITY_KEY, stations="total_postos"
)
TREND = GoldTable(
    "tb_gold_temporal",
    gold.snapshot_trend,
    keys=(SNAPSHOT_DATE,),
    stations="qtd_postos",
    capacity="capacidade_total",
)
GEOGRAPHY = GoldTable(
    "geografia_postos",
    gold.station_geography,
    keys=(
        "cnpj",
        "razao_social",
        *CITY_KEY,
        "distribuidora",
        "latitude_anp4c",
        "longitude_anp4c",
    ),
    capacity="tancagem_total_posto",
)
MARKET = GoldTable(
    "mercado_distribuidoras",
    gold.distributor_market,
    keys=(*CITY_KEY, "distribuidora", "produto_nome"),
    stations="qtd_postos",
    capacity="capacidade_estatica_total",
)
DASHBOARD_TABLES = (PROFILE, CAPACITY, FOOTPRINT, GEO_QUALITY, TREND)
ALL_TABLES = (*DASHBOARD_TABLES, GEOGRAPHY, MARKET)

StoredGold = dict[GoldTable, ParquetTable]


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read partitioned or unpartitioned silver for a gold job, converting an empty `uf` to null."""
    return (
        _require_silver_table(spark, silver_path)
        .read()
        .withColumn("uf", nullif("uf", lit("")))
    )


def _require_silver_table(spark: SparkSession, silver_path: str) -> ParquetTable:
    if not Folder(spark, silver_path).exists():
        raise EmptySilverError(f"There is no silver table at {silver_path}.")
    return silver_table(spark, silver_path)


def require_rows(silver: DataFrame) -> DataFrame:
    """Return `silver`, or raise `EmptySilverError` if it has no rows."""
    if silver.isEmpty():
        raise EmptySilverError("Silver has no rows; gold was left as it was.")
    return silver


def silver_to_gold(spark: SparkSession, silver_path: str, gold_root: str) -> StoredGold:
    """Rebuild the five dashboard tables, or raise `EmptySilverError` if silver is empty."""
    silver = require_rows(read_silver(spark, silver_path))
    # Colocate each station's fuels again so every table can partially aggregate before its shuffle.
    with cached(
        gold.aggregate_across_dates(gold.repartition_by_station(silver)).repartition(
            "cnpj"
        )
    ) as aggregated:
        inputs = [
            (table, aggregated) for table in (PROFILE, CAPACITY, FOOTPRINT, GEO_QUALITY)
        ]
        return _rebuild_tables([*inputs, (TREND, silver)], gold_root)


def silver_to_market_gold(
    spark: SparkSession, silver_path: str, gold_root: str
) -> StoredGold:
    """Rebuild the station geography and distributor market tables."""
    with cached(gold.repartition_by_station(read_silver(spark, silver_path))) as silver:
        return _rebuild_tables([(GEOGRAPHY, silver), (MARKET, silver)], gold_root)


def rebuild_table(
    spark: SparkSession, table: GoldTable, silver_path: str, gold_root: str
) -> StoredGold:
    """Rebuild a single table, or raise `EmptySilverError` if silver is empty."""
    return _rebuild_tables(
        [(table, require_rows(read_silver(spark, silver_path)))], gold_root
    )


def refresh_capacity(
    spark: SparkSession, silver_path: str, gold_root: str
) -> ParquetTable:
    """Refresh the capacity table from silver, incrementally where possible.

    After merges, only groups with an added, removed or updated silver row are recomputed, reading
    just their state partitions. The first run, or any other kind of load, triggers a full rebuild.
    """
    change_log = silver_change_log(spark, silver_path)
    epoch = change_log.epoch()
    entries = change_log.entries()
    source = _require_silver_table(spark, silver_path)
    target = CAPACITY.stored(spark, gold_root)
    processed = target.notes(f"refreshed-{epoch}").names()
    pending = entries - processed
    if "built" not in processed:
        silver = read_silver(spark, silver_path)
        target.overwrite(
            CAPACITY.build(require_rows(silver) if target.exists() else silver)
        )
    elif pending:
        keys = list(CAPACITY.keys)
        changes = change_log.read(pending)
        preimages = changes.filter("action = 'updated'").select("previous.*")
        affected_groups = materialize(
            changes.select(keys).union(preimages.select(keys)).distinct()
        )
        state_rows = source.read_partitions(affected_groups.select("uf"))
        replace_groups(
            target,
            affected_groups,
            CAPACITY.build(null_safe_join(state_rows, affected_groups, keys, "semi")),
        )
        release_materialized(affected_groups)
    checkpoint = target.notes(f"refreshed-{epoch}")
    for name in ("built", *pending):
        checkpoint.mark(name)
    return target


def select_headline_metrics(table: GoldTable, df: DataFrame) -> DataFrame:
    """Project any gold table onto a common schema: key columns, `stations` and `capacity`."""
    keys = ("cnpj", *CITY_KEY, "produto_nome", "distribuidora", SNAPSHOT_DATE)
    return df.selectExpr(
        *(
            key if key in df.columns else f"CAST(NULL AS {SILVER_SCHEMA[key]}) AS {key}"
            for key in keys
        ),
        f"CAST({table.stations or 'NULL'} AS bigint) AS stations",
        f"CAST({table.capacity or 'NULL'} AS double) AS capacity",
    )


def union_with_label(label_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as column `label_col`."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)


def _rebuild_tables(
    inputs: Sequence[tuple[GoldTable, DataFrame]], gold_root: str
) -> StoredGold:
    """Overwrite the tables concurrently, so straggler tasks do not leave the cluster idle."""

    def write(table: GoldTable, source: DataFrame) -> ParquetTable:
        df = table.build(source)
        target = table.target(df, gold_root)
        target.overwrite(df)
        return target

    with ThreadPoolExecutor(len(inputs)) as pool:
        futures = {
            table: pool.submit(
                inheritable_thread_target(source.sparkSession)(write), table, source
            )
            for table, source in inputs
        }
    return {table: future.result() for table, future in futures.items()}


def query_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from a partitioned copy of silver, and return every row's headline metrics."""
    gold_tables = silver_to_gold(
        spark, create_silver_working_copy(spark, data_dir), scratch_path(spark, "gold")
    )
    metrics = {
        table.name: select_headline_metrics(table, target.read())
        for table, target in gold_tables.items()
    }
    return union_with_label("table_name", metrics)


def query_silver_to_gold_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the geography and market tables, and return their totals per state."""
    silver_path = table_path(data_dir, "station_products")
    gold_tables = silver_to_market_gold(spark, silver_path, scratch_path(spark, "gold"))
    mapped_count_sql = "count(latitude_mapa, longitude_mapa)"
    totals = {
        table.name: target.read()
        .groupBy("uf")
        .agg(
            count("*").alias("row_count"),
            expr(mapped_count_sql if table is GEOGRAPHY else "NULL").alias(
                "mapped_rows"
            ),
            (F.sum(table.stations) if table.stations else lit(None)).alias(
                "station_sum"
            ),
            F.sum(table.capacity).alias("capacity"),
        )
        for table, target in gold_tables.items()
    }
    return union_with_label("table_name", totals)


def query_gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the capacity table, merge `station_records` into a copy of silver, and refresh."""
    silver_path = create_silver_working_copy(spark, data_dir)
    gold_root = scratch_path(spark, "gold")
    refresh_capacity(spark, silver_path, gold_root)
    merge_into_silver(read_table(spark, data_dir, "station_records"), silver_path)
    return refresh_capacity(spark, silver_path, gold_root).read()
