"""Serving jobs: publish gold to the dashboard daily, and expose silver as a SQL table."""

import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from forecourt.functions.aggregates import station_count, total_capacity
from forecourt.plans import gold_loads
from forecourt.plans.gold_loads import GoldTable
from forecourt.schemas import SILVER_PARTITIONS, SNAPSHOT_DATE, STATION_PRODUCTS_SCHEMA
from forecourt.sources import catalog
from forecourt.sources.lake import Lake
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import scratch_path
from forecourt.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

DEFAULT_STATE = "AL"
DEFAULT_DATABASE = "forecourt"
# Seconds to wait before the single retry of a failed daily run.
RETRY_DELAY = 300.0

# The dashboard depends on these view names; each is suffixed with the state.
VIEWS = {
    gold_loads.PROFILE: "vw_looker_postos",
    gold_loads.CAPACITY: "vw_looker_capacidade",
    gold_loads.FOOTPRINT: "vw_looker_distribuidoras",
    gold_loads.GEO_QUALITY: "vw_looker_geo_qualidade",
    gold_loads.TREND: "vw_looker_temporal",
}


def view_name(table: GoldTable, state: str) -> str:
    """Return the dashboard view name for a gold table and state."""
    return f"{VIEWS[table]}_{state.lower()}"


def publish_gold_tables(
    gold_tables: gold_loads.StoredGold, database: str, state: str
) -> None:
    """Register the gold tables in `database`, and replace the views for `state`."""
    for table, parquet_table in gold_tables.items():
        table_name = catalog.qualified(database, table.name)
        view = catalog.qualified(database, view_name(table, state))
        catalog.register_table(parquet_table, table_name)
        catalog.replace_view(parquet_table, table_name, view, state)


def daily_refresh(
    spark: SparkSession,
    lake_root: str,
    state: str = DEFAULT_STATE,
    database: str = DEFAULT_DATABASE,
    silver_path: str | None = None,
    retry_delay: float = RETRY_DELAY,
) -> None:
    """Rebuild the lake's gold tables and, once all are written, publish them for one state.

    A failure is retried once after `retry_delay` seconds; a second one is logged and raised.
    `silver_path` overrides the default source, the lake's `silver` directory.
    """
    lake = Lake(lake_root)

    def rebuild_and_publish() -> None:
        source_path = silver_path or lake.silver
        gold_tables = gold_loads.silver_to_gold(spark, source_path, lake.gold)
        catalog.create_database(spark, database, lake.catalog)
        publish_gold_tables(gold_tables, database, state)

    try:
        rebuild_and_publish()
        return
    except Exception as exc:
        log.warning(
            "The daily refresh failed (%s); retrying in %g s.", exc, retry_delay
        )
    time.sleep(retry_delay)
    try:
        rebuild_and_publish()
    except Exception:
        log.exception("The daily refresh of %s failed twice.", lake_root)
        raise


def _scratch_database_name() -> str:
    return f"forecourt_{uuid.uuid4().hex}"


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, table: GoldTable, state: str
) -> DataFrame:
    """Build one gold table in a scratch lake, publish it, and read its view."""
    lake = Lake(scratch_path(spark, "lake"))
    database = _scratch_database_name()
    silver_path = table_path(data_dir, "station_products")
    catalog.create_database(spark, database, lake.catalog)
    publish_gold_tables(
        gold_loads.rebuild_table(spark, table, silver_path, lake.gold), database, state
    )
    return spark.table(catalog.qualified(database, view_name(table, state)))


def query_daily_gold_refresh(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Run the daily refresh in a scratch lake, and return the headline metrics of each view row."""
    database = _scratch_database_name()
    silver_path = table_path(data_dir, "station_products")
    daily_refresh(
        spark, scratch_path(spark, "lake"), state, database, silver_path, retry_delay=0
    )
    metrics = {}
    for table in VIEWS:
        name = view_name(table, state)
        metrics[name] = gold_loads.select_headline_metrics(
            table, spark.table(catalog.qualified(database, name))
        )
    return gold_loads.union_with_label("view_name", metrics)


def query_silver_external_table(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Register silver history as a SQL table, add the latest snapshot, and aggregate one state."""
    df = read_table(spark, data_dir, "station_products")
    is_latest = col(SNAPSHOT_DATE).eqNullSafe(df.agg(F.max(SNAPSHOT_DATE)).first()[0])
    lake = Lake(scratch_path(spark, "lake"))
    database = _scratch_database_name()
    table = ParquetTable(spark, lake.silver, STATION_PRODUCTS_SCHEMA, SILVER_PARTITIONS)
    table_name = catalog.qualified(database, "silver")
    catalog.create_database(spark, database, lake.catalog)

    table.overwrite(df.filter(~is_latest))
    catalog.register_table(table, table_name)
    table.replace_partitions(df.filter(is_latest))
    catalog.register_table(table, table_name)

    state_rows = spark.table(table_name).filter(col("uf") == state)
    return state_rows.groupBy(SNAPSHOT_DATE, "municipio", "uf").agg(
        count("*").alias("row_count"),
        station_count().alias("qtd_postos"),
        total_capacity().alias("capacidade_total"),
    )


def query_view_stations(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the dashboard view of a state's stations, used for the map."""
    return _publish_and_read_view(spark, data_dir, gold_loads.PROFILE, state)


def query_view_capacity(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the dashboard view of a state's capacity per city and fuel."""
    return _publish_and_read_view(spark, data_dir, gold_loads.CAPACITY, state)


def query_view_distributors(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the dashboard view of a state's distributors per city."""
    return _publish_and_read_view(spark, data_dir, gold_loads.FOOTPRINT, state)


def query_view_geo_quality(
    spark: SparkSession, data_dir: str, state: str = DEFAULT_STATE
) -> DataFrame:
    """Return the dashboard view of a state's geolocation quality per city."""
    return _publish_and_read_view(spark, data_dir, gold_loads.GEO_QUALITY, state)


def query_view_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of totals per snapshot date, which is the same for every state."""
    return _publish_and_read_view(spark, data_dir, gold_loads.TREND, DEFAULT_STATE)
