"""Forward-fill snapshot gaps caused by lost downloads, so that trends show no false dips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, datediff, lead, lit

from forecourt.layers.sightings import OBSERVATION_KEY, filter_observation_rows
from forecourt.quality.load_checks import check_load_volumes
from forecourt.schemas import (
    CITY_KEY,
    SILVER_KEY,
    SILVER_PARTITIONS,
    SNAPSHOT_DATE,
    WEEKLY_PRODUCTS_SCHEMA,
)
from forecourt.sources.merge import upsert
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import materialize, release_materialized, scratch_path
from forecourt.sources.tables import read_table


def weekly_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the weekly silver table. `carried_from` is set only on forward-filled rows."""
    schema = WEEKLY_PRODUCTS_SCHEMA | {"carried_from": "date"}
    return ParquetTable(spark, path, schema, SILVER_PARTITIONS, sort_by=("cnpj",))


def repair_lost_snapshots(
    table: ParquetTable, rounds: DataFrame, states: DataFrame, max_age_days: int = 21
) -> None:
    """Forward-fill stations missing from a lost or partial download, setting `carried_from`.

    A station is missing if it has no row for that date in any state. It is filled from its latest
    earlier round of the same kind, if that is at most `max_age_days` old, using only rows in the
    gap's state. Filled rows are excluded from gap detection and never used as a source, so the
    repair is idempotent. Only partitions with gaps are rewritten.
    """
    table.recover()
    observed = filter_observation_rows(table.read().filter("carried_from IS NULL"))
    gaps = check_load_volumes(observed, rounds, states).filter(
        "verdict IN ('lost', 'partial')"
    )
    age_days = datediff("gap_date", SNAPSHOT_DATE)
    source_rounds = materialize(
        gaps.select("uf", "round_kind", col(SNAPSHOT_DATE).alias("gap_date"))
        .join(rounds, "round_kind")
        .filter(age_days.between(1, max_age_days))
    )

    # A station has at most one observation per day, so the number of dates bounds the window size.
    window = Window.partitionBy("cnpj", "round_kind").orderBy(SNAPSHOT_DATE)
    station_rounds = (
        observed.select(*OBSERVATION_KEY).distinct().join(rounds, SNAPSHOT_DATE)
    )
    next_observations = station_rounds.select(
        *OBSERVATION_KEY, lead(SNAPSHOT_DATE).over(window).alias("seen_again")
    )
    filled = materialize(
        observed.join(source_rounds, list(SILVER_PARTITIONS))
        .join(next_observations, list(OBSERVATION_KEY))
        .filter("seen_again IS NULL OR seen_again > gap_date")
        .withColumns(
            {"carried_from": col(SNAPSHOT_DATE), SNAPSHOT_DATE: col("gap_date")}
        )
    )
    # A constant rank makes the upsert insert-only, so previously filled rows are preserved.
    upsert(table, filled, SILVER_KEY, rank=lit(0))
    release_materialized(source_rounds, filled)


def query_lost_snapshot_repair(
    spark: SparkSession, data_dir: str, max_age_days: int = 21
) -> DataFrame:
    """Repair a copy of the weekly table, and return the forward-filled rows."""
    table = weekly_table(spark, scratch_path(spark, "weekly"))
    observed = read_table(spark, data_dir, "weekly_products")
    table.overwrite(observed.withColumn("carried_from", lit(None).cast("date")))
    rounds, states = (
        read_table(spark, data_dir, name) for name in ("weekly_rounds", "state_bounds")
    )
    repair_lost_snapshots(table, rounds, states, max_age_days)
    filled = table.read().filter("carried_from IS NOT NULL")
    return filled.select(
        *SILVER_KEY,
        "carried_from",
        *CITY_KEY,
        "distribuidora",
        "tancagem_volume",
        "quantidade_bicos"
    )
