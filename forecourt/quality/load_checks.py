"""Checks on each silver snapshot to detect partial or corrupt loads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    length,
    percentile,
    sqrt,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.aggregates import station_count
from forecourt.layers.sightings import OBSERVATION_KEY, filter_observation_rows
from forecourt.schemas import CITY_KEY, RAW_COORDINATE_COLUMNS, SNAPSHOT_DATE
from forecourt.sources.tables import read_table

# Maps each data type to one of the three unpivoted value columns (string, bigint, double).
_VALUE_SLOTS = {
    "string": "`{}`, NULL, NULL",
    "int": "NULL, bigint(`{}`), NULL",
    "date": "NULL, bigint(unix_date(`{}`)), NULL",
    "timestamp": "NULL, unix_micros(`{}`), NULL",
    "double": "NULL, NULL, `{}`",
}
# Station attributes that the gold tables group by or display.
_GOLD_ATTRIBUTES = (
    "razao_social",
    *CITY_KEY,
    "bairro",
    "classe_posto",
    "distribuidora",
    *RAW_COORDINATE_COLUMNS,
)
# Number of rounds of the same kind on each side of the current one in the baseline window.
_NEARBY_ROUNDS = 5
# An empty download may still show this fraction of stations, misassigned from other states.
_STRAY_STATION_RATIO = 0.05


def profile_columns(silver: DataFrame) -> DataFrame:
    """Compute null, exact distinct and empty string counts and max length per snapshot and column.

    A single scan counts every value of every column; all metrics are derived from those counts.
    """
    dtypes = {name: dtype for name, dtype in silver.dtypes if name != SNAPSHOT_DATE}
    stack_args = ", ".join(
        f"'{name}', {_VALUE_SLOTS[dtype].format(name)}"
        for name, dtype in dtypes.items()
    )
    unpivoted = silver.selectExpr(
        SNAPSHOT_DATE,
        f"stack({len(dtypes)}, {stack_args}) AS (column_name, text, whole, real)",
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()
    is_string = col("column_name").isin(
        [name for name, dtype in dtypes.items() if dtype == "string"]
    )
    is_null = expr("text IS NULL AND whole IS NULL AND real IS NULL")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy(SNAPSHOT_DATE, "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        when(is_string, count_rows_where(col("text") == "")).alias("empty_count"),
        F.max(length("text")).alias("max_length"),
    )


def check_load_volumes(
    silver: DataFrame, rounds: DataFrame, states: DataFrame, tolerance: float = 0.02
) -> DataFrame:
    """Return actual and `expected` station counts and a `verdict` per state and planned round.

    Downloads can drop pages silently, so each state is compared with its own nearby rounds of the
    same `round_kind`. The expected count is their upper quartile, which stays reliable even if most
    of them are incomplete too. A state's data loss then cannot mask itself or flag another state.

    A shortfall beyond the relative `tolerance` plus the square root of the expected count is
    'partial', or 'lost' if almost nothing loaded. If the whole round is empty, any shortfall is 'lost'.
    """
    counts = (
        filter_observation_rows(silver)
        .groupBy(SNAPSHOT_DATE, "uf")
        .agg(station_count().alias("stations"))
    )
    # Also check rounds in which a state has no rows. The calendar bounds the number of rounds.
    calendar = rounds.agg(collect_set(struct(SNAPSHOT_DATE, "round_kind"))).scalar()
    planned = states.withColumn("calendar", calendar).select("uf", inline("calendar"))
    load_counts = planned.join(counts, [SNAPSHOT_DATE, "uf"], "left").fillna(
        {"stations": 0}
    )

    window = Window.partitionBy("uf", "round_kind").orderBy(SNAPSHOT_DATE)
    baseline = percentile("stations", 0.75).over(
        window.rowsBetween(-_NEARBY_ROUNDS, _NEARBY_ROUNDS)
    )
    round_total = F.sum("stations").over(Window.partitionBy(SNAPSHOT_DATE))
    actual = col("stations")
    expected = col("expected")
    status = (
        when(expr("of_round = 0 AND expected > 0"), "lost")
        .when(expected - actual <= tolerance * expected + sqrt(expected), "usual")
        .when(actual <= _STRAY_STATION_RATIO * expected, "lost")
        .otherwise("partial")
    )
    return load_counts.withColumns(
        {"expected": baseline, "of_round": round_total}
    ).select(
        SNAPSHOT_DATE,
        "uf",
        "round_kind",
        "stations",
        "expected",
        status.alias("verdict"),
    )


def count_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Count stations with conflicting values per snapshot and attribute, treating null as a value.

    Gold counts such a station under each of its cities or brands, and its profile mixes them.
    """

    def has_conflict(name: str) -> Column:
        # Hashes are fixed-width, so Spark can use hash aggregation and avoid a sort.
        return F.min(xxhash64(name)) != F.max(xxhash64(name))

    conflict_flags = (
        filter_observation_rows(silver)
        .groupBy(*OBSERVATION_KEY)
        .agg(*(has_conflict(name).alias(name) for name in _GOLD_ATTRIBUTES))
    )
    totals = conflict_flags.groupBy(SNAPSHOT_DATE).agg(
        count("*").alias("stations"),
        *(count_if(name).alias(name) for name in _GOLD_ATTRIBUTES),
    )
    return totals.unpivot(
        [SNAPSHOT_DATE, "stations"],
        list(_GOLD_ATTRIBUTES),
        "column_name",
        "disagreeing",
    )


def query_silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the stored silver table."""
    return profile_columns(read_table(spark, data_dir, "station_products"))


def query_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the weekly collection for partial or missing loads."""
    table_names = ("weekly_products", "weekly_rounds", "state_bounds")
    return check_load_volumes(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def query_sighting_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attribute conflicts among stored silver rows for the same station and date."""
    return count_attribute_conflicts(read_table(spark, data_dir, "station_products"))
