"""Running totals, lags, ranks and exact quantiles for groups too large for one task.

A regular window sorts each group in a single task. These operators range-partition the rows,
process each partition independently, and combine only the per-partition aggregates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    isnotnull,
    lag,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from forecourt.operators.keyed import null_safe_join
from forecourt.sources.storage import materialize


def _partition_by_range(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows and add the partition ID as `_range`.

    The result is materialized because the sampled boundaries are non-deterministic.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `previous`, a struct of the preceding row in the group, or null for the first row."""
    partitioned = _partition_by_range(rows, *keys, *order_by)
    row_struct = struct(
        *order_by, *(name for name in rows.columns if name not in (*keys, *order_by))
    )
    previous_last_row = lag("_last").over(Window.partitionBy(*keys).orderBy("_range"))
    last_rows = partitioned.groupBy(*keys, "_range").agg(
        F.max(row_struct).alias("_last")
    )
    boundary_rows = last_rows.select(
        *keys, "_range", previous_last_row.alias("previous")
    ).filter("previous IS NOT NULL")
    local_lag = lag(row_struct).over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    joined = null_safe_join(partitioned, boundary_rows, [*keys, "_range"], "left")
    return joined.withColumn("previous", coalesce(local_lag, "previous")).drop("_range")


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | str,
) -> DataFrame:
    """Add sums of `weight` over the group's preceding rows (`before`) and all its rows (`total`).

    `order_by` should not have ties within a group.
    """
    partitioned = _partition_by_range(rows, *keys, *order_by)
    group_window = Window.partitionBy(*keys)

    def sum_preceding(amount: Column | str, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            "_range",
            sum_preceding("_weight", group_window.orderBy("_range")).alias("before"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    local_sum = sum_preceding(
        weight, Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    joined = null_safe_join(partitioned, offsets, [*keys, "_range"])
    return joined.withColumn("before", col("before") + local_sum).drop("_range")


def with_rank(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, the descending rank: 1 plus the number of rows with a greater `value_col`."""
    rows = materialize(rows)
    counts = with_running_total(
        rows.groupBy(value_col).count(), [], [desc(value_col)], "count"
    )
    return null_safe_join(
        rows, counts.select(value_col, (col("before") + 1).alias(rank_col)), [value_col]
    )


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return each group's `row_count` and one quantile column per named fraction, ignoring nulls.

    For n sorted values, a quantile is linearly interpolated at the 0-based position
    fraction * (n - 1). Duplicate values are pre-aggregated into counts before the shuffle.
    """
    counts = rows.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
    ranked = with_running_total(counts, keys, [value_col], "count")
    first_index = col("before")
    last_index = expr("before + count - 1")

    def quantile(fraction: float) -> Column:
        position = (col("total") - 1) * fraction
        low, high = (
            F.max(when(index.between(first_index, last_index), col(value_col)))
            for index in (floor(position), ceil(position))
        )
        weight = F.max(position - floor(position))
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    return ranked.groupBy(*keys).agg(
        F.max("total").alias("row_count"),
        *(quantile(fraction).alias(name) for name, fraction in fractions.items()),
    )
