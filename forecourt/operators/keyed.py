"""Null-safe joins and deduplication that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    inline_outer,
    pmod,
    struct,
    xxhash64,
)

from forecourt.sources.storage import materialize


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns of `rows`.

    No join strategy is forced. Spark broadcasts `other` only if it is below the session's
    threshold; otherwise both sides are shuffled and adaptive query execution (AQE) splits skewed
    partitions across tasks.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def colocated_left_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
) -> DataFrame:
    """Left join like `null_safe_join`, but shuffle by `partition_keys`, a subset of `keys`.

    A regular join's shuffle separates adjacent rows with mostly identical values, which hurts
    compression. This join keeps them colocated. `partition_keys` must not be heavily skewed.
    """
    value_cols = [name for name in other.columns if name not in keys]
    lookup = other.select(*keys, struct(*value_cols).alias("_offer"))
    combined = rows.unionByName(lookup, allowMissingColumns=True).repartition(
        *partition_keys
    )
    key_window = Window.partitionBy(*dict.fromkeys([*partition_keys, *keys]))
    joined = combined.withColumn(
        "_met", collect_list("_offer").over(key_window)
    ).filter("_offer IS NULL")
    return joined.select(*rows.columns, inline_outer("_met"))


def first_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`, or an arbitrary one if omitted.

    Spark applies the limit within each input partition before the shuffle, so each task shuffles
    only one row for a hot key.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*(order_by or keys))
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def repartition_full_width(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to `spark.sql.shuffle.partitions` ahead of expensive work on a small input.

    AQE sizes tasks by their input and would otherwise coalesce this work into very few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def join_in_blocks(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], block_rows: int = 32
) -> DataFrame:
    """Perform a salted inner join on non-null `keys` that may have high fan-out.

    AQE cannot detect the skew because the input is small. Each key's `rows` are salted into blocks
    based on their count, `other` is replicated per block, and both are repartitioned by block.
    """
    block_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / block_rows).alias("_blocks")
    )
    block_counts = materialize(block_counts)
    join_keys = [*keys, "_block"]
    salt = pmod(xxhash64(*rows.columns), "_blocks").alias("_block")
    salted = rows.join(block_counts, list(keys)).select(*rows.columns, salt)
    replicated = repartition_full_width(
        other.join(block_counts, list(keys)), *other.columns
    ).select(*other.columns, expr("explode(sequence(0, _blocks - 1)) AS _block"))
    return (
        repartition_full_width(salted, *join_keys)
        .join(repartition_full_width(replicated, *join_keys).hint("merge"), join_keys)
        .drop("_block")
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines a column's expression into filters, but not through a generator.
    """
    temp_cols = {f"_once_{name}": column for name, column in columns.items()}
    values = struct(
        *(col(temp_name).alias(name) for temp_name, name in zip(temp_cols, columns))
    )
    return (
        rows.withColumns(temp_cols).select("*", inline(array(values))).drop(*temp_cols)
    )
