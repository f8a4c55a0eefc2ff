"""Exact string similarity self-join on edit distance."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    flatten,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    when,
    xxhash64,
)

from forecourt.operators.keyed import null_safe_join, repartition_full_width
from forecourt.sources.storage import materialize


def find_similar_pairs(
    rows: DataFrame, block_keys: Sequence[str], text_col: str, max_edits: int
) -> DataFrame:
    """Find pairs of distinct strings in the same block that are at most `max_edits` apart.

    Returns one (*block_keys, a, b, edits) row per pair. Candidates are joined on signatures from
    the cheaper of two schemes for each string; neither has false negatives:

    * Deletion: similar strings become equal after deleting at most `max_edits` characters from each
      (Bocek, Hunt and Stiller, 2007). Only near matches are joined, regardless of block size.
    * Length: a string with more deletion variants than its block has strings is joined to those of
      similar length.
    """
    texts = rows.select(*block_keys, col(text_col).alias("text")).distinct()
    block_sizes = (
        texts.groupBy(*block_keys)
        .agg(count("*").alias("block_size"))
        .filter("block_size > 1")
    )
    texts = repartition_full_width(
        materialize(null_safe_join(texts, block_sizes, block_keys))
    )
    signatures = _blocking_signatures(col("text"), col("block_size"), max_edits)
    exploded = texts.select(*block_keys, "text", explode(signatures).alias("signature"))
    left, right = (exploded.withColumnRenamed("text", side) for side in "ab")
    # Force a sort-merge join: the planner cannot estimate the `explode` output and might broadcast.
    candidates = left.join(right.hint("merge"), ["signature", *block_keys])

    # A pair can share several length signatures; only the largest is needed.
    min_length = least(F.length("a"), F.length("b"))
    is_duplicate = col("signature").between(min_length - max_edits, min_length - 1)
    return (
        candidates.filter((col("a") < col("b")) & ~is_duplicate)
        .select(*block_keys, "a", "b", levenshtein("a", "b", max_edits).alias("edits"))
        .filter("edits >= 0")
        .distinct()
    )


def _blocking_signatures(text: Column, block_size: Column, max_edits: int) -> Column:
    """Return a string's deletion signatures, length signatures, or both.

    The longer string in a pair determines the scheme, so the shorter one may need both.
    """

    def uses_length_scheme(char_count: Column) -> Column:
        return block_size <= F.pow(char_count, max_edits) / math.factorial(max_edits)

    length = F.length(text)
    deletion_signatures = transform(
        _deletion_variants(text, max_edits), lambda variant: xxhash64(variant)
    )
    length_signatures = sequence(length - max_edits, length)
    return concat(
        when(uses_length_scheme(length), array()).otherwise(deletion_signatures),
        when(uses_length_scheme(length + max_edits), length_signatures).otherwise(
            array()
        ),
    )


def _deletion_variants(text: Column, max_deletions: int) -> Column:
    """Return all strings obtained by deleting at most `max_deletions` characters."""

    def delete_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), F.length(variant) + 1)
        return transform(
            positions, lambda position: overlay(variant, lit(""), position, 1)
        )

    variants = array(text)
    for _ in range(max_deletions):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants
