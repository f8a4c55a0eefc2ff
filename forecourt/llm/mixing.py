"""Mix sources to target weights, filling each source's word budget with whole documents."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    frugal,
    join_results,
    store,
    with_identity,
)
from forecourt.llm.texts import find_words, text_blocks
from forecourt.operators.keyed import first_per_key, null_safe_join
from forecourt.operators.ordered import with_running_total

# Words of each budget reserved for dynamic programming, or twice the longest text if that is more.
_FITTED_WORDS = 1 << 16


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return a materialized table of each document's identity, `source` and `size` in words.

    Null text has size 0, and a null source is treated as its own source. Rows are deduplicated on
    `doc_id` and text, keeping the source that sorts first.
    """

    @frugal
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            sizes = pa.array(find_words(texts)[0].counts)
            yield batch.drop_columns("text").append_column("size", sizes)

    source = col("row.source").cast("string").alias("source")
    texts = with_identity(docs).select(*IDENTITY_COLUMNS, "doc_id", source, "text")
    schema = "id bigint, tag bigint, doc_id bigint, source string, size bigint"
    doc_sizes = texts.mapInArrow(count_words, schema)
    return store(first_per_key(doc_sizes, IDENTITY_COLUMNS, asc_nulls_last("source")))


def cycle_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling `pattern` over sources in code point order, nulls last."""
    sources = sizes.select("source").distinct()
    ranked = with_running_total(sources, [], [asc_nulls_last("source")], lit(1))
    weights = array(*(lit(float(weight)) for weight in pattern))
    pattern_index = (col("before") % len(pattern)).cast("int")
    return ranked.select("source", get(weights, pattern_index).alias("weight"))


def plan_mix(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Add `source_size`, `target` and `copies` to the output of `measure_documents`.

    The budget is `share` times the total word count, allocated to sources in proportion to
    `weights`. A source without a weight gets nothing. Each target is capped at `max_copies` times
    the source size, and the excess is redistributed to the other sources.

    Each source is repeated in full as many times as fits its target. To fill the remainder,
    documents are counted by exact length, a bounded knapsack picks the closest-fitting quota for
    each length, and that many are sampled using a hash seeded with `seed`. The plan is therefore
    independent of row order and partitioning.
    """
    length_counts = null_safe_join(
        sizes.groupBy("source", "size").count(),
        _compute_source_targets(sizes, weights, share, max_copies),
        ["source"],
    )

    def compute_quotas(group: pa.Table) -> pa.Table:
        """Compute per-length quotas. A source of n words has under sqrt(2n) + 1 unique lengths."""
        group = group.sort_by("size")
        source_size, target = (
            group[name][0].as_py() for name in ("source_size", "target")
        )
        passes, budget = divmod(round(target), max(source_size, 1))
        num_sampled = fit_budget(
            group["size"].to_numpy(), group["count"].to_numpy(), budget, seed
        )
        quotas = group.drop_columns("count").append_column(
            "drawn", pa.array(num_sampled)
        )
        return quotas.append_column("passes", pa.repeat(passes, len(group)))

    schema = "source string, size bigint, source_size bigint, target double, drawn bigint, passes bigint"
    quotas = length_counts.groupBy("source").applyInArrow(compute_quotas, schema)
    hashed = sizes.withColumn("lot", xxhash64(lit(seed), *IDENTITY_COLUMNS))
    ranked = with_running_total(
        hashed, ["source", "size"], ["lot", *IDENTITY_COLUMNS], lit(1)
    )
    copies = expr("passes + if(before < drawn, 1, 0)").alias("copies")
    plan = null_safe_join(ranked, quotas, ["source", "size"])
    return plan.select(*sizes.columns, "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as `plan_mix` specifies, keeping all its columns."""
    joined = join_results(
        docs, plan.filter("copies > 0").select(*IDENTITY_COLUMNS, "copies"), "inner"
    )
    return joined.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return (source, source_size, target). Scales to any number of sources.

    Sources reach their caps in order of cap-to-weight ratio. A source is capped if its share of the
    budget remaining after earlier sources would reach its cap. Uncapped sources split the rest in
    proportion to their weights.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        null_safe_join(totals, source_weights, ["source"], "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("cap", col("source_size") * max_copies)
        .withColumn("full_at", try_divide("cap", "weight"))
    )
    order = [asc_nulls_last("full_at"), "source"]
    cumulative = with_running_total(sources, [], order, "cap").withColumnRenamed(
        "before", "given"
    )
    cumulative = with_running_total(cumulative.drop("total"), [], order, "weight")

    budget = share * (sizes.agg(F.sum("size")).first()[0] or 0)
    budget_per_weight = try_divide(budget - col("given"), expr("total - before"))
    # Budget per unit weight rises across capped sources and peaks at the first uncapped source.
    uncapped = cumulative.filter(budget_per_weight <= col("full_at"))
    rate = uncapped.agg(F.max(budget_per_weight)).first()[0]
    target = when(col("weight") > 0, least("cap", col("weight") * lit(rate)))
    return sources.select(
        "source", "source_size", target.otherwise(0.0).alias("target")
    )


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to select to get closest to `budget`.

    `lengths` must be ascending. Most of a large budget is filled by sampling every length at the
    same rate, which preserves the length distribution and keeps the dynamic programming table
    small. The remainder is a bounded knapsack: counts are split into power-of-two bundles, and each
    reachable sum stores a backpointer to the bundle that first reached it. Ties go to the lower
    sum.
    """
    quotas = np.zeros_like(counts)
    max_length = int(lengths.max())
    if not budget or not max_length:
        return quotas
    sample_rate = max(0, budget - max(_FITTED_WORDS, 2 * max_length)) / (
        lengths @ counts
    )
    carry, bundles = 0.0, []
    for length_index in np.flatnonzero(lengths)[::-1].tolist():
        length = int(lengths[length_index])
        count = int(counts[length_index])
        carry += sample_rate * length * count
        quotas[length_index] = min(count, max(0, round(carry / length)))
        carry -= length * quotas[length_index]
        available = count - int(quotas[length_index])
        bundle_size = 1
        while available:
            bundles.append((length_index, min(bundle_size, available)))
            available = available - min(bundle_size, available)
            bundle_size = 2 * bundle_size

    remaining_budget = budget - int(lengths @ quotas)
    reachable = np.zeros(remaining_budget + max_length + 1, bool)
    reachable[0], backpointers = True, np.zeros(len(reachable), np.int32)
    for bundle_index in np.random.default_rng(seed).permutation(len(bundles)):
        length_index, count = bundles[bundle_index]
        num_words = lengths[length_index] * count
        sums = num_words + np.flatnonzero(
            reachable[:-num_words] & ~reachable[num_words:]
        )
        reachable[sums], backpointers[sums] = True, bundle_index
        if reachable[remaining_budget]:
            break

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - remaining_budget).argmin()]
    while total:
        length_index, count = bundles[backpointers[total]]
        quotas[length_index] += count
        total -= lengths[length_index] * count
    return quotas
