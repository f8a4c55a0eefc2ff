"""Tests that mixing respects weights and caps and meets budgets as closely as whole documents allow."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.mixing import apply_mix, fit_budget, measure_documents, plan_mix
from forecourt.llm.queries import plan_source_mix
from tests.brute_force import group_rows
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, collect_dicts, make_df


def redistribute_budget(sizes: dict, weights: dict, budget: float) -> dict:
    """Cap each target at twice its source's size, redistributing the excess until all fit."""
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        rate = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            s: 2.0 * sizes[s] for s in uncapped if weights[s] * rate > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {source: weights[source] * rate for source in uncapped}
        capped |= newly_capped


def min_budget_deviation(lengths: list[int], budget: int) -> int:
    subset_sums = {0}
    for length in lengths:
        subset_sums |= {total + length for total in subset_sums}
    return min(abs(total - budget) for total in subset_sums)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=25), st.floats(0, 1))
def test_fit_budget_finds_closest_subset_sum(doc_lengths, fraction):
    lengths, counts = np.unique(doc_lengths, return_counts=True)
    budget = int(fraction * sum(doc_lengths))
    selected_counts = fit_budget(lengths, counts, budget, seed=1)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(lengths @ selected_counts - budget) == min_budget_deviation(
        doc_lengths, budget
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 5000, 7)
    counts = 10**10 // lengths
    budget = int(0.37 * (lengths @ counts))
    selected_counts = fit_budget(lengths, counts, budget, seed=1)
    assert lengths @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.37, abs=1e-3)


def test_mix_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(9)
    sources = ["hot"] * 5 + ["B", "a", "b", "z", "é", "水", "🙂", "", None]
    texts = [
        generate_text(rng, rng.choice([20, 20, doc_id % 150])) for doc_id in range(900)
    ]
    rows = [(doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)]
    rows += [*edge_case_rows(), (9100, None, "wordless")]
    docs = documents(spark, rows)
    plan = plan_source_mix(docs)
    plan_rows = collect_dicts(plan)

    sizes = Counter()
    for _, text, source in set(rows):
        sizes[source] += len(words(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle((5, 2, 1))))
    targets = redistribute_budget(sizes, weights, 1.5 * sizes.total())
    expected = [(i, len(words(text)), sizes[s], targets[s]) for i, text, s in set(rows)]
    assert_rows_equal(plan.select("doc_id", "size", "source_size", "target"), expected)
    for (source,), source_rows in group_rows(plan_rows, "source").items():
        lengths, copies = (
            [row[name] for row in source_rows] for name in ("size", "copies")
        )
        budget = round(targets[source])
        assert max(copies) <= 2 and max(copies) - min(copies) <= 1
        deviation = abs(np.dot(lengths, copies) - budget)
        assert deviation == min_budget_deviation(lengths, budget % (sizes[source] or 1))

    assert_rows_equal(
        plan_source_mix(documents(spark, rows[::-1]).repartition(5)), plan
    )
    mixed = apply_mix(docs, plan)
    assert mixed.columns == ["doc_id", "text", "source", *COLLIDING_COLUMN_NAMES]
    expected_ids = [(row["doc_id"],) for row in plan_rows for _ in range(row["copies"])]
    assert_rows_equal(mixed.select("doc_id"), expected_ids)


def test_excludes_unweighted_sources_and_enforces_max_copies(spark):
    sizes = measure_documents(
        documents(spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d e", "z")])
    )
    weights = make_df(
        spark, {"source": "string", "weight": "double"}, [("x", 1.0), ("y", 0.0)]
    )
    plan = plan_mix(sizes, weights, share=10, max_copies=3)
    assert_rows_equal(
        plan.select("doc_id", "target", "copies"),
        [(1, 6.0, 3), (2, 0.0, 0), (3, 0.0, 0)],
    )
