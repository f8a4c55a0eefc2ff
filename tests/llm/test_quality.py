"""The factorisation machine learns interactions, and the classifier generalises to unseen data."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from forecourt.llm import queries
from forecourt.llm.arrays import Ragged
from forecourt.llm.factorization import FactorizationMachine, SparseRows
from forecourt.llm.quality import QualityModel
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, collect_dicts, make_df

LABELS_SCHEMA = {"doc_id": "bigint", "label": "int"}


def test_linear_time_score_matches_pairwise_sum():
    parameters = np.random.default_rng(14).normal(0, 0.4, (4, 9)).astype(np.float32)
    indices = np.array([7, 0, 3, 4])
    values = np.float32([0.5, -1, 2, 1])
    terms = (parameters[:, indices] * values).T
    logit = terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    rows = SparseRows(Ragged.from_counts(indices, [4, 0]), values)
    scores = FactorizationMachine(parameters).probabilities(rows)
    assert scores == pytest.approx([1 / (1 + np.exp(-logit)), 0.5], abs=1e-6)


def test_learns_interaction_between_words_and_metadata(spark):
    """Neither the word nor the source predicts the label on its own."""
    rows = [(n, ("alpha", "beta")[n % 2], "xy"[n // 2 % 2]) for n in range(200)]
    positive_ids = {n for n in range(200) if n % 2 == n // 2 % 2}
    labels = make_df(
        spark, LABELS_SCHEMA, [(n, int(n in positive_ids)) for n in range(150)]
    )
    docs = documents(spark, rows)
    model = QualityModel.fit(docs, labels, metadata=["source"], max_examples=100)
    assert_rows_equal(
        model.keep_good(docs, 0.5),
        [(*rows[n], *COLLIDING_COLUMN_NAMES) for n in positive_ids],
    )


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    rng = random.Random(15)
    texts = [
        generate_text(rng, 60).replace(" ", "### " if n % 3 == 0 else " ")
        for n in range(90)
    ]
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (500, texts[0], "other"),
        (501, texts[1], "other"),
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(60)]
    label_rows += [(None, 1), (9000, 0), (9005, 1), (9005, None)]
    docs = documents(spark, rows)
    labels = make_df(spark, LABELS_SCHEMA, label_rows * 2)
    scored_df = QualityModel.fit(docs, labels).score(docs).select("doc_id", "score")
    scores = {row["doc_id"]: row["score"] for row in collect_dicts(scored_df)}
    assert scored_df.count() == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[n] > 0.5 for n in range(60, 90)] == [
        n % 3 > 0 for n in range(60, 90)
    ]
    assert (scores[500], scores[501], scores[9001]) == (
        scores[0],
        scores[1],
        scores[9000],
    )
    rescored_df = QualityModel.fit(docs.repartition(7), labels).score(
        docs.repartition(2)
    )
    assert_rows_equal(rescored_df.select("doc_id", "score"), scored_df)


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    scored_df = QualityModel.fit(docs, make_df(spark, LABELS_SCHEMA, [])).score(docs)
    assert_rows_equal(scored_df.select("score"), [(0.5,), (0.5,)])


def test_held_out_accuracy_on_sample_data(spark, large_sample):
    scored_df = queries.query_quality_scores(spark, str(large_sample)).filter(
        "held_out"
    )
    predictions = collect_dicts(
        scored_df.join(queries.read(spark, str(large_sample), "labels"), "doc_id")
    )
    for label in (0, 1):
        assert (
            np.mean(
                [r["predicted"] == label for r in predictions if r["quality"] == label]
            )
            > 0.95
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample):
    docs, labels = (
        queries.read(spark, str(sample), name) for name in ("documents", "labels")
    )
    flipped = when(queries.in_fold(0, 5), 1 - col("quality")).otherwise(col("quality"))
    baseline_params, flipped_params = (
        queries.fit_quality(docs, label_variant).machine.parameters
        for label_variant in (labels, labels.withColumn("quality", flipped))
    )
    assert np.array_equal(baseline_params, flipped_params)
