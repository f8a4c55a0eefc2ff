"""Tests for language model token counts, probability normalisation and held-out scores."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.arrays import Ragged, mix64
from forecourt.llm.language_model import LanguageModel, Training
from forecourt.llm.maxent import MaxEnt
from tests.llm.corpora import documents, edge_case_rows, words
from tests.support import assert_rows_equal, collect_dicts, collect_tuples

END = None


def unigram_scores(training_texts, rows) -> list[tuple]:
    counts = Counter(token for text in training_texts for token in [*words(text), END])
    denominator = counts.total() + len(counts) + 1
    freqs_by_doc = [
        (row[0], [counts[token] for token in [*words(row[1]), END]]) for row in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / denominator) for n in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]


@pytest.fixture
def maxent() -> MaxEnt:
    rng = np.random.default_rng(10)
    weights = rng.normal(0, 0.5, (64, 4)).astype(np.float32)
    return MaxEnt(rng.uniform(1, 50, 16), weights)


@pytest.mark.parametrize("history", [[], [3], [7, 0, 15, 2]])
def test_next_symbol_probabilities_sum_to_one(maxent, history):
    rows = np.array([[*history, symbol] for symbol in range(16)])
    log_probs = maxent.log_probabilities(
        Ragged.from_counts(rows.ravel(), [rows.shape[1]] * 16)
    )
    assert np.exp(log_probs.reshape(rows.shape)[:, -1]).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_counts_approximate_finite_difference_gradient(maxent):
    sequence = np.array([3, 9, 9, 14, 0])
    num_copies = 20_000
    counts = np.zeros((2, maxent.weights.size), np.int64)
    sequences = Ragged.from_counts(
        np.tile(sequence, num_copies), [len(sequence)] * num_copies
    )
    maxent.count(sequences, mix64(np.arange(len(sequences.values))), counts)

    def log_likelihood(delta: np.ndarray) -> float:
        model = MaxEnt(
            maxent.masses, maxent.weights + delta.reshape(maxent.weights.shape)
        )
        return model.log_probabilities(sequences.slice(0, 1)).sum()

    deltas = 0.01 * np.eye(maxent.weights.size, dtype=np.float32)
    gradient = [
        (log_likelihood(delta) - log_likelihood(-delta)) / 0.02 for delta in deltas
    ]
    assert (counts[0] - counts[1]) / num_copies == pytest.approx(gradient, abs=0.03)


def test_learns_skip_gram_pattern_regardless_of_partitioning(spark):
    rng = random.Random(11)

    def generate_phrases(follows_pattern: bool) -> str:
        """Generate phrases whose first word determines the third if `follows_pattern` is set."""
        first_ids = rng.choices(range(6), k=40)
        third_ids = first_ids if follows_pattern else rng.sample(first_ids, 40)
        return " ".join(
            f"A{a} b{rng.randrange(9)} c{c}" for a, c in zip(first_ids, third_ids)
        )

    training_rows = [
        (doc_id, generate_phrases(True)) for doc_id in range(600)
    ] + edge_case_rows()
    rows = [
        (1001, generate_phrases(True)),
        (1002, generate_phrases(False)),
        (1003, "never seen"),
        *edge_case_rows(),
    ]
    config = Training(width=8, rows=1 << 14, steps=3, max_frequent=500)
    scores, repartitioned_scores = (
        LanguageModel.fit(
            documents(spark, training_rows).repartition(num_partitions), config
        )
        .score(documents(spark, rows))
        .toArrow()
        for num_partitions in (1, 5)
    )
    assert_rows_equal(scores, repartitioned_scores)
    expected = unigram_scores((row[1] for row in training_rows), rows)
    assert_rows_equal(scores.drop_columns("score"), expected)
    by_id = {row["doc_id"]: row for row in scores.to_pylist()}
    assert all(-math.inf < row["score"] < 0 for row in by_id.values())
    assert by_id[1001]["score"] > max(
        by_id[1001]["base_score"] + 40, by_id[1002]["score"] + 10
    )


def test_training_scans_input_twice_regardless_of_step_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [(doc_id, f"word {doc_id}") for doc_id in range(5)])
    LanguageModel.fit(
        docs.mapInArrow(count_rows, docs.schema), Training(width=4, rows=64, steps=7)
    )
    assert rows_read.value == 2 * 5


def test_language_model_query_on_sample_data(spark, sample):
    rows = collect_tuples(
        queries.read(spark, str(sample), "documents").select("doc_id", "text")
    )
    training_texts = [
        text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores = queries.query_language_model_scores(spark, str(sample))
    base_scores = scores.select("doc_id", "n_tokens", "n_known", "base_score")
    assert_rows_equal(base_scores, unigram_scores(training_texts, rows))
    held_out = collect_dicts(scores.filter("held_out"))
    assert len(held_out) == len(rows) - len(training_texts)
    assert {row["train_tokens"] for row in held_out} == {
        sum(len(words(t)) + 1 for t in training_texts)
    }
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.9
