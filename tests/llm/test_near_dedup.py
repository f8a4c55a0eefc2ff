"""Tests that near-duplicate clustering of documents and lines matches an all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import linking, queries
from forecourt.llm.arrays import Ragged
from forecourt.llm.line_dedup import dedup_lines, drop_duplicate_lines
from forecourt.llm.minhash import sketch_distances
from forecourt.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    word_resemblance,
)
from forecourt.llm.texts import WHITE_SPACE
from tests.llm import corpora
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    rank,
    shingles,
)
from tests.support import assert_rows_equal, collect_tuples


def expected_components(rows, width: int) -> list[tuple]:
    shingle_sets = [shingles(corpora.words(row[1]), width) for row in rows]
    components = corpora.similarity_components(shingle_sets)
    return [
        (
            row[0],
            len(shingle_sets[i]),
            min((rows[j][0] for j in components[i]), key=rank),
        )
        for i, row in enumerate(rows)
    ]


@pytest.mark.parametrize("tile_seats", [5, 768])
def test_document_clusters_match_brute_force(spark, tile_seats):
    rng = random.Random(2)
    dense_base, hub, sparse_base = (generate_text(rng, 100) for _ in range(3))
    chain = [generate_text(rng, 100)]
    while len(chain) < 25:
        chain.append(replace_random_words(rng, chain[-1], 2))
    unique_words = [f"w{i}" for i in range(13)]
    texts = (
        [dense_base] * 30
        + [replace_random_words(rng, dense_base, 1) for _ in range(50)]
        + chain
    )
    # Variants of `hub` match only the hub; pairs of `sparse_base` variants mostly fall just below
    # the similarity threshold.
    texts += [hub] + [replace_random_words(rng, hub, 2) for _ in range(40)]
    texts += [replace_random_words(rng, sparse_base, 2) for _ in range(40)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:11]),
        " ".join(unique_words[3:]),
    ]
    texts += ["Two words", "two\tWORDS ", "words two", "two words two", "", "É", "é"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    result = find_near_duplicates(
        documents(spark, rows), word_resemblance(4), tile_seats
    )
    assert_rows_equal(result, expected_components(rows, 4))


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(18)
    candidate_counts = []
    original_compare = linking._compare

    def compare_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_compare(candidates, *args)

    boilerplate = generate_text(rng, 100)
    texts = [f"{boilerplate} {generate_text(rng, 35)}" for _ in range(500)]
    rows = [
        *enumerate(texts + [replace_random_words(rng, text, 2) for text in texts[:100]])
    ]
    monkeypatch.setattr(linking, "_compare", compare_spy)
    result = find_near_duplicates(
        documents(spark, rows), word_resemblance(4), tile_seats=8
    )
    assert_rows_equal(result, expected_components(rows, 4))
    assert sum(candidate_counts) < 15 * len(rows)


def test_near_dedup_query_on_sample_data(spark, sample):
    rows = collect_tuples(
        queries.read(spark, str(sample), "documents").select("doc_id", "text")
    )
    expected = [(*row, row[0] == row[2]) for row in expected_components(rows, 4)]
    assert_rows_equal(queries.query_near_dedup(spark, str(sample)), expected)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rng = random.Random(3)
    text = generate_text(rng, 200)
    expected = [
        (1, text, "a"),
        (4, generate_text(rng, 50), "b"),
        (5, None, "c"),
        (6, None, None),
    ]
    rows = [
        *expected,
        (1, text, "b"),
        (2, replace_random_words(rng, text, 1), "a"),
        (None, text, "a"),
    ]
    assert_rows_equal(
        drop_near_duplicates(documents(spark, rows)),
        [(*r, *COLLIDING_COLUMN_NAMES) for r in expected],
    )


def test_odd_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs():
    resemblance = word_resemblance(1)

    def pair_distances(overlap: int) -> np.ndarray:
        vocabularies = [
            [f"{pair}-{word}" for word in range(100)] for pair in range(300)
        ]
        texts = [
            " ".join(words[:count])
            for words in vocabularies
            for count in (100, overlap)
        ]
        shingle_sets = resemblance.shingles(Ragged.from_binary(pa.array(texts)))
        return sketch_distances(resemblance.odd_sketches(shingle_sets)).diagonal(1)[::2]

    assert not pair_distances(100).any()
    assert (
        pair_distances(80).max()
        <= resemblance.max_sketch_distance
        < pair_distances(50).min()
    )


@pytest.mark.parametrize("tile_seats", [6, 768])
def test_line_deduplication_matches_brute_force(spark, tile_seats):
    rng = random.Random(4)
    menu = generate_text(rng, 12)
    notice = generate_text(rng, 40)

    def generate_line() -> str:
        variants = [
            menu,
            f" {menu}\r",
            replace_random_words(rng, menu, 1),
            replace_random_words(rng, notice, 2),
        ]
        return rng.choice([*variants, generate_text(rng, 8), "", "  ", "Ok", "OK"])

    rows = [
        (n, "\n".join(generate_line() for _ in range(6))) for n in range(60)
    ] + edge_case_rows()
    docs = corpora.distinct_documents(rows)
    lines = [
        (i, text) for i, doc in enumerate(docs) if doc[1] for text in doc[1].split("\n")
    ]
    shingle_sets = [
        shingles(corpora.lower(text).strip(WHITE_SPACE), 6) for _, text in lines
    ]
    components = corpora.similarity_components(shingle_sets)
    expected = []
    for doc_index, (doc_id, text) in enumerate(docs):
        line_ids = [
            i for i, (parent_index, _) in enumerate(lines) if parent_index == doc_index
        ]
        kept_lines = [lines[i][1] for i in line_ids if i == min(components[i])]
        expected.append(
            (
                doc_id,
                len(line_ids),
                len(line_ids) - len(kept_lines),
                text and "\n".join(kept_lines),
            )
        )
    assert_rows_equal(
        dedup_lines(documents(spark, rows), tile_seats=tile_seats), expected
    )


def test_drops_emptied_documents_and_preserves_columns(spark):
    footer = "Subscribe to our newsletter for weekly news about filling stations"
    rows = [
        (1, f"First.\n{footer}"),
        (2, f"{footer}!\n\nSecond."),
        (3, f"{footer}\n"),
        (4, None),
    ]
    expected = [(1, f"First.\n{footer}"), (2, "\nSecond."), (4, None)]
    result = drop_duplicate_lines(documents(spark, rows))
    assert_rows_equal(
        result, [(*row, None, *COLLIDING_COLUMN_NAMES) for row in expected]
    )
