"""Column-wise suffix sorting and substring deduplication match brute-force references."""

import hashlib
import os
import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import bwt, queries
from forecourt.llm.arrays import Ragged
from forecourt.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import (
    distinct_documents,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    rank,
)
from tests.support import assert_rows_equal, collect_tuples


def brute_force_dedup(rows, length: int) -> list[tuple]:
    """Return (doc_id, n_bytes, spans, kept) per document by indexing every `length`-byte window."""
    first_rank_by_window, result = {}, []
    for doc_id, text in distinct_documents(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_rank_by_window.setdefault(
                data[start : start + length], rank(doc_id)
            ) < rank(doc_id):
                removal_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append((doc_id, len(data), spans, kept_bytes))
    return result


@pytest.mark.parametrize("page_rows", [1, 5, 1000])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\0ab\xc3"])
def test_suffix_sort(tmp_path, page_rows, alphabet):
    rng = random.Random(page_rows)
    strings = [
        bytes(rng.choices(alphabet, k=length))
        for length in (0, 9, 1, 12, 3, 12, 7, 0, 5)
    ]
    packed = Ragged.from_binary(pa.array(strings))
    pages = list(bwt.sorted_suffixes(packed, 3, tmp_path.as_uri(), page_rows))
    actual = {
        name: np.concatenate([page[name] for page in pages]).tolist()
        for name in pages[0]
    }

    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    )
    assert actual == {
        "bwt": [strings[n][i - 1] if i else bwt.START for _, n, i in suffixes],
        "lcp": [0]
        + [len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)],
        "origin": [
            packed.offsets[n] + i if len(s) >= 3 else -1 for s, n, i in suffixes
        ],
    }
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("length", "documents_per_anchor"), [(50, 50_000), (50, 4), (9, 20)]
)
def test_remove_repeats_matches_brute_force(spark, length, documents_per_anchor):
    rng = random.Random(1)
    footer = generate_text(rng, 25)
    original = generate_text(rng, 120)
    boundary_text = "".join(rng.choices("ABCDEFGH", k=50))
    texts = [
        f"{generate_text(rng, 15)} {footer} {generate_text(rng, 15)}" for _ in range(40)
    ]
    texts += [original] * 5 + [
        replace_random_words(rng, original, edits) for edits in range(1, 12)
    ]
    texts += [
        f"x{boundary_text}x",
        f"y{boundary_text}y",
        f"z{boundary_text[1:]}z",
        boundary_text,
        "short",
        "short",
    ]
    texts += [
        boundary_text[:25],
        boundary_text[25:],
        generate_text(rng, 20) * 3,
        "a" * 300,
        "a" * 70,
    ]
    texts += [f"{'水' * 17}é", f"{'水' * 17}è"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    result = remove_repeats(documents(spark, rows), length, documents_per_anchor)
    assert_rows_equal(result, brute_force_dedup(rows, length))


def test_suffix_dedup_query_on_sample_data(spark, sample):
    rows = collect_tuples(
        queries.read(spark, str(sample), "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_dedup(rows, 50)
    ]
    assert_rows_equal(queries.query_suffix_dedup(spark, str(sample)), expected)
