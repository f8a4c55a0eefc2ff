"""Tests for patience diff alignment and license detection in synthetic documents."""

import random
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.license_scan import align, scan_licenses
from forecourt.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import documents, edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_dicts

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def longest_common_subsequence(a: list, b: list) -> int:
    lengths = [0] * (len(b) + 1)
    for left in a:
        prev = lengths[:]
        for j, right in enumerate(b):
            lengths[j + 1] = (
                prev[j] + 1 if left == right else max(prev[j + 1], lengths[j])
            )
    return lengths[-1]


@hypothesis_settings
@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_alignment_is_a_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))
    assert align(text, text) == [(i, i) for i in range(len(text))]


@hypothesis_settings
@given(st.permutations(range(12)), st.permutations(range(12)))
def test_alignment_is_optimal_for_unique_words(text, template):
    assert len(align(text, template)) == longest_common_subsequence(text, template)


def test_repeated_words_become_anchors_within_gaps():
    text = "A x the y B z the C".split()
    template = "A the B the w C".split()
    assert align(text, template) == [(0, 0), (2, 1), (4, 2), (6, 3), (7, 5)]


def test_identifies_each_template_unambiguously_with_byte_offsets(spark):
    rng = random.Random(5)
    texts = [
        f"{generate_text(rng, 30)}\n{text.upper()} {generate_text(rng, 30)}"
        for _, text, _ in TEMPLATES
    ]
    for row in collect_dicts(scan_licenses(documents(spark, enumerate(texts)))):
        (match,), template = row["matches"], TEMPLATES[row["doc_id"]]
        assert (match["license"], match["coverage"]) == (template.name, 1.0)
        matched_text = (
            texts[row["doc_id"]].encode()[match["start"] : match["stop"]].decode()
        )
        assert matched_text == template.text.upper().rstrip(".")


def test_edited_repeated_and_misleading_notices(spark):
    rng = random.Random(6)
    mit_words = TEMPLATES[0].text.split()
    cases = [
        (" * ".join(word for n, word in enumerate(mit_words) if n % 9 != 5), ["MIT"]),
        ("\u00a0".join(mit_words).replace('"Software"', "“Software”"), ["MIT"]),
        (" ".join(mit_words[:40]), []),
        (" ".join(rng.sample(mit_words, len(mit_words))), []),
        ("Released under the MIT License.\n" * 3, ["MIT"] * 3),
        ("All rights reserved. " * 3000, ["All-Rights-Reserved"] * 3000),
        (
            "All rights reserved. Licensed under CC BY-NC 4.0.",
            ["All-Rights-Reserved", "CC-BY-NC-4.0"],
        ),
        ("Released under the Acme License.", []),
        ("Licensed under the GNU General Public License, version 7.", []),
        (
            f"under the {generate_text(rng, 20)} MIT {generate_text(rng, 20)} license",
            [],
        ),
    ]
    scans = scan_licenses(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = [(n, licenses) for n, (_, licenses) in enumerate(cases)]
    assert_rows_equal(scans.select("doc_id", "matches.license"), expected)


def test_custom_templates_and_edge_case_rows(spark):
    rows = [(1, "Reprodução proibida sem a autorização!"), *edge_case_rows()]
    templates = [Template("Reservado", "reprodução proibida sem autorização prévia")]
    scans = scan_licenses(documents(spark, rows), templates).select(
        "doc_id", "matches.coverage"
    )
    assert_rows_equal(scans, [(1, [0.8])] + [(row[0], []) for row in edge_case_rows()])
