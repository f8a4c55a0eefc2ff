"""Tests that CLI commands forward their options and write their output. All texts are synthetic."""

import random
from collections import Counter
from itertools import count

import pytest

from forecourt.llm import queries
from forecourt.llm.cli import main
from tests.llm.corpora import (
    documents,
    replace_random_words,
    expected_token_chunks,
    generate_text,
    tokenizer_file,
)
from tests.support import assert_rows_equal, collect_dicts, make_df


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def run(new_path):
    """Provide a helper that runs a command on a DataFrame and returns the output path."""

    def run_command(command: str, df, *options) -> str:
        input_path, output_path = new_path(), new_path()
        df.write.parquet(input_path)
        main(
            [
                command,
                "--input",
                input_path,
                "--output",
                output_path,
                *map(str, options),
            ]
        )
        return output_path

    return run_command


def test_deduplication(spark, run):
    rng = random.Random(21)
    text = generate_text(rng, 100)
    docs = documents(
        spark, [(1, text), (2, text), (3, replace_random_words(rng, text, 1))]
    )
    trimmed = spark.read.parquet(
        run("remove-repeats", docs, "--bytes", len(text.encode()))
    )
    assert_rows_equal(
        trimmed.selectExpr("doc_id", "size(spans)"), [(1, 0), (2, 1), (3, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(run("dedup-lines", docs)), docs.filter("doc_id = 1")
    )
    deduplicated = spark.read.parquet(run("dedup-documents", docs, "--percent", 99))
    assert_rows_equal(deduplicated, docs.filter("doc_id <> 2"))


def test_license_scan(spark, run):
    output_path = run(
        "scan-licenses", documents(spark, [(1, "Released under the MIT License.")])
    )
    assert_rows_equal(spark.read.parquet(output_path).select("licenses"), [(["MIT"],)])


def test_saved_models_can_be_applied_by_another_command(spark, run, new_path):
    rng, labels_path = random.Random(22), new_path()
    texts = [
        generate_text(rng, 40) if doc_id % 2 else "BUY!!! " * 40 for doc_id in range(20)
    ]
    docs = documents(spark, enumerate(texts))
    docs.selectExpr("doc_id", "doc_id % 2 AS good").write.parquet(labels_path)
    model_path = run(
        "fit-quality", docs, "--labels", labels_path, "--label-column", "good"
    )
    filtered = spark.read.parquet(run("filter-quality", docs, "--model", model_path))
    assert_rows_equal(filtered, docs.filter("doc_id % 2 = 1"))

    model_path = run("fit-language-model", docs, "--steps", 1)
    scores_path = run(
        "score-texts", documents(spark, [(1, "buy!!! unseen")]), "--model", model_path
    )
    assert_rows_equal(
        spark.read.parquet(scores_path).select("n_tokens", "n_known"), [(3, 2)]
    )


def test_mixing(spark, run):
    docs = documents(
        spark, [(doc_id, "one two", "abc"[doc_id % 3]) for doc_id in range(12)]
    )
    mixed = spark.read.parquet(
        run("mix-sources", docs, "--weight", "a=2", "--weight", "b=1")
    )
    assert Counter(row["source"] for row in collect_dicts(mixed)) == {"a": 8, "b": 4}


def test_packing(spark, run):
    rows = [(1, "one two three four five"), (2, "six")]
    tokenizer_name = queries.TOKENIZER_FILE
    options = (
        "--tokenizer",
        tokenizer_file(tokenizer_name),
        "--end-id",
        1,
        "--tokens",
        8,
    )
    sequences = spark.read.parquet(
        run("pack-sequences", documents(spark, rows), *options)
    )
    ids = b"".join(
        chunk[-1] for chunk in expected_token_chunks(rows, tokenizer_name, 8)
    )
    assert_rows_equal(sequences.drop("sequence_id"), [(ids, [1, 2], [0, 6])])


@pytest.mark.parametrize("kind", [[], ["--exact"]], ids=["forest", "exact"])
def test_vector_search(spark, run, kind):
    points = make_df(
        spark, {"vec_id": "bigint", "x": "double"}, [(1, 1.0), (2, 2.0), (3, -1.0)]
    )
    vectors = points.selectExpr("vec_id", "array(x, 1) AS embedding")
    index_path = run("index-vectors", vectors, *kind)
    hits = spark.read.parquet(
        run("search-vectors", vectors, "--index", index_path, "--k", 1, *kind)
    )
    assert_rows_equal(hits.select("query_id", "vec_id"), [(1, 2), (2, 1), (3, 1)])


def test_fails_fast_if_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(
            ["dedup-lines", "--input", f"{tmp_path}/missing", "--output", str(tmp_path)]
        )
