"""Tests for the corpus pipeline: stage chaining, empty inputs and task retries."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from forecourt.llm import queries
from forecourt.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    expected_token_chunks,
    generate_text,
)
from tests.support import assert_rows_equal, collect_dicts


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(16)
    footer = generate_text(rng, 12)
    texts = {n: "\n".join(generate_text(rng, 40) for _ in range(3)) for n in range(60)}
    low_quality = {
        100 + n: texts[n][::-1].upper().replace(" ", "!! ") for n in range(20)
    }
    texts |= {3: f"{texts[3]}\n{footer}", 4: f"{texts[4]}\n{footer}."}
    # An exact duplicate, and one with different line breaks that only word shingles detect.
    duplicates = {200: texts[1], 201: texts[2].replace("\n", " ")}
    rows = [
        (n, text, "abc"[n % 3])
        for n, text in (texts | low_quality | duplicates).items()
    ] + edge_case_rows()
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = {
        "doc_id": [*texts, *low_quality],
        "quality": [1] * len(texts) + [0] * len(low_quality),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            stage_inputs.append(collect_dicts(input_df))
            return stage(spark, input_df, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))

    _, filtered, suffix_deduped, near_deduped, mixed = stage_inputs
    for stage_rows, duplicate_ids in (
        (filtered, {200, 201}),
        (suffix_deduped, {201}),
        (near_deduped, set()),
    ):
        assert {row["doc_id"] for row in stage_rows} & set(
            range(300)
        ) == texts.keys() | duplicate_ids
    assert [
        row["doc_id"] for row in suffix_deduped if footer in (row["text"] or "")
    ] == [3]
    assert all(
        row["n_chars"] == len(row["text"]) for row in suffix_deduped if row["text"]
    )
    assert all(row[name] == name for row in mixed for name in COLLIDING_COLUMN_NAMES)
    sample_counts = Counter(row["doc_id"] for row in mixed)
    assert {sample_counts[n] for n in texts} >= {1, 2}
    assert (
        Counter(chunk["doc_id"] for chunk in packed if chunk["piece"] == 0)
        == sample_counts
    )
    expected = expected_token_chunks(
        [(r["doc_id"], r["text"]) for r in mixed], queries.TOKENIZER_FILE, 4096
    )
    uint32_ids = (
        np.frombuffer(chunk["ids"], "<u2").astype("<u4").tobytes() for chunk in packed
    )
    assert Counter(uint32_ids) == Counter(chunk[-1] for chunk in expected)


def test_empty_tables_give_empty_results(spark, sample, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_schema(sample / name).empty_table(), tmp_path / name)
    jobs = [job for name, job in vars(queries).items() if name.startswith("query_")]
    jobs.insert(0, corpus_pipeline.run)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda job: collect_dicts(job(spark, str(tmp_path))), jobs)
        assert list(results) == [[]] * 11


def test_task_retries_do_not_change_results(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    passage = generate_text(random.Random(17), 30)
    docs = documents(spark, [(n, f"{n} {passage} {n}") for n in range(12)])
    assert_rows_equal(
        remove_repeats(docs.mapInArrow(fail_first_attempt, docs.schema)),
        remove_repeats(docs),
    )
