"""Sequence packing preserves all tokens, and genetic search outperforms best-fit decreasing."""

import math
import random
import zlib

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.packing import GeneticSearch, IslandPacker, assemble_sequences
from forecourt.llm.tokenizing import tokenize_into_chunks
from tests.brute_force import group_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    expected_token_chunks,
    generate_text,
    tokenizer_file,
)
from tests.support import assert_rows_equal, collect_dicts, make_df, collect_tuples


def validate_and_count_sequences(packed_rows: list[dict], capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return their count."""
    sequences = group_rows(packed_rows, "sequence_id").values()
    for chunks in sequences:
        total_length = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
            assert chunk["offset"] == total_length
            total_length += chunk["length"]
        assert total_length <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_round_trip_preserves_tokens(spark, name):
    rng = random.Random(12)
    rows = [
        (n, f" It's {generate_text(rng, rng.randrange(90))}, 12.\n") for n in range(300)
    ] + edge_case_rows()
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_file(name), 256, end_id=1
    )
    packed_df = IslandPacker(256, pool_size=300).pack(chunks_df)
    assert_rows_equal(
        packed_df.select(chunks_df.columns), expected_token_chunks(rows, name, 256)
    )
    packed_rows = collect_dicts(packed_df)
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == validate_and_count_sequences(packed_rows, 256)
    assert all(
        sequences[r["sequence_id"]].startswith(r["ids"], 4 * r["offset"])
        for r in packed_rows
    )


def test_stem_based_tokenization_matches_full_text_tokenization(spark):
    rng = random.Random(18)
    fragments = [
        *"aeJIZéÉßÿŸÞµªİΣ水7'-<×.,;:!?  \n",
        "\u030c",
        "\u0307",
        "\xa0",
        "'s",
        "'LL",
        "The",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(12)))) for n in range(20_000)
    ]
    name = queries.TOKENIZER_FILE
    chunks_df = tokenize_into_chunks(
        documents(spark, rows), tokenizer_file(name), 256, end_id=1
    )
    assert_rows_equal(chunks_df, expected_token_chunks(rows, name, 256))


def test_tokenize_raises_instead_of_truncating_ids(spark):
    with pytest.raises(ValueError, match="do not fit"):
        queries.tokenize(documents(spark, []), id_bytes=1)


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    rng, lengths = random.Random(13), []
    for _ in range(60):
        first = rng.randint(380, 490)
        second = rng.randint(250, 255)
        lengths += [first, second, 1000 - first - second]
    search = GeneticSearch(np.array(lengths), 1000, np.random.default_rng(0))
    greedy_count, _ = search.cost(search.first_packings(1)[0])
    packed_rows = collect_dicts(
        IslandPacker(1000).pack(make_df(spark, {"length": "int"}, zip(lengths)))
    )
    assert sorted(chunk["length"] for chunk in packed_rows) == sorted(lengths)
    assert 60 <= validate_and_count_sequences(packed_rows, 1000) <= 63 < greedy_count


def test_unpackable_rows_are_retained_with_null_offset(spark):
    schema = {"length": "int", "item": "string", "pool": "string", "offset": "string"}
    df = make_df(
        spark, schema, [(length, "i", "p", "old") for length in (None, 0, 11, 10)]
    )
    packed_df = IslandPacker(10).pack(df).drop("sequence_id")
    assert_rows_equal(
        packed_df, [(10, "i", "p", 0)] + [(n, "i", "p", None) for n in (None, 0, 11)]
    )


def test_sequence_packing_query_on_sample_data(spark, sample):
    rows = collect_tuples(
        queries.read(spark, str(sample), "documents").select("doc_id", "text")
    )
    expected = [
        (*c[:4], zlib.crc32(c[4]))
        for c in expected_token_chunks(rows, queries.TOKENIZER_FILE, 4096)
    ]
    packed = queries.query_sequence_packing(spark, str(sample)).toArrow()
    assert_rows_equal(packed.drop_columns(["sequence_id", "offset"]), expected)
    min_sequences = math.ceil(sum(chunk[3] for chunk in expected) / 4096)
    assert validate_and_count_sequences(packed.to_pylist(), 4096) <= min_sequences + 1
