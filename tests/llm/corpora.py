"""Small test corpora. All texts are synthetic, including the low-quality and duplicate ones."""

import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests import brute_force

MAX_ID = 2**63 - 1

# Names that the operators use for intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "id tag row digest component key lines kept spans bytes size copies item length offset place "
    "score label metadata first tile weight before"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ta ne mi so lu ker vin dor é ßa 水 pra".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a text of `num_words` synthetic words."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with synthetic ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = generate_text(rng, 1)
    return " ".join(tokens)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, very long and periodic texts, and duplicate rows and IDs."""
    rng = random.Random(99)
    duplicate_row = (9005, generate_text(rng, 40), "b")
    return [
        (9000, None, "a"),
        (9001, "", None),
        (9002, " \t\r\n\x0b\x0c\n", "a"),
        (9003, generate_text(rng, 30_000), "b"),
        (9004, "ab" * 20_000, "a"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text(rng, 40), "b"),
        (None, generate_text(rng, 30) + " " + "ab" * 60, None),
        (-7, "One\x00two Three 🙂 <|endoftext|> İΣ é", "é"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, source]) rows.

    Extra columns are added to expose name collisions with the operators' own columns.
    """
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs = spark.createDataFrame(table).repartition(3)
    return docs.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def distinct_documents(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs, sorted by ID with nulls last."""
    return sorted({tuple(row[:2]) for row in rows}, key=lambda row: rank(row[0]))


def rank(doc_id: int | None) -> int:
    """Return the sort key for a document ID, with nulls last."""
    return MAX_ID if doc_id is None else doc_id


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def shingles(tokens: Sequence, width: int) -> set[tuple]:
    """Return the n-grams of length `width`. A shorter, non-empty input forms a single shingle."""
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def similarity_components(
    sets: Sequence[set], threshold_pct: int = 80
) -> dict[int, set]:
    """Map each set's index to its connected component at the given Jaccard threshold."""
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)
    ]
    return brute_force.connected_components(range(len(sets)), edges)


def tokenizer_file(name: str) -> str:
    """Return the path of a public tokenizer file in `TOKENIZER_DIR`."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_token_chunks(rows, tokenizer_name: str, max_tokens: int) -> list[tuple]:
    """Tokenize each full text separately into (doc_id, chunk index, start, length, ids) chunks."""
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    chunks = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), max_tokens):
            chunk = ids[start : start + max_tokens]
            chunks.append(
                (doc_id, start // max_tokens, start, len(chunk), chunk.tobytes())
            )
    return chunks
