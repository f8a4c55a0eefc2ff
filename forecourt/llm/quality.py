"""Quality classifier using a factorisation machine on hashed words, text statistics and metadata."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    lit,
    log2,
    signum,
    xxhash64,
)
from pyspark.sql.types import NumericType

from forecourt.llm.arrays import GOLDEN, Ragged
from forecourt.llm.corpus import frugal, store, text_or_empty
from forecourt.llm.factorization import FactorizationMachine, SparseRows
from forecourt.llm.saving import load_arrays, save_arrays
from forecourt.llm.texts import (
    find_runs,
    find_words,
    hash_runs,
    in_range,
    is_space,
    lower_ascii,
    text_blocks,
)
from forecourt.operators.keyed import first_per_key
from forecourt.session import ship_library
from forecourt.sources.storage import release_materialized

# Features describing text structure. Most are fractions of a text's bytes, words or lines.
STATISTICS = (
    "log_words",
    "shortness",
    "log_word_length",
    "log_line_words",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "non_ascii",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_pairs",
    "repeated_lines",
    "finished_lines",
)

_EXAMPLE_SCHEMA = (
    "doc_id bigint, tag bigint, label double, "
    "numbers array<int>, amounts array<float>, statistics array<float>"
)
# Word features are numerous and sparse, so they are regularised more than the statistics.
_HASHED_PENALTY, _STATISTIC_PENALTY = 1e-2, 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Scores documents using only their text and the `metadata` columns or expressions."""

    machine: FactorizationMachine
    buckets: int
    metadata: Sequence[Column | str]
    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column | str] = (),
        max_examples: int = 10_000,
        buckets: int = 1 << 14,
        rank: int = 8,
        seed: int = 0,
    ) -> "QualityModel":
        """Train a model on `labels` (doc_id, label), where 1 is good and 0 is bad.

        Training uses a seeded sample of at most `max_examples` labelled documents. Executors reduce
        each one to at most `buckets` word features. Null labels and ids are ignored. For duplicate
        ids, the labels are averaged and a single text is used. If there are no labelled documents,
        every score is 0.5.
        """
        ship_library(docs.sparkSession)
        doc_id = col("doc_id").cast("bigint").alias("doc_id")
        texts = docs.select(
            doc_id, text_or_empty().alias("text"), _metadata(docs, metadata)
        )
        sampled_labels = store(
            labels.dropna(subset=["doc_id", "label"])
            .groupBy(doc_id)
            .agg(avg(col("label").cast("double")).alias("label"))
            .join(texts.select("doc_id"), "doc_id", "left_semi")
            .orderBy(xxhash64(lit(seed), "doc_id"))
            .limit(max_examples)
        )

        @frugal
        def build_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, block in text_blocks(batches):
                hashed, statistics = _extract_features(block, rows["metadata"], buckets)
                flat_stats = Ragged.from_counts(
                    statistics.ravel(), [statistics.shape[1]] * len(rows)
                )
                yield pa.record_batch(
                    {name: rows[name] for name in ("doc_id", "tag", "label")}
                    | {
                        "numbers": hashed.numbers.to_lists(),
                        "amounts": hashed.numbers.with_values(
                            hashed.amounts
                        ).to_lists(),
                        "statistics": flat_stats.to_lists(),
                    }
                )

        labelled = texts.join(broadcast(sampled_labels), "doc_id")
        tagged = labelled.withColumn("tag", xxhash64("text", "metadata"))
        deduped = first_per_key(
            tagged.mapInArrow(build_examples, _EXAMPLE_SCHEMA), ["doc_id"], "tag"
        )
        examples = deduped.toArrow().sort_by("doc_id")
        release_materialized(sampled_labels)

        feature_indices, feature_values, flat_stats = (
            Ragged.from_lists(examples[name].combine_chunks())
            for name in ("numbers", "amounts", "statistics")
        )
        statistics = flat_stats.values.reshape(len(examples), len(STATISTICS))
        train_stats = (
            statistics if len(examples) else np.zeros((1, len(STATISTICS)), np.float32)
        )
        means = train_stats.mean(axis=0)
        scales = train_stats.std(axis=0) + 0.05
        dense = _standardise(statistics, means, scales)
        penalties = np.repeat(
            [_HASHED_PENALTY, _STATISTIC_PENALTY], [buckets, dense.shape[1]]
        )
        features = SparseRows(feature_indices, feature_values.values).with_dense(
            dense, buckets
        )
        targets = examples["label"].to_numpy()
        machine = FactorizationMachine.fit(features, targets, penalties, rank, seed)
        return cls(machine, buckets, tuple(metadata), means, scales)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The `metadata` expressions are not saved."""
        save_arrays(
            spark,
            path,
            parameters=self.machine.parameters,
            sizes=[self.buckets, len(self.metadata)],
            centres=self.centres,
            spreads=self.spreads,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Sequence[Column | str] = ()
    ) -> "QualityModel":
        """Load a model written by `save`. `metadata` must match what was used for training."""
        saved = load_arrays(spark, path)
        buckets, metadata_count = saved["sizes"].tolist()
        if len(metadata) != metadata_count:
            raise ValueError(
                f"The model was fitted with {metadata_count} metadata columns."
            )
        machine = FactorizationMachine(saved["parameters"])
        return cls(
            machine, buckets, tuple(metadata), saved["centres"], saved["spreads"]
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1. Requires no shuffle.

        Null text is scored as empty text, and a null metadata value is its own category.
        """
        return docs.withColumn("score", self._score(docs))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least `threshold`, unchanged and including duplicates."""
        return docs.filter(self._score(docs) >= threshold)

    def _score(self, docs: DataFrame) -> Column:
        machine = self.machine
        buckets = self.buckets
        scaling = (self.centres, self.spreads)

        @arrow_udf("double")
        def predict_probability(text: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = [np.empty(0)]
            for rows, block in text_blocks(
                [pa.record_batch({"text": text, "metadata": metadata})]
            ):
                hashed, statistics = _extract_features(block, rows["metadata"], buckets)
                dense = _standardise(statistics, *scaling)
                scores.append(machine.probabilities(hashed.with_dense(dense, buckets)))
            return pa.array(np.concatenate(scores))

        ship_library(docs.sparkSession)
        return predict_probability(text_or_empty(), _metadata(docs, self.metadata))


def _metadata(docs: DataFrame, columns: Sequence[Column | str]) -> Column:
    """Hash each metadata column, binning numeric values by order of magnitude first."""

    def to_category(column: Column | str) -> Column:
        value = col(column) if isinstance(column, str) else column
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            return signum(value) * ceil(log2(F.abs(value.cast("double")) + 1))
        return value

    hashes = (xxhash64(lit(i), to_category(column)) for i, column in enumerate(columns))
    return array(*hashes).cast("array<bigint>").alias("metadata")


def _extract_features(
    texts: Ragged, metadata: pa.ListArray, buckets: int
) -> tuple[SparseRows, np.ndarray]:
    """Return the hashed word and metadata features and the `STATISTICS` row for each text."""
    starts, lengths = find_words(texts)
    words = hash_runs(lower_ascii(texts), starts, lengths)
    indices, term_counts = words.with_values(
        (words.values % buckets).astype(np.int32)
    ).tally()
    weights = np.sqrt(term_counts / np.repeat(words.counts, indices.counts)).astype(
        np.float32
    )
    meta_hashes = Ragged.from_lists(metadata)
    row_ends = np.repeat(indices.offsets[1:], meta_hashes.counts)
    hashed = Ragged.from_counts(
        np.insert(indices.values, row_ends, meta_hashes.values % buckets),
        indices.counts + meta_hashes.counts,
    )
    statistics = _compute_statistics(texts, words, lengths)
    matrix = np.column_stack([statistics[name] for name in STATISTICS]).astype(
        np.float32
    )
    return SparseRows(hashed, np.insert(weights, row_ends, 1)), matrix


def _compute_statistics(
    texts: Ragged, words: Ragged, word_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    def fraction_where(rows: Ragged, mask: np.ndarray) -> np.ndarray:
        return rows.with_values(mask).reduce() / np.maximum(rows.counts, 1)

    def duplicate_fraction(rows: Ragged) -> np.ndarray:
        return (rows.counts - rows.tally()[0].counts) / np.maximum(rows.counts, 1)

    data = texts.values
    word_count = np.maximum(words.counts, 1)
    is_sentence_end = (data == ord(".")) | (data == ord("?"))
    masks = {
        "capitals": in_range(data, "A", "Z"),
        "digits": in_range(data, "0", "9"),
        "punctuation": is_sentence_end | (data == ord(",")),
        "non_ascii": data >= 0x80,
    }
    masks["symbols"] = ~np.any(
        [in_range(data, "a", "z"), is_space(data), *masks.values()], axis=0
    )
    lines, line_lengths = find_runs(texts, data != ord("\n"))
    distinct, term_counts = words.tally()
    bigrams = words.with_values(words.values * GOLDEN + np.roll(words.values, 1))
    return {name: fraction_where(texts, mask) for name, mask in masks.items()} | {
        "log_words": np.log1p(words.counts),
        "shortness": 1 / np.sqrt(word_count),
        "log_word_length": np.log1p(
            words.with_values(word_lengths).reduce() / word_count
        ),
        "log_line_words": np.log1p(words.counts / np.maximum(lines.counts, 1)),
        "short_words": fraction_where(words, word_lengths <= 3),
        "distinct_words": distinct.counts / word_count,
        "commonest_word": distinct.with_values(term_counts).reduce(np.maximum)
        / word_count,
        "repeated_pairs": duplicate_fraction(bigrams.filter(words.places() > 0)),
        "repeated_lines": duplicate_fraction(hash_runs(texts, lines, line_lengths)),
        "finished_lines": fraction_where(
            lines, is_sentence_end[lines.values + line_lengths - 1]
        ),
    }


def _standardise(
    statistics: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardise the statistics, clip outliers and append a constant bias column."""
    scaled = ((statistics - means) / scales).clip(-5, 5)
    return np.pad(scaled, ((0, 0), (0, 1)), constant_values=1)
