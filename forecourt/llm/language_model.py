"""Train a maximum-entropy language model on a whole corpus, and score documents with it.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens are
identified by 64-bit hashes. The most frequent tokens get dedicated symbols. The rest are bucketed
into shared symbols by their first and last letters, and split a symbol's probability in proportion
to their exact counts with add-one smoothing. Each symbol reserves one pseudocount for unseen words.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from forecourt.llm.arrays import GOLDEN, Ragged, mix64
from forecourt.llm.corpus import frugal, store, with_identity
from forecourt.llm.maxent import MaxEnt, gradient_step
from forecourt.llm.saving import load_arrays, save_arrays
from forecourt.llm.texts import find_words, hash_runs, lower_ascii, text_blocks
from forecourt.operators.keyed import repartition_full_width
from forecourt.sources.storage import release_materialized

_END_TOKEN = 0
_BLOCK_BYTES = 1 << 18
_SYMBOL_BLOCK_BYTES = 1 << 16
_BLOCKS_PER_COUNT_BATCH = 64
# Number of slices the weights are split into for gradient aggregation.
_GRADIENT_SLICES = 64


@dataclass(frozen=True)
class Training:
    """Model size and training hyperparameters.

    The model has `width`**2 symbols and `rows` * `width` weights. Training runs for one epoch:
    documents are hash-partitioned into `steps` batches, with one update per batch. Tokens that make
    up at least 1 / `max_frequent` of the corpus (at most `max_frequent` tokens) are broadcast with
    the weights; the counts of all others stay in a table.
    """

    width: int = 32
    rows: int = 1 << 17
    steps: int = 6
    rate: float = 0.4
    damping: float = 6.0
    max_frequent: int = 1 << 21
    seed: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """Frequent `tokens` sorted by descending `counts`. The first `own` have dedicated symbols."""

    tokens: np.ndarray
    counts: np.ndarray
    own: int
    symbol_count: int

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)

    @property
    def symbol_type(self) -> np.dtype:
        """The dtype used to store symbols."""
        return np.min_scalar_type(self.symbol_count - 1).newbyteorder("<")

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's frequency rank, or -1 if it is not in the vocabulary."""
        return self._index.get_indexer(tokens)

    def symbols(self, ranks: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        """Map each token to its dedicated symbol, or to a shared symbol based on its shape."""
        shared_symbols = self.own + shapes % (self.symbol_count - self.own)
        return np.where((ranks >= 0) & (ranks < self.own), ranks, shared_symbols)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` is a materialized (token, shape, count) table of all seen tokens."""

    counts: DataFrame
    total: int
    distinct: int
    least_frequent: float
    vocabulary: _Vocabulary
    maxent: MaxEnt

    @classmethod
    def fit(cls, docs: DataFrame, config: Training = Training()) -> "LanguageModel":
        """Train on every row of `docs`, including duplicates.

        The texts are scanned twice regardless of the number of steps: once to count tokens and
        once to encode them as symbols.
        """
        texts = with_identity(docs).select(xxhash64("id", "tag").alias("lot"), "text")
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token bigint, shape int, count bigint"
        )
        counts = store(
            partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))
        )
        # Safe to collect: there are at most 65,536 shapes.
        shape_stats = counts.groupBy("shape").agg(F.sum("count"), count("*")).toArrow()
        shapes, occurrences, distinct_counts = (
            column.to_numpy() for column in shape_stats.columns
        )
        total = int(occurrences.sum())
        distinct = int(distinct_counts.sum())

        min_count = total / config.max_frequent
        symbol_count = config.width**2
        frequent = counts.where(col("count") >= min_count).toArrow()
        frequent = frequent.sort_by([("count", "descending"), ("token", "ascending")])
        tokens, token_shapes, token_counts = (
            column.to_numpy() for column in frequent.columns
        )
        n_dedicated = min(len(tokens), symbol_count // 2)
        vocabulary = _Vocabulary(tokens, token_counts, n_dedicated, symbol_count)

        masses = np.ones(symbol_count)
        oov_rank = np.array(-1)
        masses[:n_dedicated] += token_counts[:n_dedicated]
        np.add.at(
            masses, vocabulary.symbols(oov_rank, shapes), occurrences + distinct_counts
        )
        np.subtract.at(
            masses,
            vocabulary.symbols(oov_rank, token_shapes[:n_dedicated]),
            masses[:n_dedicated],
        )
        maxent = MaxEnt(masses, np.zeros((config.rows, config.width), np.float32))
        batches = _write_training_batches(texts, vocabulary, config.steps)
        for step in range(config.steps):
            batch = batches.where(col("step") == step)
            update = _compute_weight_update(
                batch, vocabulary.symbol_type, maxent, config, step
            )
            maxent = replace(maxent, weights=maxent.weights + update)
        release_materialized(batches)
        return cls(counts, total, distinct, min_count, vocabulary, maxent)

    def save(self, path: str) -> None:
        """Write the model to a new directory so it outlives the Spark application."""
        self.counts.write.parquet(f"{path}/counts")
        save_arrays(
            self.counts.sparkSession,
            f"{path}/parameters",
            sizes=[self.total, self.distinct, self.vocabulary.own],
            least_frequent=self.least_frequent,
            tokens=self.vocabulary.tokens,
            counts=self.vocabulary.counts,
            masses=self.maxent.masses,
            weights=self.maxent.weights,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        params = load_arrays(spark, f"{path}/parameters")
        total, distinct, n_dedicated = params["sizes"].tolist()
        vocabulary = _Vocabulary(
            params["tokens"], params["counts"], n_dedicated, len(params["masses"])
        )
        maxent = MaxEnt(params["masses"], params["weights"])
        counts = spark.read.parquet(f"{path}/counts")
        return cls(
            counts, total, distinct, params["least_frequent"].item(), vocabulary, maxent
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        `score` is the log10 probability of the whole text. `base_score` is the same under a unigram
        model with add-one smoothing, and `n_known` counts the tokens seen in training. A null or
        empty text is scored as just the end token. Duplicate rows are scored separately.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.maxent)
        )

        @frugal
        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, maxent = model_broadcast.value
            log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
            log_masses = np.log(maxent.masses)
            for rows, block in text_blocks(batches, _BLOCK_BYTES):
                tokens, shapes = _tokenize(block)
                ranks = vocabulary.ranks(tokens.values)
                symbols = tokens.with_values(vocabulary.symbols(ranks, shapes))
                unit_log_probs = (
                    maxent.log_probabilities(symbols) - log_masses[symbols.values]
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "n_tokens": tokens.counts,
                        "per_unit": tokens.with_values(unit_log_probs).reduce()
                        / np.log(10),
                        "units": tokens.with_values(log_counts[ranks]).reduce(),
                        "rare": tokens.filter(ranks < 0).to_lists(),
                    }
                )

        schema = "doc_id bigint, n_tokens bigint, per_unit double, units double, rare array<bigint>"
        scored = (
            with_identity(docs).select("doc_id", "text").mapInArrow(score_texts, schema)
        )
        scored = store(scored.withColumn("row", monotonically_increasing_id()))
        model_broadcast.destroy()

        rare_token_stats = (
            scored.select("row", explode("rare").alias("token"))
            .join(self.counts.where(col("count") < self.least_frequent), "token")
            .groupBy("row")
            .agg(count("*").alias("known"), expr("sum(log10(count + 1)) AS rare_units"))
        )
        log_count_sum = col("units") + zeroifnull("rare_units")
        base_unit_log_prob = -float(np.log10(self.total + self.distinct + 1))
        with_rare_count = scored.withColumn("rare", size("rare"))
        return with_rare_count.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("rare") + zeroifnull("known")).alias("n_known"),
            (log_count_sum + col("n_tokens") * base_unit_log_prob).alias("base_score"),
            (log_count_sum + col("per_unit")).alias("score"),
        )


def _tokenize(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each text's tokens and each token's shape, a hash of its first two and last bytes."""
    texts = lower_ascii(texts)
    starts, lengths = find_words(texts)
    first = starts.values
    data = texts.values.astype(np.int32)
    affixes = (
        data[first] << 16 | data[first + (lengths > 1)] << 8 | data[first + lengths - 1]
    )
    shapes = (mix64(affixes) >> 48).astype(np.int32)
    hashes = hash_runs(texts, starts, lengths).values.view(np.int64)
    ends = starts.offsets[1:]
    tokens = Ragged.from_counts(np.insert(hashes, ends, _END_TOKEN), starts.counts + 1)
    return tokens, np.insert(shapes, ends, _END_TOKEN)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts before the shuffle, 16 MB of text at a time."""
    tokenized = (_tokenize(block) for _, block in text_blocks(batches, _BLOCK_BYTES))
    tables = (
        pa.table({"token": tokens.values, "shape": shapes})
        for tokens, shapes in tokenized
    )
    while chunk := list(islice(tables, _BLOCKS_PER_COUNT_BATCH)):
        grouped = pa.concat_tables(chunk).group_by(
            ["token", "shape"], use_threads=False
        )
        counts = grouped.aggregate([([], "count_all")])
        yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _write_training_batches(
    texts: DataFrame, vocabulary: _Vocabulary, steps: int
) -> DataFrame:
    """Materialize each text's hash (`lot`) and `symbols`, partitioned by training `step`."""
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)

    @frugal
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocab_broadcast.value
        for rows, block in text_blocks(batches, _BLOCK_BYTES):
            tokens, shapes = _tokenize(block)
            symbols = vocab.symbols(vocab.ranks(tokens.values), shapes).astype(
                vocab.symbol_type
            )
            packed = tokens.with_values(symbols).to_binary()
            yield pa.record_batch({"lot": rows["lot"], "symbols": packed})

    encoded = texts.mapInArrow(encode, "lot bigint, symbols binary")
    partitioned = store(
        encoded.withColumn("step", pmod(col("lot"), lit(steps))), "step"
    )
    vocab_broadcast.destroy()
    return partitioned


def _compute_weight_update(
    batch: DataFrame, symbol_type: np.dtype, maxent: MaxEnt, config: Training, step: int
) -> np.ndarray:
    """Compute the weight update for one batch of documents.

    Each task emits one compressed gradient. Gradients are shuffled and summed by slice, so the
    result collected to the driver is the size of the weights regardless of the number of tasks.
    """
    model_broadcast = batch.sparkSession.sparkContext.broadcast(maxent)
    n_weights = maxent.weights.size
    slice_size = -(-n_weights // _GRADIENT_SLICES)
    learning_rate = config.rate / np.sqrt(1 + step / 2)

    @frugal
    def compute_gradients(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = model_broadcast.value
        counts = np.zeros((2, _GRADIENT_SLICES * slice_size), np.uint32)
        for rows, block in text_blocks(batches, _SYMBOL_BLOCK_BYTES, "symbols"):
            values = block.values.view(symbol_type).astype(np.int64)
            symbols = Ragged(values, block.offsets // symbol_type.itemsize)
            doc_seeds = np.repeat(
                mix64(rows["lot"].to_numpy() ^ config.seed), symbols.counts
            )
            model.count(
                symbols, doc_seeds + symbols.places().view(np.uint64) * GOLDEN, counts
            )
        for slice_id, slice_counts in enumerate(
            np.split(counts, _GRADIENT_SLICES, axis=1)
        ):
            if slice_counts.any():
                compressed = pa.compress(slice_counts.tobytes(), "zstd", asbytes=True)
                yield pa.record_batch({"slice": [slice_id], "counts": [compressed]})

    def aggregate_slice(
        key: tuple, parts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * slice_size, np.int64)
        for compressed in (
            cell.as_buffer() for part in parts for cell in part["counts"]
        ):
            counts += np.frombuffer(
                pa.decompress(compressed, 8 * slice_size, "zstd"), np.uint32
            )
        update = gradient_step(counts.reshape(2, -1), learning_rate, config.damping)
        yield pa.record_batch({"slice": [key[0].as_py()], "change": [update.tobytes()]})

    gradients = repartition_full_width(
        batch.mapInArrow(compute_gradients, "slice bigint, counts binary"), "slice"
    )
    slice_updates = gradients.groupBy("slice").applyInArrow(
        aggregate_slice, "slice bigint, change binary"
    )
    update = np.zeros((_GRADIENT_SLICES, slice_size), np.float32)
    for slice_id, values in slice_updates.collect():
        update[slice_id] = np.frombuffer(values, np.float32)
    model_broadcast.destroy()
    return update.ravel()[:n_weights].reshape(maxent.weights.shape)
