"""Remove substrings that already occur in an earlier document, using suffix sorting.

A single suffix array over the whole corpus cannot be built in parallel, so the corpus is
partitioned into collections that are sorted independently. Each window of `length` bytes has an
anchor (minimizer): the minimum hash among its substrings of half that length. Identical windows
have the same anchor, so only passages with the same anchor need to be sorted together, and only if
it occurs in different texts. Hashes are used only for partitioning; duplicates are detected from
the longest common prefixes (LCP).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from forecourt.llm.arrays import (
    Ragged,
    mix64,
    is_run_start,
    concat_ranges,
    rebatch_by_key,
)
from forecourt.llm.bwt import sorted_suffixes
from forecourt.llm.corpus import (
    IDENTITY_COLUMNS,
    digest,
    frugal,
    join_results,
    store,
    valid_utf8_text,
    with_identity,
)
from forecourt.llm.shared_keys import find_shared_keys
from forecourt.llm.texts import find_runs, text_blocks
from forecourt.operators.keyed import first_per_key, repartition_full_width
from forecourt.sources.storage import release_materialized, scratch_folder

_PASSAGE_SCHEMA = "key bigint, crowded boolean, id bigint, tag bigint, bytes binary, starts array<int>"
_RUN_SCHEMA = (
    "id bigint, tag bigint, starts array<int>, skip int, size int, undecided binary"
)
_PASSAGES_AT_ONCE = 1 << 17
_COLLECTION_PASSAGES = 1 << 15
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class _PassageSplitter:
    """Splits texts into passages: runs of `length`-byte windows that share an anchor."""

    length: int

    @property
    def choices(self) -> int:
        """The number of candidate anchor substrings per window."""
        return self.length // 2 + 1

    def runs(self, texts: Ragged) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return each text's anchors, plus the start offset and window count of each run."""
        hashes = texts.values.astype(np.uint64)
        factors = mix64(np.arange(64)) | np.uint64(1)
        for factor, step in zip(
            factors, _doubling_steps(self.length - self.choices + 1)
        ):
            shifted = hashes[step:]
            hashes = hashes[:-step] * factor
            hashes += shifted
        hashes *= factors[-1]
        for step in _doubling_steps(self.choices):
            hashes = np.minimum(hashes[:-step], hashes[step:])

        is_start = is_run_start(hashes)
        is_start[texts.offsets[texts.offsets < len(is_start)]] = True
        starts = np.flatnonzero(is_start)
        anchors = Ragged(mix64(hashes[starts]), np.searchsorted(starts, texts.offsets))
        limits = np.repeat(texts.offsets[1:] - self.length + 1, anchors.counts)
        num_windows = np.minimum(np.diff(starts, append=len(is_start)), limits - starts)
        return (
            anchors.filter(num_windows > 0),
            starts[num_windows > 0],
            num_windows[num_windows > 0],
        )

    def keys(self, texts: Ragged) -> Ragged:
        """Return each text's anchors."""
        return self.runs(texts)[0]

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the passages at each document's shared `anchors`, deduplicated per document."""
        for rows, texts in text_blocks(batches, _BLOCK_BYTES):
            keys, run_starts, num_windows = self.runs(texts)
            shared = rows["anchors"].flatten()
            shared_idx = pc.index_in(keys.values.view(np.int64), shared.field("key"))
            shared_idx = shared_idx.fill_null(-1).to_numpy()

            # Periodic text produces long runs with one anchor; split them into multiple passages.
            num_passages = np.where(shared_idx >= 0, -(-num_windows // self.choices), 0)
            run_idx = np.repeat(np.arange(len(num_passages)), num_passages)
            offsets = self.choices * concat_ranges(0, num_passages)
            starts = run_starts[run_idx] + offsets
            row_idx = keys.owners()[run_idx]
            sizes = (
                np.minimum(num_windows[run_idx] - offsets, self.choices)
                + self.length
                - 1
            )
            slices = _slice_bytes(texts, starts, sizes)

            dedup_keys = (
                row_idx * len(slices) + slices.dictionary_encode().indices.to_numpy()
            )
            order = np.argsort(dedup_keys)
            group_starts = np.flatnonzero(is_run_start(dedup_keys[order]))
            positions = (starts - texts.offsets[row_idx]).astype(np.int32)
            unique_idx = order[group_starts]
            docs = rows.select(IDENTITY_COLUMNS).take(row_idx[unique_idx])
            splits = (
                shared.field("splits")
                .to_numpy()[shared_idx[run_idx[unique_idx]]]
                .astype(np.uint64)
            )
            salts = mix64(docs["tag"].to_numpy()) % splits
            yield pa.record_batch(
                {
                    "key": (keys.values[run_idx[unique_idx]] + salts).view(np.int64),
                    "crowded": splits > 1,
                    "id": docs["id"],
                    "tag": docs["tag"],
                    "bytes": slices.take(unique_idx),
                    "starts": Ragged(
                        positions[order], np.append(group_starts, len(order))
                    ).to_lists(),
                }
            )


def _slice_bytes(texts: Ragged, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Extract short byte slices with the given `starts` and `sizes`."""
    width = sizes.max(initial=0)
    windows = sliding_window_view(np.pad(texts.values, (0, width)), width)[starts]
    return Ragged.from_counts(
        windows[np.arange(width) < sizes[:, None]], sizes
    ).to_binary()


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the increments that grow a span from 1 to `width`, at most doubling it each time."""
    span = 1
    while span < width:
        yield min(span, width - span)
        span *= 2


def remove_repeats(
    docs: DataFrame, length: int = 50, documents_per_anchor: int = 50_000
) -> DataFrame:
    """Remove every `length`-byte substring that also occurs in a document with a smaller `doc_id`.

    Returns one row per document with `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, each
    with `start` and `stop`) and `kept` (the remaining bytes). `kept` is binary because a span
    boundary may split a multi-byte character.

    Matches are evaluated on the original input and never cross document boundaries. Duplicates
    within one document or one `doc_id` are preserved. Nothing is removed from null, empty or short
    texts. Rows with the same `doc_id` and text count as one document and produce one row.

    An anchor found in more than `documents_per_anchor` texts is salted across multiple collections.
    A second pass compares the earliest windows from each, so salting does not change the result.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    splitter = _PassageSplitter(length)
    texts = with_identity(docs).withColumn("text", valid_utf8_text())
    digests = texts.select(
        *IDENTITY_COLUMNS, digest().alias("digest"), octet_length("text").alias("size")
    )
    unique_docs = store(first_per_key(digests, ["digest"], "id").drop("digest"))
    total_bytes = unique_docs.agg(F.sum("size")).first()[0] or 0
    shared_keys = store(
        find_shared_keys(texts, splitter.keys, 2 * total_bytes / splitter.choices)
    )

    splits = ceil(count("*") / documents_per_anchor).alias("splits")
    hot_keys = store(shared_keys.groupBy("key").agg(splits).filter("splits > 1"))
    doc_anchors = store(
        shared_keys.join(hot_keys, "key", "left")
        .fillna({"splits": 1})
        .repartition("tag")
        .groupBy("tag")
        .agg(collect_set(struct("key", "splits")).alias("anchors"))
        .join(unique_docs.select(*IDENTITY_COLUMNS), "tag")
    )
    release_materialized(shared_keys)
    candidates = first_per_key(
        texts.select(*IDENTITY_COLUMNS, "text"), IDENTITY_COLUMNS
    )
    candidates = candidates.join(doc_anchors.hint("merge"), IDENTITY_COLUMNS)
    passages = candidates.mapInArrow(frugal(splitter.passages), _PASSAGE_SCHEMA)

    scratch_dir = scratch_folder(docs.sparkSession, "suffixes")
    runs = store(_find_repeats(passages, length, scratch_dir.qualified()))
    duplicates = runs.filter("undecided IS NULL")
    if not hot_keys.isEmpty():
        windows = _explode_undecided_windows(
            runs.filter("undecided IS NOT NULL"), length
        )
        duplicates = duplicates.unionByName(
            _find_repeats(windows, length, scratch_dir.qualified())
        )
    spans = unique_docs.join(_merge_spans(duplicates), IDENTITY_COLUMNS, "left")
    results = store(
        spans.select(*IDENTITY_COLUMNS, coalesce("spans", array()).alias("spans"))
    )
    release_materialized(unique_docs, doc_anchors, hot_keys, runs)
    scratch_dir.discard()
    return _remove_spans(join_results(docs, results, "left"), length)


def _find_repeats(passages: DataFrame, length: int, scratch_uri: str) -> DataFrame:
    """Return the passages' duplicate runs, plus undecided runs and their bytes for a second pass."""

    @frugal
    def sort_collections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for collection in _batch_passages(batches):
            is_dup = _flag_duplicate_windows(collection, length, scratch_uri)
            is_salted = np.repeat(collection["crowded"].to_numpy(), is_dup.counts)
            for mask, is_undecided in (
                (is_dup.values, False),
                (is_salted & ~is_dup.values, True),
            ):
                run_starts, counts = find_runs(is_dup, mask)
                row_idx, sizes = run_starts.owners(), counts + length - 1
                offsets = run_starts.values - is_dup.offsets[row_idx]
                undecided = pa.nulls(len(sizes), pa.binary())
                if is_undecided:
                    strings = Ragged.from_binary(collection["bytes"].take(row_idx))
                    undecided = _slice_bytes(
                        strings, strings.offsets[:-1] + offsets, sizes
                    )
                runs = {
                    name: collection[name].take(row_idx)
                    for name in (*IDENTITY_COLUMNS, "starts")
                }
                runs |= {
                    "skip": offsets.astype(np.int32),
                    "size": sizes.astype(np.int32),
                }
                yield from pa.table(runs | {"undecided": undecided}).to_batches()

    return (
        repartition_full_width(passages, "key")
        .sortWithinPartitions("key")
        .mapInArrow(sort_collections, _RUN_SCHEMA)
    )


def _batch_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batch passages into collections, keeping all passages of a key together.

    Suffix sorting takes one round per byte of the longest string, so keys with similar maximum
    passage lengths are batched together.
    """
    for passages in rebatch_by_key(batches, "key", _PASSAGES_AT_ONCE):
        is_start = is_run_start(passages["key"].to_numpy())
        sizes = pc.binary_length(passages["bytes"]).to_numpy()
        max_sizes = np.maximum.reduceat(sizes, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
        by_length = passages.take(np.argsort(max_sizes, kind="stable"))
        yield from rebatch_by_key(by_length.to_batches(), "key", _COLLECTION_PASSAGES)


def _flag_duplicate_windows(
    passages: pa.Table, length: int, scratch_uri: str
) -> Ragged:
    """Flag the windows of each passage that also occur under a smaller id.

    Identical passages are deduplicated into one string, labelled with their minimum id. Identical
    windows are adjacent in the sorted suffixes, with an LCP of at least `length`.
    """
    encoded = passages["bytes"].combine_chunks().dictionary_encode()
    ids = passages["id"].to_numpy()
    strings = Ragged.from_binary(encoded.dictionary)
    string_idx = encoded.indices.to_numpy()
    min_ids = np.full(len(strings), ids.max())
    np.minimum.at(min_ids, string_idx, ids)

    parts = []
    for page in sorted_suffixes(strings, length, scratch_uri):
        long_enough = np.flatnonzero(page["origin"] >= 0)
        parts.append((page["origin"][long_enough], page["lcp"][long_enough] < length))
    positions, is_start = map(np.concatenate, zip(*parts))
    doc_ids = np.repeat(min_ids, strings.counts).take(positions)
    earliest_ids = np.empty(len(strings.values), np.int64)
    earliest_ids[positions] = np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]

    num_windows = strings.counts[string_idx] - length + 1
    is_dup = (
        ids.repeat(num_windows)
        > earliest_ids[concat_ranges(strings.offsets[string_idx], num_windows)]
    )
    return Ragged.from_counts(is_dup, num_windows)


def _explode_undecided_windows(runs: DataFrame, length: int) -> DataFrame:
    """Explode undecided runs into one passage per window, keyed by a hash of the whole window."""
    shifted = runs.withColumn("shift", explode(sequence(lit(0), col("size") - length)))
    window = substring("undecided", col("shift") + 1, lit(length))
    return shifted.select(
        xxhash64(window).alias("key"),
        lit(False).alias("crowded"),
        *IDENTITY_COLUMNS,
        window.alias("bytes"),
        transform("starts", lambda start: start + col("skip") + col("shift")).alias(
            "starts"
        ),
    )


def _merge_spans(runs: DataFrame) -> DataFrame:
    """Merge adjacent and overlapping runs into a sorted `spans` array per document."""
    intervals = runs.withColumn("start", explode("starts")).selectExpr(
        *IDENTITY_COLUMNS, "start + skip AS start", "start + skip + size AS stop"
    )
    window_spec = Window.partitionBy(*IDENTITY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("opens", col("start") > prev_max_stop)
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy(*IDENTITY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _remove_spans(joined: DataFrame, length: int) -> DataFrame:
    """Remove `spans` from each document's text.

    Null `spans` indicate an exact duplicate of an earlier document. Its entire text is removed,
    unless it is shorter than `length` bytes.
    """
    size = octet_length("bytes")
    full_span = array(struct(lit(0).alias("start"), size.alias("stop")))
    with_spans = joined.select(
        col("row.doc_id").cast("bigint").alias("doc_id"),
        valid_utf8_text("row.text").cast("binary").alias("bytes"),
        "spans",
    ).withColumn("spans", coalesce("spans", when(size >= length, full_span), array()))

    def extract_gap(start: Column, stop: Column) -> Column:
        return substring("bytes", start + 1, stop - start).cast("string")

    gaps = zip_with(
        array_prepend("spans.stop", 0), array_append("spans.start", size), extract_gap
    )
    kept_bytes = array_join(gaps, "").cast("binary")
    return with_spans.select(
        "doc_id",
        size.cast("bigint").alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
    )
