"""Find keys shared by different texts, typically a small fraction of all emitted keys."""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import Ragged, mix64, is_run_start
from forecourt.llm.corpus import frugal, get_shuffle_partitions
from forecourt.llm.texts import text_blocks

_ENTRY_DTYPE = np.dtype([("key", "<u8"), ("tag", "<u8")])
_ENTRIES_PER_BUCKET = 1 << 20
_BLOCK_BYTES = 1 << 17
_BLOCKS_PER_BATCH = 64


def find_shared_keys(
    texts: DataFrame, key_fn: Callable[[Ragged], Ragged], expected_keys: float
) -> DataFrame:
    """Return (key, tag) for each 64-bit key that `key_fn` emits for `text`s with different `tag`s.

    The result may contain duplicate rows. Entries are 16 bytes each and are packed by bucket for
    the shuffle. `expected_keys` sets the bucket count to target about a million entries per bucket.
    A hot key sends only one entry per 8 MB of text to its own bucket.
    """
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * max(
        1, math.ceil(expected_keys / _ENTRIES_PER_BUCKET / num_partitions)
    )

    @frugal
    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches, _BLOCK_BYTES)
        entries = (
            _build_entries(key_fn(block), rows["tag"].to_numpy())
            for rows, block in blocks
        )
        while buffered := list(islice(entries, _BLOCKS_PER_BATCH)):
            yield _partition_entries(np.concatenate(buffered), num_buckets)

    def find_shared_entries(bucket: pa.Table) -> pa.Table:
        _, shared = _deduplicate_entries(
            Ragged.from_binary(bucket["entries"]).values.view(_ENTRY_DTYPE)
        )
        return pa.table(
            {name: shared[name].astype(np.int64) for name in _ENTRY_DTYPE.names}
        )

    packed = texts.select("tag", "text").mapInArrow(
        emit_entries, "bucket int, entries binary"
    )
    partitioned = packed.repartitionById(num_partitions, "bucket")
    return partitioned.groupBy("bucket").applyInArrow(
        find_shared_entries, "key bigint, tag bigint"
    )


def _build_entries(keys: Ragged, tags: np.ndarray) -> np.ndarray:
    entries = np.empty(len(keys.values), _ENTRY_DTYPE)
    entries["key"], entries["tag"] = keys.values, np.repeat(tags, keys.counts)
    return entries


def _deduplicate_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one entry per key, and the distinct entries of keys with multiple tags."""
    entries = entries.take(np.argsort(entries["key"]))
    is_key_start = is_run_start(entries["key"])
    group_ids = np.cumsum(is_key_start)
    is_shared = np.zeros(len(entries) + 1, bool)
    is_shared[group_ids[is_run_start(entries["tag"]) & ~is_key_start]] = True
    shared = entries.compress(is_shared[group_ids])
    _, unique_indices = np.unique(
        shared["key"] ^ mix64(shared["tag"]), return_index=True
    )
    return entries.compress(is_key_start), shared.take(unique_indices)


def _partition_entries(entries: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Assign one representative entry per key to that key's bucket for matching across tasks.

    Entries already known to be shared within this task can be matched in any bucket, so they are
    sent to a salted bucket together.
    """
    representatives, shared = _deduplicate_entries(entries)
    bucket_ids = np.concatenate(
        (representatives["key"], mix64(shared["key"] + entries["tag"].sum()))
    )
    bucket_ids = (bucket_ids % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(bucket_ids[order]))
    packed = Ragged(
        np.concatenate((representatives, shared)).take(order),
        np.append(starts, len(order)),
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "entries": packed.to_binary(),
        }
    )
