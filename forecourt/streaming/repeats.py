"""Deduplication of streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(
    stream: DataFrame,
    keys: Sequence[str],
    event_time: str,
    max_delay: str | None = None,
) -> DataFrame:
    """Emit one row per key, treating nulls as equal.

    State is retained indefinitely unless `max_delay` (e.g. '2 days') sets a watermark on
    `event_time`. Expired keys are then evicted, and rows behind the watermark are dropped.
    """
    pre_deduped = deduplicate_within_arrow_batches(stream, keys)
    if max_delay is None:
        return pre_deduped.dropDuplicates(list(keys))
    return pre_deduped.withWatermark(
        event_time, max_delay
    ).dropDuplicatesWithinWatermark(list(keys))


def deduplicate_within_arrow_batches(
    df: DataFrame, keys: Sequence[str], highest: str | None = None
) -> DataFrame:
    """Keep one row per key within each Arrow batch.

    If `highest` names a column, the row with its maximum value is kept; otherwise any row is.

    This reduces skew. On a stream, Spark deduplicates only after the shuffle and allows no window
    function before it, so every duplicate of a frequently replayed response would go to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if highest:
                batch = batch.sort_by([(highest, "descending")])
            indexed = pa.table(
                {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
            )
            first_rows = indexed.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)
