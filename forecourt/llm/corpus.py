"""Spark helpers shared by the corpus operators: document keys and intermediate tables."""

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from forecourt.operators.keyed import first_per_key
from forecourt.session import ship_library
from forecourt.sources.storage import materialize

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Composite document key added by `with_identity`. Neither column is ever null.
IDENTITY_COLUMNS = ["id", "tag"]

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def valid_utf8_text(text: Column | str = "text") -> Column:
    """Return `text_or_empty` with invalid bytes replaced, for operators that need valid UTF-8."""
    return make_valid_utf8(text_or_empty(text)).alias("text")


def digest(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text, used to group exact duplicates."""
    return unhex(substring(sha2(text, 256), 1, 32))


def with_identity(docs: DataFrame) -> DataFrame:
    """Return `IDENTITY_COLUMNS`, `doc_id`, non-null `text` and the original input as struct `row`.

    `id` orders documents and `tag` is a hash of the text. Results are joined back on both, so
    different texts that share a `doc_id` stay distinct. Text operators call this first, so it also
    ships the library to the executors for their tasks to import.
    """
    ship_library(docs.sparkSession)
    doc_id = col("doc_id").cast("bigint")
    keyed_docs = docs.select(
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        doc_id.alias("doc_id"),
        text_or_empty().alias("text"),
        struct("*").alias("row"),
    )
    return keyed_docs.withColumn("tag", xxhash64("text"))


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join the deduplicated documents, as struct `row`, to `results` on `IDENTITY_COLUMNS`.

    Rows with the same `doc_id` and text count as one document. Deduplication starts map-side,
    before the single shuffle, and the row that is kept does not depend on input order.
    """
    tiebreaker = to_json(col("row").dropFields("text"))
    deduped = first_per_key(
        with_identity(docs).select(*IDENTITY_COLUMNS, "row"),
        IDENTITY_COLUMNS,
        tiebreaker,
    )
    return deduped.join(results.hint("merge"), IDENTITY_COLUMNS, how)


def frugal(work: BatchTransform) -> BatchTransform:
    """Wrap a batch transform to release unused memory to the OS when it finishes.

    Python workers are reused across tasks and would otherwise retain their peak memory while the
    JVM needs it.
    """

    @wraps(work)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return wrapper


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` and have Spark delete the upstream shuffle files immediately.

    Recovery reads the materialized table instead of those files, so a job needs only as much disk
    space as its largest step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, *partition_by)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
