"""Repartition wide rows into tasks of bounded size, shuffling compressed columnar batches."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, pmod, xxhash64, zeroifnull

# Small enough for a task to sort wide rows in memory.
ROWS_PER_TASK = 250_000
# Bytes a map task buffers before splitting the rows into one batch per target partition.
_BUFFER_BYTES = 32 << 20
_ENCODING = {"compression": "zstd", "compression_level": 6, "write_statistics": False}


def repartition_by_group(
    rows: DataFrame,
    keys: Sequence[Column | str],
    split_by: Sequence[str] = (),
    share_tasks: bool = True,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Colocate rows with equal `keys` in one task. Expects about as many groups as table files.

    Groups larger than `rows_per_task` are split by the `split_by` columns, if any. Small groups are
    packed into shared tasks unless `share_tasks` is false. Group sizes are counted first, so
    `rows` should be materialized or cached.
    """
    spark = rows.sparkSession
    grouped = rows.withColumn("_group", xxhash64(*keys, *map(isnull, keys)))
    group_sizes = sorted(grouped.groupBy("_group").count().collect())
    if not group_sizes:
        return rows
    rows_per_core = (
        sum(size for _, size in group_sizes) / spark.sparkContext.defaultParallelism
    )
    assignments = []
    num_tasks = 0
    remaining_capacity = 0
    for group, size in group_sizes:
        num_splits = -(-size // rows_per_task) if split_by else 1
        if size > remaining_capacity:
            num_tasks += num_splits
            remaining_capacity = min(rows_per_task, rows_per_core) if share_tasks else 0
        remaining_capacity -= size
        assignments.append(
            {"_group": group, "_first": num_tasks - num_splits, "_parts": num_splits}
        )
    task_lookup = broadcast(spark.createDataFrame(pa.Table.from_pylist(assignments)))
    task_id = col("_first") + pmod(xxhash64("_group", *split_by), "_parts")
    assigned = grouped.join(task_lookup, "_group", "left").select(
        *rows.columns, zeroifnull(task_id).cast("int").alias("_task")
    )
    return _send(assigned, num_tasks)


def _send(rows: DataFrame, num_tasks: int) -> DataFrame:
    """Shuffle rows to their `_task` as Parquet, which compresses several times better than rows."""

    def encode_by_task(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).combine_chunks()
        task_ids = table["_task"].to_numpy()
        table = table.drop_columns("_task")
        order = np.argsort(task_ids, kind="stable")
        unique_task_ids, offsets = np.unique(task_ids[order], return_index=True)
        payloads = []
        for indices in np.split(order, offsets[1:]):
            sink = pa.BufferOutputStream()
            pq.write_table(table.take(indices), sink, **_ENCODING)
            payloads.append(sink.getvalue().to_pybytes())
        return pa.record_batch(
            {"_task": unique_task_ids, "content": pa.array(payloads, pa.binary())}
        )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, buffered_bytes = [], 0
        for batch in filter(len, batches):
            buffered.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= _BUFFER_BYTES:
                yield encode_by_task(buffered)
                buffered, buffered_bytes = [], 0
        if buffered:
            yield encode_by_task(buffered)

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload in batch["content"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    serialized = rows.mapInArrow(serialize, "_task int, content binary")
    return serialized.repartitionById(num_tasks, "_task").mapInArrow(
        deserialize, rows.drop("_task").schema
    )
