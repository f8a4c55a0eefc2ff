"""A keyed merge-on-read table that a stream can update without looking up existing rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank

from forecourt.schemas import Columns
from forecourt.sources.parquet_table import ParquetTable, list_partitions


class KeyedDeltas:
    """Stores each batch's updated keys in a delta partition; reads keep each key's top-ranked rows.

    Rows are ranked by `order`, then by latest batch. Compaction is tiered: every `fan_in` batch
    partitions are merged into one, as are every `fan_in` of those, and so on. Both the rewrites per
    row and the partitions per read therefore grow only logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        key: str,
        order: Sequence[Column] = (),
        fan_in: int = 16,
    ) -> None:
        self._table = ParquetTable(
            spark, path, {**columns, "batch": "bigint"}, ("batch",)
        )
        self._best_first = Window.partitionBy(key).orderBy(*order, desc("batch"))
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        """Return the current rows for each key."""
        return self._best(self._table.read()).drop("batch")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to its own partition. Replaying the latest batch overwrites its rows."""
        compaction_span = 1
        while batch_id and batch_id % (compaction_span * self._fan_in) == 0:
            compaction_span *= self._fan_in
        if compaction_span > 1:
            self._fold(batch_id - compaction_span, batch_id - 1)
        self._table.replace_partitions(
            batch_df.withColumn("batch", lit(batch_id).cast("bigint"))
        )

    def _fold(self, first_batch_id: int, last_batch_id: int) -> None:
        self._table.recover()
        deltas_df = self._table.read().filter(
            col("batch").between(first_batch_id, last_batch_id)
        )
        compacted_df = self._best(deltas_df).withColumn(
            "batch", lit(last_batch_id).cast("bigint")
        )
        self._table.rewrite_partitions(
            compacted_df, list_partitions(deltas_df, ["batch"])
        )

    def _best(self, df: DataFrame) -> DataFrame:
        ranked_df = df.withColumn("_rank", rank().over(self._best_first))
        return ranked_df.filter("_rank = 1").drop("_rank")
