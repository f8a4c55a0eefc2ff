"""A Parquet table with Hive-style partitioning and crash-recoverable partition rewrites."""

import json
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    md5,
    nullif,
    octet_length,
    to_json,
    when,
)

from forecourt.operators.regroup import repartition_by_group
from forecourt.schemas import Columns, to_ddl
from forecourt.sources.storage import (
    Folder,
    ManagedFolder,
    materialize,
    release_materialized,
)

Transform = Callable[[DataFrame], DataFrame]

# Spark's placeholder for null in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition values that are unsafe in a directory name are encoded as this prefix plus their hash.
_OVERFLOW_PREFIX = "__OVERFLOW__"
# File systems limit names to 255 bytes, and escaping can triple a value's length.
_MAX_KEY_BYTES = 64
_STAGING = "_staging"
_GENERATION = "_generation"
_ROW_LIMIT = "rows_per_file"
_READY, _APPLIED = "ready", "applied"

# Column that assigns rows to files within a partition when rewriting with `rows_per_file`.
FILE_NUMBER = "_file_number"
# The physical location of a stored row.
ROW_ADDRESS_SCHEMA = {"_file_path": "string", "_row_index": "bigint"}


class UnfinishedRewriteError(RuntimeError):
    """Raised when a partition rewrite is still in progress or was interrupted."""


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {dtype}) `{name}`" for name, dtype in columns.items())
    )


def partition_label(columns: Sequence[str]) -> Column:
    """Encode partition values as a JSON label. As in directory names, empty strings become null."""
    return to_json(
        array(*(_encode_partition_value(col(name).cast("string")) for name in columns))
    )


def _is_unsafe_partition_value(value: Column) -> Column:
    """Check whether a value is invalid in a directory name or would not survive a round trip."""
    is_reserved = (
        (value == _NULL_PARTITION) | value.endswith("._COPYING_") | value.contains("\0")
    )
    return (octet_length(value) > _MAX_KEY_BYTES) | is_reserved


def _encode_partition_value(value: Column) -> Column:
    hashed = concat(lit(_OVERFLOW_PREFIX), md5(value))
    return when(_is_unsafe_partition_value(value), hashed).when(value != "", value)


def list_partitions(df: DataFrame, columns: Sequence[str]) -> set[str]:
    """Collect the distinct partition labels of `df`."""
    labels_df = df.select(*columns).distinct().select(partition_label(columns))
    return {label for (label,) in labels_df.collect()}


def in_partitions(columns: Sequence[str], labels: Collection[str]) -> Column:
    """Build a filter for the partitions in `labels` that Spark resolves by partition pruning."""
    return partition_label(columns).isin(sorted(labels))


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with a declared schema. Supports one writer at a time.

    Rows are sorted by `sort_by` within each file. Partition values that are unsafe in a directory
    name (e.g. too long) are stored in the data column `<name>_overflow` and restored on read.

    A `wide` table is written through `repartition_by_group`, which reads the input twice but
    shuffles far fewer bytes.
    """

    spark: SparkSession
    path: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    wide: bool = False

    def exists(self) -> bool:
        """Return whether any data file or partition has been written."""
        names = Folder(self.spark, self.path).names()
        return any(not name.startswith(("_", ".")) for name in names)

    def read(self) -> DataFrame:
        """Read all rows with the declared column types and order. An unwritten table is empty.

        Raises `UnfinishedRewriteError` mid-rewrite, as rows could be silently lost or duplicated.
        """
        self._require_whole()
        return (
            self._restored(self._scan(self.path)) if self.exists() else self._no_rows()
        )

    def read_with_origin(self) -> DataFrame:
        """Like `read`, but add each row's source `file` and its `row_index` within that file."""
        self._require_whole()
        if not self.exists():
            return create_empty_df(
                self.spark, {**self.columns, "file": "string", "row_index": "bigint"}
            )
        metadata_cols = col("_metadata.file_name").alias("file"), col(
            "_metadata.row_index"
        )
        return self._restored(self._scan(self.path), *metadata_cols)

    def read_partitions(
        self, keys_df: DataFrame, include_address: bool = False
    ) -> DataFrame:
        """Read only the partitions matching `keys_df`, which has some or all partition columns.

        Files in other partitions are never listed, so the cost does not grow with table history.
        If `include_address` is set, the result also has the `ROW_ADDRESS_SCHEMA` columns.
        """
        self._require_whole()
        labels = list_partitions(keys_df, keys_df.columns)
        address_schema = ROW_ADDRESS_SCHEMA if include_address else {}
        pattern = self._folder_pattern(keys_df.columns, labels)
        if not labels or not Folder(self.spark, self.path).has_match(pattern):
            return create_empty_df(self.spark, {**self.columns, **address_schema})
        df = self._scan(f"{self.path}/{pattern}").filter(
            in_partitions(keys_df.columns, labels)
        )
        metadata_cols = (
            col("_metadata")[name.removeprefix("_")].alias(name)
            for name in address_schema
        )
        return self._restored(df, *metadata_cols)

    def as_stored(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the table columns and `extra_cols`, nulling empty partition values as on write."""
        normalized_keys = {name: nullif(name, lit("")) for name in self._text_keys()}
        return df.withColumns(normalized_keys).select(*self.columns, *extra_cols)

    def stored_columns(self) -> Columns:
        """Return the physical schema: the declared columns plus the overflow columns."""
        return {
            **self.columns,
            **{f"{name}_overflow": "string" for name in self._text_keys()},
        }

    def notes(self, name: str) -> Folder:
        """Return a directory for table metadata. Each `overwrite` starts a new, empty one."""
        root = Folder(self.spark, self.path)
        generation = root.read_text(_GENERATION) if _GENERATION in root.names() else ""
        return Folder(self.spark, f"{self.path}/_{name}{generation}")

    def overwrite(self, df: DataFrame, derive: Transform | None = None) -> None:
        """Overwrite the whole table, keeping the old rows until all new rows have been written.

        `derive` adds derived columns. It is applied after repartitioning, so those columns are
        not shuffled.
        """
        if not self.exists():
            self._write(df, "static", derive)
        elif not self.partition_by:
            materialized_df = materialize(derive(df) if derive else df)
            self._write(materialized_df, "static")
            release_materialized(materialized_df)
        else:
            self.recover()
            old_files = set(self._scan(self.path).inputFiles())
            self._write(df, "dynamic", derive)
            Folder(self.spark, self.path).write_text(
                _GENERATION, f"-{uuid.uuid4().hex}"
            )
            if stale_files := old_files.intersection(
                self._scan(self.path).inputFiles()
            ):
                stale_df = self._scan(*map(unquote, stale_files))
                self.rewrite_partitions(
                    self._no_rows(), list_partitions(stale_df, self.partition_by)
                )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        `df` must not be derived from this table; use `rewrite_partitions` in that case.
        """
        self.recover()
        self._write(df, "dynamic")

    def append(self, df: DataFrame) -> None:
        """Append `df` without a shuffle. Each task writes a file per partition it has rows for."""
        self.recover()
        self._writer(self._with_folder_keys(df)).mode("append").parquet(self.path)

    def rewrite_partitions(
        self,
        df: DataFrame,
        labels: Collection[str],
        rows_per_file: int | None = None,
        new_partitions_df: DataFrame | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `labels`.

        `df` may be derived from the partitions it replaces. Spark swaps directories one at a
        time, so a crash mid-commit would lose rows; the new data is therefore staged for `recover`.
        `new_partitions_df` holds rows for additional partitions with no existing data to lose.
        These skip staging and are written once, before the swap.

        If `rows_per_file` is set, the `FILE_NUMBER` column assigns rows to files. All but one file
        in each partition must then have exactly `rows_per_file` rows.
        """
        staging_dir = ManagedFolder(self.spark, f"{self.path}/{_STAGING}", "rewrite")
        extra_cols = [FILE_NUMBER] if rows_per_file else []
        self.as_stored(df, *extra_cols).write.parquet(
            f"{staging_dir.path}/rows", compression="zstd"
        )
        staging_dir.write_text("partitions.json", json.dumps(sorted(labels)))
        if rows_per_file:
            staging_dir.write_text(_ROW_LIMIT, str(rows_per_file))
        if new_partitions_df is not None:
            self._write(new_partitions_df, "dynamic")
        staging_dir.mark(_READY)
        self._apply(staging_dir)
        staging_dir.unmark(_READY)
        staging_dir.discard()

    def recover(self) -> None:
        """Complete any interrupted rewrites, keeping their staged data for inspection."""
        for staging_dir in self._unfinished_rewrites():
            self._apply(staging_dir)
            staging_dir.mark(_APPLIED)

    def _unfinished_rewrites(self) -> list[Folder]:
        staging_root = Folder(self.spark, f"{self.path}/{_STAGING}")
        staging_dirs = (
            Folder(self.spark, f"{staging_root.path}/{name}")
            for name in staging_root.names()
        )
        return [
            folder
            for folder in staging_dirs
            if folder.names() & {_READY, _APPLIED} == {_READY}
        ]

    def _require_whole(self) -> None:
        if self._unfinished_rewrites():
            raise UnfinishedRewriteError(
                f"Let the job that writes {self.path} finish or rerun it."
            )

    def _folder_pattern(self, keys: Sequence[str], labels: Collection[str]) -> str:
        """Build a glob for the partitions in `labels`, wildcarding characters Spark may escape."""
        column_globs = dict.fromkeys(self.partition_by, "*")
        for name, values in zip(keys, zip(*map(json.loads, labels))):
            patterns = {
                re.sub(r"[^A-Za-z0-9_-]+", "*", value or _NULL_PARTITION)
                for value in values
            }
            column_globs[name] = "{" + ",".join(sorted(patterns)) + "}"
        return "/".join(f"{name}={pattern}" for name, pattern in column_globs.items())

    def _no_rows(self) -> DataFrame:
        return create_empty_df(self.spark, self.columns)

    def _text_keys(self) -> list[str]:
        return [name for name in self.partition_by if self.columns[name] == "string"]

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.stored_columns()))
        if paths != (self.path,):
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths)

    def _restored(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Restore overflowed partition values. Columns with none are left as is for pruning."""
        for name in self._text_keys():
            pattern = (
                "*/" * self.partition_by.index(name) + f"{name}={_OVERFLOW_PREFIX}*"
            )
            if Folder(self.spark, self.path).has_match(pattern):
                df = df.withColumn(name, coalesce(f"{name}_overflow", name))
        return df.select(*self.columns, *extra_cols)

    def _with_folder_keys(self, df: DataFrame) -> DataFrame:
        for name in self._text_keys():
            value = col(name)
            df = df.withColumns(
                {
                    name: _encode_partition_value(value),
                    f"{name}_overflow": when(_is_unsafe_partition_value(value), value),
                }
            )
        return df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.stored_columns())
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.partitionBy(*self.partition_by).option("compression", "snappy")

    def _write(
        self,
        df: DataFrame,
        overwrite_mode: str,
        derive: Transform | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        df = self._with_folder_keys(df)
        options = {"partitionOverwriteMode": overwrite_mode}
        if rows_per_file:
            df = repartition_by_group(df, [*self.partition_by, FILE_NUMBER])
            options["maxRecordsPerFile"] = rows_per_file
        elif self.partition_by and self.wide:
            df = repartition_by_group(
                df, self.partition_by, split_by=self.sort_by or df.columns
            )
        elif self.partition_by:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", *self.partition_by)
        writer = self._writer(derive(df) if derive else df)
        writer.mode("overwrite").options(**options).parquet(self.path)

    def _apply(self, staging_dir: Folder) -> None:
        schema = to_ddl({**self.columns, FILE_NUMBER: "bigint"})
        staged_df = self.spark.read.schema(schema).parquet(f"{staging_dir.path}/rows")
        rows_per_file = (
            int(staging_dir.read_text(_ROW_LIMIT))
            if _ROW_LIMIT in staging_dir.names()
            else None
        )
        self._write(staged_df, "dynamic", rows_per_file=rows_per_file)
        if labels := set(json.loads(staging_dir.read_text("partitions.json"))):
            for label in labels - list_partitions(staged_df, self.partition_by):
                self._empty_partition(json.loads(label))

    def _empty_partition(self, values: Sequence[str | None]) -> None:
        """Truncate a partition explicitly, as dynamic overwrite skips partitions with no rows."""
        view_name = f"forecourt_{uuid.uuid4().hex}"
        partition_spec = ", ".join(f"`{name}` = :{name}" for name in self.partition_by)
        data_cols = (
            name for name in self.stored_columns() if name not in self.partition_by
        )
        select_list = ", ".join(f"NULL AS `{name}`" for name in data_cols)
        self._scan(self.path).createTempView(view_name)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {view_name} PARTITION ({partition_spec}) SELECT {select_list} WHERE false",
                args=dict(zip(self.partition_by, values)),
            )
        finally:
            self.spark.catalog.dropTempView(view_name)
