"""Streaming jobs that detect brand changes and stations missing from recent snapshots.

Each micro-batch processes only the stations it contains, using keyed state for any lookups, and
appends its results to a table of deltas. Its cost therefore does not grow with the history.
"""

from collections.abc import Iterator
from datetime import date
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    desc,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from forecourt.functions.cleaning import clean_text, parse_date
from forecourt.operators.keyed import first_per_key
from forecourt.session import ship_library
from forecourt.sources.storage import Folder, cached, scratch_path
from forecourt.sources.tables import stream_table
from forecourt.streaming import batches
from forecourt.streaming.deltas import KeyedDeltas
from forecourt.streaming.repeats import deduplicate_within_arrow_batches

# Maps epoch day to (record ID, brand) for one station. Its size is bounded at one entry per day.
BrandHistory = dict[int, tuple[int, str]]

_HISTORY_SCHEMA = "days array<int>, record_ids array<bigint>, brands array<string>"
_REVISIONS_SCHEMA = "cnpj string, change_date int, previous_date int, from_brand string, to_brand string"
_CHANGES_SCHEMA = {
    "cnpj": "string",
    "change_date": "date",
    "previous_date": "date",
    "from_brand": "string",
    "to_brand": "string",
}
_LAST_SEEN_SCHEMA = {
    "cnpj": "string",
    "uf": "string",
    "last_seen": "date",
    "record_id": "bigint",
}


def start_brand_changes(
    records: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update `brand_changes`. A late snapshot may add, update or retract a change.

    If a station has several records for one date, the one with the highest ID is used.
    """
    ship_library(records.sparkSession)
    reports = records.select(
        "cnpj",
        unix_date(parse_date(col("dataobtencao"))).alias("day"),
        "record_id",
        clean_text(col("distribuidora")).alias("brand"),
    ).where("cnpj IS NOT NULL AND day IS NOT NULL AND brand <> ''")
    revisions = (
        deduplicate_within_arrow_batches(reports, ["cnpj", "day"], highest="record_id")
        .groupBy("cnpj")
        .applyInPandasWithState(
            _update_brand_history,
            _REVISIONS_SCHEMA,
            _HISTORY_SCHEMA,
            "update",
            "NoTimeout",
        )
        .withColumns(
            {
                name: date_from_unix_date(name)
                for name in ("change_date", "previous_date")
            }
        )
    )
    write_batch = _brand_changes_store(records.sparkSession, root).add
    return batches.start(revisions, write_batch, f"{root}/checkpoint", interval)


def brand_changes(spark: SparkSession, root: str) -> DataFrame:
    """Return the current distributor changes, based on all records streamed so far."""
    return _brand_changes_store(spark, root).read().where("change_date IS NOT NULL")


def _brand_changes_store(spark: SparkSession, root: str) -> KeyedDeltas:
    return KeyedDeltas(spark, f"{root}/changes", _CHANGES_SCHEMA, "cnpj")


def _update_brand_history(
    key: tuple[str], reports: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a station's state and re-emit all its brand changes if they differ from before.

    When the last remaining change is retracted, emit a tombstone: the key followed by nulls.
    """
    days, *entries = state.get if state.exists else ([], [], [])
    history: BrandHistory = dict(zip(days, zip(*entries)))
    previous_changes = _find_brand_changes(history)
    for chunk in reports:
        for _, day, record_id, brand in chunk.to_numpy().tolist():
            history[day] = max(history.get(day, ()), (record_id, brand))
    state.update((list(history), *map(list, zip(*history.values()))))
    if (changes := _find_brand_changes(history)) != previous_changes:
        rows = [(*key, *change) for change in changes or [(None,) * 4]]
        yield pd.DataFrame(rows, columns=list(_CHANGES_SCHEMA), dtype=object)


def _find_brand_changes(history: BrandHistory) -> list[tuple[int, int, str, str]]:
    pairs = pairwise(sorted(history.items()))
    return [
        (day, prev_day, old, new)
        for (prev_day, (_, old)), (day, (_, new)) in pairs
        if old != new
    ]


def start_silent_stations(
    records: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Track each station's latest snapshot and the latest ingestion date for `silent_stations`."""
    spark = records.sparkSession
    reports = records.select(
        "cnpj",
        clean_text(col("uf")).alias("uf"),
        parse_date(col("dataobtencao")).alias("last_seen"),
        "record_id",
        "ingestion_date",
    )

    def update_last_seen(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            valid_rows = batch.dropna(subset=["cnpj", "last_seen"])
            _last_seen_store(spark, root).add(
                first_per_key(valid_rows, ["cnpj"], *_latest_first()), batch_id
            )
            if as_of_date := batch.agg(F.max("ingestion_date")).first()[0]:
                Folder(spark, f"{root}/clock").mark(as_of_date.isoformat())

    return batches.start(reports, update_last_seen, f"{root}/checkpoint", interval)


def silent_stations(spark: SparkSession, root: str, min_days: int = 14) -> DataFrame:
    """Return the stations last seen at least `min_days` before the latest ingestion date."""
    as_of_date = max(
        map(date.fromisoformat, Folder(spark, f"{root}/clock").names()), default=None
    )
    days_silent = datediff(lit(as_of_date), "last_seen").alias("days_silent")
    stations = (
        _last_seen_store(spark, root)
        .read()
        .select("cnpj", "uf", "last_seen", days_silent)
    )
    return stations.where(col("days_silent") >= min_days)


def _last_seen_store(spark: SparkSession, root: str) -> KeyedDeltas:
    return KeyedDeltas(
        spark, f"{root}/stations", _LAST_SEEN_SCHEMA, "cnpj", _latest_first()
    )


def _latest_first() -> list[Column]:
    return [desc("last_seen"), desc("record_id")]


def query_stream_brand_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `station_records` and return the distributor changes."""
    root = scratch_path(spark, "brands")
    start_brand_changes(
        stream_table(spark, data_dir, "station_records"), root
    ).awaitTermination()
    return brand_changes(spark, root)


def query_stream_silent_stations(
    spark: SparkSession, data_dir: str, min_days: int = 14
) -> DataFrame:
    """Stream `station_records` and return the stations that may have closed."""
    root = scratch_path(spark, "silence")
    start_silent_stations(
        stream_table(spark, data_dir, "station_records"), root
    ).awaitTermination()
    return silent_stations(spark, root, min_days)
