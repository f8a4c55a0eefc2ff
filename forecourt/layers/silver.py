"""Transform nested records into silver: one cleaned row per station, fuel and snapshot date."""

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from forecourt.functions import cleaning
from forecourt.operators.keyed import evaluate_once, first_per_key
from forecourt.operators.regroup import ROWS_PER_TASK
from forecourt.schemas import (
    RAW_COORDINATE_COLUMNS,
    PRODUCT_SCHEMA,
    SILVER_FIELDS,
    SILVER_KEY,
    SNAPSHOT_DATE,
    SilverField,
)
from forecourt.sources.tables import read_table

# Columns a table must store to rank a row against late-arriving duplicates: its index in the
# record's product array, and whether its null `uf` partition represents an empty string.
DEDUP_COLUMNS = {"position": "int", "uf_is_empty": "boolean"}

# Number of buckets used to count and repartition records, hashed on tax id and snapshot date.
_NUM_BUCKETS = 1 << 14

_CLEANING_RULES = {
    "copy": lambda value: value,
    "text": cleaning.clean_text,
    "date": cleaning.parse_date,
    "integer": cleaning.parse_integer,
    "degrees": cleaning.parse_degrees,
    "instant": cleaning.parse_instant,
}


def _clean_fields(fields: Iterable[SilverField]) -> list[Column]:
    return [
        _CLEANING_RULES[field.rule](col(field.source)).alias(field.column)
        for field in fields
    ]


def _fields_with_rules(*rules: str) -> list[SilverField]:
    return [field for rule in rules for field in SILVER_FIELDS if field.rule == rule]


def clean_stations(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select `passthrough_cols` and the cleaned station-level silver columns of each record."""
    return records.select(
        *passthrough_cols,
        *_clean_fields(
            field for field in SILVER_FIELDS if field.source not in PRODUCT_SCHEMA
        ),
    )


def explode_products(records: DataFrame) -> DataFrame:
    """Explode `produtos` to one row per element, nulls included, with its fields and `position`."""
    exploded = records.select("*", posexplode("produtos").alias("position", "product"))
    return exploded.select("*", "product.*").drop("produtos", "product")


def flatten(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols`, `position` and the cleaned silver columns for each product.

    Station fields are cleaned before the explode, so once per record rather than once per product.
    """
    return _explode_and_clean_products(
        clean_stations(records, *passthrough_cols, "produtos"), *passthrough_cols
    )


def _explode_and_clean_products(
    stations: DataFrame, *passthrough_cols: str
) -> DataFrame:
    product_fields = [
        field for field in SILVER_FIELDS if field.source in PRODUCT_SCHEMA
    ]
    products = explode_products(stations)
    return products.select("*", *_clean_fields(product_fields)).select(
        *passthrough_cols, "position", *(field.column for field in SILVER_FIELDS)
    )


def recency_sort_key() -> Column:
    """Return a sort key that orders by `ingestion_at` descending, nulls last."""
    return expr("coalesce(-unix_micros(ingestion_at), 9223372036854775807)")


def _dedup_order() -> list[Column | str]:
    original_uf = expr("if(uf_is_empty, '', uf)")
    tiebreakers = [
        original_uf if field.column == "uf" else field.column for field in SILVER_FIELDS
    ]
    return [recency_sort_key(), "position", *tiebreakers]


def dedup_sort_key() -> Column:
    """Return a sort key that is smallest for the row that `deduplicate_rows` keeps."""
    return struct(*_dedup_order())


def with_dedup_columns(rows: DataFrame) -> DataFrame:
    """Add `DEDUP_COLUMNS`. `position` defaults to 0 if the column is missing."""
    position = col("position") if "position" in rows.columns else lit(0)
    return rows.withColumns({"position": position, "uf_is_empty": expr("uf <=> ''")})


def deduplicate_rows(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep one flattened row per silver key, along with the `DEDUP_COLUMNS` used to rank it.

    Rows are ranked by latest ingestion time, then lowest position, then column values. This is a
    total order, so the result does not depend on input order. Rows already partitioned by
    `partition_cols`, which must be derived from the key, are not shuffled again.
    """
    return first_per_key(
        with_dedup_columns(rows), (*partition_cols, *SILVER_KEY), *_dedup_order()
    )


def flatten_and_deduplicate(
    records: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Flatten and deduplicate records, shuffling before the explode repeats their station fields.

    A skewed bucket that is too large for one task, e.g. due to a placeholder tax id, is exploded
    first instead, so that its duplicates are dropped before the shuffle.
    """
    bucket = pmod(xxhash64("cnpj", SNAPSHOT_DATE), lit(_NUM_BUCKETS))
    stations = clean_stations(records, "produtos").withColumn("_lot", bucket)
    bucket_sizes = dict(
        stations.groupBy("_lot").agg(F.sum(array_size("produtos"))).dropna().collect()
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > rows_per_task
    ]
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, -(-sum(bucket_sizes.values()) // rows_per_task))
    repartitioned = stations.filter(~col("_lot").isin(skewed_buckets)).repartition(
        num_partitions, "_lot"
    )
    deduped = deduplicate_rows(
        _explode_and_clean_products(repartitioned, "_lot"), "_lot"
    ).drop("_lot")
    if not skewed_buckets:
        return deduped
    return deduped.unionByName(
        deduplicate_rows(
            _explode_and_clean_products(
                stations.filter(col("_lot").isin(skewed_buckets))
            )
        )
    )


def to_silver(records: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Flatten, clean and deduplicate records, and add a constant `processed_at` (default: now)."""
    timestamp = lit(processed_at or datetime.now(timezone.utc))
    return flatten_and_deduplicate(records).withColumn("processed_at", timestamp)


def with_degrees(rows: DataFrame, suffix: str = "") -> DataFrame:
    """Parse the raw coordinates into `latitude` and `longitude` columns, optionally suffixed."""
    output_cols = (f"latitude{suffix}", f"longitude{suffix}")
    degrees = {
        name: cleaning.parse_degrees(col(raw_col))
        for name, raw_col in zip(output_cols, RAW_COORDINATE_COLUMNS)
    }
    return evaluate_once(rows.drop(*output_cols), **degrees)


def deduplicate_by_record_id(records: DataFrame) -> DataFrame:
    """Keep one row per `record_id`, dropping repeated deliveries."""
    return first_per_key(records, ["record_id"])


def query_explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw product entries of each record, with the station's tax id."""
    products = explode_products(
        deduplicate_by_record_id(read_table(spark, data_dir, "station_records"))
    )
    return products.select("record_id", "position", "cnpj", *PRODUCT_SCHEMA)


def query_flatten_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver columns of each product entry, before deduplication on the silver key."""
    return flatten(
        deduplicate_by_record_id(read_table(spark, data_dir, "station_records")),
        "record_id",
    )


def query_dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a silver load, returning one row per station, fuel and snapshot date."""
    return deduplicate_rows(
        flatten(read_table(spark, data_dir, "station_records"))
    ).drop(*DEDUP_COLUMNS)


def query_geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored silver rows with coordinates in decimal degrees, ready for mapping."""
    return with_degrees(read_table(spark, data_dir, "station_products"), "_mapa")


def query_normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve normalized text columns for each product of each record."""
    text_cols = [field.column for field in _fields_with_rules("text")]
    return query_flatten_rename(spark, data_dir).select(
        "record_id", "position", *text_cols
    )


def query_normalize_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's dates, accuracy and ingestion time as typed values."""
    typed_cols = _clean_fields(_fields_with_rules("date", "integer", "instant"))
    return (
        read_table(spark, data_dir, "station_records")
        .select("record_id", *typed_cols)
        .distinct()
    )


def query_normalize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's coordinates in decimal degrees."""
    records = read_table(spark, data_dir, "station_records")
    return records.select(
        "record_id", *_clean_fields(_fields_with_rules("degrees"))
    ).distinct()
