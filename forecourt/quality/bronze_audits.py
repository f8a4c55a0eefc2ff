"""Bronze layer audits: corrupt line quarantine, schema drift and row count reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    map_entries,
    map_keys,
    posexplode,
    posexplode_outer,
    size,
    when,
)

from forecourt.functions import json_text
from forecourt.functions.cleaning import clean_text, parse_date
from forecourt.layers.bronze import parse_lines, with_line_status
from forecourt.operators.keyed import evaluate_once
from forecourt.schemas import PRODUCT_FIELDS, RECORD_TEXT_FIELDS
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import scratch_path
from forecourt.sources.tables import read_table

_DECLARED_FIELDS = (
    *RECORD_TEXT_FIELDS,
    "produtos",
    *(f"produtos.{name}" for name in PRODUCT_FIELDS),
)


def quarantine_corrupt_lines(lines: DataFrame, quarantine_path: str) -> None:
    """Quarantine non-blank lines that are not JSON objects, unchanged and partitioned by day."""
    quarantine_table = ParquetTable(
        lines.sparkSession, quarantine_path, dict(lines.dtypes), ("ingestion_date",)
    )
    quarantine_table.replace_partitions(
        with_line_status(lines).filter("line_status = 'corrupt'")
    )


def describe_lines(lines: DataFrame) -> DataFrame:
    """Return each line's parse status, raw fields and product totals."""

    def sum_product_field(field: str, data_type: str) -> Column:
        values = col(f"produtos.{field}")
        return aggregate(
            values, lit(None).cast(data_type), lambda acc, x: coalesce(acc + x, acc, x)
        )

    product_totals = {
        "product_count": array_size("produtos"),
        "tancagem_sum": sum_product_field("tancagem", "double"),
        "bicos_sum": sum_product_field("qtdebicos", "bigint"),
    }
    return parse_lines(lines).withColumns(product_totals).drop("raw_line", "produtos")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Count JSON types per day for every record and product field, including undeclared ones."""
    valid_lines = with_line_status(lines).filter("line_status = 'ok'")
    records = valid_lines.select(
        "ingestion_date", json_text.skeleton(col("raw_line")).alias("record")
    )
    products = coalesce(json_text.object_elements(col("record"), "produtos"), array())
    objects = records.select(
        "ingestion_date", posexplode(concat(array("record"), products))
    )
    parsed = evaluate_once(
        objects, members=json_text.parse("col", "map<string, string>")
    )
    counts = (
        parsed.select(
            "ingestion_date", "pos", inline(_deduplicate_json_fields(col("members")))
        )
        .groupBy(
            "ingestion_date",
            F.expr("if(pos = 0, key, 'produtos.' || key)").alias("field"),
            json_text.kind(col("value")).alias("json_type"),
        )
        .agg(count("*").alias("occurrences"))
    )
    return counts.withColumns(
        {
            "declared": col("field").isin(*_DECLARED_FIELDS),
            "first_seen": F.min("ingestion_date").over(
                Window.partitionBy("field", "json_type")
            ),
        }
    )


def _deduplicate_json_fields(fields: Column) -> Column:
    keys = map_keys(fields)
    entries = map_entries(fields)
    last_occurrences = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry.key
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        last_occurrences
    )


def reconcile_layers(lines: DataFrame) -> DataFrame:
    """Reconcile bronze to silver per day: unreadable, without products, duplicate or retained.

    Lines are parsed once and aggregated by silver key, then by station, then by day.
    """
    exploded = parse_lines(lines, ("cnpj", "dataObtencao")).select(
        "ingestion_date",
        "line_status",
        "cnpj",
        parse_date(col("dataobtencao")).alias("snapshot"),
        posexplode_outer("produtos.produto").alias("position", "product"),
    )
    count_exprs = {
        "line_count": "count_if(coalesce(position, 0) = 0)",
        "unreadable": "count_if(line_status <> 'ok')",
        "without_products": "count_if(line_status = 'ok' AND position IS NULL)",
        "product_rows": "count(position)",
        "silver_rows": "least(count(position), 1)",
        "duplicate_rows": "greatest(count(position) - 1, 0)",
    }
    sums = [F.sum(name).alias(name) for name in count_exprs]
    return (
        exploded.groupBy(
            "ingestion_date", "cnpj", "snapshot", clean_text(col("product"))
        )
        .agg(*(F.expr(expr).alias(name) for name, expr in count_exprs.items()))
        .groupBy("ingestion_date", "cnpj")
        .agg(*sums)
        .groupBy("ingestion_date")
        .agg(
            *sums,
            count("cnpj").alias("stations_read"),
            F.expr("count_if(cnpj IS NOT NULL AND product_rows = 0)").alias(
                "stations_lost"
            ),
        )
    )


def query_read_bronze_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt bronze lines in scratch storage, then describe every line."""
    lines = read_table(spark, data_dir, "bronze_lines")
    quarantine_corrupt_lines(lines, scratch_path(spark, "quarantine"))
    return describe_lines(lines)


def query_bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the bronze lines."""
    return schema_drift(read_table(spark, data_dir, "bronze_lines"))


def query_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's bronze lines with the rows that silver would retain."""
    return reconcile_layers(read_table(spark, data_dir, "bronze_lines"))
