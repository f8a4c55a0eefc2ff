"""Validation of parsed records upstream of silver. Rows sharing a `record_id` are counted once."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    when,
)

from forecourt.functions import tax_id
from forecourt.functions.cleaning import clean_text, parse_date, parse_degrees
from forecourt.layers.silver import deduplicate_by_record_id, flatten
from forecourt.schemas import SILVER_KEY
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import scratch_path
from forecourt.sources.tables import read_table


class ValidatedRecords(NamedTuple):
    """Valid records, and invalid records with their `broken_rules`. Field values are unchanged."""

    accepted: DataFrame
    quarantined: DataFrame


def with_broken_rules(records: DataFrame, states: DataFrame) -> DataFrame:
    """Add `broken_rules`, the names of the validation rules a record fails; empty if it is valid."""
    coordinate_checks = [
        parse_degrees(col(f"{axis}_anp4c")).isNotNull()
        for axis in ("latitude", "longitude")
    ]
    pass_conditions = {
        "cnpj_malformed": col("cnpj").rlike(r"^\d{14}\z"),
        "cep_malformed": col("cep").rlike(r"^\d{8}\z"),
        "uf_unknown": isnotnull("known_state"),
        "snapshot_unreadable": parse_date(col("dataobtencao")).isNotNull(),
        "position_unreadable": coordinate_checks[0] & coordinate_checks[1],
        "no_products": size("produtos") > 0,
        "capacity_not_positive": coalesce(
            array_min("produtos.tancagem") > 0, lit(True)
        ),
    }
    failed_rules = array_compact(
        array(
            *(
                when(passed, None).otherwise(rule)
                for rule, passed in pass_conditions.items()
            )
        )
    )
    known_states = states.select(col("uf").alias("known_state"))
    joined = records.join(
        known_states, clean_text(col("uf")) == col("known_state"), "left"
    )
    return joined.select(*records.columns, failed_rules.alias("broken_rules"))


def validate_records(
    records: DataFrame, states: DataFrame, root: str
) -> ValidatedRecords:
    """Split records into the `verdict=accepted` and `verdict=quarantined` partitions under `root`.

    A single write populates both, so each record is validated once and lands in exactly one.
    """
    status = when(size("broken_rules") > 0, "quarantined").otherwise("accepted")
    validated = with_broken_rules(deduplicate_by_record_id(records), states).withColumn(
        "verdict", status
    )
    table = ParquetTable(
        records.sparkSession,
        root,
        dict(validated.dtypes),
        ("verdict", "ingestion_date"),
    )
    table.overwrite(validated)
    stored = table.read()
    return ValidatedRecords(
        accepted=stored.filter("verdict = 'accepted'").drop("verdict", "broken_rules"),
        quarantined=stored.filter("verdict = 'quarantined'").drop("verdict"),
    )


def find_duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Find silver keys with multiple product rows and flag those with conflicting measures."""
    measure_cols = ("tancagem_volume", "quantidade_bicos")
    product_rows = flatten(deduplicate_by_record_id(records), "record_id")
    conflict_exprs = (
        f"min({name}) <> max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in measure_cols
    )
    return (
        product_rows.groupBy(*SILVER_KEY)
        .agg(
            count("*").alias("candidates"),
            count_distinct("record_id").alias("records"),
            F.min("tancagem_volume").alias("min_volume"),
            F.max("tancagem_volume").alias("max_volume"),
            F.sum("tancagem_volume").alias("sum_volume"),
            expr(f"({' OR '.join(conflict_exprs)}) IS TRUE").alias("conflict"),
        )
        .filter("candidates >= 2")
    )


def validate_cnpjs(records: DataFrame) -> DataFrame:
    """Return each distinct raw CNPJ (tax ID) with its record count, digits and validation status."""
    cnpj_counts = (
        records.filter("cnpj IS NOT NULL")
        .groupBy("cnpj")
        .agg(count_distinct("record_id").alias("records"))
    )
    digits = col("digits")
    status = (
        when(length(digits) != tax_id.LENGTH, "bad_length")
        .when(~tax_id.check_digits_match(digits), "bad_check_digit")
        .when(digits != col("cnpj"), "reformatted")
        .otherwise("valid")
    )
    return cnpj_counts.withColumn("digits", tax_id.digits("cnpj")).withColumn(
        "verdict", status
    )


def snapshot_lateness(records: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarise the lag in days from snapshot to ingestion, per ingestion date and state."""
    lags = records.select(
        "record_id",
        "ingestion_date",
        clean_text(col("uf")).alias("uf"),
        datediff("ingestion_date", parse_date(col("dataobtencao"))).alias("lag"),
    )
    return (
        lags.distinct()
        .groupBy("ingestion_date", "uf")
        .agg(
            count("*").alias("records"),
            count_if(isnull("lag")).alias("undated"),
            count_if(col("lag") > late_after_days).alias("late"),
            avg("lag").alias("mean_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def query_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate `station_records` into scratch storage and list each record's failed rules."""
    records = read_table(spark, data_dir, "station_records")
    states = read_table(spark, data_dir, "state_bounds")
    quarantined = validate_records(
        records, states, scratch_path(spark, "validation")
    ).quarantined
    rule = explode("broken_rules").alias("rule_name")
    return quarantined.select("record_id", rule, "ingestion_date")


def query_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate silver keys in `station_records` and flag conflicts."""
    return find_duplicate_conflicts(read_table(spark, data_dir, "station_records"))


def query_cnpj_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every CNPJ in `station_records`."""
    return validate_cnpjs(read_table(spark, data_dir, "station_records"))


def query_snapshot_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag of the snapshots in `station_records`."""
    return snapshot_lateness(read_table(spark, data_dir, "station_records"))
