"""Synthetic station rows with a long, repeated text value, for testing shuffle size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    sha2,
    timestamp_seconds,
)

from forecourt import schemas

STATIONS, FUELS, TEXT_BYTES = 1000, 8, 1024
# Total size of the text values, counted once per station.
TOTAL_TEXT_BYTES = STATIONS * TEXT_BYTES


def products(spark: SparkSession, num_days: int = 1) -> DataFrame:
    """Return one silver row per station, fuel and day, starting on 6 January."""
    station_id = expr(f"string(id DIV {FUELS} % {STATIONS})")
    column_exprs = {
        "cnpj": station_id,
        "razao_social": _build_text_column(station_id),
        "uf": lit("AL"),
        "produto_nome": expr(f"string(id % {FUELS})"),
        "tancagem_volume": lit(1.0),
        "data_obtencao_anp": expr(
            f"DATE '2025-01-06' + int(id DIV {STATIONS * FUELS})"
        ),
        "processed_at": timestamp_seconds(station_id.cast("int") % 2 * 86400),
    }
    df = spark.range(num_days * STATIONS * FUELS, numPartitions=num_days)
    return _project_to_schema(df, schemas.STATION_PRODUCTS_SCHEMA, column_exprs)


def records(spark: SparkSession, num_stations: int = STATIONS) -> DataFrame:
    """Return re-downloaded 6 January records that double the first `num_stations`' tank capacity."""
    station_id = col("id").cast("string")
    column_exprs = {
        "cnpj": station_id,
        "razaosocial": _build_text_column(station_id),
        "uf": lit("AL"),
        "dataobtencao": lit("06/01/2025"),
        "ingestion_timestamp": lit("2025-12-01T10:00:00"),
        "produtos": expr(
            f"transform(sequence(0, {FUELS - 1}), n -> (string(n), 2.0, 'L', 1))"
        ),
    }
    return _project_to_schema(
        spark.range(num_stations), schemas.STATION_RECORDS_SCHEMA, column_exprs
    )


def _build_text_column(station_id: Column) -> Column:
    hashes = (
        sha2(concat_ws("/", station_id, lit(n)), 512) for n in range(TEXT_BYTES // 128)
    )
    return concat(*hashes)


def _project_to_schema(
    df: DataFrame, schema: schemas.Columns, column_exprs: dict[str, Column]
) -> DataFrame:
    return df.select(
        *(
            column_exprs.get(name, lit(None)).cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )
