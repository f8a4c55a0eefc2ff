"""The curated station table: cleans state, city, tax ID, coordinates and units in one job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, struct, when

from forecourt.functions import tax_id, units
from forecourt.geo.positions import impute_positions, with_corrected_coordinates
from forecourt.layers.sightings import stations, with_coordinates
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.proximity import POSITION
from forecourt.plans.gold_loads import read_silver
from forecourt.quality.identity_checks import find_name_variants, suggest_states
from forecourt.schemas import CITY_KEY, RAW_COORDINATE_COLUMNS, SNAPSHOT_DATE
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import materialize, release_materialized, scratch_path
from forecourt.sources.tables import read_table, table_path

TABLE_NAME = "curated_registry"


def curated_registry(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Return each station's latest observation, with corrections applied in sequence.

    The state is inferred from the postcode sector, and the city name is normalized to its canonical
    spelling in that state. The position is the interpretation of the coordinates that lies in the
    corrected state, falling back to the median valid position in the district or city;
    `position_basis` records which was used. Invalid `tax_id` values are set to null.
    """
    attributes = (*CITY_KEY, "bairro", "distribuidora", "cep", *RAW_COORDINATE_COLUMNS)
    latest = materialize(
        stations(silver, *attributes, capacity_m3=F.sum(units.cubic_metres()))
    )
    suggested_states = materialize(
        suggest_states(latest, states).select("cnpj", "suggested_uf")
    )

    def with_corrected_state(df: DataFrame) -> DataFrame:
        corrected_state = nullif(coalesce("suggested_uf", "uf"), lit(""))
        return df.join(suggested_states, "cnpj", "left").withColumn(
            "uf", corrected_state
        )

    station_cities = with_corrected_state(silver.select("cnpj", *CITY_KEY).distinct())
    canonical_names = find_name_variants(station_cities, "municipio", ["uf"]).select(
        *CITY_KEY, "canonical"
    )
    normalized = null_safe_join(
        with_corrected_state(latest), canonical_names, CITY_KEY, "left"
    )
    with_positions = with_corrected_coordinates(with_coordinates(normalized), states)
    digits = col("digits")
    cleaned = materialize(
        with_positions.withColumn("digits", tax_id.digits("cnpj")).select(
            "cnpj",
            when(tax_id.is_valid(digits), digits).alias("tax_id"),
            "uf",
            col("canonical").alias("municipio"),
            "bairro",
            "distribuidora",
            col(SNAPSHOT_DATE).alias("last_seen"),
            "fit.*",
            isnotnull("fit").alias("located"),
            "capacity_m3",
        )
    )
    release_materialized(latest, suggested_states)

    imputed = impute_positions(cleaned).select("cnpj", struct("*").alias("stand_in"))
    return cleaned.join(imputed, "cnpj", "left").select(
        *("cnpj", "tax_id", *CITY_KEY, "bairro", "distribuidora", "last_seen"),
        *(coalesce(axis, f"stand_in.{axis}").alias(axis) for axis in POSITION),
        coalesce("verdict", "stand_in.basis").alias("position_basis"),
        "capacity_m3",
    )


def publish_curated_registry(
    spark: SparkSession, silver_path: str, gold_root: str, states: DataFrame
) -> ParquetTable:
    """Overwrite the curated station table under `gold_root`, partitioned by state."""
    df = curated_registry(read_silver(spark, silver_path), states)
    table = ParquetTable(spark, f"{gold_root}/{TABLE_NAME}", dict(df.dtypes), ("uf",))
    table.overwrite(df)
    return table


def query_curated_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated station table from the stored silver table, and read it back."""
    silver_path = table_path(data_dir, "station_products")
    gold_root = scratch_path(spark, "gold")
    states = read_table(spark, data_dir, "state_bounds")
    return publish_curated_registry(spark, silver_path, gold_root, states).read()
