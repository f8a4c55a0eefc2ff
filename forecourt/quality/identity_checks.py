"""Checks for name and address issues in silver that trimming and upper-casing do not fix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    max_by,
    min_by,
    regexp_extract,
    struct,
)

from forecourt.functions.aggregates import station_count
from forecourt.functions.folding import fold
from forecourt.layers.sightings import stations
from forecourt.operators.keyed import join_in_blocks, null_safe_join
from forecourt.operators.similar_texts import find_similar_pairs
from forecourt.schemas import CITY_KEY
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table


def find_name_variants(
    silver: DataFrame, name_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each spelling in `name_col` to the `canonical` variant used by the most stations.

    Spellings are variants if they differ only in accents and whitespace and match on `group_cols`.
    """
    non_null_rows = silver.filter(isnotnull(name_col))
    spellings = non_null_rows.groupBy(*group_cols, name_col).agg(
        station_count().alias("stations")
    )
    spellings = materialize(spellings.withColumn("folded", fold(name_col)))
    canonical_names = spellings.groupBy(*group_cols, "folded").agg(
        min_by(name_col, struct(-col("stations"), name_col)).alias("canonical"),
        count("*").alias("variants"),
    )
    return null_safe_join(spellings, canonical_names, [*group_cols, "folded"])


def state_suggestions(
    silver: DataFrame, states: DataFrame, min_support: int = 3
) -> DataFrame:
    """Find stations whose state differs from the majority state of their postcode sector.

    The state determines a row's partition and dashboard, so a wrong or missing one hides a station.
    A sector is the first five digits of a postcode. Its majority state must cover more than half
    of its stations with a known state, and at least `min_support` stations.
    """
    return suggest_states(
        materialize(stations(silver, "uf", "cep")), states, min_support
    )


def suggest_states(
    latest_stations: DataFrame, states: DataFrame, min_support: int = 3
) -> DataFrame:
    """Compute `state_suggestions` for a table that already has one row per station."""
    sector = regexp_extract("cep", r"^(\d{5})-?\d{3}\z", 1)
    with_sector = latest_stations.withColumn("sector", sector).filter("sector <> ''")
    state_counts = (
        with_sector.groupBy("sector", "uf").count().join(states, "uf", "semi")
    )
    top_states = state_counts.groupBy("sector").agg(
        max_by("uf", "count").alias("suggested_uf"),
        F.max("count").alias("agreeing"),
        F.sum("count").alias("voters"),
    )
    majority_states = top_states.filter(
        (col("agreeing") >= min_support) & expr("2 * agreeing > voters")
    )
    mismatches = null_safe_join(with_sector, majority_states, ["sector"]).filter(
        "NOT uf <=> suggested_uf"
    )
    return mismatches.select("cnpj", "cep", "uf", "suggested_uf", "agreeing", "voters")


def find_duplicate_station_candidates(
    silver: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Find station pairs in the same city and postcode with addresses within `max_edits` edits.

    Distinct addresses are matched first, so only matching station pairs are generated.
    """
    block_cols = (*CITY_KEY, "cep")
    is_complete = " AND ".join(f"{name} <> ''" for name in (*block_cols, "endereco"))
    addresses = materialize(
        stations(silver, *block_cols, "endereco", "codigo_simp").filter(is_complete)
    )
    shared_addresses = (
        addresses.groupBy(*block_cols, "endereco").count().filter("count > 1")
    )
    address_pairs = find_similar_pairs(
        addresses, block_cols, "endereco", max_edits
    ).unionByName(
        shared_addresses.selectExpr(
            *block_cols, "endereco AS a", "endereco AS b", "0 AS edits"
        )
    )

    def select_join_side(side: str) -> DataFrame:
        return addresses.selectExpr(
            *block_cols,
            f"endereco AS {side}",
            f"cnpj AS id_{side}",
            f"codigo_simp AS site_{side}",
        )

    left_matches = materialize(
        select_join_side("a").join(address_pairs, [*block_cols, "a"])
    )
    return (
        join_in_blocks(left_matches, select_join_side("b"), [*block_cols, "b"])
        .filter("edits > 0 OR id_a < id_b")
        .selectExpr(
            "least(id_a, id_b) AS cnpj_a",
            "greatest(id_a, id_b) AS cnpj_b",
            "cep",
            "edits",
            "(site_a = site_b) IS TRUE AS same_site_code",
        )
    )


def query_city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city name variants within each state in the stored silver table."""
    return find_name_variants(
        read_table(spark, data_dir, "station_products"), "municipio", ["uf"]
    )


def query_distributor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name variants that split a distributor's market share in the stored silver table."""
    return find_name_variants(
        read_table(spark, data_dir, "station_products"), "distribuidora"
    )


def query_state_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for missing or likely incorrect states in the stored silver table."""
    silver = read_table(spark, data_dir, "station_products")
    return state_suggestions(silver, read_table(spark, data_dir, "state_bounds"))


def query_duplicate_station_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate station registrations in the stored silver table."""
    return find_duplicate_station_candidates(
        read_table(spark, data_dir, "station_products")
    )
