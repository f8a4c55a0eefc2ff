"""Station ownership: retail chains and groups of related operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from forecourt.functions.aggregates import total_capacity
from forecourt.functions.tax_id import company
from forecourt.layers.sightings import stations
from forecourt.operators.components import build_star_edges, with_component
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.ordered import with_rank
from forecourt.schemas import CITY_KEY
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table


def company_chains(silver: DataFrame) -> DataFrame:
    """Compute coverage, capacity and size rank for companies with two or more stations."""
    company_stations = stations(
        silver, *CITY_KEY, "distribuidora", capacity=total_capacity()
    ).withColumn("company", company("cnpj"))
    chains = company_stations.groupBy("company").agg(
        count("company").alias("stations"),
        count_distinct("uf").alias("states"),
        count_distinct(*CITY_KEY).alias("cities"),
        count_distinct("distribuidora").alias("brands"),
        F.sum("capacity").alias("capacity"),
    )
    return with_rank(chains.filter("stations >= 2"), "stations", "size_rank")


def operator_groups(silver: DataFrame) -> DataFrame:
    """Group tax ids into connected components, linked by a shared company or site."""
    operator_sites = (
        silver.filter("cnpj <> ''").select("cnpj", "codigo_simp").distinct()
    )
    # All tax ids of a company map to one node, so a large chain needs no internal edges.
    owner = expr("coalesce('company ' || company, 'id ' || cnpj)")
    operator_sites = materialize(
        operator_sites.withColumn("company", company("cnpj")).withColumn("owner", owner)
    )
    edges = build_star_edges(
        operator_sites.filter("codigo_simp <> ''"), "owner", ["codigo_simp"]
    )
    members = with_component(
        operator_sites.drop("codigo_simp").distinct(), "owner", edges
    )
    groups = members.groupBy("component").agg(
        F.min("cnpj").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("company").alias("companies"),
    )
    return null_safe_join(
        members.select("cnpj", "component"), groups, ["component"]
    ).drop("component")


def query_company_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and summarize its retail chains."""
    return company_chains(read_table(spark, data_dir, "station_products"))


def query_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and group related operators."""
    return operator_groups(read_table(spark, data_dir, "station_products"))
