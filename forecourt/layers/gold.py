"""The seven gold tables, each an aggregate of silver over all snapshot dates.

Stations are counted once but capacity is summed across dates, so filter silver to one date for a
point-in-time figure. Null keys form their own group. Distinct counts first group by tax id, which
distributes a large city or brand across all tasks to avoid skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    isnotnull,
    lit,
    try_divide,
    when,
)

from forecourt.functions.aggregates import (
    product_list,
    ratio_or_zero,
    station_count,
    total_capacity,
    total_nozzles,
)
from forecourt.layers.silver import with_degrees
from forecourt.operators.regroup import repartition_by_group
from forecourt.schemas import (
    CITY_KEY,
    RAW_COORDINATE_COLUMNS,
    SILVER_KEY,
    SNAPSHOT_DATE,
)
from forecourt.sources.tables import read_table

_MAP_COORDINATE_COLUMNS = ("latitude_mapa", "longitude_mapa")
_STATION_ATTRIBUTES = (
    "razao_social",
    *CITY_KEY,
    "bairro",
    "classe_posto",
    "distribuidora",
)


def _aggregate(rows: DataFrame, keys: tuple[str, ...], **measures: Column) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )


def aggregate_across_dates(silver: DataFrame) -> DataFrame:
    """Pre-aggregate the rows of a station and fuel that differ only in their date and measures.

    Stations rarely change, so the result is much smaller than silver. It can replace silver as the
    input to `station_profile`, `product_capacity`, `distributor_footprint` and `geo_quality`.
    """
    return _aggregate(
        silver,
        ("cnpj", "produto_nome", *_STATION_ATTRIBUTES, *RAW_COORDINATE_COLUMNS),
        tancagem_volume=total_capacity(),
        quantidade_bicos=total_nozzles(),
        data_obtencao_anp=F.max(SNAPSHOT_DATE),
        **_accuracy_totals(),
    )


def repartition_by_station(silver: DataFrame) -> DataFrame:
    """Select the columns used by all tables except `snapshot_trend` and repartition by tax id.

    In a large silver table a station's snapshots are in different files, which would make map-side
    aggregation ineffective. A tax id has at most one row per fuel and date.
    """
    measure_columns = (
        "tancagem_volume",
        "quantidade_bicos",
        "estimativa_acuracia_metros",
    )
    rows = silver.select(
        *SILVER_KEY, *_STATION_ATTRIBUTES, *RAW_COORDINATE_COLUMNS, *measure_columns
    )
    return repartition_by_group(rows, [lit(0)], split_by=["cnpj"])


def _accuracy_totals() -> dict[str, Column]:
    accuracy_column = "estimativa_acuracia_metros"
    return {"metres": F.sum(accuracy_column), "measured": count(accuracy_column)}


def station_profile(silver: DataFrame) -> DataFrame:
    """Return one row per tax id, using each attribute's maximum, so a row may mix snapshots."""
    attributes = (
        "razao_social",
        *CITY_KEY,
        "bairro",
        *_MAP_COORDINATE_COLUMNS,
        "classe_posto",
    )
    return _aggregate(
        with_degrees(silver, "_mapa"),
        ("cnpj",),
        **{name: F.max(name) for name in attributes},
        distribuidora_principal=F.max("distribuidora"),
        tancagem_total_posto=total_capacity(),
        quantidade_bicos_total=total_nozzles(),
        produtos_disponiveis=product_list(),
        ultima_atualizacao=F.max(SNAPSHOT_DATE),
    )


def product_capacity(silver: DataFrame) -> DataFrame:
    """Aggregate station counts and tank capacity per city and fuel."""
    return _aggregate(
        silver,
        (*CITY_KEY, "produto_nome"),
        qtd_postos=station_count(),
        capacidade_estatica_total=total_capacity(),
        capacidade_media_por_posto=ratio_or_zero(total_capacity(), station_count()),
    )


def distributor_footprint(silver: DataFrame) -> DataFrame:
    """Aggregate stations, capacity, nozzles per station and fuels by distributor and city."""
    return _aggregate(
        silver,
        ("distribuidora", *CITY_KEY),
        qtd_postos=station_count(),
        capacidade_total=total_capacity(),
        media_bicos_por_posto=ratio_or_zero(total_nozzles(), station_count()),
        mix_produtos=product_list(),
    )


def geo_quality(silver: DataFrame) -> DataFrame:
    """Count each city's stations with parseable coordinates and average accuracy over its rows."""
    coordinates = silver
    if "measured" not in silver.columns:
        coordinates = _aggregate(
            silver, (*CITY_KEY, "cnpj", *RAW_COORDINATE_COLUMNS), **_accuracy_totals()
        )
    per_station = _aggregate(
        with_degrees(coordinates),
        (*CITY_KEY, "cnpj"),
        mapped=bool_or(isnotnull("latitude") & isnotnull("longitude")),
        metres=F.sum("metres"),
        measured=F.sum("measured"),
    )
    total_count = count("cnpj")
    geolocated_count = count(when(col("mapped"), col("cnpj")))
    return _aggregate(
        per_station,
        CITY_KEY,
        total_postos=total_count,
        postos_geo_validos=geolocated_count,
        acuracia_media_metros=try_divide(F.sum("metres"), F.sum("measured")),
        percentual_geo_valido=ratio_or_zero(100 * geolocated_count, total_count),
    )


def snapshot_trend(silver: DataFrame) -> DataFrame:
    """Aggregate station counts, capacity and same-day affiliations per snapshot date."""
    per_station = _aggregate(
        silver,
        (SNAPSHOT_DATE, "cnpj"),
        tancagem_volume=total_capacity(),
        joined=bool_or(col("data_vinculacao") == col(SNAPSHOT_DATE)),
    )
    return _aggregate(
        per_station,
        (SNAPSHOT_DATE,),
        qtd_postos=count("cnpj"),
        capacidade_total=total_capacity(),
        novos_postos=count(when(col("joined"), col("cnpj"))),
    )


def station_geography(silver: DataFrame) -> DataFrame:
    """Return one map point per distinct combination of station, location, brand and name."""
    keys = (*RAW_COORDINATE_COLUMNS, *CITY_KEY, "distribuidora", "cnpj", "razao_social")
    measures = {
        "produtos_disponiveis": product_list(),
        "tancagem_total_posto": total_capacity(),
        "ultima_atualizacao": F.max(SNAPSHOT_DATE),
    }
    points = with_degrees(_aggregate(silver, keys, **measures), "_mapa")
    return points.select(*keys, *_MAP_COORDINATE_COLUMNS, *measures).withColumnsRenamed(
        {name: name.removesuffix("_original") for name in RAW_COORDINATE_COLUMNS}
    )


def distributor_market(silver: DataFrame) -> DataFrame:
    """Aggregate stations, capacity and mean nozzles per row by city, distributor and fuel."""
    return _aggregate(
        silver,
        (*CITY_KEY, "distribuidora", "produto_nome"),
        qtd_postos=station_count(),
        capacidade_estatica_total=total_capacity(),
        media_bicos_por_posto=avg("quantidade_bicos"),
    )


def query_station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return one summary row per station."""
    return station_profile(
        aggregate_across_dates(read_table(spark, data_dir, "station_products"))
    )


def query_product_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return station counts and capacity per city and fuel."""
    return product_capacity(read_table(spark, data_dir, "station_products"))


def query_distributor_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return each distributor's footprint per city."""
    return distributor_footprint(read_table(spark, data_dir, "station_products"))


def query_geo_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return coordinate coverage and accuracy per city."""
    return geo_quality(read_table(spark, data_dir, "station_products"))


def query_snapshot_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return totals per snapshot date."""
    return snapshot_trend(read_table(spark, data_dir, "station_products"))


def query_station_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return the station map points."""
    return station_geography(read_table(spark, data_dir, "station_products"))


def query_distributor_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and return market metrics per city, distributor and fuel."""
    return distributor_market(read_table(spark, data_dir, "station_products"))
