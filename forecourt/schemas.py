"""Column names and Spark SQL types for tables read with an explicit schema.

Column names are in Portuguese to match the registry and its dashboards; see the README glossary.
"""

from collections.abc import Mapping
from typing import NamedTuple

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Render `columns` as a DDL schema string for readers and `from_json`."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# JSON field names from the API: the string fields of a station record, then the product fields.
RECORD_TEXT_FIELDS = (
    "codigoSIMP",
    "autorizacao",
    "dataPublicacao",
    "razaoSocial",
    "cnpj",
    "endereco",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "distribuidora",
    "dataVinculacao",
    "classe",
    "latitude",
    "longitude",
    "latitude_ANP4C",
    "longitude_ANP4C",
    "validacao",
    "estimativaAcuracia",
    "srid",
    "src",
    "dataObtencao",
    "origemInformacao",
    "situacaoConstatada",
    "observacao",
    "statusSIGAF",
    "ingestion_timestamp",
)
PRODUCT_FIELDS = {
    "produto": "string",
    "tancagem": "double",
    "unidMedidaTancagem": "string",
    "qtdeBicos": "int",
}

# Parsed records have the same fields with lower-case names.
PRODUCT_SCHEMA = {name.lower(): dtype for name, dtype in PRODUCT_FIELDS.items()}
RECORD_SCHEMA = {name.lower(): "string" for name in RECORD_TEXT_FIELDS} | {
    "produtos": f"array<struct<{to_ddl(PRODUCT_SCHEMA)}>>"
}


class SilverField(NamedTuple):
    """A silver column with its data type, source record or product field, and cleaning rule."""

    column: str
    kind: str
    source: str
    rule: str


# Silver columns, in storage order.
SILVER_FIELDS = (
    SilverField("codigo_simp", "string", "codigosimp", "copy"),
    SilverField("autorizacao_anp", "string", "autorizacao", "copy"),
    SilverField("data_publicacao", "date", "datapublicacao", "date"),
    SilverField("razao_social", "string", "razaosocial", "text"),
    SilverField("cnpj", "string", "cnpj", "copy"),
    SilverField("endereco", "string", "endereco", "text"),
    SilverField("complemento", "string", "complemento", "text"),
    SilverField("bairro", "string", "bairro", "text"),
    SilverField("cep", "string", "cep", "copy"),
    SilverField("uf", "string", "uf", "text"),
    SilverField("municipio", "string", "municipio", "text"),
    SilverField("distribuidora", "string", "distribuidora", "text"),
    SilverField("data_vinculacao", "date", "datavinculacao", "date"),
    SilverField("classe_posto", "string", "classe", "text"),
    SilverField("produto_nome", "string", "produto", "text"),
    SilverField("tancagem_volume", "double", "tancagem", "copy"),
    SilverField("unidade_medida_tancagem", "string", "unidmedidatancagem", "text"),
    SilverField("quantidade_bicos", "int", "qtdebicos", "copy"),
    SilverField("latitude", "double", "latitude_anp4c", "degrees"),
    SilverField("longitude", "double", "longitude_anp4c", "degrees"),
    SilverField("latitude_anp4c_original", "string", "latitude_anp4c", "copy"),
    SilverField("longitude_anp4c_original", "string", "longitude_anp4c", "copy"),
    SilverField("status_validacao_geo", "string", "validacao", "text"),
    SilverField("estimativa_acuracia_metros", "int", "estimativaacuracia", "integer"),
    SilverField("srid", "string", "srid", "copy"),
    SilverField("sistema_referencia_geo", "string", "src", "copy"),
    SilverField("data_obtencao_anp", "date", "dataobtencao", "date"),
    SilverField("origem_informacao", "string", "origeminformacao", "text"),
    SilverField("codigo_situacao_constatada", "string", "situacaoconstatada", "copy"),
    SilverField("observacao", "string", "observacao", "copy"),
    SilverField("status_sigaf", "string", "statussigaf", "copy"),
    SilverField("ingestion_at", "timestamp", "ingestion_timestamp", "instant"),
)
SILVER_SCHEMA = {field.column: field.kind for field in SILVER_FIELDS} | {
    "processed_at": "timestamp"
}

SNAPSHOT_DATE = "data_obtencao_anp"
SILVER_KEY = ("cnpj", "produto_nome", SNAPSHOT_DATE)
SILVER_PARTITIONS = ("uf", SNAPSHOT_DATE)
RAW_COORDINATE_COLUMNS = ("latitude_anp4c_original", "longitude_anp4c_original")
CITY_KEY = ("uf", "municipio")

API_PROBES_SCHEMA = {
    "run_id": "bigint",
    "uf": "string",
    "started_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
API_PAGES_SCHEMA = {
    "response_id": "bigint",
    "run_id": "bigint",
    "uf": "string",
    "page_no": "int",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}
BRONZE_LINES_SCHEMA = {
    "line_id": "bigint",
    "ingestion_date": "date",
    "raw_line": "string",
}
STATION_RECORDS_SCHEMA = {
    "record_id": "bigint",
    "ingestion_date": "date",
    **RECORD_SCHEMA,
    "source_page": "int",
}
# Older silver loads lack decimal degrees, so readers derive them from the raw coordinate strings.
STATION_PRODUCTS_SCHEMA = {
    name: dtype
    for name, dtype in SILVER_SCHEMA.items()
    if name not in ("latitude", "longitude")
}
# The separate weekly collection has fewer columns and a calendar of planned rounds.
WEEKLY_PRODUCTS_SCHEMA = {
    name: SILVER_SCHEMA[name]
    for name in (
        "codigo_simp cnpj uf municipio distribuidora data_vinculacao classe_posto produto_nome "
        "tancagem_volume unidade_medida_tancagem quantidade_bicos data_obtencao_anp ingestion_at "
        "processed_at"
    ).split()
}
WEEKLY_ROUNDS_SCHEMA = {SNAPSHOT_DATE: "date", "round_kind": "string"}
STATE_BOUNDS_SCHEMA = {
    "uf": "string",
    "regiao": "string",
    "lat_min": "double",
    "lat_max": "double",
    "lon_min": "double",
    "lon_max": "double",
}
