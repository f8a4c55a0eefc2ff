"""Assign a stable id to each physical station despite changed, invalid or missing tax ids."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    nullif,
    regexp_replace,
    struct,
    to_json,
    trim,
    unhex,
    when,
)

from forecourt.functions import tax_id
from forecourt.functions.folding import fold
from forecourt.layers.sightings import with_coordinates
from forecourt.layers.silver import clean_stations
from forecourt.operators.components import build_star_edges, with_component
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.proximity import POSITION
from forecourt.schemas import CITY_KEY, RAW_COORDINATE_COLUMNS, SNAPSHOT_DATE
from forecourt.sources.parquet_table import ParquetTable
from forecourt.sources.storage import materialize, release_materialized, scratch_path
from forecourt.sources.tables import read_table

# Two descriptions match if all attributes of any one rule are present and equal. A valid tax id is
# sufficient. Any other attribute may be shared by a chain or be a placeholder, so needs a second.
MATCH_RULES = {
    "valid tax id": ("valid_id",),
    "broken tax id at one address": ("id_digits", "address", "city"),
    "name at one address": ("name", "address", "city"),
    "address at one position": ("address", "spot"),
    "site code at one address": ("site", "address", "city"),
    "site code and name": ("site", "name", "city"),
}

_ISSUED_ID_COLUMNS = {"id": "string", "station_id": "string", "issue": "int"}
_IDENTITY_COLUMNS = ("cnpj", "codigo_simp", "razao_social", "endereco", *CITY_KEY)
# Legal entity suffixes, which appear inconsistently across registrations.
_LEGAL_SUFFIX_PATTERN = r"( (CIA|LTDA|ME|EPP|EIRELI|S A|SA))+$"
# Cells are about 220 m wide on four staggered grids, so positions 100 m apart share a cell.
_GRID_CELLS_PER_DEGREE = 500


def resolve_stations(
    records: DataFrame,
    silver: DataFrame,
    ids_path: str,
    rules: Mapping[str, Sequence[str]] = MATCH_RULES,
) -> DataFrame:
    """Assign a `station_id` to every distinct station description in the raw records and silver.

    Matches are linked with star edges rather than pairwise, then grouped into connected components.
    Assigned ids are persisted in the table at `ids_path` and reused, so they stay stable across new
    and late-arriving snapshots. When two stations merge, the older id is kept.
    """
    id_table = ParquetTable(
        records.sparkSession, ids_path, _ISSUED_ID_COLUMNS, ("issue",)
    )
    existing_ids = id_table.read()
    descriptions = materialize(
        _with_match_attributes(_get_distinct_descriptions(records, silver)).join(
            existing_ids, "id", "left"
        )
    )
    match_keys = _build_match_keys(
        descriptions, {**rules, "same id before": ("station_id",)}
    )
    members = with_component(
        descriptions, "id", build_star_edges(match_keys, "id", ["key"])
    )

    oldest_issued_id = min_by(
        "station_id", when(isnotnull("issue"), struct("issue", "station_id"))
    )
    first_seen_id = min_by("id", struct(isnull("first_seen"), "first_seen", "id"))
    station_ids = members.groupBy("component").agg(
        coalesce(oldest_issued_id, first_seen_id).alias("station_id")
    )
    resolved = materialize(
        null_safe_join(members.drop("station_id"), station_ids, ["component"])
    )
    release_materialized(descriptions)

    next_batch_id = lit((existing_ids.agg(F.max("issue")).first()[0] or 0) + 1)
    id_table.replace_partitions(
        resolved.filter("issue IS NULL").withColumn("issue", next_batch_id)
    )
    return resolved.select(
        "station_id", *_IDENTITY_COLUMNS, *POSITION, "first_seen", "last_seen"
    )


def _get_distinct_descriptions(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Deduplicate station descriptions, adding a hash `id` and first and last seen dates."""
    columns = (*_IDENTITY_COLUMNS, *RAW_COORDINATE_COLUMNS)
    combined = silver.select(*columns, SNAPSHOT_DATE).union(
        clean_stations(records).select(*columns, SNAPSHOT_DATE)
    )
    raw_descriptions = combined.groupBy(*columns).agg(
        F.min(SNAPSHOT_DATE).alias("first_seen"),
        F.max(SNAPSHOT_DATE).alias("last_seen"),
    )
    key_columns = (*_IDENTITY_COLUMNS, *POSITION)
    descriptions = (
        with_coordinates(raw_descriptions)
        .groupBy(*key_columns, "located")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return descriptions.withColumn("id", md5(to_json(struct(*key_columns))))


def _with_match_attributes(descriptions: DataFrame) -> DataFrame:
    """Add the normalised attributes used by `MATCH_RULES`, except the grid cell (`spot`)."""

    def normalise_text(column: str) -> Column:
        return trim(regexp_replace(fold(column), r"[^\p{L}\p{N}]+", " "))

    # A single repeated digit may pass checksum validation, but it is a placeholder.
    cleaned_digits = regexp_replace(tax_id.digits("cnpj"), r"^(\d)\1*+\z", "")
    digits = col("id_digits")
    return descriptions.withColumn("id_digits", cleaned_digits).withColumns(
        {
            "valid_id": when(tax_id.is_valid(digits), digits),
            "name": regexp_replace(
                normalise_text("razao_social"), _LEGAL_SUFFIX_PATTERN, ""
            ),
            "address": normalise_text("endereco"),
            "city": normalise_text("municipio"),
            "site": trim("codigo_simp"),
        }
    )


def _build_match_keys(
    descriptions: DataFrame, rules: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return (id, key) rows per description and rule, skipping rules with a missing attribute."""

    def get_variants(attribute: str) -> list[Column]:
        return (
            _staggered_grid_cells()
            if attribute == "spot"
            else [nullif(attribute, lit(""))]
        )

    keys = [
        unhex(md5(concat(lit(rule), *(concat(lit("|"), value) for value in values))))
        for rule, attributes in rules.items()
        for values in product(*map(get_variants, attributes))
    ]
    return descriptions.select("id", explode(array(*keys)).alias("key")).filter(
        "key IS NOT NULL"
    )


def _staggered_grid_cells() -> list[Column]:
    """Return the row's cell id on each of the four staggered grids, null unless `located`."""
    cells = []
    for grid, (lat_offset, lon_offset) in enumerate(product((0, 0.5), repeat=2)):
        row = floor(col("latitude") * _GRID_CELLS_PER_DEGREE + lat_offset)
        column = floor(col("longitude") * _GRID_CELLS_PER_DEGREE + lon_offset)
        cells.append(when(col("located"), concat_ws(" ", lit(grid), row, column)))
    return cells


def query_station_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `station_records` and the silver table and assign stable station ids."""
    return resolve_stations(
        read_table(spark, data_dir, "station_records"),
        read_table(spark, data_dir, "station_products"),
        scratch_path(spark, "station-ids"),
    )
