"""Tank capacity estimates for imputing missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from forecourt.functions import units
from forecourt.functions.cleaning import is_finite
from forecourt.layers.sightings import get_latest_rows
from forecourt.models.holdout import is_held_out
from forecourt.operators.keyed import null_safe_join
from forecourt.operators.ordered import exact_quantiles
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table

_PREDICTORS = ("produto_nome", "quantidade_bicos", "classe_posto")
# Peer groups from the most to the least specific.
_PEER_GROUPS = (
    _PREDICTORS,
    ("produto_nome", "quantidade_bicos"),
    ("produto_nome", "classe_posto"),
    ("produto_nome",),
    ("quantidade_bicos",),
    (),
)


def capacity_estimate(silver: DataFrame, min_peers: int = 5) -> DataFrame:
    """Estimate each current tank's capacity in cubic metres as the median of its peer group.

    Uses the most specific peer group with at least `min_peers` training rows. The median minimises
    absolute error and is robust to litres misreported as cubic metres. The estimate defaults to 0
    if there is no training data.
    """
    tanks = get_latest_rows(silver).filter(
        isnotnull("produto_nome") & units.has_unit(units.CUBIC_METRES)
    )
    tanks = materialize(
        tanks.select(
            "cnpj", *_PREDICTORS, "tancagem_volume", is_held_out().alias("held_out")
        )
    )
    training = tanks.filter("NOT held_out AND tancagem_volume > 0").filter(
        is_finite("tancagem_volume")
    )
    medians = exact_quantiles(
        _with_peer_groups(training),
        ["level", "peers"],
        "tancagem_volume",
        {"median": 0.5},
    )
    eligible_medians = medians.filter(
        (col("row_count") >= min_peers) | (col("level") == len(_PEER_GROUPS) - 1)
    )
    model = (
        null_safe_join(
            _with_peer_groups(tanks.select(*_PREDICTORS).distinct()),
            eligible_medians,
            ["level", "peers"],
        )
        .groupBy(*_PREDICTORS)
        .agg(min_by("median", "level").alias("estimate"))
    )
    estimates = null_safe_join(tanks, materialize(model), _PREDICTORS, "left").fillna(
        {"estimate": 0.0}
    )
    return estimates.select(
        "cnpj", "produto_nome", "tancagem_volume", "held_out", "estimate"
    )


def _with_peer_groups(df: DataFrame) -> DataFrame:
    """Explode each row by peer group `level`, with `peers` holding that level's predictors."""
    peer_keys = (
        struct(
            *(
                when(lit(name in group_columns), col(name)).alias(name)
                for name in _PREDICTORS
            )
        )
        for group_columns in _PEER_GROUPS
    )
    return df.select("*", posexplode(array(*peer_keys)).alias("level", "peers"))


def query_capacity_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and estimate the capacity of every current tank."""
    return capacity_estimate(read_table(spark, data_dir, "station_products"))
