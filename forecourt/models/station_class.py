"""Predict a station's class from its equipment, to impute missing labels and check reported ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc_nulls_last,
    explode,
    floor,
    lit,
    log,
    log2,
    max_by,
    struct,
)

from forecourt.functions import units
from forecourt.functions.aggregates import total_nozzles
from forecourt.layers.sightings import stations
from forecourt.models.holdout import is_held_out
from forecourt.operators.keyed import first_per_key, null_safe_join
from forecourt.sources.storage import materialize
from forecourt.sources.tables import read_table

# Probability that a station has a feature never seen in its class, or lacks one always seen in it.
_SMOOTHING = 0.005


def predict_station_class(silver: DataFrame) -> DataFrame:
    """Predict every station's class with Bernoulli naive Bayes on its fuels, tanks and nozzles.

    Classes and fuels are free text, so the model is a sparse table applied with a join rather than
    a matrix that must fit in memory. Class priors are uniform, so rare classes are not penalised.
    Stations with no features seen in training fall back to the majority class.
    """
    features = stations(silver, "classe_posto", clues=_feature_tokens())
    features = materialize(features.withColumn("held_out", is_held_out()))
    training = features.filter("classe_posto IS NOT NULL AND NOT held_out")
    class_sizes = training.groupBy("classe_posto").agg(count("*").alias("size"))
    weights = materialize(_compute_feature_weights(training, class_sizes))

    output_columns = ("cnpj", "classe_posto", "held_out")
    scores = (
        null_safe_join(
            features.withColumn("clue", explode("clues")), weights, ["clue"], "left"
        )
        .groupBy(*output_columns, "candidate")
        .agg((F.max("baseline") + F.sum("weight")).alias("score"))
    )
    top_candidates = first_per_key(
        scores, ["cnpj"], desc_nulls_last("score"), "candidate"
    )
    majority_class = class_sizes.agg(
        max_by("classe_posto", struct("size", "classe_posto"))
    ).scalar()
    return top_candidates.select(
        *output_columns, coalesce("candidate", majority_class).alias("predicted_class")
    )


def _compute_feature_weights(training: DataFrame, class_sizes: DataFrame) -> DataFrame:
    """Return (candidate, clue, weight, baseline) for each class and feature pair seen in training.

    `baseline` is the class's log-likelihood with no features present, and `weight` is the feature's
    contribution to it. Both are fixed-point integers, so sums do not depend on aggregation order.
    """

    def log_ratio(probability: Column, unseen_probability: float) -> Column:
        return F.round(1e6 * log(probability / unseen_probability)).cast("bigint")

    feature_counts = (
        training.withColumn("clue", explode("clues"))
        .groupBy("classe_posto", "clue")
        .count()
    )
    probability = _SMOOTHING + (1 - 2 * _SMOOTHING) * col("count") / col("size")
    log_ratios = null_safe_join(feature_counts, class_sizes, ["classe_posto"]).select(
        col("classe_posto").alias("candidate"),
        "clue",
        log_ratio(probability, _SMOOTHING).alias("if_present"),
        log_ratio(1 - probability, 1 - _SMOOTHING).alias("if_absent"),
    )
    baselines = log_ratios.groupBy("candidate").agg(
        F.sum("if_absent").alias("baseline")
    )
    weights = null_safe_join(log_ratios, baselines, ["candidate"])
    return weights.selectExpr(
        "candidate", "clue", "if_present - if_absent AS weight", "baseline"
    )


def _feature_tokens() -> Column:
    """Encode a station snapshot as feature tokens: one per fuel, plus bucketed size metrics."""

    def bucket_token(name: str, value: Column) -> Column:
        return concat_ws(" ", lit(name), floor(3 * log2(value)))

    size_tokens = array(
        concat_ws(" ", lit("fuels"), count("*")),
        bucket_token("nozzles", total_nozzles()),
        bucket_token("nozzles per fuel", avg("quantidade_bicos")),
        bucket_token("fewest nozzles", F.min("quantidade_bicos")),
        bucket_token("largest tank", F.max(units.cubic_metres())),
    )
    return concat(collect_set(concat(lit("sells "), "produto_nome")), size_tokens)


def query_station_class_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table and predict a class for every station."""
    return predict_station_class(read_table(spark, data_dir, "station_products"))
