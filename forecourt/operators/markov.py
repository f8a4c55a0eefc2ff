"""Markov chain projection over a sparse table of transition rates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, element_at, posexplode, when

from forecourt.sources.storage import materialize, release_materialized

_STEPS_PER_TABLE = 6


def project_shares(
    initial_shares: DataFrame, rates: DataFrame, steps: int
) -> DataFrame:
    """Return (step, state, share) for steps 0 to `steps`, from `initial_shares` (state, share).

    `rates` (state, successor, rate) must include a self-transition for every state, even if its
    rate is 0. Each step is a join, and the lineage is truncated every few steps.
    """
    rates = materialize(rates)
    paths = materialize(initial_shares.selectExpr("state", "array(share) shares"))
    for completed_steps in range(0, steps, _STEPS_PER_TABLE):
        previous_paths = paths
        batch_steps = min(_STEPS_PER_TABLE, steps - completed_steps)
        paths = materialize(
            reduce(_advance_one_step, [rates] * batch_steps, previous_paths)
        )
        release_materialized(previous_paths)
    release_materialized(rates)
    exploded = paths.select("state", posexplode("shares").alias("step", "share"))
    return exploded.select("step", "state", "share")


def _advance_one_step(paths: DataFrame, rates: DataFrame) -> DataFrame:
    """Append one step to each state's `shares`. The self-transition row supplies the history."""
    history = F.max(when(col("state") == col("successor"), col("shares")))
    inflow = F.sum(element_at("shares", -1) * col("rate"))
    flows = paths.join(rates, "state").groupBy("successor")
    return flows.agg(array_append(history, inflow)).toDF("state", "shares")
