"""Deterministic holdout split of stations for model evaluation."""

from pyspark.sql import Column
from pyspark.sql.functions import sha2


def is_held_out() -> Column:
    """Flag a fixed 25% of tax ids as holdout: those whose SHA-256 digest starts with 0 to 3."""
    return sha2("cnpj", 256) < "4"
