"""Derive a station's brand from its distributor."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# The registry's distributor name for unbranded stations.
UNBRANDED = "BANDEIRA BRANCA"


def brand() -> Column:
    """Return the distributor, or null if the station is unbranded or its distributor is unknown."""
    distributor = col("distribuidora")
    return when(~distributor.isin("", UNBRANDED), distributor)
