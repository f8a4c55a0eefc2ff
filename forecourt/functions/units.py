"""Tank capacity units and conversions."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Spellings of each unit in the silver table.
CUBIC_METRES = ("M³", "M3")
LITRES = ("L", "LITROS")


def has_unit(spellings: tuple[str, ...]) -> Column:
    """Return whether a silver row's capacity unit matches one of `spellings`."""
    return col("unidade_medida_tancagem").isin(*spellings)


def cubic_metres() -> Column:
    """Convert a silver row's capacity to cubic metres; null if its unit is unknown."""
    volume = col("tancagem_volume")
    return when(has_unit(CUBIC_METRES), volume).when(has_unit(LITRES), volume / 1000)
