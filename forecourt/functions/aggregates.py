"""Aggregate and ratio expressions shared across tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    count_distinct,
    sort_array,
    try_divide,
    when,
)


def station_count() -> Column:
    """Return the exact count of distinct non-null tax IDs."""
    return count_distinct("cnpj")


def total_capacity() -> Column:
    """Sum tank capacities without unit conversion; null if all values are null."""
    return F.sum("tancagem_volume")


def total_nozzles() -> Column:
    """Sum nozzle counts; null if all values are null."""
    return F.sum("quantidade_bicos")


def product_list() -> Column:
    """Return the distinct fuel names, sorted and joined by ', '.

    The result size is bounded by the fuel catalogue.
    """
    return array_join(sort_array(collect_set("produto_nome")), ", ")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if `denominator` is 0. Otherwise nulls propagate."""
    return when(denominator == 0, 0.0).otherwise(try_divide(numerator, denominator))
