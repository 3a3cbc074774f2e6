"""Sum aggregations that return 0 instead of null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    return F.zeroifnull(F.sum(column))


def sum_if(condition: Column, column: str) -> Column:
    """Sum a column over the rows that match a condition, returning 0 if there are none."""
    return sum_or_zero(F.when(condition, F.col(column)))
