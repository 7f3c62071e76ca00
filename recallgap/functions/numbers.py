"""Exact arithmetic on counts, avoiding floating-point error."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_product(*factors: Column) -> Column:
    """Multiply integer columns as decimals, returning null on overflow past 38 digits."""
    return reduce(F.try_multiply, (factor.cast("decimal(38,0)") for factor in factors))
