"""Helpers for working with DataFrame columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Sequence[str], aliases: Sequence[str]) -> list[Column]:
    """Return the columns with the given aliases, for use in `select` or `groupBy`."""
    return [
        F.col(column).alias(alias)
        for column, alias in zip(columns, aliases, strict=True)
    ]


def or_zero(column: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return F.coalesce(column, F.lit(0)).alias(column)


def optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator to block predicate pushdown.

    Pushdown inlines the expression behind each column a filter references, so an expensive parse
    would run once per reference. Filters on a generator's output cannot be pushed below it.
    """
    return F.explode(F.array(expr))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
