"""General column helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so that it is evaluated only once per row.

    Catalyst inlines a projected expression into every filter it pushes below the projection.
    Exploding a one-element array blocks that predicate pushdown, so costly parsing isn't repeated.
    """
    return F.explode(F.array(expr))


def with_required_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a column, evaluating it once, and drop rows where it is null."""
    return df.withColumn(name, evaluate_once(expr)).filter(F.col(name).isNotNull())


def all_of(*conditions: Column) -> Column:
    """Combine the conditions with a logical AND."""
    return reduce(and_, conditions)


def map_lookup(key: Column, mapping: dict) -> Column:
    """Look up the key in a small constant mapping, returning null if it is missing."""
    return F.coalesce(
        *(F.when(key == k, F.lit(v)) for k, v in mapping.items()), F.lit(None)
    )
