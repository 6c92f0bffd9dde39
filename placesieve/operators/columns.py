"""Helpers to control where expensive column expressions are evaluated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from re-evaluating an expensive ``value``.

    Predicate pushdown inlines a projected expression into the filter, so a regex chain or JSON parse runs again
    for each reference. Wrapping the expression in a generator blocks the pushdown.
    """
    return rows.withColumn(name, explode(array(value)))
