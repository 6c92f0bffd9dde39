"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def join_many_to_one(
    many: DataFrame,
    one: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join a table that may have skewed keys to a table with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. A side that was just aggregated or
    deduplicated on the key breaks the first condition and a subsequent aggregation on the key breaks the second,
    both silently. Adding the key's hash to the join keys gives the join its own partitioning, so both conditions
    hold. No broadcast hint is used; Spark may still broadcast a side that is small enough.
    """
    key_hash = xxhash64(*keys)
    joined = many.withColumn("_route", key_hash).join(
        one.withColumn("_route", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def join_one_to_many(one: DataFrame, many: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a table with one row per key, or per key and batch, to a table that may have skewed keys.

    Spark cannot split a skewed partition on the right side of a left outer join, but it can in an inner join.
    Unmatched rows are added back with an anti join, which shuffles only the distinct keys of ``many``.
    """
    unmatched = one.join(many.select(*keys).distinct(), list(keys), "left_anti")
    joined = join_many_to_one(many, one, keys).unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.select(*one.columns, *many.drop(*keys).columns)
