"""Short-term forecast of daily mentions per country."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    datediff,
    explode,
    expm1,
    lit,
    log1p,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
    zip_with,
)

from placesieve.functions.dates import post_day
from placesieve.functions.locations import mentioned_countries
from placesieve.functions.values import zero_if_null, with_total_marker
from placesieve.operators.dedup import distinct_posts
from placesieve.workspace import materialize_with_metrics

_MIN_FORECAST = 0.001


def _build_design_matrix(days: list[date], origin: date) -> np.ndarray:
    """Build a matrix with one row per day: intercept, offset from ``origin`` and weekend indicator."""
    return np.array(
        [[1, (day - origin).days, day.weekday() >= 5] for day in days], dtype=float
    ).reshape(-1, 3)


def _get_daily_count(day: Column) -> Column:
    return zero_if_null(try_element_at("by_day", day))


def forecast_mentions(
    posts: DataFrame, first_day: date, horizon: int = 7, history_days: int = 28
) -> DataFrame:
    """Return predicted and actual daily mentions for ``horizon`` days starting at ``first_day``.

    The model is a least-squares fit of ``ln(1 + count)`` to a trend and a weekend effect over the preceding
    ``history_days``. Days with no posts are treated as collection gaps and excluded. All countries share the same
    design matrix, so each forecast applies the same weights to a country's history and no per-country fit is needed.
    ``predicted`` is null when the design matrix is rank-deficient.
    """
    forecast_days = [first_day + timedelta(days=offset) for offset in range(horizon)]
    day = col("post_day")
    daily_counts, metrics = materialize_with_metrics(
        distinct_posts(posts, post_day(), mentioned_countries().alias("countries"))
        .filter(
            day.between(first_day - timedelta(days=history_days), forecast_days[-1])
        )
        .select(explode(with_total_marker(col("countries"))).alias("country_code"), day)
        .groupBy("country_code", day)
        .count(),
        days=collect_set(when(day < first_day, datediff(day, lit(first_day)))),
    )
    training_days = [
        first_day + timedelta(days=offset) for offset in sorted(metrics["days"])
    ]
    design_matrix = _build_design_matrix(training_days, first_day)
    if len(training_days) >= 3 and np.linalg.matrix_rank(design_matrix) == 3:
        weights = array(
            *(
                lit(row)
                for row in _build_design_matrix(forecast_days, first_day)
                @ np.linalg.pinv(design_matrix)
            )
        )
        weighted_logs = zip_with(
            weights[col("ahead")],
            lit(training_days),
            lambda weight, d: weight * log1p(_get_daily_count(d)),
        )
        estimate = expm1(aggregate(weighted_logs, lit(0.0), lambda acc, x: acc + x))
        predicted = when(estimate < _MIN_FORECAST, 0.0).otherwise(estimate)
    else:
        predicted = lit(None).cast("double")
    return (
        daily_counts.filter(col("country_code").isNotNull())
        .groupBy("country_code")
        .agg(
            map_from_entries(collect_list(struct(day, "count"))).alias("by_day"),
            F.min(day).alias("since"),
        )
        .filter(col("since") < first_day)
        .select("*", posexplode(lit(forecast_days)).alias("ahead", "post_day"))
        .select(
            "country_code",
            day,
            _get_daily_count(day).alias("actual"),
            predicted.alias("predicted"),
        )
    )
