"""Least-squares forecast of hourly message counts with a linear trend and daily seasonality."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.common import nested_literal
from recordflow.functions.times import HOUR, time_bucket_index, time_bucket_start
from recordflow.schemas import POSITION_COLUMNS
from recordflow.workspace import materialize

_PERIOD = 24
_EPSILON = 1e-6


def forecast_hourly_volume(messages: DataFrame, horizon: int = 24) -> DataFrame:
    """Forecast distinct messages per topic for the ``horizon`` hours after the last observed hour.

    All topics are fitted over the same hours, so they share one 4x4 normal matrix and each needs
    only four sums (X^T y). Hours without messages contribute nothing to those sums, so they need no
    zero-filling. With less than a day of history, the forecast is the mean.
    """
    counts = (
        messages.select(
            *POSITION_COLUMNS, time_bucket_index("msg_time", HOUR).alias("hour")
        )
        .distinct()
        .groupBy("topic", "hour")
        .count()
    )
    counts = materialize(counts, "hourly-counts")
    first_hour, last_hour = (
        hour or 0 for hour in counts.agg(F.min("hour"), F.max("hour")).first()
    )
    history_hours = last_hour - first_hour + 1

    hour = F.col("hour") - first_hour
    angle = (hour % _PERIOD) * (2 * math.pi / _PERIOD)
    features: list[Column] = [
        F.lit(1.0),
        hour / history_hours - 0.5,
        F.sin(angle),
        F.cos(angle),
    ]
    feature_sums = counts.groupBy("topic").agg(
        F.array(*(F.sum(F.col("count") * feature) for feature in features)).alias(
            "sums"
        )
    )
    weights = nested_literal(
        _forecast_weights(history_hours, horizon).tolist(), "array<array<double>>"
    )
    prediction = sum(
        F.col("sums")[i] * F.col("weights")[i] for i in range(len(features))
    )
    return feature_sums.select(
        "*", F.posexplode(weights).alias("ahead", "weights")
    ).select(
        "topic",
        time_bucket_start(F.col("ahead").cast("long") + (last_hour + 1), HOUR).alias(
            "hour_start"
        ),
        F.when(prediction < _EPSILON, 0.0)
        .otherwise(prediction)
        .alias("expected_messages"),
    )


def _forecast_weights(history_hours: int, horizon: int) -> np.ndarray:
    """Return the weights that map a topic's four sums to its prediction for each forecast hour."""
    if history_hours < _PERIOD:
        return np.tile([1 / history_hours, 0.0, 0.0, 0.0], (horizon, 1))
    # Observations at the same hour of day differ only in the trend term, so their count, mean and
    # variance determine their contribution to the normal matrix, regardless of history length.
    hours_of_day = np.arange(_PERIOD)
    day_counts = (history_hours - 1 - hours_of_day) // _PERIOD + 1.0
    means = _design_matrix(
        hours_of_day + _PERIOD * (day_counts - 1) / 2, hours_of_day, history_hours
    )
    normal_matrix = means.T @ (means * day_counts[:, None])
    normal_matrix[1, 1] += (
        np.sum(day_counts * (day_counts**2 - 1) / 12) * (_PERIOD / history_hours) ** 2
    )
    future_hours = np.arange(history_hours, history_hours + horizon)
    return np.linalg.solve(
        normal_matrix,
        _design_matrix(future_hours, future_hours % _PERIOD, history_hours).T,
    ).T


def _design_matrix(
    hours: np.ndarray, hours_of_day: np.ndarray, history_hours: int
) -> np.ndarray:
    angles = hours_of_day * (2 * math.pi / _PERIOD)
    trend = hours / history_hours - 0.5
    return np.column_stack([np.ones(len(hours)), trend, np.sin(angles), np.cos(angles)])
