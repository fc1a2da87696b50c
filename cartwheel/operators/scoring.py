"""Scorers: functions from the parsed message stream to the stream with ``prediction``.

A scorer takes the parsed messages (columns value, timestamp, json,
event_time) and returns a DataFrame; batch and streaming inputs are treated
alike. The threshold scorer stays in the JVM: it sums the payload's numeric
values with higher-order functions instead of a row-at-a-time Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from numbers import Real

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.payload import first_value, numeric_sum

Scorer = Callable[[DataFrame], DataFrame]


def default_prediction(parsed: DataFrame) -> DataFrame:
    """No scorer: every message gets prediction 0."""
    return parsed.withColumn("prediction", F.lit(0))


def threshold_prediction(payload, threshold: float, exclude_keys: Iterable[str] = ()):
    """1 when a payload exists, its numeric sum is not NaN and exceeds ``threshold``; else 0."""
    s = numeric_sum(payload, tuple(exclude_keys))
    hit = F.col(payload).isNotNull() & ~F.isnan(s) & (s > F.lit(float(threshold)))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0))


def threshold_scorer(threshold: float = 1.0, exclude_keys: Iterable[str] = (),
                     payload: str = "json") -> Scorer:
    """A scorer predicting 1 when the payload's numeric sum is above ``threshold``.

    The threshold is checked when the scorer is built: a value that is not a
    real number (text, None, a bool) raises ``TypeError`` before any job runs.
    """
    if isinstance(threshold, bool) or not isinstance(threshold, Real):
        raise TypeError(f"threshold must be a number, got {threshold!r}")
    if math.isnan(float(threshold)):
        raise ValueError("threshold must not be NaN")
    keys = tuple(exclude_keys)

    def predict(parsed: DataFrame) -> DataFrame:
        return parsed.withColumn("prediction", threshold_prediction(payload, threshold, keys))

    return predict


def event_name_scorer(event_name: str = "BOOKING", payload: str = "json") -> Scorer:
    """A scorer predicting 1 when the payload's event_name is exactly ``event_name``."""

    def predict(parsed: DataFrame) -> DataFrame:
        hit = first_value(payload, "event_name") == F.lit(event_name)
        return parsed.withColumn("prediction", F.when(hit, F.lit(1)).otherwise(F.lit(0)))

    return predict


def score(parsed: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Apply ``scorer`` (or the no-scorer default) and return its output unchanged."""
    return default_prediction(parsed) if scorer is None else scorer(parsed)
