"""Models trained with Spark ML: a daily revenue forecast and a purchase-propensity scorer.

Both fit on aggregates Spark builds from the raw tables (one row per day, one
row per session), so training cost follows the number of days or sessions,
and scoring is a distributed ``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.payload import first_value
from cartwheel.functions.text import upper_trim
from cartwheel.functions.times import parse_instant
from cartwheel.operators.clicks import click_events
from cartwheel.operators.messages import parse_messages
from cartwheel.operators.revenue import daily_revenue
from cartwheel.session import materialize

# ---------------------------------------------------------------- forecast


def _calendar(daily: DataFrame, first, last) -> DataFrame:
    """Every day from ``first`` to ``last`` (columns), built from the aggregate's range."""
    return daily.agg(F.min(first).alias("lo"), F.max(last).alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )


def _day_features(df: DataFrame, origin) -> DataFrame:
    return df.withColumn("t", F.datediff("day", F.lit(origin)).cast("double")).withColumn(
        "dow", (F.dayofweek("day") - 1).cast("double")
    )


def _forecast_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True),
            VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.0,
                             predictionCol="forecast"),
        ]
    )


def fit_daily_model(daily: DataFrame) -> tuple[PipelineModel, object, float]:
    """Fit revenue ~ trend + day of week on a daily series with gaps filled by 0.

    Returns (model, first day, residual standard deviation).
    """
    bounds = daily.agg(F.min("day").alias("lo")).first()
    origin = bounds["lo"]
    filled = _calendar(daily, "day", "day").join(daily.select("day", "revenue"), "day", "left")
    filled = filled.withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    train = _day_features(filled, origin)
    model = _forecast_pipeline().fit(train)
    resid = model.transform(train).agg(
        F.stddev_pop(F.col("revenue") - F.col("forecast")).alias("sd")
    ).first()["sd"] or 0.0
    return model, origin, float(resid)


def forecast_days(daily: DataFrame, horizon_days: int = 28) -> DataFrame:
    """(day, forecast, lower, upper) for the ``horizon_days`` after the last day.

    lower/upper are forecast -/+ 1.96 residual deviations, a rough 95% band.
    """
    model, origin, sd = fit_daily_model(daily)
    future = daily.agg(F.max("day").alias("last")).select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon_days))).alias("day")
    )
    scored = model.transform(_day_features(future, origin))
    return scored.select(
        "day",
        F.col("forecast"),
        (F.col("forecast") - F.lit(1.96 * sd)).alias("lower"),
        (F.col("forecast") + F.lit(1.96 * sd)).alias("upper"),
    )


def sales_forecast_daily(transactions: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Daily revenue forecast for the coming ``horizon_days`` from past bookings."""
    daily = materialize(daily_revenue(transactions).select("day", "revenue"))
    return forecast_days(daily, horizon_days)


# ---------------------------------------------------------------- propensity

# Browsing event names used as features; BOOKING is the label, never a feature.
BROWSING_EVENTS = ("HOMEPAGE", "SCROLL", "SEARCH", "ITEM_DETAIL", "ADD_TO_CART",
                   "PROMO_PAGE", "ADD_PROMO", "CLICK")
FEATURES = tuple(f"n_{e.lower()}" for e in BROWSING_EVENTS) + ("log_events", "log_duration",
                                                               "web")


def session_features(events: DataFrame) -> DataFrame:
    """Per session: log counts of each browsing event, size, duration, web flag, label.

    ``events`` has session_id, name (upper-cased), at (instant) and source. Only
    browsing feeds the features, so a booking changes nothing but the label.
    """
    browsing = F.col("name") != "BOOKING"
    at = F.when(browsing, F.unix_seconds("at"))
    counts = [F.log1p(F.count(F.when(F.col("name") == e, 1))).alias(f"n_{e.lower()}")
              for e in BROWSING_EVENTS]
    per_session = events.groupBy("session_id").agg(
        *counts,
        F.log1p(F.count(F.when(browsing, 1))).alias("log_events"),
        F.log1p(
            F.coalesce(F.max(at) - F.min(at), F.lit(0))
        ).alias("log_duration"),
        F.max(F.when(browsing, (F.col("source") == "WEB").cast("double"))).alias("web"),
        F.max((F.col("name") == "BOOKING").cast("double")).alias("booked"),
    )
    return per_session.withColumn("web", F.coalesce("web", F.lit(0.0)))


def click_session_features(click_stream: DataFrame) -> DataFrame:
    """Session features from the click log (distinct events)."""
    return session_features(click_events(click_stream))


def message_events(envelopes: DataFrame) -> DataFrame:
    """Click events read from topic messages, one per payload event_id.

    Messages without an event_id are each kept; messages without a session are
    dropped. Works on batch and streaming envelopes alike.
    """
    parsed = parse_messages(envelopes).select(
        first_value("json", "session_id").alias("session_id"),
        first_value("json", "event_id").alias("event_id"),
        upper_trim(first_value("json", "event_name")).alias("name"),
        upper_trim(first_value("json", "traffic_source")).alias("source"),
        parse_instant(first_value("json", "event_time")).alias("at"),
    ).filter(F.col("session_id").isNotNull())
    with_id = parsed.filter(F.col("event_id").isNotNull()).dropDuplicates(["event_id"])
    return with_id.unionByName(parsed.filter(F.col("event_id").isNull()))


def message_session_features(envelopes: DataFrame) -> DataFrame:
    """Session features from topic messages, one event per payload event_id."""
    return session_features(message_events(envelopes))


def fit_propensity(sessions: DataFrame, reg: float = 0.1) -> PipelineModel:
    """Logistic regression of 'session books' on browsing features."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="booked", regParam=reg,
                               probabilityCol="probability", predictionCol="predicted"),
        ]
    ).fit(sessions)


def score_sessions(model: PipelineModel, sessions: DataFrame, keep=()) -> DataFrame:
    """(session_id, booking_probability, prediction, *keep) for each session."""
    scored = model.transform(sessions.select("session_id", *FEATURES, *keep))
    return scored.select(
        "session_id",
        vector_to_array("probability")[1].alias("booking_probability"),
        F.col("predicted").cast("int").alias("prediction"),
        *keep,
    )


def purchase_propensity(click_stream: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Train on click-log sessions, then score the sessions seen on the topic."""
    model = fit_propensity(materialize(click_session_features(click_stream)))
    return score_sessions(model, message_session_features(envelopes))
