"""Model jobs: revenue forecast and purchase propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import models
from cartwheel.plans.messages import folder_topic
from cartwheel.sources.tables import read_fact, spread
from cartwheel.sources.topics import read_topic


def sales_forecast_daily(spark: SparkSession, folder: str, horizon_days: int = 28) -> DataFrame:
    """Daily revenue forecast for the four weeks after the last booking day."""
    return models.sales_forecast_daily(read_fact(spark, folder, "transactions"), horizon_days)


def purchase_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Booking probability per topic session from a model fit on click-log sessions."""
    return models.purchase_propensity(
        read_fact(spark, folder, "click_stream"), spread(read_topic(spark, folder_topic(folder)))
    )
