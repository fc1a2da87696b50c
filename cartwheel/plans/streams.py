"""Stream jobs run to completion over the stored topic or transaction files.

Each job starts its stream with an available-now trigger in a fresh folder
under the session's shared checkpoint folder, waits until everything present
has been processed, and returns a batch read of what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import models
from cartwheel.operators.scoring import event_name_scorer, threshold_scorer
from cartwheel.plans.messages import folder_topic
from cartwheel.session import materialize, work_folder
from cartwheel.sources.tables import read_fact, read_table, stored_path
from cartwheel.streaming import dedup, propensity, revenue, scoring, tail, visits, windows

LOG_VIEW = ("value", "timestamp", "event_time", "prediction")


def _topic(spark: SparkSession, folder: str):
    """The stored topic, read with at least one task per core per micro-batch."""
    return folder_topic(folder, min_partitions=spark.sparkContext.defaultParallelism)


def _scored(spark: SparkSession, folder: str, scorer, name: str) -> DataFrame:
    work = work_folder(spark, name)
    query = scoring.start_scoring(
        spark, _topic(spark, folder), f"{work}/log", f"{work}/checkpoint", scorer,
        trigger="available_now",
    )
    scoring.run_until_caught_up(query)
    return scoring.read_log(spark, f"{work}/log").select(*LOG_VIEW)


def score_clickstream(spark: SparkSession, folder: str, threshold: float = 1.0) -> DataFrame:
    """Every topic message scored with the threshold rule, read back from the log."""
    return _scored(spark, folder, threshold_scorer(threshold), "score-clickstream")


def score_clickstream_default(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message logged with prediction 0 (no scorer)."""
    return _scored(spark, folder, None, "score-clickstream-default")


def score_clickstream_custom(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message scored by a caller's function: 1 for BOOKING events."""
    return _scored(spark, folder, event_name_scorer("BOOKING"), "score-clickstream-custom")


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One message per click event (payload event_id, else value bytes) over the topic."""
    work = work_folder(spark, "stream-dedup")
    query = dedup.start_dedup(spark, _topic(spark, folder), f"{work}/out", f"{work}/checkpoint",
                              trigger="available_now")
    scoring.run_until_caught_up(query)
    return spark.read.parquet(f"{work}/out")


def windowed_event_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per hourly event-time window and event name, late messages included."""
    work = work_folder(spark, "window-counts")
    query = windows.start_window_counts(spark, _topic(spark, folder), f"{work}/out",
                                        f"{work}/checkpoint", trigger="available_now")
    scoring.run_until_caught_up(query)
    return windows.current_window_counts(spark, f"{work}/out")


def topic_tail(spark: SparkSession, folder: str, starting: str = "earliest",
               cap: int = 0) -> DataFrame:
    """Follow the topic from the start, deliver what is there, stop, and read it back."""
    work = work_folder(spark, "topic-tail")
    follower = tail.TopicTail(spark, _topic(spark, folder), f"{work}/out", f"{work}/checkpoint",
                              starting=starting, cap=cap).start()
    try:
        follower.catch_up()
    finally:
        follower.stop()
    return follower.read()


def top_categories_stream(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """The top-categories ranking kept by a stream over the transaction files."""
    work = work_folder(spark, "top-categories-stream")
    schema = read_table(spark, folder, "transactions").schema
    query = revenue.start_top_categories(
        spark, stored_path(folder, "transactions"), schema, read_table(spark, folder, "product"),
        read_table(spark, folder, "category"), f"{work}/out", f"{work}/checkpoint",
        top_n=top_n, trigger="available_now",
    )
    scoring.run_until_caught_up(query)
    return revenue.current_ranking(spark, f"{work}/out")


def purchase_propensity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions on the topic scored by a stream with a model fit on click-log sessions."""
    model = models.fit_propensity(
        materialize(models.click_session_features(read_fact(spark, folder, "click_stream"))))
    work = work_folder(spark, "propensity-stream")
    query = propensity.start_session_scoring(spark, _topic(spark, folder), model, f"{work}/out",
                                             f"{work}/checkpoint", trigger="available_now")
    scoring.run_until_caught_up(query)
    return propensity.current_session_scores(spark, f"{work}/out")


def visits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Visits on the topic, each ended by 30 minutes without a message, cut by a stream."""
    work = work_folder(spark, "visits")
    query = visits.start_visits(spark, _topic(spark, folder), f"{work}/out", f"{work}/checkpoint", trigger="available_now")
    scoring.run_until_caught_up(query)
    return visits.current_visits(spark, f"{work}/out")
