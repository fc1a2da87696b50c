"""Publish a click log to the topic in one distributed pass.

Each click row becomes one UTF-8 JSON message: its cells as strings (a null
cell as empty text) plus ``ts``, epoch seconds of a simulated send time. Rows
are placed in a dense global order, then sent in batches of ``batch_size``:
batch ``k`` starts ``k * pause_s`` seconds after ``start`` and spreads its rows
evenly over the pause. With position ``p`` and ``B = batch_size``::

    ts = start + (p div B) * pause_s + (p mod B) div max(1, B div pause_s)

When B is not a multiple of pause_s the in-batch offset can reach pause_s.
Positions come from a range-partitioned sort plus per-partition counts, so no
task sees the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.ordering import with_positions
from cartwheel.sources.topics import Topic, publish


def stamp_seconds(position, start: int, batch_size: int, pause_s: int) -> Column:
    """Send-time epoch seconds for a 0-based position."""
    if pause_s < 1:
        raise ValueError("pause_s must be at least 1")
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    p = F.col(position) if isinstance(position, str) else position
    per_second = max(1, batch_size // pause_s)
    return (
        F.lit(start).cast("bigint")
        + F.floor(p / batch_size).cast("bigint") * pause_s
        + F.floor(F.pmod(p, F.lit(batch_size)) / per_second).cast("bigint")
    )


def encode_message(columns: list[str], ts: str = "ts") -> Column:
    """JSON object text: each column as a string (null as ''), then ``ts`` as a number."""
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in columns]
    return F.to_json(F.struct(*cells, F.col(ts).alias("ts")), {"ignoreNullFields": "false"})


def backfill_messages(click_log: DataFrame, start: int, batch_size: int = 750,
                      pause_s: int = 5, order=("event_id", "session_id")) -> DataFrame:
    """(position, ts, value) per click row, in ascending ``order``; repeated rows kept."""
    if pause_s < 1:
        raise ValueError("pause_s must be at least 1")
    columns = [c for c in click_log.columns if c != "ts"]
    # As many tasks sort the log as read it, so that none of them grows with it.
    tasks = max(click_log.rdd.getNumPartitions(),
                int(click_log.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    placed = with_positions(click_log.select(*columns), [F.col(c).asc() for c in order],
                            name="position", partitions=tasks)
    stamped = placed.withColumn("ts", stamp_seconds("position", start, batch_size, pause_s))
    return stamped.select("position", "ts", encode_message(columns).alias("value"))


def backfill(click_log: DataFrame, topic: Topic, start: int, batch_size: int = 750,
             pause_s: int = 5) -> None:
    """Publish every click row to ``topic`` as a stamped JSON message (unkeyed)."""
    messages = backfill_messages(click_log, start, batch_size, pause_s)
    publish(
        messages.withColumn("sent_at", F.timestamp_seconds("ts")),
        topic,
        position="position",
        timestamp="sent_at",
    )
