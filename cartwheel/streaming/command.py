"""Score a click topic from the command line, until stopped.

    python -m cartwheel.streaming.command --broker HOST:PORT --topic NAME
        --checkpoint FOLDER --output FOLDER --threshold NUMBER

Messages are scored with the threshold rule and appended to the output folder.
Stop the command with Ctrl-C or a termination signal, and start it again with
the same arguments to go on where it stopped. ``--broker`` may also name a
folder that holds topics as folders of Parquet message envelopes.
"""

from __future__ import annotations

import argparse
import math
import signal
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators.scoring import threshold_scorer
from cartwheel.session import RECOMMENDED_CONF
from cartwheel.sources.topics import Topic
from cartwheel.streaming.scoring import start_scoring


def number(text: str) -> float:
    value = float(text)
    if math.isnan(value):
        raise ValueError("not a number")
    return value


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    """The command's arguments; exits with a message if one is unusable."""
    parser = argparse.ArgumentParser(prog="cartwheel.streaming.command", description=__doc__.splitlines()[0])
    parser.add_argument("--broker", default="localhost:9092", help="Kafka servers, or a folder of topics (default: %(default)s)")
    parser.add_argument("--topic", default="shop.clickstream.v1", help="default: %(default)s")
    parser.add_argument("--checkpoint", default="scoring-checkpoint", help="progress folder, shared by all executors (default: %(default)s)")
    parser.add_argument("--output", default="scored-clicks", help="folder that rows are appended to (default: %(default)s)")
    parser.add_argument("--threshold", type=number, default=1.0, help="predict 1 above this sum (default: %(default)s)")
    parser.add_argument("--every", default="10 seconds", help="how often new messages are taken in (default: %(default)s)")
    parser.add_argument("--max-per-trigger", type=int, help="messages (of a folder: files) taken in at once")
    parser.add_argument("--master", help="Spark master when not run under spark-submit")
    return parser.parse_args(argv)


def topic_of(broker: str, name: str) -> Topic:
    """The topic ``name`` of a Kafka broker, or of a folder if ``broker`` is a path."""
    if "/" in broker:
        return Topic(name, path=f"{broker.rstrip('/')}/{name}")
    return Topic(name, bootstrap_servers=broker)


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start scoring as the arguments say; the query runs until it is stopped."""
    return start_scoring(spark, topic_of(args.broker, args.topic), args.output, args.checkpoint, threshold_scorer(args.threshold),
                         trigger=args.every, query_name=f"scoring {args.output}", max_per_trigger=args.max_per_trigger)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    builder = SparkSession.builder.appName(f"scoring {args.topic}").config(map=RECOMMENDED_CONF)
    spark = (builder.master(args.master) if args.master else builder).getOrCreate()
    query, stopped = start(spark, args), threading.Event()
    for name in (signal.SIGINT, signal.SIGTERM):
        signal.signal(name, lambda *_: stopped.set())
    while query.isActive and not stopped.wait(1):
        pass
    query.stop()
    if query.exception() is not None:
        raise query.exception()


if __name__ == "__main__":
    main()
