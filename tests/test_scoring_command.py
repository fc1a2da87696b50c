"""The scoring command as a process of its own: stopped by a signal, started again."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from cartwheel.streaming import command, scoring


def test_arguments():
    args = command.arguments([])
    assert (args.broker, args.topic, args.threshold) == ("localhost:9092", "shop.clickstream.v1", 1.0) and args.checkpoint and args.output
    for bad in ("high", "nan", ""):
        with pytest.raises(SystemExit):
            command.arguments(["--threshold", bad])
    assert command.topic_of("a:1,b:2", "t").is_kafka and command.topic_of("s3a://bucket/topics/", "t").path == "s3a://bucket/topics/t"


def test_stopped_and_started_again(spark, sf0001, scratch):
    topic = spark.read.parquet(f"{sf0001}/topic_messages.parquet")
    args = ["--broker", scratch, "--topic", "clicks", "--checkpoint", f"{scratch}/ck", "--output", f"{scratch}/scored", "--every", "1 second",
            "--master", "local[2]"]
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell", "PYTHONPATH": os.pathsep.join(sys.path)}
    expected = 0
    for wave in range(2):
        part = topic.filter(F.col("offset") % 2 == wave)
        part.write.parquet(f"{scratch}/clicks/wave={wave}")
        expected += part.count()
        process = subprocess.Popen([sys.executable, "-m", "cartwheel.streaming.command", *args], env=env, stderr=subprocess.DEVNULL)
        try:
            for _ in range(90):
                time.sleep(1)
                committed = os.path.exists(f"{scratch}/scored/_spark_metadata/0")
                if committed and scoring.read_log(spark, f"{scratch}/scored").count() >= expected:
                    break
            assert process.poll() is None  # it runs on until it is stopped
        finally:
            process.send_signal(signal.SIGTERM)
            assert process.wait(60) == 0
        assert scoring.read_log(spark, f"{scratch}/scored").count() == expected
