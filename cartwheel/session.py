"""Session settings and shared work folders.

Jobs that must cut lineage or keep stream progress write under the shared
folder named by ``spark.checkpoint.dir``, which every executor can reach. It is
read from the session. Only in local mode, where every task runs on one
machine, is a local folder created when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan joins and aggregations from runtime sizes: a side measured under
    # the broadcast threshold is broadcast, larger ones stay sort-merge; skewed
    # join partitions are split; small shuffle partitions are merged.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Instants are shown in UTC; reading them never depends on this setting.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (dedup keys, window counts) on local disk with changelog
    # checkpoints, so large state neither fills executor memory nor is copied
    # whole at each commit.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering ``spark.checkpoint.dir`` with the context."""
    base = checkpoint_dir(spark)
    if not base and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs on this machine, so a local folder is shared.
        base = tempfile.mkdtemp(prefix="cartwheel-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise ValueError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "checkpoints and stream progress are kept there"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several later jobs (a count and
    then joins, or the iterations of a model fit), so the raw input is read
    and parsed once, and a lost executor recovers from the checkpoint instead
    of recomputing from the source.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
