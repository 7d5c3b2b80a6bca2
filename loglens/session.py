"""Session settings and the shared work folder.

Jobs that write tables, stream checkpoints or lineage checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``, so every
executor and a restarted driver see the same files. Only a local session
with no such setting gets a private folder, created on first use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans shuffles at run
# time (coalescing small partitions, splitting skewed ones).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Merge a client's requests into sessions before the shuffle.
    "spark.sql.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
    # Remove lineage checkpoints once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (running counts, de-duplication sets, windows) in
    # RocksDB off the JVM heap, checkpointed as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "loglens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions when missing.

    On a cluster ``spark.checkpoint.dir`` must name a shared file system
    folder; a machine-local temporary folder would be lost with its node.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running loglens jobs")
    root = tempfile.mkdtemp(prefix="loglens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of one job under the checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "runs", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
