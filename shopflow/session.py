"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for any timestamp rendering, adaptive
# execution so joins against small sides become broadcasts only after their real size is
# known, and skew handling for hot devices, users and SKUs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # per-device streaming state (never-expiring new-visitor flags, bounce buffers) grows
    # with the number of devices: keep it in RocksDB off the JVM heap, checkpointed as changelogs
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # lineage cuts (checkpoint()) are removed from the shared folder once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "shopflow",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can reach: the cluster's ``spark.checkpoint.dir``.

    Where it is unset, a folder beside the session's warehouse tables is set instead: the
    warehouse is on the file system that the executors already share, so lineage cuts and
    streaming checkpoints survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def joins_by_measured_size(spark: SparkSession) -> Iterator[None]:
    """Within a micro-batch, broadcast a side of a join only once its real size is known.

    Streams turn adaptive execution off, so the size of compressed files alone would decide, and a table many
    times larger could go to every executor.  ``spark`` is the stream's own session; its settings are
    put back afterwards.
    """
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    settings = {"spark.sql.adaptive.enabled": "true", "spark.sql.adaptive.autoBroadcastJoinThreshold": limit,
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def ship_package(spark: SparkSession) -> None:
    """Make ``shopflow`` importable in Python workers, for jobs with Python functions.

    Clusters usually ship it with ``--py-files``; when the session has not, the package is
    zipped once beside the application and added with ``addPyFile``: executors fetch the
    archive from the application itself, so no shared file system is involved.
    """
    if spark.conf.get("spark.shopflow.shipped", "false") == "true":
        return
    root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="shopflow-")) / "shopflow.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for source in sorted(root.rglob("*.py")):
            zf.write(source, source.relative_to(root.parent))
    spark.sparkContext.addPyFile(str(archive))
    spark.conf.set("spark.shopflow.shipped", "true")
