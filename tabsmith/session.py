"""Session helpers: building a session and locating the shared working folder.

Jobs that write tables, stream checkpoints or cut lineage put their files under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be visible to
every executor (HDFS, S3, a shared mount), so it is read from the session and never
invented here; only :func:`build_session` sets it, and only when asked to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Reading a table partitioned by day lists one folder per day; a bounded number of
    # listing tasks keeps that cheap without listing everything on the Spark driver.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streaming deduplication keeps every seen request id; RocksDB keeps that state off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tabsmith", master: str | None = None,
                  checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on.

    ``checkpoint_dir`` is applied only when the cluster configuration leaves
    ``spark.checkpoint.dir`` unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/") if value else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises when it is unset."""
    value = _configured_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value


def fresh_path(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused location under the shared folder, e.g. ``<dir>/tables/<name>-<id>``."""
    return f"{shared_dir(spark)}/tabsmith/{kind}/{name}-{uuid.uuid4().hex[:12]}"


def output_path(spark: SparkSession, output: str | None, kind: str, name: str) -> str:
    """``output`` without a closing slash, or a fresh path when the caller names none."""
    return output.rstrip("/") if output else fresh_path(spark, kind, name)


def materialize(df, name: str):
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    This cuts the lineage (later stages and retries start from the table, not from the
    inputs) and, unlike ``Dataset.checkpoint``, computes ``df`` exactly once and stores
    it in a columnar, compressed form that later scans can prune.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "tables", name)
    df.write.parquet(path)
    return spark.read.parquet(path)
