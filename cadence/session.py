"""Spark session helpers shared by the command line, the jobs and the tests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

#: Settings every cadence session runs with. Adaptive execution re-plans joins
#: and coalesces small shuffle partitions at run time; skew-join handling splits
#: a hot customer or order key across tasks; UTC keeps day arithmetic stable.
#: Streams keep their state on disk, so it may outgrow an executor's memory.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "cadence",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`BASE_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` from the session (or the context's own
    setting). Raises when neither is set: on a cluster a machine-local folder
    would not survive the loss of the executor that wrote it.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) so that lineage can be cut reliably")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    Used before a result is read several times (iterative model fits, ordered
    positions), so that a lost executor re-reads the checkpoint instead of
    recomputing a long plan whose row order might differ.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(base_dir: str, name: str) -> str:
    """Path of one warehouse table (``<base>/<name>.parquet``); URIs pass through."""
    if "://" in base_dir:
        return base_dir.rstrip("/") + "/" + name + ".parquet"
    return os.path.join(base_dir, name + ".parquet")
