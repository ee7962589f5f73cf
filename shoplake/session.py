"""Session settings and the shared working folder.

The jobs are written for a large cluster: adaptive execution re-plans joins
and partition counts from measured shuffle sizes, splits skewed join
partitions, and converts a join to a broadcast only when the side it would
broadcast has been measured below the threshold.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Timestamps in the raw data are UTC
# instants; derived days and hours are computed from epoch arithmetic so
# they do not depend on the session zone, but UTC keeps displays readable.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "16MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shoplake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the session shares with its executors.

    Jobs keep staged tables and state here.  It is read from
    ``spark.checkpoint.dir`` (or the context's checkpoint folder).  In local
    mode, where one machine runs everything, a missing setting is replaced
    by a fresh temporary folder; on a cluster it is an error, because
    executors could not read a folder of the driver's machine.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that all executors "
                "share (an object-store or HDFS path, for example)")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-"))
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def stage(df, name: str, partition_by: tuple[str, ...] = ()):
    """Write ``df`` once as a table in the shared folder and read it back.

    Used where several branches of one plan read the same expensive
    intermediate (for example parsed change capture), so the raw JSON is
    parsed once.  The table lives in a fresh per-run folder; reading it back
    cuts the lineage, so a lost executor re-reads files instead of
    re-parsing raw input, and gives the planner file statistics and column
    pruning.  ``partition_by`` lets readers of one slice (one source table,
    say) prune the others' files.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
