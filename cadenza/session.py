"""Session construction and shared-folder helpers.

Jobs never pick machine-local folders on a cluster: scratch and output folders are
derived from ``spark.checkpoint.dir`` (or ``cadenza.output.dir`` for outputs), which a
cluster points at shared storage.  Only a local-mode session without a checkpoint
folder gets a fresh temporary one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "cadenza.output.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "cadenza", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cadenza jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-checkpoint-"))
    return sc.getCheckpointDir()


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; any other trouble with the store is an error."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def scratch_location(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder for intermediate tables."""
    return _join(ensure_checkpoint_dir(spark), "cadenza-scratch", f"{label}-{uuid.uuid4().hex}")


def output_location(spark: SparkSession, label: str) -> str:
    """A fresh folder for a job's written results.

    ``cadenza.output.dir`` names the root when set; otherwise results go under the
    checkpoint folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = _join(ensure_checkpoint_dir(spark), "cadenza-output")
    return _join(root, f"{label}-{uuid.uuid4().hex}")


def checkpointed(df, eager: bool = True):
    """Cut a plan's lineage with a reliable checkpoint in the shared checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def materialized(df, label: str = "stage", partitions: int | None = None):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    One job computes the plan once; the result survives executor loss and carries real
    size statistics into later planning (a small result can then be broadcast safely).
    """
    spark = df.sparkSession
    path = scratch_location(spark, label)
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
