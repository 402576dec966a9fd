"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job relies on: UTC wall-clock times, adaptive execution for
# skewed keys and partition sizing, and dynamic overwrite so a write replaces
# only the partitions it produces.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.speculation": "false",
}

# Rows a lookup side may hold before a join stops broadcasting it.
BROADCAST_ROW_LIMIT = 2_000_000


# Session-wide settings fixed at start-up: no web UI, and no Python call-site
# capture on every Column (it costs milliseconds per expression built).
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tradelake", **conf: str) -> SparkSession:
    """A session with the job settings; extra settings override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **STARTUP_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs depend on."""
    for key, value in JOB_CONF.items():
        if key == "spark.speculation":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is the cluster's ``spark.checkpoint.dir``. Only when the session names
    none (a local run or a test) does this create one and register it.
    """
    jsc = spark.sparkContext._jsc.sc()
    current = jsc.getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tradelake-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.getCheckpointDir().get()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    root = spark.conf.get("tradelake.work.dir", None) or checkpoint_root(spark) + "/tradelake-runs"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder, so later stages and retries
    start from files instead of replaying the whole plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``limit``.

    The side is cached while it is counted, so the check and the join compute
    it once; above the limit the cache is dropped and the join falls back to
    a shuffle join chosen by the optimizer (with adaptive skew handling).
    """
    kept = df.persist()
    if kept.limit(limit + 1).count() <= limit:
        return F.broadcast(kept)
    kept.unpersist()
    return df


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and its Path object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole: under another name first."""
    fs, unfinished = hadoop_fs(spark, f"{path}.unfinished")
    out = fs.create(unfinished, True)
    out.write(bytearray(text.encode()))
    out.close()
    final = hadoop_fs(spark, path)[1]
    if fs.exists(final):
        fs.delete(final, False)
    fs.rename(unfinished, final)


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote in the current run."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
