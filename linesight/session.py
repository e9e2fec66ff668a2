"""Session helpers: a local builder for scripts and the shared work folder.

Jobs that cut lineage or write intermediate results put them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared
by every executor, so work written there survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "linesight") -> SparkSession:
    """A local session tuned for the wide sensor tables (used by scripts and tests)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local-mode
    session without the setting gets a fresh private folder, so that
    single-machine runs work; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linesight-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/runs/{job}/{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, *parts: str) -> str:
    """A deterministic folder under the shared folder (for reusable artefacts)."""
    return "/".join([checkpoint_root(spark), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    system, p = _located(spark, path)
    return system.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Spark can read."""
    system, p = _located(spark, path)
    return system.exists(p) and system.getFileStatus(p).isDirectory()


def _located(spark: SparkSession, path: str):
    """The file system of a path and the path in it; without a scheme, the cluster's default one."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def cut_lineage(spark: SparkSession, df, job: str = "stage"):
    """Write ``df`` once as parquet under the shared folder and return a frame reading it back.

    Later steps read stored, column-pruned rows instead of recomputing the plan, and the
    stored table survives the loss of the executors that computed it (unlike a cached or
    locally checkpointed frame).
    """
    path = run_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
