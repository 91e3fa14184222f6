"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "ledgerwise", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with adaptive execution on, UTC time and no web UI."""
    b = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in conf.items():
        b = b.config(k.replace("__", "."), v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only a local-mode session without one gets a fresh
    folder of its own; a cluster session without one is an error, since a
    machine-local folder is not visible to every executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local context name the folder in their conf.
        if conf_dir:
            return conf_dir
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = sc.getCheckpointDir()
    if not d and conf_dir:
        sc.setCheckpointDir(conf_dir)
        d = sc.getCheckpointDir()
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    d = tempfile.mkdtemp(prefix="ledgerwise-ckpt-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Path of a ``file:`` location, or of one without a scheme, for Python-side access."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"{path} is no mounted folder: tasks write workbooks through the file system")
    return path


def makedirs(path: str) -> None:
    os.makedirs(local_path(path), exist_ok=True)


def written_table(df, name: str, *partition_by: str):
    """Write ``df`` as Parquet to a new folder under the shared checkpoint
    folder, partitioned by the columns named, and read it back: the lineage is
    cut in one job, and the table read back carries its real size for join
    planning."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    # The schema is known, so reading back needs no footer-inference job.
    return spark.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df):
    """``df.checkpoint(eager=True)`` computing the rows once.

    A checkpoint first counts the rows and then writes them in a second job;
    persisting in between lets the second job read the first one's blocks.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
