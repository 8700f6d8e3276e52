"""Session helpers: a local session for development and a shared work folder.

Jobs that cut lineage (checkpoints) or keep fitted state need a folder every
executor can reach. On a cluster that is ``spark.checkpoint.dir``; the helpers
here only invent a folder when the session runs in local mode and none is set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ordersight") -> SparkSession:
    """A local session tuned for small data: AQE on, UI off, UTC clock."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and saved state.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). When
    neither is set and the master is local, a fresh folder is made and
    registered; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ordersight-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def lasting_dir(spark: SparkSession) -> str:
    """The configured checkpoint folder, the same for every application.

    Spark gives each application a new folder inside it, which :func:`work_dir`
    returns; state that must outlive the application belongs here.
    """
    current = work_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or os.path.dirname(current)).rstrip("/")


def state_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The folder for lasting state derived from ``data_dir``, the same in every application."""
    where = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(where.encode()).hexdigest()[:12]
    return f"{lasting_dir(spark)}/ordersight/{name}/{tag}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder (one per call)."""
    base = work_dir(spark)
    token = hashlib.sha1(os.urandom(16)).hexdigest()[:12]
    return f"{base}/ordersight/{name}/{token}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the work folder and read it back.

    Cuts lineage like a checkpoint, but later jobs read only the columns they use.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
