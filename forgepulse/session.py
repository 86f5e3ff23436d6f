"""Session helpers: the UTC clock rule and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All periods (days, months, quarters) are UTC periods."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables or cut lineage keep their files there, because
    every executor can reach it; a machine-local folder would not survive
    the loss of an executor.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        # A local session runs every task on this machine, so a fresh folder
        # here is shared by all of them.
        found = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", found)
        spark.sparkContext.setCheckpointDir(found)
    return found.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{base}/checkpoints")
    return base


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    return f"{shared_dir(spark)}/forgepulse/{kind}-{uuid.uuid4().hex[:12]}"


def materialize(df, kind: str):
    """Write df as Parquet below the shared folder and read it back.

    Cuts lineage like ``checkpoint()``, but the result's size estimate comes
    from the written files, so iterative joins keep sane plan statistics.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at a path or glob pattern, in any store that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return len(files.globStatus(found) or []) > 0


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table lies in a folder of part files rather than in one file."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(found).isDirectory()
