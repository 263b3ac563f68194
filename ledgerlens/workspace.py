"""Shared working folders for job outputs, stream checkpoints and lineage cuts.

Jobs write intermediate tables and streaming checkpoints under the folder that the cluster names
in ``spark.checkpoint.dir``, which every executor can reach. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/ledgerlens/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: set the context's folder from the session setting."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on any storage that Spark reaches."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed Parquet file, on any storage that Spark reaches.

    Only an absent or empty folder gives False; a storage error is raised.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(folder):
        return False
    files = storage.listFiles(folder, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        if name.endswith(".parquet") and "/_temporary/" not in name and "/.spark-staging" not in name:
            return True
    return False


def stored(table: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``table`` to a new folder of the shared folder and read it from there.

    Unlike a checkpoint, the result keeps nothing of the plan that made it in the driver's memory.
    ``options`` are those of the Parquet writer.
    """
    path = run_dir(table.sparkSession, name)
    table.write.options(**options).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
