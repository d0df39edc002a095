"""Where corpus jobs keep the tables and files they write between steps.

Everything goes to a new folder per run under ``spark.checkpoint.dir``, which
all executors and the driver share, so a lost executor costs only its running
tasks. Only a local session without that setting gets a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix="corpus-")


class Workspace:
    """One run's own folder in the shared store."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table once and read it back, so later steps never recompute it."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer reads."""
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def folder(self, name: str) -> str:
        """A new folder for files that tasks write themselves; returns its URI."""
        path = f"{self.path}/{name}"
        uri = path if "://" in path or path.startswith("file:") else "file://" + os.path.abspath(path)
        fs, inner = open_store(uri)
        fs.create_dir(inner, recursive=True)
        return uri


def scatter(df: DataFrame, *columns: str) -> DataFrame:
    """Deal few but costly rows, such as files to read, over all shuffle partitions.

    A given number keeps Spark from joining partitions that merely look small.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def open_store(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a URI, and the path inside it."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return pyarrow.fs.FileSystem.from_uri(uri)
