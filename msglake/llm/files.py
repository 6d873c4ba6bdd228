"""Binary files that tasks write to and read from a folder shared by the cluster."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

# Schemes under which the JVM's connectors and Arrow's know the same stores.
_SAME_STORE = {"s3a": "s3", "s3n": "s3"}


def _resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    scheme = re.match(r"(\w+):", uri)
    if scheme and scheme[1] in _SAME_STORE:
        uri = _SAME_STORE[scheme[1]] + uri[len(scheme[1]):]
    if uri.startswith("file:/"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str) -> tuple[str, object]:
    """Opens a new file under a name of its own: a repeated task never writes to another attempt's file."""
    store, path = _resolve(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_stream(uri: str):
    """A sequential stream of the file's bytes as stored."""
    store, path = _resolve(uri)
    return store.open_input_stream(path, compression=None)


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saver(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a table of the given name to ``folder`` and returns it as written.

    What was shuffled for a table is freed as soon as it is written, so a job of
    many steps needs disk for its largest step only.
    """

    def saved(frame: DataFrame, name: str) -> DataFrame:
        before = spark.conf.get(_FREE_SHUFFLES, "false")
        spark.conf.set(_FREE_SHUFFLES, "true")
        try:
            frame.write.parquet(f"{folder}/{name}")
        finally:
            spark.conf.set(_FREE_SHUFFLES, before)
        return spark.read.parquet(f"{folder}/{name}")

    return saved


def remove(spark: SparkSession, folder: str) -> None:
    """Deletes an intermediate table that the running job wrote and nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
