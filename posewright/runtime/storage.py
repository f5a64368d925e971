"""Checkpointing and file system helpers for the cluster's shared directory.

Results with truncated lineage are stored there, so losing an executor only loses data that Spark can recompute.
"""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (``spark.checkpoint.dir``). It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="posewright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(
    df: DataFrame, *, keep: Sequence[str] = (), **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` (only the ``keep`` columns, if given) and compute SQL aggregates in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )
    return (
        materialize(observed_df.selectExpr(*keep) if keep else observed_df),
        observation.get,
    )


def materialize_columns(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, for large results whose downstream steps benefit from column pruning."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))


def literal_path(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def next_partition_number(spark: SparkSession, directory: str, column: str) -> int:
    """Return the highest ``<column>=<number>`` partition value in ``directory`` plus one, or 0 if there is none."""
    return 1 + max(
        (int(name.partition("=")[2]) for name in find(spark, directory, f"{column}=*")),
        default=-1,
    )


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``directory`` that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, f"{literal_path(directory)}/{pattern}")
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths in the JVM to avoid several Py4J round trips per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :])
        for path in joined.split("\0")
    )


def count_matches(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the paths under ``directory`` that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, f"{literal_path(directory)}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ())


def file_sizes(
    spark: SparkSession, pattern: str, up_to: float = math.inf
) -> dict[str, int]:
    """Return sizes by full path for files of at most ``up_to`` bytes that match the glob ``pattern``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = (
        status
        for status in fs.globStatus(hadoop_path) or ()
        if status.getLen() <= up_to and status.isFile()
    )
    return {
        re.sub("^file:/+", "/", status.getPath().toString()): status.getLen()
        for status in statuses
    }


def path_size_bytes(spark: SparkSession, path: str) -> int | None:
    """Return the total size of a file or directory in bytes, or None if the path does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength()
        if fs.exists(hadoop_path)
        else None
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def has_connector(spark: SparkSession, scheme: str) -> bool:
    """Return whether the cluster has a Hadoop file system implementation for the URI scheme."""
    try:
        spark._jvm.org.apache.hadoop.fs.FileSystem.getFileSystemClass(
            scheme, spark._jsc.hadoopConfiguration()
        )
    except Py4JJavaError:
        return False
    return True


def write_new_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file, failing if it exists, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
