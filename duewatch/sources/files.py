"""Helpers for Spark's configured Hadoop file system and for shared scratch storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duewatch.session import SKEW_SETTINGS, is_local, temporary_defaults

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path or glob, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing folder."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isDirectory()


@contextmanager
def expecting(what: str) -> Iterator[None]:
    """Convert Spark's error for a missing or empty path to a ``FileNotFoundError`` that names ``what``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        raise FileNotFoundError(f"no {what}") from None


def create_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create a marker file and its parent folders. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(bytearray(text.encode()))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, which all executors share."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/duewatch-{purpose}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that is deleted on application exit, and return its URI."""
    file_system, path = _resolve_hadoop_path(spark, new_scratch_path(spark, purpose))
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return file_system.makeQualified(path).toUri().toString()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage and persists the result, so an executor failure can neither lose
    nor change it. The scratch folder is created here and deleted on application exit.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, "stage")
    with temporary_defaults(spark, SKEW_SETTINGS):
        df.write.partitionBy(*partition_by).parquet(scratch_path)
    file_system, path = _resolve_hadoop_path(spark, scratch_path)
    file_system.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(escape_glob(scratch_path))


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as ids and counts, into fewer files.

    Shuffles are sized for far larger data, so one small file per shuffle partition would cost more
    to create and list than to write. Round-robin repartitioning assigns rows by their binary form,
    which must be deterministic across task retries: avoid unsorted sets and sums of doubles.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartition(shuffle_partitions // 32 + 4))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duewatch-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
