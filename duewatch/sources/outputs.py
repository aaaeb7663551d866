"""Versioned outputs that tolerate job failures and reruns.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, every write
creates a new version in an ``edition=...`` folder, which is committed by its ``_SUCCESS`` marker.
Readers never see a partial write, a job can read the table it is replacing, and nothing is
deleted. Concurrent writers to the same output are not supported.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duewatch import schemas
from duewatch.functions.expressions import literal, quoted
from duewatch.operators.columns import project
from duewatch.session import SKEW_SETTINGS, temporary_defaults
from duewatch.sources.files import (
    create_marker,
    escape_glob,
    exists,
    is_folder,
    list_matching,
)

_LOG = logging.getLogger(__name__)

EDITION = "edition"
_MARKER, _OUTDATED = "_SUCCESS", "_OUTDATED"
_WRITE_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class OutputTable:
    """A table stored as numbered versions, each in its own ``edition=...`` folder.

    Read with ``latest()`` when each version is a full snapshot, and with ``appended()`` when
    versions are incremental.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def editions(self) -> dict[int, str]:
        """Return the path of each committed version, keyed by ascending version number."""
        version_paths = _list_committed_versions(self.spark, self.root)
        return {_parse_version_number(path): path for path in version_paths}

    def expect_all_editions(self) -> None:
        """Validate that the root contains only versions, and that committed ones are contiguous from 1."""
        versions = set(self.editions())
        if missing_versions := set(range(1, max(versions, default=0))) - versions:
            raise FileNotFoundError(
                f"edition {min(missing_versions)} of {self.root} is missing or incomplete"
            )
        names = map(posixpath.basename, list_matching(self.spark, self.root, "[!._]*"))
        is_file = exists(self.spark, self.root) and not is_folder(self.spark, self.root)
        if is_file or not all(name.startswith(f"{EDITION}=") for name in names):
            raise ValueError(f"{self.root} holds something other than editions")

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write a new version and return the rows read back.

        Streaming jobs pass the batch id as ``version``, which makes batch replays idempotent.
        """
        if version is None:
            version = max(self.editions(), default=0) + 1
        version_path = f"{self.root}/{EDITION}={_new_version_name(version)}"
        writer = df.write.format(self.file_format).options(**self.options)
        with temporary_defaults(df.sparkSession, SKEW_SETTINGS):
            writer.option(_WRITE_MARKER, "true").partitionBy(*self.partition_by).save(
                version_path
            )
        _LOG.info("published %s", version_path)
        return self.read([version_path]).drop(EDITION)

    def latest(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read(list(self.editions().values())[-1:]).drop(EDITION)

    def appended(self) -> DataFrame:
        """Read the union of all committed versions."""
        return self.read(self.editions().values()).drop(EDITION)

    def read(self, version_paths: Iterable[str]) -> DataFrame:
        """Read the given versions, with an ``edition`` column that sorts from oldest to newest."""
        read_schema = schemas.schema(*self.schema, **{EDITION: schemas.STRING})
        paths = [escape_glob(path) for path in version_paths]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) {quoted(f.name)}"
                for f in read_schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = self.spark.read.format(self.file_format).schema(read_schema)
        df = reader.options(basePath=self.root, **self.options).load(paths)
        # Spark puts partition columns last, so restore the schema's column order.
        return df if df.columns == read_schema.names else project(df, read_schema.names)


@dataclass(frozen=True)
class OutputSet:
    """An output partitioned by ``key``, with one ``OutputTable`` per partition at ``<root>/<key>=<value>``.

    Partition values are dates or simple strings. Publishing a partition replaces only its own rows.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: str

    def table(self, value: date | str) -> OutputTable:
        """Return the ``OutputTable`` for one partition, without the partition column."""
        data_schema = schemas.schema(*(f for f in self.schema if f.name != self.key))
        return OutputTable(self.spark, f"{self.root}/{self.key}={value}", data_schema)

    def published(self) -> dict[str, str]:
        """Map each partition value to the path of its latest committed version."""
        version_paths = _list_committed_versions(
            self.spark, self.root, f"{self.key}=*/"
        )
        return {path.split("/")[-2].partition("=")[2]: path for path in version_paths}

    def mark_outdated(self, values: Sequence[date | str]) -> None:
        """Mark the given partitions as outdated. They remain readable while waiting to be republished."""
        for value, version_path in self.up_to_date().items():
            if value in map(str, values):
                create_marker(self.spark, f"{version_path}/{_OUTDATED}")

    def up_to_date(self) -> dict[str, str]:
        """Return ``published()``, excluding versions marked as outdated."""
        markers = list_matching(
            self.spark, self.root, f"{self.key}=*/{EDITION}=*/{_OUTDATED}"
        )
        outdated_paths = set(map(posixpath.dirname, markers))
        return {
            value: path
            for value, path in self.published().items()
            if path not in outdated_paths
        }

    def publish(self, df: DataFrame, values: Iterable[date | str]) -> None:
        """Replace the given partitions in a single job. A partition with no rows in ``df`` becomes empty."""
        latest_version = max(
            map(_parse_version_number, self.published().values()), default=0
        )
        version_name = _new_version_name(latest_version + 1)
        writer = df.selectExpr("*", f"{literal(version_name)} AS {EDITION}").write.mode(
            "append"
        )
        with temporary_defaults(df.sparkSession, SKEW_SETTINGS):
            writer.option(_WRITE_MARKER, "false").partitionBy(
                self.key, EDITION
            ).parquet(self.root)
        for value in values:
            version_path = f"{self.table(value).root}/{EDITION}={version_name}"
            create_marker(self.spark, f"{version_path}/{_MARKER}")
            _LOG.info("published %s", version_path)

    def latest(self) -> DataFrame:
        """Read the latest committed version of every partition."""
        root_table = OutputTable(self.spark, self.root, self.schema)
        return root_table.read(self.published().values()).drop(EDITION)


def publish(df: DataFrame, root: str) -> DataFrame:
    """Publish a DataFrame as a new version of the output at ``root``, and return the rows read back."""
    return OutputTable(df.sparkSession, root, df.schema).publish(df)


def is_published(spark: SparkSession, root: str) -> bool:
    """Return whether the output at ``root`` has a committed version."""
    return bool(_list_committed_versions(spark, root))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest committed version of a Parquet output, using its stored schema."""
    version_paths = _list_committed_versions(spark, root)
    if not version_paths:
        raise FileNotFoundError(f"nothing is published at {root}")
    return spark.read.parquet(escape_glob(version_paths[-1]))


def list_superseded_versions(
    spark: SparkSession, folder: str, outputs: str
) -> list[str]:
    """List versions older than the latest committed one, for each output matching the ``outputs`` glob.

    If each version is a full snapshot, readers no longer need these.
    """
    committed_paths = _list_committed_versions(spark, folder, f"{outputs}/")
    latest_by_output = {posixpath.dirname(path): path for path in committed_paths}
    version_paths = list_matching(spark, folder, f"{outputs}/{EDITION}=*")
    return [
        path
        for path in version_paths
        if path < latest_by_output.get(posixpath.dirname(path), "")
    ]


def _list_committed_versions(
    spark: SparkSession, folder: str, parents: str = ""
) -> list[str]:
    markers = list_matching(spark, folder, f"{parents}{EDITION}=*/{_MARKER}")
    return [posixpath.dirname(marker) for marker in markers]


def _new_version_name(version: int) -> str:
    # The random suffix keeps a retry from colliding with files left by an interrupted write.
    return f"{version:010d}-{uuid.uuid4().hex[:12]}"


def _parse_version_number(folder: str) -> int:
    return int(folder.rpartition("=")[2].partition("-")[0])
