"""Distributed file listing and file access on the executors.

Drop folders retain every past delivery, so their listing is processed as a DataFrame. Each level
of a glob is one stage, whose tasks list the folders matched by the previous level. The driver only
handles the pattern. Unlike Spark's built-in listing, this includes empty and hidden files.

Tasks access mounted folders, S3, GCS, Azure and HDFS through Arrow, using credentials from their
environment. File systems that only Hadoop supports fall back to Spark's listing.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from functools import reduce
from itertools import batched, pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from duewatch import schemas
from duewatch.functions.expressions import literal
from duewatch.sources.files import expecting, materialize, qualify_path

ENTRY_SCHEMA = schemas.schema(
    folder=schemas.STRING,
    file_name=schemas.STRING,
    is_folder=schemas.BOOLEAN,
    size=schemas.LONG,
    modified_micros=schemas.LONG,
)
PATH_EXPR = "folder || '/' || file_name"

_LOCATION_PATTERN = re.compile(r"(?s)(?P<origin>[^:/]+:(?://[^/]*)?)(?P<path>.*)")
_ENTRIES_PER_BATCH = 10_000
_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}


def list_entries(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files that match a glob, and the direct children of the folders that match it.

    An empty folder produces one row with an empty name. Raises ``FileNotFoundError`` if nothing
    matches. The listing is materialized, so files that arrive later do not affect it. The Spark
    fallback omits empty and hidden entries, repeats a folder once per file in it, and adds a
    ``content`` column.
    """
    location = qualify_path(spark, pattern)
    globs = _expand_braces(location)
    if not is_arrow_readable(location):
        return _list_with_spark(spark, globs)

    matches_df = reduce(DataFrame.union, (_expand_glob(spark, glob) for glob in globs))
    if len(globs) > 1:
        matches_df = matches_df.distinct().repartition(
            spark.sparkContext.defaultParallelism
        )
    entries_df = materialize(_list_paths(matches_df, is_last_level=True))
    if entries_df.isEmpty():
        raise FileNotFoundError(f"no files at {pattern}")
    return entries_df


def has_extension(extension: str) -> str:
    """Return a case-insensitive SQL predicate on the file extension, excluding ``~$`` spreadsheet lock files."""
    pattern = rf"(?is)^(?!~\$).*{re.escape(extension)}\z"
    return f"file_name RLIKE {literal(pattern)}"


def is_arrow_readable(location: str) -> bool:
    """Return whether Arrow can open the file system of a fully qualified location."""
    try:
        _resolve_filesystem(location)
    except (pa.ArrowException, OSError):
        return False
    return True


def read_bytes(location: str) -> bytes:
    """Read the contents of a listed file. Intended for use in executor tasks."""
    file_system, path = _resolve_filesystem(location)
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def parquet_columns(location: str) -> list[str]:
    """Read the column names from a Parquet footer. Intended for use in executor tasks."""
    file_system, path = _resolve_filesystem(location)
    with file_system.open_input_file(path) as file:
        return pq.read_schema(file).names


def _expand_braces(glob: str) -> list[str]:
    """Expand brace groups that contain a slash, e.g. ``{north/acr,south}``, so globs can be split by level."""
    brace_stack: list[list[int]] = []
    for token in re.finditer(r"(?s)\\.|[{,}]", glob):
        if token[0] == "{":
            brace_stack.append([token.start()])
        elif token[0] == "," and brace_stack:
            brace_stack[-1].append(token.start())
        elif token[0] == "}" and brace_stack:
            offsets = [*brace_stack.pop(), token.start()]
            if "/" in glob[offsets[0] : offsets[-1]]:
                prefix, suffix = glob[: offsets[0]], glob[token.end() :]
                alternatives = (
                    prefix + glob[start + 1 : stop] + suffix
                    for start, stop in pairwise(offsets)
                )
                return sorted(
                    {
                        expanded
                        for alternative in alternatives
                        for expanded in _expand_braces(alternative)
                    }
                )
    return [glob]


def _expand_glob(spark: SparkSession, location: str) -> DataFrame:
    """Return a ``path`` row for each glob match. Levels without a wildcard are not checked for existence."""
    origin, path = _LOCATION_PATTERN.fullmatch(location).groups()
    matches_df = spark.range(0, 1, 1, 1).selectExpr(f"{literal(origin)} AS path")
    glob_pattern_cls = spark._jvm.org.apache.hadoop.fs.GlobPattern
    *parents, last_level = path.split("/")[1:]
    for level, predicate in [
        *((parent, "is_folder") for parent in parents),
        (last_level, "file_name <> ''"),
    ]:
        if glob_pattern_cls(level).hasWildcard():
            regex = literal(rf"(?s)\A(?:{glob_pattern_cls.compile(level).pattern()})\z")
            entries_df = _list_paths(matches_df, is_last_level=False).where(
                f"{predicate} AND file_name RLIKE {regex}"
            )
            matches_df = entries_df.selectExpr(f"{PATH_EXPR} AS path").repartition(
                spark.sparkContext.defaultParallelism
            )
        else:
            name = re.sub(r"\\(.)", r"\1", level)
            matches_df = matches_df.selectExpr(f"path || {literal('/' + name)} AS path")
    return matches_df


def _list_paths(paths_df: DataFrame, is_last_level: bool) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (
            location for batch in batches for location in batch["path"].to_pylist()
        )
        entries = (
            entry
            for location in locations
            for entry in _entries(location, is_last_level)
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(
                list(zip(*chunk, strict=True)), to_arrow_schema(ENTRY_SCHEMA)
            )

    return paths_df.mapInArrow(list_partition, ENTRY_SCHEMA)


def _entries(location: str, is_last_level: bool) -> Iterator[tuple]:
    """Yield ``ENTRY_SCHEMA`` rows for a folder's children, or for a file matched at the last glob level."""
    file_system, path = _resolve_filesystem(location)

    def to_entry(folder: str, info: fs.FileInfo) -> tuple:
        mtime_ns = info.mtime_ns
        if mtime_ns is None and is_last_level:
            # Object store folders have no modification time, so use the latest one among their files.
            mtime_ns = max(
                (
                    child.mtime_ns or 0
                    for child in _iter_children(file_system, info.path)
                ),
                default=0,
            )
        return (
            folder,
            info.base_name,
            not info.is_file,
            info.size or 0,
            (mtime_ns or 0) // 1000,
        )

    path_info = file_system.get_file_info(path)
    if path_info.is_file and is_last_level:
        yield to_entry(location.rpartition("/")[0], path_info)
    elif path_info.type == fs.FileType.Directory:
        file_types = fs.FileType.File, fs.FileType.Directory
        child_entries = (
            to_entry(location, child)
            for child in _iter_children(file_system, path)
            if child.type in file_types
        )
        yield next(child_entries, (location, "", False, 0, 0))
        yield from child_entries


def _iter_children(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    if isinstance(file_system, fs.LocalFileSystem):
        # Arrow loads the whole listing at once, whereas scandir reads a mounted folder lazily.
        with os.scandir(folder) as dir_entries:
            yield from (
                file_system.get_file_info(dir_entry.path) for dir_entry in dir_entries
            )
    else:
        yield from file_system.get_file_info(fs.FileSelector(folder))


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    origin, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if origin not in _FILESYSTEM_CACHE:
        uri = re.sub("^s3[an]:", "s3:", origin)
        _FILESYSTEM_CACHE[origin] = fs.FileSystem.from_uri(quote(f"{uri}/", safe="/:@"))
    file_system, root = _FILESYSTEM_CACHE[origin]
    return file_system, root.rstrip("/") + path


def _list_with_spark(spark: SparkSession, globs: list[str]) -> DataFrame:
    listing_dfs = []
    for glob in globs:
        with suppress(FileNotFoundError):
            listing_dfs.append(_list_files_under(spark, glob))
    if not listing_dfs:
        raise FileNotFoundError(f"no files at {' or '.join(globs)}")
    files_df = reduce(DataFrame.union, listing_dfs)
    return (
        files_df.dropDuplicates(["folder", "path"])
        if len(listing_dfs) > 1
        else files_df
    ).drop("path")


def _list_files_under(spark: SparkSession, pattern: str) -> DataFrame:
    with expecting(f"files at {pattern}"):
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(pattern)
        )
    depth_expr = f"least(size(levels) - 1, {pattern.count('/') + 1})"
    return files_df.selectExpr("*", "split(path, '/') AS levels").selectExpr(
        f"array_join(slice(levels, 1, {depth_expr}), '/') AS folder",
        f"levels[{depth_expr}] AS file_name",
        f"size(levels) > {depth_expr} + 1 AS is_folder",
        "length AS size",
        "unix_micros(modificationTime) AS modified_micros",
        "content",
        "path",
    )
