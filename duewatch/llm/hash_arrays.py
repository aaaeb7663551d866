"""Hash-keyed lookup tables, shuffled by Spark into sorted arrays that workers memory-map."""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.llm.batches import factorize_hashes

KEY_BITS = 62
PACKETS = "shard INT, size INT, keys BINARY, counts BINARY, kind STRING"

_PACKET = pa.schema(
    {
        "shard": pa.int32(),
        "size": pa.int32(),
        "keys": pa.binary(),
        "counts": pa.binary(),
        "kind": pa.string(),
    }
)
# Linux allows about 65,000 memory maps per process. Shards beyond this cache limit are remapped on each lookup.
_KEPT_MAPS = 16_000
_FEW_KEYS = 128


@dataclass
class ShardFiles(ABC):
    """Columns indexed by sorted, uniformly distributed keys, range-partitioned into one file per shard.

    The files are memory-mapped, so workers on the same machine share their pages. The folder may be
    on any file system that both Arrow and Spark support, and its name must be unique.
    """

    folder: str
    shards: int
    _is_copied: bool = field(default=False, init=False)
    _mapped: dict[int, tuple] = field(default_factory=dict, init=False, repr=False)

    @property
    def span(self) -> int:
        """The width of each shard's key range."""
        return 2**KEY_BITS // self.shards + 1

    def map_shards(
        self,
        rows: DataFrame,
        shard_fn: Callable[[int, pa.Table], pa.RecordBatch],
        output_schema: str,
    ) -> DataFrame:
        """Repartition by ``shard`` and apply ``shard_fn`` to each shard in a separate task.

        Each shard gets an extra row of nulls, so that empty shards are processed too.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batch_list := list(batches):
                table = pa.Table.from_batches(batch_list)
                yield shard_fn(table["shard"][0].as_py(), table)

        all_shards = rows.sparkSession.range(0, self.shards, 1, 1).selectExpr(
            "int(id) AS shard"
        )
        padded = rows.unionByName(all_shards, allowMissingColumns=True)
        return padded.repartitionById(self.shards, "shard").mapInArrow(
            process_partition, output_schema
        )

    def share(self, spark: SparkSession) -> None:
        """Make the saved files available to all workers. Must be called before any worker looks up a key.

        A mounted folder is memory-mapped in place. Spark copies any other folder once to each
        executor, including replacements for lost executors.
        """
        if not _is_mounted(self.folder):
            spark.sparkContext.addFile(self.folder, recursive=True)
            self._is_copied = True

    @abstractmethod
    def _unpack(self, batch: pa.RecordBatch) -> tuple:
        """Return views of a shard file's columns in the form that lookups need."""

    def _edges(self, shard: int) -> np.ndarray:
        """Return the sentinel keys just outside a shard's range. Their empty rows keep searches in bounds."""
        return np.array([shard * self.span - 1, (shard + 1) * self.span])

    def _by_shard(
        self, keys: np.ndarray, stride: int = 1
    ) -> Iterator[tuple[int, slice]]:
        """Split sorted keys every ``stride`` shards and yield ``(first shard, slice)`` for each non-empty range."""
        offsets = keys.searchsorted(
            np.arange(0, self.shards + stride, stride) * self.span
        )
        for index in np.flatnonzero(offsets[1:] > offsets[:-1]).tolist():
            yield index * stride, slice(offsets[index], offsets[index + 1])

    def _write(self, shard: int, batch: pa.RecordBatch) -> None:
        """Write a shard to a temporary file and rename it, so that failed or retried attempts are safe."""
        filesystem, folder = resolve_filesystem(self.folder)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{folder}/{shard}.arrow")

    def _arrays(self, shard: int) -> tuple:
        if shard in self._mapped:
            return self._mapped[shard]
        name = posixpath.basename(self.folder)
        folder = (
            SparkFiles.get(name)
            if self._is_copied
            else resolve_filesystem(self.folder)[1]
        )
        with pa.memory_map(f"{folder}/{shard}.arrow") as file:
            arrays = self._unpack(pa.ipc.open_file(file.read_buffer()).get_batch(0))
        if len(self._mapped) < _KEPT_MAPS:
            self._mapped[shard] = arrays
        return arrays


@dataclass
class ShardedCountTable(ShardFiles):
    """A table of ``width`` counts per key. Rows are dictionary-encoded on disk, since most are duplicates.

    Each block is split into at most ``fan_out`` packets. More shards than that require several shuffle stages.
    """

    width: int
    fan_out: int

    def packets(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Serialise a block's sorted keys and their partial counts into a bounded number of rows.

        Partial counts may be fractional. They are shuffled as float32, so integer counts are exact
        up to 16 million per block, and fractional sums have a relative error below one in 16 million.
        """
        return self._pack(
            keys, counts.astype(np.float32, copy=False), self._strides()[0]
        )

    def save(
        self,
        packets: DataFrame,
        summarise: Callable[[np.ndarray], pa.RecordBatch],
        output_schema: str,
    ) -> DataFrame:
        """Return a lazy DataFrame that aggregates all packets, writes each shard's file and summarises its rows.

        Packets that span several shards are first hash-partitioned across those shards' tasks, each
        of which partially aggregates its input and splits it into narrower key ranges.
        """

        def write_shard(shard: int, shard_packets: pa.Table) -> pa.RecordBatch:
            keys, sums = self._add_up(shard_packets, self._edges(shard))
            rows = np.rint(sums, out=sums).astype(np.int64)
            self._write(
                shard,
                pa.record_batch({"key": keys, "row": _dictionary_encode_rows(rows)}),
            )
            return summarise(rows)

        def merge_and_split(
            stride: int, _: int, shard_packets: pa.Table
        ) -> pa.RecordBatch:
            return self._pack(
                *self._add_up(shard_packets, np.zeros(0, np.int64)), stride
            )

        for stride, next_stride in pairwise(self._strides()):
            target_shard = F.expr(
                f"shard + pmod(hash(keys), least({stride}, {self.shards} - shard))"
            )
            packets = self.map_shards(
                packets.withColumn("shard", target_shard),
                partial(merge_and_split, next_stride),
                PACKETS,
            )
        return self.map_shards(packets, write_shard, output_schema)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the counts for each of the sorted keys, or zeros for a missing key."""
        result = np.empty((len(keys), self.width), np.int64)
        for shard, key_slice in self._by_shard(keys):
            stored_keys, codes, rows = self._arrays(shard)
            result[key_slice] = rows.take(
                codes.take(_interpolation_search(stored_keys, keys[key_slice])), axis=0
            )
        return result

    def _strides(self) -> list[int]:
        """Return the number of shards that a packet spans in each shuffle stage, ending at one."""
        strides = [math.ceil(self.shards / self.fan_out)]
        while strides[-1] > 1:
            strides.append(math.ceil(strides[-1] / self.fan_out))
        return strides

    def _pack(
        self, keys: np.ndarray, counts: np.ndarray, stride: int
    ) -> pa.RecordBatch:
        rows = []
        for shard, key_slice in self._by_shard(keys, stride):
            # Delta-encode the sorted keys: the deltas are small, so their high bytes compress well.
            byte_planes = (
                np.diff(keys[key_slice], prepend=0).view(np.uint8).reshape(-1, 8).T
            )
            packet = (
                shard,
                byte_planes.shape[1],
                _compress(byte_planes),
                _compress(counts[key_slice]),
                counts.dtype.str,
            )
            rows.append(dict(zip(_PACKET.names, packet, strict=True)))
        return pa.RecordBatch.from_pylist(rows, _PACKET)

    def _add_up(
        self, packets: pa.Table, extra_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = [extra_keys]
        counts = [np.zeros((len(extra_keys), self.width), np.float32)]
        for packet in packets.to_pylist():
            if size := packet["size"]:
                byte_planes = _decompress(packet["keys"], "u1", (8, size))
                keys.append(np.cumsum(byte_planes.T.copy().view(np.int64)))
                counts.append(
                    _decompress(packet["counts"], packet["kind"], (size, self.width))
                )
        unique_keys, key_indices = factorize_hashes(np.concatenate(keys))
        sums = np.empty((len(unique_keys), self.width))
        for column, partial_counts in enumerate(np.concatenate(counts).T):
            sums[:, column] = np.bincount(key_indices, partial_counts)
        return unique_keys, sums

    def _unpack(self, batch: pa.RecordBatch) -> tuple:
        keys, encoded = batch.columns
        rows = np.frombuffer(encoded.dictionary.buffers()[1], np.int64).reshape(
            -1, self.width
        )
        return keys.to_numpy(), encoded.indices.to_numpy(), rows


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute path or URI to a file system and path, mapping Hadoop's s3a scheme to Arrow's s3."""
    return fs.FileSystem.from_uri(re.sub("^s3a://", "s3://", location))


def _is_mounted(location: str) -> bool:
    return location.startswith(("/", "file:"))


def _interpolation_search(stored_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``stored_keys``, or 0 if it is missing.

    Hashes are uniformly distributed, so a few interpolation steps land close to the index and touch
    far less memory than binary search. For few keys, a single binary search call is faster.
    """
    if len(keys) < _FEW_KEYS:
        indices = stored_keys.searchsorted(keys)
        return indices * (stored_keys.take(indices) == keys)
    last_index = len(stored_keys) - 1
    density = last_index / (stored_keys[last_index] - stored_keys[0])
    indices = np.zeros(len(keys), np.int64)
    for _ in range(4):
        indices += ((keys - stored_keys.take(indices)) * density).astype(np.int64)
        np.clip(indices, 0, last_index, out=indices)
    for needs_step, step in ((np.less, 1), (np.greater, -1)):
        pending = np.flatnonzero(needs_step(stored_keys.take(indices), keys))
        while len(pending):
            indices[pending] = next_indices = indices.take(pending) + step
            pending = pending.compress(
                needs_step(stored_keys.take(next_indices), keys.take(pending))
            )
    return indices * (stored_keys.take(indices) == keys)


def _dictionary_encode_rows(rows: np.ndarray) -> pa.DictionaryArray:
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    encoded = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows)]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return pa.DictionaryArray.from_arrays(codes, encoded.dictionary)


def _compress(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def _decompress(compressed: bytes, kind: str, shape: tuple[int, int]) -> np.ndarray:
    size = shape[0] * shape[1] * np.dtype(kind).itemsize
    return np.frombuffer(pa.decompress(compressed, size, "zstd"), kind).reshape(shape)
