"""Store a tokenised corpus as Parquet list columns with support for random access.

``<folder>/tokens`` holds shards sorted by ``doc_id``. Each row has a document's ``tokens``, token
count, offsets within the shard and any metadata. ``<folder>/shards`` is an index, written last, of
each shard's file, id range and base token offset. Shards can therefore be written independently,
and the texts are shuffled once and encoded by the task that writes them.

Reads prune files using the shard index, row groups using their statistics, and pages using
Parquet's page index. Metadata-only queries read no token data.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duewatch.functions.expressions import literal, aliased_columns, quoted
from duewatch.llm.batches import block_slices
from duewatch.operators.joins import broadcast_if_small
from duewatch.operators.ordering import ascending, add_running_totals
from duewatch.session import shuffle_cleanup, temporary_defaults
from duewatch.sources.files import escape_glob, expecting

# Splitting and encoding a block takes about 17 times its text size in worker memory.
_BLOCK_BYTES = 2_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Per-task memory budget for the cache of words and their token ids.
_CACHE_BYTES = 48_000_000
_WORDS_PER_LINE = 64
_SPACING_SAMPLE = " It's 12 o'clock,\tin the  CAFÉ \n\n- of the _end_ . "


@dataclass(frozen=True)
class Encoder:
    """The path to a ``tokenizers`` definition file, and the end-of-document token id.

    Set ``by_word`` for tokenizers that drop whitespace and never emit a token spanning it. Each
    distinct word is then encoded once per task instead of once per occurrence, with identical ids.
    """

    path: str
    end_id: int
    by_word: bool = False


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token encoding and for shard, row group and page sizes.

    ``dictionary`` encoding bit-packs ids to the width the vocabulary needs. ``delta`` encoding suits
    ids that are close together, and is always used for document ids and offsets.
    """

    encoding: str = "dictionary"
    text_bytes_per_shard: int = 256 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "parquet.compression.codec.zstd.level": 1,
            "maxRecordsPerFile": 0,
            # Parquet v2 delta-encodes integer columns that have dictionary encoding disabled.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#offset": False,
            "parquet.enable.dictionary#end_offset": False,
            "parquet.enable.dictionary#tokens.list.element": self.encoding
            == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary widely, so the writer must check its buffer sizes frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenised corpus stored in a folder."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: Encoder,
        metadata: Sequence[str] = (),
        layout: StorageLayout = StorageLayout(),
    ) -> TokenStore:
        """Tokenise each ``text`` without truncation and write to a folder with no existing store.

        The ``metadata`` columns are nested in a struct of that name to avoid name collisions. A null
        or empty text is encoded as just the end id. Every row is stored: null ids sort first, and
        duplicate ids are ordered by a hash of their text. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        [text_bytes] = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
        num_shards = max(
            -(-text_bytes // layout.text_bytes_per_shard),
            spark.sparkContext.defaultParallelism,
        )
        metadata_exprs = (
            [f"struct({', '.join(map(quoted, metadata))}) AS metadata"]
            if metadata
            else []
        )
        sorted_docs = (
            docs.selectExpr(
                "bigint(doc_id) AS doc_id",
                *metadata_exprs,
                "text",
                "xxhash64(text) AS tie",
            )
            .repartitionByRange(num_shards, "doc_id", "tie")
            .sortWithinPartitions("doc_id", "tie")
            .drop("tie")
            .withColumn("shard", F.spark_partition_id())
        )
        with shuffle_cleanup(spark), temporary_defaults(
            spark, {_BATCH_SETTING: str(_BLOCK_BYTES)}
        ):
            _encode(sorted_docs, encoder).write.options(
                **layout.writer_options()
            ).parquet(f"{folder}/tokens")
        store = cls(spark, folder)
        store._describe_shards().write.parquet(f"{folder}/shards")
        return store

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its global ``start`` offset, ``n_tokens``, ``tokens`` and metadata."""
        return _placed(self._read("tokens"), self._read("shards"))

    def between(self, first_id: int, last_id: int) -> DataFrame:
        """Return the ``documents`` with ids from ``first_id`` to ``last_id``, inclusive."""
        shards = self._read("shards").filter(
            f"last_id >= {first_id} AND first_id <= {last_id}"
        )
        return _placed(
            self._rows_in(shards).filter(f"doc_id BETWEEN {first_id} AND {last_id}"),
            shards,
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the ``documents`` that overlap token positions ``[start, stop)``, clipped to that range."""
        shards = self._read("shards").filter(f"base < {stop} AND base + size > {start}")
        # Only the first and last shards can contain rows outside the range.
        first_shard, start_offset, last_shard, stop_offset = shards.selectExpr(
            "min(shard)",
            f"min_by({start} - base, shard)",
            "max(shard)",
            f"max_by({stop} - base, shard)",
        ).first()
        rows = self._rows_in(shards).filter(
            f"(shard > {literal(first_shard)} OR end_offset > {literal(start_offset)})"
            f" AND (shard < {literal(last_shard)} OR offset < {literal(stop_offset)}) AND {start} < {stop}"
        )
        clipped_start = f"greatest(start, {start})"
        clipped_length = f"least(start + n_tokens, {stop}) - {clipped_start}"
        clipped_tokens = f"slice(tokens, {clipped_start} - start + 1, {clipped_length})"
        clipped_exprs = {
            "start": clipped_start,
            "n_tokens": clipped_length,
            "tokens": clipped_tokens,
        }
        return _placed(rows, shards).withColumns(
            {name: F.expr(expr) for name, expr in clipped_exprs.items()}
        )

    def _describe_shards(self) -> DataFrame:
        shards = (
            self._read("tokens")
            .groupBy("shard", F.col("_metadata.file_name").alias("file"))
            .agg(
                *aliased_columns(
                    first_id="min(doc_id)", last_id="max(doc_id)", size="sum(n_tokens)"
                )
            )
        )
        with_totals = add_running_totals(shards, ascending("shard"), through="size")
        return with_totals.selectExpr(*shards.columns, "through - size AS base")

    def _rows_in(self, shards: DataFrame) -> DataFrame:
        first_file, last_file = shards.selectExpr("min(file)", "max(file)").first()
        return self._read("tokens").filter(
            F.col("_metadata.file_name").between(first_file or "", last_file or "")
        )

    def _read(self, subfolder: str) -> DataFrame:
        with expecting(f"complete token store at {self.folder}"):
            return self.spark.read.parquet(escape_glob(f"{self.folder}/{subfolder}"))


def token_checksum(tokens: str) -> Column:
    """Compute the CRC-32 of a list of token ids, serialized as little-endian 32-bit integers."""

    @F.arrow_udf("BIGINT")
    def compute_checksums(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(token_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in bounds], pa.int64()
        )

    return compute_checksums(tokens)


def _placed(rows: DataFrame, shards: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(shards.select("shard", "base")), "shard")
    metadata_columns = [name for name in rows.columns if name == "metadata"]
    return joined.selectExpr(
        "doc_id", "base + offset AS start", "n_tokens", "tokens", *metadata_columns
    )


def _encode(sorted_docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace ``text`` with ``tokens``, the token count, and token offsets within the partition."""
    tokenizer_json = Path(encoder.path).read_text(encoding="utf-8")
    if encoder.by_word and not _TokenPacker(tokenizer_json).ignores_spacing():
        raise ValueError(f"{encoder.path} does not encode a text word by word")
    tokenizer_broadcast = sorted_docs.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading, since each Spark task has a single core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        packer = _TokenPacker(tokenizer_broadcast.value)
        next_offset = 0
        pack = packer.word_by_word if encoder.by_word else packer.text_by_text
        for batch in batches:
            for block in map(
                batch.__getitem__, block_slices(batch["text"], 2 * _BLOCK_BYTES)
            ):
                tokens = _to_terminated_lists(
                    pack(block["text"].cast(pa.string()).fill_null("")), encoder.end_id
                )
                offsets = next_offset + tokens.offsets.to_numpy().astype(np.int64)
                next_offset = offsets[-1]
                passthrough_columns = {
                    name: block[name] for name in block.column_names if name != "text"
                }
                offset_columns = {
                    "offset": offsets[:-1],
                    "end_offset": offsets[1:],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {**passthrough_columns, **offset_columns, "tokens": tokens}
                )

    token_schema = (
        "offset BIGINT, end_offset BIGINT, n_tokens BIGINT, tokens ARRAY<INT>"
    )
    return sorted_docs.mapInArrow(
        encode_partition, f"{sorted_docs.drop('text').schema.toDDL()}, {token_schema}"
    )


def _to_terminated_lists(packed: pa.Array, end_id: int) -> pa.ListArray:
    terminated = pc.binary_join_element_wise(
        packed, array("i", [end_id]).tobytes(), b""
    )
    _, offsets, data = terminated.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1) // 4
    return pa.ListArray.from_arrays(bounds, np.frombuffer(data, np.int32, bounds[-1]))


class _TokenPacker:
    """Encodes each text as a byte string of packed 32-bit token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = pa.chunked_array([], pa.string())
        self._known_ids = pa.chunked_array([], pa.binary())

    def ignores_spacing(self) -> bool:
        sample = pa.array([_SPACING_SAMPLE])
        return self.word_by_word(sample) == self.text_by_text(sample)

    def text_by_text(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [array("i", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def word_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        occurrences = word_lists.flatten().dictionary_encode()
        packed_ids = self._ids_of(occurrences.dictionary).take(occurrences.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, packed_ids), b""
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, calling the tokenizer only on cache misses."""
        match_indices = pc.index_in(self._known_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words)
        all_ids = pa.concat_arrays(
            [*self._known_ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES:
            self._known_words = pa.chunked_array([*self._known_words.chunks, new_words])
            self._known_ids = pa.chunked_array([*self._known_ids.chunks, new_ids])
        return all_ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words batched into lines, which halves the cost, then split the ids per word by offset."""
        bounds = pa.array(
            [*range(0, len(words), _WORDS_PER_LINE), len(words)], pa.int32()
        )
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ").to_pylist()
        ids, token_starts, line_start = array("i"), array("i"), 0
        for line in lines:
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.fromlist([line_start + start for start, _ in encoding.offsets])
            line_start += len(line) + 1
        word_starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        offsets = (4 * np.searchsorted(token_starts, word_starts)).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)
