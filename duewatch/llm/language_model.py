"""Perplexity under an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Texts are tokenized on ASCII whitespace, with A to Z lowercased and an end-of-sequence (EOS) token
appended. N-grams are keyed by 62-bit hashes and are not pruned.

Training makes one pass per order, highest first. Each pass pre-aggregates n-gram counts per block
and then merges them by hash range, so frequent words and phrases do not cause skew. Kneser-Ney also
needs continuation counts: the number of distinct n-grams that extend a shorter one. Each occurrence
of the longer n-gram contributes 1 / its count, which avoids shuffling the words themselves.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from duewatch.functions.expressions import aliased_columns
from duewatch.llm.batches import (
    block_slices,
    combine,
    factorize_hashes,
    mix64,
    split_words,
    make_text_udf,
)
from duewatch.llm.columns import pack_passthrough_columns, unpack_with_results
from duewatch.llm.hash_arrays import (
    KEY_BITS,
    PACKETS,
    ShardedCountTable,
    resolve_filesystem,
)
from duewatch.session import shuffle_cleanup
from duewatch.sources.files import create_temp_folder

# Sentinel hashes for the beginning-of-sequence (BOS) and end-of-sequence (EOS) tokens.
_START = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0xC2B2AE3D27D4EB4F)
# Bytes of input text per shard. Each shard is aggregated by a single task.
_SHARD_TEXT_BYTES = 8_000_000
# Large blocks pre-aggregate more n-grams before the shuffle and need fewer repeated lookups.
_BLOCK_BYTES = 6_000_000
# Packets per block. At this fan-out, one shuffle covers 32 GB of text and two cover 130 TB.
_FAN_OUT = 4096
# Row layout of an n-gram table. The occurrence count comes first. Lower orders also store the
# continuation count, the summed counts of the n-grams that have this one as their context, and
# how many of those have a count of 1, 2 and 3+.
_OCCURRENCES = 0
_CONTINUATIONS = 1
_CONTEXT_TOTAL = 2
_FOLLOWERS = slice(3, 6)
_SCORES = "STRUCT<n_tokens: BIGINT, n_known: BIGINT, base_score: DOUBLE, score: DOUBLE>"


class OrderSummary(NamedTuple):
    """Totals for one n-gram order, and the number of n-grams with a count of 1, 2, 3 and 4."""

    tokens: int
    distinct: int
    total: int
    once: int
    twice: int
    thrice: int
    four_times: int

    def discounts(self) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2 and 3+, or defaults if data is too sparse."""
        count_of_counts = np.array(
            [self.once, self.twice, self.thrice, self.four_times]
        )
        if count_of_counts.all():
            counts = np.arange(1, 4)
            ratio = self.once / (self.once + 2 * self.twice)
            estimates = (
                counts
                - (counts + 1) * ratio * count_of_counts[1:] / count_of_counts[:-1]
            )
            if (estimates > 0).all():
                return np.append(0.0, estimates)
        return np.array([0.0, 0.5, 1.0, 1.5])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the location of its count tables and a summary per order, unigrams first."""

    folder: str
    name: str
    shards: int
    orders: tuple[OrderSummary, ...]

    @classmethod
    def train(
        cls, docs: DataFrame, order: int = 3, folder: str | None = None
    ) -> LanguageModel:
        """Count all n-grams in ``text`` and save the model to a new folder on shared storage.

        Without a ``folder``, the model is temporary and lasts as long as the application. Null
        texts are treated as empty, and duplicate rows are all counted. A model trained on no rows
        gives every token probability 1.
        """
        folder = folder or create_temp_folder(docs.sparkSession, "ngrams")
        filesystem, path = resolve_filesystem(folder)
        if filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
            raise FileExistsError(f"{folder} is not empty")
        texts = docs.select("text")
        [total_bytes] = texts.selectExpr(
            "sum(coalesce(octet_length(text), 0) + 1)"
        ).first()
        shards = math.ceil((total_bytes or 1) / _SHARD_TEXT_BYTES)
        name = uuid.uuid4().hex
        tables = _make_ngram_tables(folder, name, shards, order)
        with shuffle_cleanup(docs.sparkSession):
            summaries = [
                _write_ngram_counts(texts, tables, n) for n in range(order, 0, -1)
            ]
        with filesystem.open_output_stream(f"{path}/model.json") as file:
            file.write(
                json.dumps(
                    {"name": name, "shards": shards, "orders": summaries[::-1]}
                ).encode()
            )
        return cls.load(folder)

    @classmethod
    def load(cls, folder: str) -> LanguageModel:
        """Load a trained model from ``folder``."""
        filesystem, path = resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/model.json") as file:
            metadata = json.loads(file.read())
        orders = tuple(map(OrderSummary._make, metadata["orders"]))
        return cls(folder, metadata["name"], metadata["shards"], orders)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add score columns for each row's full ``text``, without a shuffle.

        ``score`` is the log10 probability, ``perplexity`` the per-token perplexity, and
        ``base_score`` the log10 probability under an add-one unigram baseline. ``n_known`` is how
        many of the ``n_tokens`` were seen in training; the rest map to a single unknown token.
        A null or empty text consists of just the EOS token. Existing columns with these names are
        overwritten.
        """
        tables = _make_ngram_tables(
            self.folder, self.name, self.shards, len(self.orders)
        )
        for table in tables:
            table.share(docs.sparkSession)
        score_udf = make_text_udf(
            lambda texts: _score_block(texts, tables, self.orders),
            _SCORES,
            _BLOCK_BYTES,
        )
        scored_df = (
            pack_passthrough_columns(docs, "text")
            .select("aside", score_udf("text").alias("scores"))
            .select("aside", "scores.*")
            .select("*", *aliased_columns(perplexity="pow(10, -score / n_tokens)"))
        )
        return unpack_with_results(
            scored_df, "n_tokens", "n_known", "base_score", "score", "perplexity"
        )


def _make_ngram_tables(
    folder: str, name: str, shards: int, order: int
) -> list[ShardedCountTable]:
    widths = [_FOLLOWERS.stop] * (order - 1) + [1]
    return [
        ShardedCountTable(f"{folder}/{n}-grams-{name}", shards, width, _FAN_OUT)
        for n, width in enumerate(widths, 1)
    ]


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each text's BOS position and, per order, the n-gram hash ending at every position.

    N-grams that would extend past the start of their text are left-padded with BOS tokens.
    """
    words = split_words(texts)
    bos_positions = words.first[:-1] + 2 * np.arange(len(texts))
    tokens = np.full(len(words.starts) + 2 * len(texts), _END)
    tokens[np.arange(len(words.starts)) + 2 * words.owners() + 1] = words.hashes()
    tokens[bos_positions] = _START
    hashes = [tokens]
    for _ in range(1, order):
        hashes.append(combine(np.roll(hashes[-1], 1), tokens))
        hashes[-1][bos_positions] = _START
    return bos_positions, hashes


def _factorize_keys(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return factorize_hashes((mix64(hashes) >> (64 - KEY_BITS)).view(np.int64))


def _adjusted_counts(rows: np.ndarray) -> np.ndarray:
    """Return occurrence counts for the highest order and continuation counts for lower orders."""
    return rows[:, _OCCURRENCES if rows.shape[1] == 1 else _CONTINUATIONS]


def _write_ngram_counts(
    texts: DataFrame, tables: list[ShardedCountTable], n: int
) -> OrderSummary:
    """Write the count table for order ``n``. The next higher order, if any, must be written first."""
    table = tables[n - 1]
    higher_table = tables[n] if n < len(tables) else None
    if higher_table:
        higher_table.share(texts.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"], _BLOCK_BYTES):
                yield table.packets(
                    *_count_block_ngrams(batch["text"][block], n, higher_table)
                )

    def summarise_shard(rows: np.ndarray) -> pa.RecordBatch:
        counts = _adjusted_counts(rows)
        count_of_counts = np.bincount(np.minimum(counts, 5), minlength=6)
        totals = (
            rows[:, _OCCURRENCES].sum(),
            count_of_counts[1:].sum(),
            counts.sum(),
            *count_of_counts[1:5],
        )
        return pa.RecordBatch.from_pylist([OrderSummary(*totals)._asdict()])

    summary_schema = ", ".join(f"{name} BIGINT" for name in OrderSummary._fields)
    summaries_df = table.save(
        texts.mapInArrow(count_partition, PACKETS), summarise_shard, summary_schema
    )
    return OrderSummary(*summaries_df.groupBy().sum().collect()[0])


def _count_block_ngrams(
    texts: pa.Array, n: int, higher_table: ShardedCountTable | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of a block's distinct n-grams of order ``n``, and their partial counts."""
    bos_positions, hashes = _hash_ngrams(texts, n + 1 if higher_table else n)
    keys, codes = _factorize_keys(hashes[n - 1])
    partial_counts = np.empty(
        (len(keys), _FOLLOWERS.stop if higher_table else 1), np.float32
    )
    partial_counts[:, _OCCURRENCES] = np.bincount(codes)
    partial_counts[codes[bos_positions], _OCCURRENCES] = 0
    if higher_table:
        higher_keys, higher_codes = _factorize_keys(hashes[n])
        rows = higher_table.look_up(higher_keys)
        counts = _adjusted_counts(rows)
        weights = np.bincount(higher_codes) / np.maximum(rows[:, _OCCURRENCES], 1)
        weights[higher_codes[bos_positions]] = 0
        positions = np.empty(len(higher_keys), np.int64)
        positions[higher_codes] = np.arange(len(higher_codes))
        suffixes = codes[positions]
        contexts = codes[positions - 1]
        follower_bins = 3 * contexts + np.clip(counts, 1, 3) - 1
        partial_counts[:, _CONTINUATIONS] = np.bincount(suffixes, weights, len(keys))
        partial_counts[:, _CONTEXT_TOTAL] = np.bincount(
            contexts, weights * counts, len(keys)
        )
        partial_counts[:, _FOLLOWERS] = np.bincount(
            follower_bins, weights, 3 * len(keys)
        ).reshape(-1, 3)
    return keys, partial_counts


def _score_block(
    texts: pa.Array, tables: list[ShardedCountTable], orders: tuple[OrderSummary, ...]
) -> pa.Array:
    bos_positions, hashes = _hash_ngrams(texts, len(orders))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[bos_positions] = 0
        return np.add.reduceat(values, bos_positions)

    # The empty context backs off to a uniform distribution over the vocabulary and the unknown token.
    unigrams = orders[0]
    follower_counts = [
        unigrams.once,
        unigrams.twice,
        unigrams.distinct - unigrams.once - unigrams.twice,
    ]
    context_total = unigrams.total
    backoff_mass = unigrams.discounts()[1:] @ follower_counts
    probs = np.full(len(hashes[0]), 1 / (unigrams.distinct + 1))
    columns = {"n_tokens": np.diff(bos_positions, append=len(probs)) - 1}

    for n, (table, summary) in enumerate(zip(tables, orders, strict=True), 1):
        keys, codes = _factorize_keys(hashes[n - 1])
        rows = table.look_up(keys)
        if n == 1:
            occurrences = rows[:, _OCCURRENCES]
            add_one_log_probs = np.log10(
                (occurrences + 1) / (unigrams.tokens + unigrams.distinct + 1)
            )
            columns["n_known"] = sum_per_text(np.sign(occurrences)[codes])
            columns["base_score"] = sum_per_text(add_one_log_probs[codes])
        counts = _adjusted_counts(rows)
        discounted = counts - summary.discounts()[np.minimum(counts, 3)]
        np.divide(
            discounted[codes] + backoff_mass * probs,
            context_total,
            out=probs,
            where=context_total > 0,
        )
        if n < len(orders):
            contexts = np.roll(codes, 1)
            context_total = rows[:, _CONTEXT_TOTAL].astype(float)[contexts]
            backoff_mass = (rows[:, _FOLLOWERS] @ orders[n].discounts()[1:])[contexts]

    return pa.record_batch(
        {**columns, "score": sum_per_text(np.log10(probs))}
    ).to_struct_array()
