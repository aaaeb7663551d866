"""A word-level Aho-Corasick automaton, built by Spark as flat arrays that workers memory-map.

The patterns are sliding windows over the input texts. Each state is a window prefix, keyed by a
62-bit rolling hash of its words. A transition is therefore a single lookup, and a failure link is
an integer: the length of the longest proper suffix that is also a state. Each state takes 15 bytes,
shared by all workers on a machine, and neither patterns nor states pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duewatch.functions.expressions import literal, aliased_columns
from duewatch.llm.batches import (
    NON_ALPHANUMERIC,
    block_slices,
    mix64,
    split_words,
    expand_ranges,
)
from duewatch.llm.hash_arrays import KEY_BITS, ShardFiles
from duewatch.session import shuffle_cleanup
from duewatch.sources.files import create_temp_folder

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BASE = 0x9E3779B97F4A7C15
_STATES_PER_SHARD = 2_000_000
_LANE_WORDS = 48
_STATE = ("depth", "fallback", "is_window")
_DEPTH, _FALLBACK, _IS_WINDOW = range(len(_STATE))


class WordNgrams:
    """Normalised words for a block of texts, with rolling-hash keys for arbitrary n-grams."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts, NON_ALPHANUMERIC)
        hashes = mix64(self.words.hashes())
        powers, self._inverses = (
            np.cumprod(np.full(len(hashes) + 1, base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        self._sums = np.append(np.uint64(0), np.cumsum(hashes * powers[:-1]))

    def keys(self, stops: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hash keys of the n-grams of the given lengths ending at ``stops`` (exclusive)."""
        starts = stops - lengths
        hashes = (self._sums[stops] - self._sums[starts]) * self._inverses[starts]
        return (mix64(hashes) >> (64 - KEY_BITS)).view(np.int64)


@dataclass
class WordAutomaton(ShardFiles):
    """A sharded automaton that matches windows of ``shortest`` to ``window`` words."""

    window: int
    shortest: int

    @classmethod
    def build(cls, texts: DataFrame, window: int) -> WordAutomaton:
        """Build the automaton from the string columns ``item`` and ``text``.

        It remains valid for the lifetime of the application. A non-empty text with fewer than
        ``window`` words is treated as a single window.
        """
        spark = texts.sparkSession
        word_counts = texts.selectExpr(
            f"regexp_count(text, {literal(_WORD)}) AS n"
        ).filter("n > 0")
        total_words, min_length = word_counts.selectExpr(
            "coalesce(sum(n), 1)", f"least(min(n), {window})"
        ).first()
        num_shards = math.ceil(total_words * window / _STATES_PER_SHARD)
        automaton = cls(
            create_temp_folder(spark, "automaton"), num_shards, window, min_length
        )

        span = automaton.span
        states = _build_states(texts.repartition(num_shards), window).selectExpr(
            "*", f"int(key DIV {span}) AS shard"
        )
        with shuffle_cleanup(spark):
            automaton.map_shards(states, automaton._save, "states BIGINT").collect()
        automaton.share(spark)
        return automaton

    def occurrences(self, ngrams: WordNgrams) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end index and length of every match. Matches never span texts."""
        depths = self._walk(ngrams)
        stops = np.arange(len(depths)) + 1
        matches = [np.empty((2, 0), np.int64)]
        while (is_long_enough := depths >= self.shortest).any():
            stops = stops[is_long_enough]
            depths = depths[is_long_enough]
            states = self._find(ngrams, stops, depths)
            matches.append(np.array([stops, depths])[:, states[:, _IS_WINDOW] > 0])
            depths = states[:, _FALLBACK]
        return tuple(np.hstack(matches))

    def items(self, keys: np.ndarray) -> list[list[str]]:
        """Return the items containing each window, given the sorted window keys."""
        item_lists = []
        for shard, key_slice in self._by_shard(keys):
            stored_keys, _, items = self._arrays(shard)
            item_lists += items.take(
                stored_keys.searchsorted(keys[key_slice])
            ).to_pylist()
        return item_lists

    def _walk(self, ngrams: WordNgrams) -> np.ndarray:
        """Run the automaton and return the state depth after each word.

        A state depends on at most ``window`` words, so the input is split into lanes that advance
        in lockstep, each warming up on the window leading to its first word.
        """
        num_words = len(ngrams.words.starts)
        is_text_start = np.zeros(num_words + 1, bool)
        is_text_start[ngrams.words.first] = True
        lane_starts = np.arange(0, num_words, _LANE_WORDS)
        depths = np.zeros(len(lane_starts), np.int64)
        word_depths = np.zeros(num_words, np.int64)
        for step in range(1 - self.window, _LANE_WORDS):
            positions = lane_starts + step
            lanes = pending = np.flatnonzero((positions >= 0) & (positions < num_words))
            depths[lanes[is_text_start[positions[lanes]]]] = 0
            while len(pending):
                has_transition = (
                    self._find(ngrams, positions[pending] + 1, depths[pending] + 1)[
                        :, _DEPTH
                    ]
                    > 0
                )
                depths[pending[has_transition]] += 1
                pending = pending[~has_transition & (depths[pending] > 0)]
                depths[pending] = self._find(
                    ngrams, positions[pending], depths[pending]
                )[:, _FALLBACK]
            if step >= 0:
                word_depths[positions[lanes]] = depths[lanes]
        return word_depths

    def _find(
        self, ngrams: WordNgrams, stops: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Look up the state of each n-gram, returning zeros where none exists."""
        keys = ngrams.keys(stops, depths)
        order = np.argsort(keys)
        keys, result = keys[order], np.empty((len(keys), len(_STATE)), np.int64)
        for shard, key_slice in self._by_shard(keys):
            stored_keys, states, _ = self._arrays(shard)
            indices = stored_keys.searchsorted(keys[key_slice])
            is_state = (stored_keys[indices] == keys[key_slice]) & (
                states[indices, _DEPTH] == depths[order[key_slice]]
            )
            result[order[key_slice]] = states.take(indices * is_state, axis=0)
        return result

    def _save(self, shard: int, rows: pa.Table) -> pa.RecordBatch:
        sentinels = pa.table({"key": self._edges(shard)})
        rows = pa.concat_tables(
            [rows.filter(rows["key"].is_valid()), sentinels], promote_options="default"
        )
        rows = rows.sort_by("key")
        keys, group_starts = np.unique(rows["key"].to_numpy(), return_index=True)
        fields = [
            np.maximum.reduceat(rows[name].fill_null(0).to_numpy(), group_starts)
            for name in _STATE
        ]
        states = np.column_stack(fields).astype(np.min_scalar_type(self.window))
        offsets = np.append(0, np.cumsum(rows["item"].is_valid().to_numpy()))[
            np.append(group_starts, len(rows))
        ]
        columns = {
            "key": keys,
            "state": pa.FixedSizeListArray.from_arrays(states.ravel(), len(_STATE)),
            "items": pa.ListArray.from_arrays(
                offsets, rows["item"].combine_chunks().drop_null()
            ),
        }
        self._write(shard, pa.record_batch(columns))
        return pa.record_batch({"states": [len(keys) - len(sentinels)]})

    def _unpack(self, batch: pa.RecordBatch) -> tuple:
        keys, states, items = batch.columns
        return keys.to_numpy(), states.values.to_numpy().reshape(-1, len(_STATE)), items


def _build_states(texts: DataFrame, window: int) -> DataFrame:
    """Build the state rows, with ``item`` set for complete windows.

    A ``key`` may have several rows; its state is their column-wise maximum. Dropping the first
    word of a window prefix gives a prefix of the text's next window, so failure links need to be
    searched for among all states only for the last window of each text.
    """

    def map_blocks(
        block_fn: Callable[..., Iterator[dict]], extra_schema: str
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch[row_slice]
                for batch in batches
                for row_slice in block_slices(batch["text"])
            ):
                yield from map(pa.record_batch, block_fn(block, window))

        return texts.mapInArrow(
            process_batches, f"key BIGINT, depth INT, fallback INT, {extra_schema}"
        )

    max_aggs = aliased_columns(**{name: f"max({name})" for name in _STATE})
    states = (
        map_blocks(_window_prefixes, "is_window INT, item STRING")
        .groupBy("key", "item")
        .agg(*max_aggs)
    )
    # Force a sort-merge join: Spark estimates the states' size from the texts and might broadcast them.
    state_keys = states.selectExpr("key AS suffix").hint("merge")
    failure_links = (
        map_blocks(_suffixes_in_last_windows, "suffix BIGINT")
        .join(state_keys, "suffix", "left_semi")
        .groupBy("key")
        .agg(*max_aggs[:_IS_WINDOW])
    )
    return states.unionByName(failure_links, allowMissingColumns=True)


def _window_prefixes(block: pa.RecordBatch, window: int) -> Iterator[dict]:
    ngrams = WordNgrams(block["text"])
    text_offsets = ngrams.words.first
    lengths = np.minimum(np.diff(text_offsets), window)
    last_start = text_offsets[1:] - lengths
    text_indices, starts = expand_ranges(text_offsets[:-1], last_start + 1)
    for depth in range(1, lengths.max() + 1):
        is_long_enough = lengths[text_indices] >= depth
        text_indices = text_indices[is_long_enough]
        starts = starts[is_long_enough]
        is_window = lengths[text_indices] == depth
        yield {
            "key": ngrams.keys(starts + depth, depth),
            "depth": np.full(len(starts), depth, np.int32),
            "fallback": np.int32(depth - 1) * (starts < last_start[text_indices]),
            "is_window": is_window.astype(np.int32),
            "item": block["item"].take(pa.array(text_indices, mask=~is_window)),
        }


def _suffixes_in_last_windows(block: pa.RecordBatch, window: int) -> Iterator[dict]:
    ngrams = WordNgrams(block["text"])
    lengths = np.minimum(np.diff(ngrams.words.first), window)
    for depth in range(2, lengths.max() + 1):
        stops = (ngrams.words.first[1:] - lengths + depth)[lengths >= depth]
        for suffix_length in range(1, depth):
            yield {
                "key": ngrams.keys(stops, depth),
                "depth": np.full(len(stops), depth, np.int32),
                "fallback": np.full(len(stops), suffix_length, np.int32),
                "suffix": ngrams.keys(stops, suffix_length),
            }
