"""Rank corpus documents for benchmark items with BM25, without building a document index.

A single Aho-Corasick automaton holds the terms of all items, each padded with spaces so that only
whole terms match. The first scan computes corpus statistics. The second scores the documents, and
each task emits only its top-k documents per item. Document text is never shuffled or persisted.

Scores are integers, so rankings do not depend on the order in which terms are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from duewatch import schemas
from duewatch.functions.expressions import aliased_columns
from duewatch.llm.batches import (
    NON_ALPHANUMERIC,
    block_slices,
    split_words,
    expand_ranges,
)
from duewatch.llm.columns import lower_ascii, regex_matches
from duewatch.operators.ordering import ascending, descending, top_n_per_group
from duewatch.sources.files import materialize_narrow

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Estimated memory in bytes, per term byte in the automaton and per (item, term) posting.
_TRIE_COST, _POSTING_COST = 70, 32
_MAX_POSTINGS_PER_BATCH = 4_000_000
# Number of most common terms scored by dense matrix multiplication, and items per matrix tile.
_COMMON_TERMS, _ITEMS_AT_ONCE = 256, 512


class Bm25Params(NamedTuple):
    """BM25 parameters: term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 8
    b_percent: int = 90


class _Lexicon(NamedTuple):
    """A term automaton and its postings. Term ids are assigned by descending item frequency.

    ``common`` is a boolean term-by-item matrix for the most common terms. The posting list of any
    other term ``t`` is ``items[first[t]:first[t + 1]]``.
    """

    automaton: ahocorasick.Automaton
    common: np.ndarray
    first: np.ndarray
    items: np.ndarray
    item_ids: pa.Array


class _CorpusStatistics(NamedTuple):
    """The number of documents with any term, their total length, and each item term's IDF weight."""

    documents: int
    length: int
    weights: np.ndarray


class _TermCounts(NamedTuple):
    """A block's text lengths and sparse (text, item term, frequency) entries, sorted by text."""

    lengths: np.ndarray
    texts: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    weighting: Bm25Params = Bm25Params(),
    lexicon_bytes: int = 400_000_000,
) -> DataFrame:
    """Return each item's ``top`` documents scoring above 0: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and non-ASCII characters in ``text``, with A to Z lowercased,
    and are deduplicated per item. Ties are broken by ascending ``doc_id``.

    Null and empty texts have no terms in either input, and an empty input yields no rows. Rows that
    share an ``item_id``, including null, form one item. Every row of ``docs`` is a document, so
    duplicates are ranked separately. Rows with a null ``doc_id`` count towards the corpus statistics
    but are not ranked. Other columns are ignored.

    The lexicon's size is estimated before it is broadcast. If it would exceed ``lexicon_bytes`` per
    worker (about half a million distinct terms by default), the items are split into groups that
    fit. Each group scans the corpus separately, which does not change the result.
    """
    terms_sql = f"explode(array_distinct({regex_matches(lower_ascii('text'), _TERM_PATTERN)})) AS term"
    postings = materialize_narrow(items.selectExpr("item_id", terms_sql).distinct())
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    candidate_dfs = (
        _top_k_per_partition(texts, group, top, weighting)
        for group in _split_items_to_fit(postings, lexicon_bytes)
    )
    sort_order = [*descending("score"), *ascending("doc_id")]
    ranked_df = top_n_per_group(
        reduce(DataFrame.union, candidate_dfs), ["item_id"], sort_order, top, "rank"
    )
    return ranked_df.select("item_id", "rank", "doc_id", "score")


def _split_items_to_fit(postings: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Recursively split items by hash bit until each group's lexicon fits or has a single item."""

    def split_group(group: DataFrame, bit: int) -> list[DataFrame]:
        term_counts_df = group.groupBy("term").agg(*aliased_columns(items="count(*)"))
        cost_sql = f"{_TRIE_COST} * (octet_length(term) + 1L) + {_POSTING_COST} * items"
        [estimated_bytes] = term_counts_df.selectExpr(
            f"coalesce(sum({cost_sql}), 0)"
        ).first()
        num_items = group.selectExpr("xxhash64(item_id)").distinct().count()
        if estimated_bytes + _COMMON_TERMS * num_items <= max_bytes or num_items == 1:
            return [group]
        halves = (
            group.filter(f"bit_get(xxhash64(item_id), {bit}) = {bit_value}")
            for bit_value in (0, 1)
        )
        return [subgroup for half in halves for subgroup in split_group(half, bit + 1)]

    return split_group(postings, 0)


def _top_k_per_partition(
    texts: DataFrame, postings: DataFrame, top: int, weighting: Bm25Params
) -> DataFrame:
    sc = texts.sparkSession.sparkContext
    lexicon_bc = sc.broadcast(_build_lexicon(postings.toArrow()))
    stats_bc = sc.broadcast(_compute_corpus_statistics(texts, lexicon_bc))
    output_schema = schemas.schema(
        postings.schema["item_id"], doc_id=schemas.LONG, score=schemas.LONG
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = _TopKAccumulator(len(lexicon_bc.value.item_ids), top)
        for block in _iter_blocks(batches):
            counts = _count_terms(block["text"], lexicon_bc.value)
            doc_ids = block["doc_id"].to_numpy()
            for start, scores in _score_block(
                counts, lexicon_bc.value, stats_bc.value, weighting
            ):
                top_k.offer(doc_ids[start : start + len(scores)], scores)
        item_indices, doc_ids, scores = top_k.settle()
        yield pa.record_batch(
            [lexicon_bc.value.item_ids.take(item_indices), doc_ids, scores],
            output_schema.names,
        )

    return texts.filter("doc_id IS NOT NULL").mapInArrow(rank_partition, output_schema)


def _build_lexicon(postings: pa.Table) -> _Lexicon:
    items, terms = (
        postings[name].combine_chunks().dictionary_encode(null_encoding="encode")
        for name in ("item_id", "term")
    )
    frequency_order = np.argsort(-np.bincount(terms.indices.to_numpy()))
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(terms.dictionary.take(frequency_order).to_pylist()):
        # Decode as Latin-1 so that the automaton sees one character per UTF-8 byte.
        automaton.add_word(f" {term} ".encode().decode("latin-1"), term_id)
    automaton.make_automaton()
    term_ids = np.argsort(frequency_order)[terms.indices.to_numpy()]
    item_indices = items.indices.to_numpy()
    common_matrix = np.zeros((_COMMON_TERMS, len(items.dictionary)), bool)
    is_common = term_ids < _COMMON_TERMS
    common_matrix[term_ids[is_common], item_indices[is_common]] = True
    term_ids = term_ids[~is_common]
    item_indices = item_indices[~is_common]
    offsets = np.append(
        0, np.cumsum(np.bincount(term_ids, minlength=len(frequency_order)))
    )
    return _Lexicon(
        automaton,
        common_matrix,
        offsets,
        item_indices[np.argsort(term_ids)],
        items.dictionary,
    )


def _compute_corpus_statistics(
    texts: DataFrame, lexicon_bc: Broadcast[_Lexicon]
) -> _CorpusStatistics:
    """Compute corpus statistics, collecting one row per term and two totals to the driver."""
    num_terms = len(lexicon_bc.value.automaton)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_terms + 2, np.int64)
        for block in _iter_blocks(batches):
            counts = _count_terms(block["text"], lexicon_bc.value)
            np.add.at(totals, counts.terms, 1)
            totals[num_terms:] += np.count_nonzero(counts.lengths), counts.lengths.sum()
        slots = np.flatnonzero(totals)
        yield pa.record_batch({"slot": slots, "total": totals[slots]})

    partial_counts_df = texts.select("text").mapInArrow(
        count_partition, "slot BIGINT, total BIGINT"
    )
    aggregated = (
        partial_counts_df.groupBy("slot")
        .agg(*aliased_columns(total="sum(total)"))
        .toArrow()
    )
    totals = np.zeros(num_terms + 2, np.int64)
    totals[aggregated["slot"].to_numpy()] = aggregated["total"].to_numpy()
    num_docs, total_length = totals[num_terms:].tolist()
    idf = np.floor(1000 * np.log((2 * num_docs + 2) / (2 * totals[:num_terms] + 1)))
    return _CorpusStatistics(num_docs, total_length, idf.astype(np.int64))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[block] for batch in batches for block in block_slices(batch["text"]))


def _count_terms(texts: pa.Array, lexicon: _Lexicon) -> _TermCounts:
    words = split_words(texts, NON_ALPHANUMERIC)
    num_terms = len(lexicon.automaton)
    matches = (
        lexicon.automaton.iter(" " + words.data.tobytes().decode("latin-1"))
        if num_terms
        else ()
    )
    end_offsets, term_ids = (
        np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
    )
    text_indices = np.searchsorted(words.offsets, end_offsets) - 1
    pair_keys, frequencies = np.unique(
        text_indices * num_terms + term_ids, return_counts=True
    )
    return _TermCounts(
        np.diff(words.first), *np.divmod(pair_keys, num_terms), frequencies
    )


def _score_block(
    counts: _TermCounts,
    lexicon: _Lexicon,
    stats: _CorpusStatistics,
    weighting: Bm25Params,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start index and text-by-item score matrix for each chunk of a block's texts."""
    if not len(counts.terms):
        return
    k1, b = weighting
    # Use Python integers because length * documents can overflow 64 bits.
    relative_lengths = (
        b * length * stats.documents // stats.length
        for length in counts.lengths.tolist()
    )
    length_norm = k1 * (100 - b + np.fromiter(relative_lengths, np.int64))
    saturated_tf = (
        10**9
        * counts.frequencies
        // (1000 * counts.frequencies + length_norm[counts.texts])
    )
    term_scores = stats.weights[counts.terms] * saturated_tf

    num_items = len(lexicon.item_ids)
    num_texts = len(counts.lengths)
    cost_per_text = num_items + np.bincount(
        counts.texts, np.diff(lexicon.first)[counts.terms], num_texts
    )
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(cost_per_text) // _MAX_POSTINGS_PER_BATCH)) + 1
    )
    for start, stop in pairwise([0, *split_points.tolist(), num_texts]):
        chunk = slice(*np.searchsorted(counts.texts, [start, stop]))
        text_indices = counts.texts[chunk] - start
        term_ids = counts.terms[chunk]
        chunk_scores = term_scores[chunk]
        # Each term score is below 2**36, so sums over the common terms are exact in float64.
        common_scores = np.zeros((stop - start, _COMMON_TERMS))
        is_common = term_ids < _COMMON_TERMS
        common_scores[text_indices[is_common], term_ids[is_common]] = chunk_scores[
            is_common
        ]
        scores = np.empty((stop - start, num_items), np.int64)
        for tile_start in range(0, num_items, _ITEMS_AT_ONCE):
            tile = slice(tile_start, tile_start + _ITEMS_AT_ONCE)
            scores[:, tile] = common_scores @ lexicon.common[:, tile].astype(float)
        pair_idx, posting_idx = expand_ranges(
            lexicon.first[term_ids], lexicon.first[term_ids + 1]
        )
        np.add.at(
            scores.reshape(-1),
            (text_indices * num_items)[pair_idx] + lexicon.items[posting_idx],
            chunk_scores[pair_idx],
        )
        yield start, scores


class _TopKAccumulator:
    """Track the top-k documents per item, using memory independent of the number of documents."""

    def __init__(self, items: int, top: int) -> None:
        self._top = top
        self._least_score = np.ones(items, np.int64)
        self._entries = [np.empty((3, 0), np.int64)]
        self._unsettled = 0

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_indices, item_indices = np.nonzero(scores >= self._least_score)
        if len(doc_indices):
            self._entries.append(
                np.stack(
                    [
                        item_indices,
                        doc_ids[doc_indices],
                        scores[doc_indices, item_indices],
                    ]
                )
            )
            self._unsettled += len(doc_indices)
        if self._unsettled > self._top * len(self._least_score):
            self.settle()

    def settle(self) -> np.ndarray:
        """Prune to the top k per item and return the remaining item indices, doc ids and scores."""
        entries = np.concatenate(self._entries, axis=1)
        entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        full_items, _, kth_scores = entries[:, ranks == self._top - 1]
        self._least_score[full_items] = kth_scores
        self._entries, self._unsettled = [entries[:, ranks < self._top]], 0
        return self._entries[0]
