"""Detect benchmark contamination in a corpus with a single Aho-Corasick automaton.

Both sides are normalised to alphanumeric words with ASCII letters lowercased, so matching ignores
case, punctuation and spacing. Each text is scanned once, in the task that reads it, regardless of
the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duewatch.functions.expressions import quoted
from duewatch.llm.batches import TokenizedBlock, factorize_hashes, make_text_udf
from duewatch.llm.columns import pack_passthrough_columns, unpack_with_results
from duewatch.llm.spans import SPANS_TYPE
from duewatch.llm.word_automaton import WordAutomaton, WordNgrams

_SCAN_RESULT_TYPE = (
    f"STRUCT<n_words: BIGINT, n_hit: BIGINT, spans: {SPANS_TYPE}, items: ARRAY<STRING>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
) -> DataFrame:
    """Add columns describing the overlap between each row's ``text`` and the benchmark.

    A match is ``window`` consecutive words from one of an item's ``fields`` (such as question and
    answer), or the whole field if it is shorter. ``n_words`` is the text's word count, and ``n_hit``
    the number of words covered by a match. ``spans`` locates the matches in the original text, and
    ``items`` lists the matching ``item_id`` values as sorted strings. Existing columns with these
    names are replaced.

    Null and empty texts have no words, on either side. An item with a null id still matches but is
    not listed. Duplicate items count once, and duplicate documents are preserved.
    """
    text_expr = f"explode(array({', '.join(map(quoted, fields))})) AS text"
    automaton = WordAutomaton.build(
        benchmark.selectExpr("string(item_id) AS item", text_expr), window
    )
    scan_udf = make_text_udf(
        lambda block: _scan_block(block, automaton), _SCAN_RESULT_TYPE
    )
    scanned = pack_passthrough_columns(docs, "text").select(
        "aside", scan_udf("text").alias("scan")
    )
    return unpack_with_results(
        scanned.select("aside", "scan.*"), "n_words", "n_hit", "spans", "items"
    )


def _scan_block(texts: pa.Array, automaton: WordAutomaton) -> pa.Array:
    ngrams = WordNgrams(texts)
    text_indices = ngrams.words.owners()
    stops, lengths = automaton.occurrences(ngrams)

    keys, key_indices = factorize_hashes(ngrams.keys(stops, lengths))
    items_by_key = automaton.items(keys)
    items_by_text: list[set[str]] = [set() for _ in range(len(texts))]
    for text_idx, key_idx in set(
        zip(text_indices[stops - 1].tolist(), key_indices.tolist(), strict=True)
    ):
        items_by_text[text_idx].update(items_by_key[key_idx])

    # Merge overlapping matches. With first and last word indices sorted independently, a span
    # ends wherever the next first word comes after the current last word.
    first = np.sort(stops - lengths)
    last = np.sort(stops - 1)
    is_span_start = first > np.append(-1, last[:-1])
    first = first[is_span_start]
    last = last[np.roll(is_span_start, -1)]
    columns = {
        "n_words": np.diff(ngrams.words.first),
        "n_hit": np.bincount(text_indices[first], last - first + 1, len(texts)).astype(
            np.int64
        ),
        "spans": _to_code_point_spans(ngrams.words, text_indices[first], first, last),
        "items": pa.array(map(sorted, items_by_text), pa.list_(pa.string())),
    }
    return pa.record_batch(columns).to_struct_array()


def _to_code_point_spans(
    words: TokenizedBlock, text_indices: np.ndarray, first: np.ndarray, last: np.ndarray
) -> pa.Array:
    """Convert inclusive word ranges to a list of code point spans for each text."""
    continuation_offsets = np.flatnonzero((words.data & 0xC0) == 0x80)
    starts, stops, text_starts = (
        offsets - np.searchsorted(continuation_offsets, offsets)
        for offsets in (
            words.starts[first],
            words.stops[last],
            words.offsets[text_indices],
        )
    )
    bounds = [pa.array(bound - text_starts, pa.int32()) for bound in (starts, stops)]
    kinds = pa.repeat("benchmark", len(text_indices))
    spans = pa.StructArray.from_arrays([*bounds, kinds], ["start", "stop", "kind"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, range(len(words.offsets))), spans
    )
