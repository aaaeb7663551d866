"""Restore words obfuscated by leetspeak, spacing or repetition, as in ``1 d i 0 o o t``.

Obfuscation is modelled as a noisy channel. Each suspicious span is expanded into a lattice of
candidate characters, and Viterbi decoding finds the most likely path under the channel model and
a character language model trained on the corpus. The unchanged span is scored like any other
candidate, so ``mp3`` stays ``mp3`` in a corpus that contains it.

The same language model detects suspicious spans: it scores every gap and repeated letter in a
block at once, and only spans that are improbable or contain a look-alike character are decoded.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from duewatch.llm.batches import (
    NON_ALPHANUMERIC,
    TokenizedBlock,
    block_slices,
    split_words,
)

# Maps look-alike digits and symbols to the letters they can replace.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
# Channel log probabilities (natural log), in order: a letter is replaced by a look-alike, a
# look-alike is punctuation inside a word, a letter is repeated, separators are inserted between
# single characters, and separators are inserted between longer fragments of a word.
_DISGUISED = -2.0
_PUNCTUATION = -5.0
_DRAWN_OUT = -2.0
_SPACED = -0.5
_SPLIT = -7.0
# A doubled letter is suspicious if the model's log probability of the second one is below this.
_LOW_LOG_PROB_THRESHOLD = -5.0

_NGRAM_ORDER = 4
# The model's vocabulary: a word boundary, a to z, any digit, and any other letter.
_BOUNDARY = 0
_DIGIT = 27
_OTHER = 28
_SYMBOLS = 29
_NUM_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)
_BYTE_TO_SYMBOL = bytes(
    (
        _OTHER
        if code > 127
        else (
            _DIGIT
            if chr(code).isdigit()
            else string.ascii_lowercase.find(chr(code)) + 1
        )
    )
    for code in range(256)
)
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Placeholder for a zero-width character, which may separate two words or appear inside one.
_INVISIBLE_MARKER = "\x7f"
_SEPARATORS = "".join(
    char
    for char in NON_ALPHANUMERIC
    if char not in (*CHAR_SUBSTITUTIONS, _INVISIBLE_MARKER)
)
_IS_SUBSTITUTE_CHAR = bytes(chr(code) in CHAR_SUBSTITUTIONS for code in range(256))
# Matches non-ASCII symbols, and look-alikes in positions where they must be punctuation or decoration.
_PLAIN_PUNCTUATION = r"[^\pL\pM\pN\x00-\x7F]|[!|+]+(?:[\s.,;:?]|$)|[@$]{3,}(?:\s|$)"

_LatticeStep = list[tuple[bytes, float]]


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram language model with Witten-Bell smoothing, stored as log probabilities."""

    log_chances: np.ndarray

    @classmethod
    def train(cls, docs: DataFrame) -> CharacterModel:
        """Fit the model on character n-gram counts from ``text``. An empty corpus gives a uniform model.

        The count table has under a million cells for any corpus, so it is safe to collect to the driver.
        """

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(_SYMBOLS**_NGRAM_ORDER, np.int64)
            for batch in batches:
                for block in block_slices(batch["text"]):
                    counts += np.bincount(
                        _extract_ngrams(batch["text"][block]), minlength=len(counts)
                    )
            observed = np.flatnonzero(counts)
            yield pa.record_batch({"ngram": observed, "times": counts[observed]})

        partial_counts = docs.select("text").mapInArrow(
            count_ngrams, "ngram BIGINT, times BIGINT"
        )
        ngrams, totals = partial_counts.groupBy("ngram").sum("times").toArrow().columns
        counts = np.zeros(_SYMBOLS**_NGRAM_ORDER)
        counts[ngrams.to_numpy()] = totals.to_numpy()
        return cls(
            np.log(_smooth_counts(counts.reshape([_SYMBOLS] * _NGRAM_ORDER)))
            .astype(np.float32)
            .ravel()
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the texts deobfuscated and lowercased, with punctuation replaced by spaces."""
        marked = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"\p{Cf}", _INVISIBLE_MARKER
        )
        words = split_words(
            pc.replace_substring_regex(marked, _PLAIN_PUNCTUATION, " "), _SEPARATORS
        )
        data, (starts, stops) = words.data.tobytes(), self._suspicious_stretches(words)
        spans = [data[start:stop] for start, stop in zip(starts, stops, strict=True)]
        decoded = {span: self._decode(span) for span in set(spans)}
        replacements = [decoded[span] for span in spans]
        segments = zip(
            [0, *stops], [*starts, len(data)], [*replacements, b""], strict=True
        )
        restored = b"".join(
            data[start:stop] + replacement for start, stop, replacement in segments
        )
        offset_shifts = np.cumsum([0, *map(len, replacements)]) - np.cumsum(
            [0, *map(len, spans)]
        )
        offsets = (
            words.offsets + offset_shifts[np.searchsorted(stops, words.offsets)]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(restored)]
        return pc.ascii_trim(
            pa.Array.from_buffers(pa.string(), len(texts), buffers), " "
        )

    def _suspicious_stretches(
        self, words: TokenizedBlock
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop byte offsets of the spans to decode.

        Spans cover suspicious words and adjacent words that may need merging. A word is suspicious
        if it has a look-alike next to a letter, a zero-width character, or an improbable repeat.
        """
        lead_bytes = words.data.tobytes().translate(None, _UTF8_CONTINUATION_BYTES)
        chars = np.frombuffer(lead_bytes, np.uint8)
        symbols = np.frombuffer(lead_bytes.translate(_BYTE_TO_SYMBOL), np.uint8)
        ngrams = _symbols_to_ngrams(symbols)
        is_letter = (symbols != _BOUNDARY) & (symbols != _DIGIT)
        starts, stops = (
            np.flatnonzero(np.diff(chars != ord(" "), prepend=False))
            .reshape(-1, 2)
            .T.copy()
        )

        lookalikes = np.flatnonzero(
            np.frombuffer(lead_bytes.translate(_IS_SUBSTITUTE_CHAR), bool)
        )
        repeats = np.flatnonzero(
            (symbols == np.roll(symbols, 1)) & is_letter & (symbols != _OTHER)
        )
        is_elongated = (self.log_chances[ngrams[repeats]] < _LOW_LOG_PROB_THRESHOLD) | (
            np.diff(repeats, prepend=-2) == 1
        )
        invisible = np.flatnonzero(chars == ord(_INVISIBLE_MARKER))
        flagged = [
            lookalikes[is_letter[lookalikes - 1] | is_letter[lookalikes + 1]],
            repeats[is_elongated],
            invisible,
        ]
        is_suspicious = np.zeros(len(starts), bool)
        is_suspicious[np.searchsorted(stops, np.concatenate(flagged), side="right")] = (
            True
        )

        def gaps_between(word_mask: np.ndarray) -> np.ndarray:
            gap_mask = word_mask & np.roll(word_mask, -1)
            gap_mask[words.first[words.first > 0] - 1] = False
            return gap_mask

        def adjacent_to(gap_mask: np.ndarray) -> np.ndarray:
            return np.roll(gap_mask, 1) | np.roll(gap_mask, -1)

        is_spaced = gaps_between(stops - starts == 1)
        can_merge = gaps_between(is_suspicious | is_letter[starts])
        merge_gain = self._relief(symbols, ngrams, stops, np.roll(starts, -1))
        # A word may be split into three fragments, no two of which are likely without the third.
        is_split = can_merge & (merge_gain > -_SPLIT)
        joins_next = (
            is_spaced & adjacent_to(is_spaced)
            | is_split
            | can_merge & adjacent_to(is_split)
        )
        joins_previous = np.roll(joins_next, 1)
        is_suspicious |= joins_next | joins_previous
        return (
            words.starts[is_suspicious & ~joins_previous],
            words.stops[is_suspicious & ~joins_next],
        )

    def _relief(
        self,
        symbols: np.ndarray,
        ngrams: np.ndarray,
        gap_starts: np.ndarray,
        gap_stops: np.ndarray,
    ) -> np.ndarray:
        """Return the gain in log probability from removing each gap between words."""
        gain = -self.log_chances[ngrams[gap_starts]]
        merged_ngrams = ngrams[gap_starts - 1]
        in_word = np.ones(len(gap_starts), bool)
        for offset in range(_NGRAM_ORDER - 1):
            next_symbols = symbols.take(gap_stops + offset, mode="clip")
            merged_ngrams = merged_ngrams % _NUM_CONTEXTS * _SYMBOLS + next_symbols
            delta = (
                self.log_chances[merged_ngrams]
                - self.log_chances[ngrams.take(gap_stops + offset, mode="clip")]
            )
            gain += in_word * np.where(next_symbols == _BOUNDARY, delta.clip(0), delta)
            in_word &= next_symbols != _BOUNDARY
        return gain

    def _decode(self, span: bytes) -> bytes:
        """Viterbi-decode a span's lattice, using the last three symbols as the state."""
        log_probs = memoryview(self.log_chances)
        paths: dict[int, tuple[float, tuple]] = {_BOUNDARY: (0.0, ())}
        for step in (*_build_lattice(span.decode()), [(b" ", 0.0)]):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for candidate, channel_log_prob in step:
                symbols = candidate.translate(_BYTE_TO_SYMBOL, _UTF8_CONTINUATION_BYTES)
                for state, (score, backpointer) in paths.items():
                    score += channel_log_prob
                    for symbol in symbols:
                        ngram = state * _SYMBOLS + symbol
                        score += log_probs[ngram] if ngram else 0.0
                        state = ngram % _NUM_CONTEXTS if symbol else _BOUNDARY
                    if state not in next_paths or score > next_paths[state][0]:
                        next_paths[state] = score, (backpointer, candidate)
            paths = next_paths
        best_path, backpointer = [], paths[_BOUNDARY][1]
        while backpointer:
            backpointer, candidate = backpointer
            best_path.append(candidate)
        return b"".join(reversed(best_path)).strip()


def _extract_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the n-gram ending at each character and word end. Context resets at word boundaries."""
    data = split_words(texts, NON_ALPHANUMERIC).data.tobytes()
    return _symbols_to_ngrams(
        np.frombuffer(
            data.translate(_BYTE_TO_SYMBOL, _UTF8_CONTINUATION_BYTES), np.uint8
        )
    )


def _symbols_to_ngrams(symbols: np.ndarray) -> np.ndarray:
    multipliers = (symbols != _BOUNDARY) * np.uint8(_SYMBOLS)
    ngrams = symbols.astype(np.int32)
    for _ in range(1, _NGRAM_ORDER):
        ngrams[1:] = ngrams[:-1] * multipliers[:-1] + symbols[1:]
    return ngrams


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return probabilities of the last axis given the others, interpolated with shorter contexts."""
    # A run of separators counts as one boundary, so ignore a boundary that follows another.
    counts[(_BOUNDARY,) * _NGRAM_ORDER] = 0
    probs = np.array(1 / _SYMBOLS)
    for num_dropped_axes in reversed(range(_NGRAM_ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(num_dropped_axes)))
        num_distinct = np.maximum(
            np.count_nonzero(marginal_counts, axis=-1, keepdims=True), 1
        )
        probs = (marginal_counts + num_distinct * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + num_distinct
        )
    return probs


def _build_lattice(span: str) -> Iterator[_LatticeStep]:
    """Yield the candidates and their channel log probabilities for each run of identical characters."""
    gap_log_probs = (
        _SPACED if len(left + right) == 2 else _SPLIT
        for left, right in pairwise(span.split())
    )
    for char, run in groupby(span):
        observed = "".join(run)
        if char in (" ", _INVISIBLE_MARKER):
            candidates = {" ": 0.0, "": next(gap_log_probs) if char == " " else 0.0}
        else:
            candidates = (
                {observed: 0.0} if char not in NON_ALPHANUMERIC else {" ": _PUNCTUATION}
            )
            for letter in CHAR_SUBSTITUTIONS.get(char, char if char.isalpha() else ""):
                for length in range(1, min(len(observed), 2) + 1):
                    log_prob = _DISGUISED * (letter != char) + _DRAWN_OUT * (
                        length < len(observed)
                    )
                    candidates[letter * length] = log_prob
        yield [
            (candidate.encode(), log_prob) for candidate, log_prob in candidates.items()
        ]
