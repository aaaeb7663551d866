"""Vectorised tokenization and hashing of Arrow text batches, with no per-word Python loop."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

WHITESPACE = string.whitespace
NON_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Intermediate arrays are about 30 times the size of the input text, so this bounds worker memory.
_BLOCK_BYTES = 2_000_000
_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class TokenizedBlock(NamedTuple):
    """The words in a block of texts, stored as byte ranges into one concatenated buffer.

    In ``data``, ASCII letters are lowercased, separators become spaces, and each text ends in a space.
    Text ``t`` starts at ``offsets[t]`` and contains words ``first[t]`` up to ``first[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    first: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def packed(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack each range of up to eight bytes of ``data`` into a uint64."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[lengths]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return combine(self.packed(starts, np.minimum(lengths, 8)), lengths)

        lengths = self.stops - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        tail_starts = np.cumsum(tail_counts) - tail_counts
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * (
            np.arange(len(word_idx)) - np.repeat(tail_starts, tail_counts) + 1
        )
        tail_hashes = mix64(
            hash_chunks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            )
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, tail_starts)
        return hashes


def split_words(texts: pa.Array, separators: str = WHITESPACE) -> TokenizedBlock:
    """Tokenize texts on ASCII separators, treating nulls as empty strings."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int32, len(terminated) + 1)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    normalised = (
        terminated.buffers()[2][: offsets[-1]].to_pybytes().translate(translation_table)
    )
    data = np.frombuffer(normalised, np.uint8)
    bounds = np.flatnonzero(np.diff(data != _SPACE_BYTE, prepend=False))
    return TokenizedBlock(
        data, offsets, bounds[0::2], bounds[1::2], np.searchsorted(bounds, offsets) // 2
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with the next 64-bit value in its sequence."""
    combined = mix64(hashes)
    combined += next_values.view(np.uint64)
    return combined


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and each input's index into them.

    A value sort is much faster than an argsort, so the indices are packed into the low bits.
    A stable sort, which is linear on nearly sorted input, then corrects the order for those bits.
    """
    index_mask = hashes.dtype.type(2 ** len(hashes).bit_length() - 1)
    sort_keys = hashes & ~index_mask | np.arange(len(hashes), dtype=hashes.dtype)
    sort_keys.sort()
    order = (sort_keys & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = _differs_from_previous(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[_differs_from_previous(sorted_values)]


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and values."""
    sizes = stops - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + np.repeat(
        stops - np.cumsum(sizes), sizes
    )


def block_slices(texts: pa.Array, block_bytes: int = _BLOCK_BYTES) -> Iterator[slice]:
    """Slice a batch into even blocks of about ``block_bytes``. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    total_bytes = end_offsets[-1] if len(end_offsets) else 0
    target_offsets = np.linspace(0, total_bytes, -(-total_bytes // block_bytes) + 1)
    split_points = sorted_unique(
        np.searchsorted(end_offsets, target_offsets, side="right")
    )
    return (slice(start, stop) for start, stop in pairwise(split_points.tolist()))


def make_text_udf(
    process_block: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    block_bytes: int = _BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``process_block`` to each batch of texts, block by block."""

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        blocks = block_slices(texts, block_bytes)
        return pa.concat_arrays([process_block(texts[block]) for block in blocks])

    return process_batch


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs
