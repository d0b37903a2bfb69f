"""Vectorized word splitting and shingling that operate directly on Arrow buffers."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartpulse.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    sliding_reduce,
)

SLICE_BYTES = 2**20

# Lookup tables that mark which bytes are part of a word.
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `SLICE_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, size in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // SLICE_BYTES)):
        yield slice(int(start), int(start + size))


def concat_utf8(texts: pa.Array, prefix: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Prefix each text and return the concatenated UTF-8 and its offsets. Nulls count as empty."""
    prefixed = pc.binary_join_element_wise(
        prefix, texts.cast(pa.binary()).fill_null(b""), b""
    )
    _, offsets, data = prefixed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(prefixed) + 1).astype(np.int64)
    return data.to_pybytes()[: offsets[-1]], offsets


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Return the strings between consecutive offsets as a zero-copy view of `data`."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


class Words(NamedTuple):
    """A batch's words as byte ranges of `data`. `offsets[i:i + 2]` bounds the words of text i."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.offsets, words, "right") - 1

    def strings(self) -> pa.StringArray:
        """Return the words as a string array."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        return split_at_offsets(self.data, boundaries).take(
            np.arange(1, len(boundaries), 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        sizes = self.ends - self.starts
        heads = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(heads + sizes.view(np.uint64) * 0x9E3779B97F4A7C15)

        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            chunks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - byte_offsets, 8)]
        )
        tail_hashes = mix64(tails ^ mix64(byte_offsets.view(np.uint64)))
        hashes[long_words] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes


def split_words(texts: pa.Array, word_bytes: bytes = NOT_WHITE_SPACE) -> Words:
    """Split texts into maximal runs of word bytes. By default, split on ASCII whitespace."""
    data, offsets = concat_utf8(texts, b" ")
    data += b" " * 8
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    return split_words(pc.utf8_lower(cleaned), ALPHANUMERIC)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words that starts at each position."""
    return sliding_reduce(hashes, width, lambda left, right: mix64(left) + right)


def shingles(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes in text order and the number of shingles per text."""
    sizes = np.maximum(word_counts - width + 1, 0)
    return (
        hash_ngrams(hashes, width)[
            concat_ranges(sizes_to_offsets(word_counts)[:-1], sizes)
        ],
        sizes,
    )


def to_sorted_sets(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split `values` into int64 lists of the given sizes, then sort and deduplicate each list."""
    values = values.astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return pa.ListArray.from_arrays(
        np.searchsorted(unique_indices, offsets).astype(np.int32),
        values[unique_indices],
    )
