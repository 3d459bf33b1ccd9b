"""Vectorized word splitting, word windows and hashing for batches of texts.

A word is a run of characters other than ASCII whitespace. Ragged arrays are stored as one flat
array and its *offsets*: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Intermediate arrays for a slice of this size take a few dozen megabytes.
SLICE_BYTES = 1 << 20

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of ``utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``size`` bytes, keeping each text whole."""
    return slice_by_offsets(utf8_buffers(texts)[1], size)


def slice_by_offsets(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Group whole segments into one or more slices of about ``size`` elements.

    Each segment counts as its length plus an overhead of 64 elements.
    """
    starts = offsets[:-1] + 64 * np.arange(len(offsets) - 1)
    # Size the slices evenly to avoid a small final slice.
    total = int(starts.max(initial=0)) + 1
    slice_ids = starts * (total // size + (total % size > size // 8)) // total
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(starts)]
    return map(slice, boundaries, boundaries[1:])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a flat array."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def count_flags(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true flags in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def stable_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort rows of non-negative integers below ``2**63 / rows``.

    NumPy's integer sort is many times faster than its argsort. Each pass therefore packs as many
    columns as fit into one sort key, with the row index in the low bits, last columns first.
    """
    row_indices = np.arange(len(columns[0]))
    index_bits = len(row_indices).bit_length()
    pending = [(column, int(column.max(initial=0)).bit_length()) for column in columns]
    if index_bits + max(bits for _, bits in pending) > 63:
        raise OverflowError(
            "the values are too large to be sorted with their row numbers"
        )
    order = row_indices
    while pending:
        keys = np.zeros_like(row_indices)
        used_bits = index_bits
        while pending and used_bits + pending[-1][1] <= 63:
            column, bits = pending.pop()
            keys |= np.left_shift(column, used_bits, dtype=np.int64)
            used_bits += bits
        keys = keys[order] | row_indices
        keys.sort()
        order = order[keys & (1 << index_bits) - 1]
    return order


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct rows as columns, and each input row's index among them."""
    order = stable_argsort(columns)
    sorted_columns = [column[order] for column in columns]
    run_starts = run_offsets(*sorted_columns)[:-1]
    increments = np.zeros_like(order)
    increments[run_starts[1:]] = 1
    inverse = np.empty_like(order)
    inverse[order] = increments.cumsum()
    del order, increments
    return np.stack([column[run_starts] for column in sorted_columns]), inverse


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values that mixes all bits."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * ODD_MULTIPLIER

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, extra_chunks)
    positions = np.repeat(starts[long_spans], extra_chunks) + 8 * chunk_indices
    sizes = np.minimum(np.repeat(ends[long_spans], extra_chunks) - positions, 8)
    chunk_hashes = (
        mix64(uint64_view[positions] & LOW_BYTE_MASKS[sizes])
        + chunk_indices.astype(np.uint64) * ODD_MULTIPLIER
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunk_hashes), counts_to_offsets(extra_chunks)[:-1]
    )
    return mix64(hashes)


class WordSpans:
    """The words of a batch of non-null texts, as byte spans of ``data``."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = utf8_buffers(texts)
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != 0x20) & (
            (self.data < 0x09) | (self.data > 0x0D)
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[self.text_offsets] = True
        self.in_word = is_word_byte[1:-1]
        self.starts = np.flatnonzero(next_in_word & is_boundary)
        self.ends = np.flatnonzero(prev_in_word & is_boundary)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        return strings(
            self.data.compress(self.in_word), counts_to_offsets(self.ends - self.starts)
        )

    def windows(self, width: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each text's first ``counts`` windows.

        A window has ``width`` words, but is truncated at the end of its text.
        """
        padding = (width - 1) * np.arange(len(self.counts) + 1)
        padded = np.zeros(len(self.starts) + padding[-1] + width, np.uint64)
        padded_offsets = (self.offsets + padding)[:-1]
        padded[concat_ranges(padded_offsets, self.counts)] = self.hashes()
        hashes = padded[:-width].copy()
        for step in range(1, width):
            hashes *= ODD_MULTIPLIER
            hashes += padded[step : step - width]
        return concat_ranges(self.offsets[:-1], counts), mix64(
            hashes[concat_ranges(padded_offsets, counts)]
        )
