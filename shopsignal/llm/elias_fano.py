"""A trie of integer sequences with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

All data is read in place from flat arrays, so a memory-mapped trie can be queried directly.
"""

from collections.abc import Mapping, Sequence

import numpy as np

from shopsignal.llm.text import run_offsets

# Values per page. Each page's first value is stored uncompressed so decoding can start there.
PAGE_SIZE = 512


class EliasFano:
    """Sorted non-negative integers, encoded in about ``2 + log2(mean gap)`` bits each.

    The low bits of each value are stored verbatim and the high bits as unary-coded gaps. The array
    layout is: count, number of low bits, first value of each page, low bits, high bits.
    """

    def __init__(self, encoded: np.ndarray):
        self.count, self.low_bits = encoded[:2].tolist()
        self.skips = encoded[2 : 2 - (-self.count // PAGE_SIZE)]
        body = encoded[2 + len(self.skips) :].view(np.uint8)
        low_bytes = -(-self.count * self.low_bits // 8)
        self._lows = np.ndarray(low_bytes + 1, "<i8", body, strides=(1,))
        self._highs = body[low_bytes:]
        self._pages, self._values = range(0), encoded[:0]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty array of sorted values."""
        values = values.astype(np.int64)
        low_bits = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 56)
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_bits, bitorder="little")
        set_bit_indices = (values >> low_bits) + np.arange(len(values))
        highs = np.zeros(set_bit_indices[-1] + 1, bool)
        highs[set_bit_indices] = True
        body = np.concatenate(
            [np.packbits(bits, bitorder="little") for bits in (lows, highs)]
        )
        body = np.pad(body, (0, 16 - len(body) % 8)).view(np.int64)
        return np.concatenate([[len(values), low_bits], values[::PAGE_SIZE], body])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        start, values = self._decode(
            indices.min() // PAGE_SIZE, indices.max() // PAGE_SIZE
        )
        return values[indices - start]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and value of the first entry >= each target, or the last if none is."""
        first, last = np.searchsorted(self.skips, [targets.min(), targets.max()])
        start, values = self._decode(max(first - 1, 0), min(last, len(self.skips) - 1))
        indices = np.minimum(np.searchsorted(values, targets), len(values) - 1)
        return start + indices, values[indices]

    def _decode(self, first_page: int, last_page: int) -> tuple[int, np.ndarray]:
        """Decode only the pages that a batch of lookups spans, caching them for the next batch."""
        if first_page not in self._pages:
            self._pages, self._values = range(first_page, first_page), self._values[:0]
        if last_page >= self._pages.stop:
            self._values = np.append(
                self._values, self._read(self._pages.stop, last_page + 1)
            )
            self._pages = range(self._pages.start, last_page + 1)
        return self._pages.start * PAGE_SIZE, self._values

    def _read(self, first_page: int, stop_page: int) -> np.ndarray:
        indices = np.arange(
            first_page * PAGE_SIZE, min(stop_page * PAGE_SIZE, self.count)
        )
        begin = self._high_bit(first_page)
        end = self._high_bit(stop_page)
        bits = np.unpackbits(
            self._highs[begin // 8 : end // 8 + 1], bitorder="little"
        ).view(bool)
        highs = np.flatnonzero(bits[begin % 8 :])[: len(indices)] + begin - indices
        bit_offsets = indices * self.low_bits
        lows = (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self.low_bits) - 1
        )
        return highs << self.low_bits | lows

    def _high_bit(self, page: int) -> int:
        if page == len(self.skips):
            return 8 * len(self._highs)
        return (self.skips[page] >> self.low_bits) + page * PAGE_SIZE


def build_trie(columns: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    """Build the trie levels from sorted, distinct rows. A node's id is its rank within its level.

    Each level stores the child range of every parent node and the children's labels. Labels are
    offset by the last value of the previous range, which keeps the whole level sorted.
    """
    levels = {}
    parent_offsets = np.array([0, len(columns[0])])
    for depth, column in enumerate(columns):
        node_offsets = run_offsets(*columns[: depth + 1])
        pointers = np.searchsorted(node_offsets, parent_offsets)
        labels = np.append(0, column[node_offsets[:-1]] + 1)
        bases = np.cumsum(labels[pointers[:-1]])
        labels[1:] += np.repeat(bases, np.diff(pointers))
        levels[f"pointers{depth}"] = EliasFano.encode(pointers)
        levels[f"labels{depth}"] = EliasFano.encode(labels)
        parent_offsets = node_offsets
    return levels


def walk_trie(
    levels: Mapping[str, np.ndarray], columns: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return each row's node id at each level, or -1 if there is no match.

    Adjacent rows with a common prefix share lookups, so sorted input is faster.
    """
    level_nodes = [np.zeros(len(columns[0]), np.int64)]
    for depth, column in enumerate(columns):
        offsets = run_offsets(level_nodes[-1], column)
        nodes = level_nodes[-1][offsets[:-1]]
        active = np.flatnonzero(nodes >= 0)
        if len(active):
            pointers = EliasFano(levels[f"pointers{depth}"])
            labels = EliasFano(levels[f"labels{depth}"])
            first, stop = pointers.take(nodes[active] + np.array([[0], [1]]))
            targets = labels.take(first) + column[offsets[active]] + 1
            indices, values = labels.successor(targets)
            nodes[active] = indices * ((values == targets) & (indices <= stop)) - 1
        level_nodes.append(np.repeat(nodes, np.diff(offsets)))
    return level_nodes[1:]
