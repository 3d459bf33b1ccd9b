"""A wavelet matrix (Claude and Navarro, 2012) over compressed bit-planes.

The sequence is stored as one plane per bit of its symbols. After each plane the symbols are stably
partitioned by that bit, zeros first, so *rank* maps a position to the next plane and *select* maps
it back. Reading, counting or locating symbols therefore needs only a few pages of each plane.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import zstandard

from shopsignal.llm.text import counts_to_offsets

PAGE_BITS = 1 << 16


class BitPlane:
    """A bit vector in separately compressed pages, with the count of ones before each page."""

    def __init__(self, pages: np.ndarray, directory: np.ndarray, length: int):
        self._pages, self.length = pages, length
        self._offsets, ones = directory.reshape(2, -1)
        self._before = (
            np.minimum(PAGE_BITS * np.arange(len(ones)), length) - ones,
            ones,
        )
        self.zeros = int(self._before[0][-1])

    @staticmethod
    def encode(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the compressed pages and their directory. The last page is never full."""
        packed = np.packbits(bits)
        page_bytes = PAGE_BITS // 8
        raw = [
            packed[start : start + page_bytes]
            for start in range(0, len(bits) // 8 + 1, page_bytes)
        ]
        pages = list(map(zstandard.ZstdCompressor(level=1).compress, raw))
        sizes = list(map(len, pages))
        ones = [int(np.bitwise_count(page).sum()) for page in raw]
        directory = np.concatenate([counts_to_offsets(sizes), counts_to_offsets(ones)])
        return np.frombuffer(b"".join(pages), np.uint8), directory

    def bits(self) -> np.ndarray:
        return np.concatenate(list(map(self._page, range(len(self._offsets) - 1))))[
            : self.length
        ]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        ranks = self._before[1][positions // PAGE_BITS]
        for page, in_page in _iter_page_masks(positions // PAGE_BITS):
            ones = np.flatnonzero(self._page(page))
            ranks[in_page] += np.searchsorted(ones, positions[in_page] % PAGE_BITS)
        return ranks

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        page_ranks = self._before[bit]
        positions = np.empty_like(ranks)
        for page, in_page in _iter_page_masks(
            np.searchsorted(page_ranks, ranks, "right") - 1
        ):
            matches = np.flatnonzero(self._page(page) == bit)
            positions[in_page] = (
                page * PAGE_BITS + matches[ranks[in_page] - page_ranks[page]]
            )
        return positions

    def _page(self, page: int) -> np.ndarray:
        raw = zstandard.decompress(
            self._pages[self._offsets[page] : self._offsets[page + 1]]
        )
        return np.unpackbits(np.frombuffer(raw, np.uint8)).view(bool)


class WaveletMatrix:
    """A wavelet matrix with symbols coded by frequency rank, for fewer planes and sparser upper ones."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self.alphabet = arrays["alphabet"]
        self.length = int(arrays["length"][0])
        self._planes = [
            (
                bit,
                BitPlane(arrays[f"pages{bit}"], arrays[f"directory{bit}"], self.length),
            )
            for bit in _bit_positions(self.alphabet)
        ]

    @staticmethod
    def encode(symbols: np.ndarray) -> dict[str, np.ndarray]:
        counts = np.bincount(symbols)
        by_frequency = np.argsort(-counts, kind="stable")
        alphabet = by_frequency[: np.count_nonzero(counts)].astype(np.int32)
        codes = np.argsort(by_frequency).astype(np.min_scalar_type(len(alphabet)))[
            symbols
        ]
        arrays = {"alphabet": alphabet, "length": np.array([len(symbols)])}
        for bit in _bit_positions(alphabet):
            is_set = codes & 1 << bit != 0
            arrays[f"pages{bit}"], arrays[f"directory{bit}"] = BitPlane.encode(is_set)
            codes = np.concatenate([codes.compress(~is_set), codes.compress(is_set)])
        return arrays

    def symbols(self) -> np.ndarray:
        """Decode the whole sequence by inverting each plane's permutation."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for bit, plane in reversed(self._planes):
            is_set = plane.bits()
            partitioned = codes
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~is_set)] = partitioned[: plane.zeros]
            codes[np.flatnonzero(is_set)] = partitioned[plane.zeros :] | 1 << bit
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        codes = np.zeros_like(positions)
        for bit, plane in self._planes:
            ranks, next_ranks = plane.rank(np.stack([positions, positions + 1]))
            codes |= next_ranks - ranks << bit
            positions = np.where(
                next_ranks > ranks, plane.zeros + ranks, positions - ranks
            )
        return self.alphabet[codes]

    def count(self, symbol: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a symbol in ``[start, stop)``."""
        return len(
            self._descend(symbol, start, self.length if stop is None else stop)[1]
        )

    def locate(self, symbol: int) -> np.ndarray:
        """Return all positions of a symbol in ascending order."""
        code, leaf_range = self._descend(symbol, 0, self.length)
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for bit, plane in reversed(self._planes):
            value = code >> bit & 1
            positions = plane.select(value, positions - value * plane.zeros)
        return positions

    def _descend(self, symbol: int, start: int, stop: int) -> tuple[int, range]:
        """Return the symbol's code and the contiguous range of its occurrences after the last plane."""
        matches = np.flatnonzero(self.alphabet == symbol)
        if not len(matches):
            return 0, range(0)
        code = int(matches[0])
        bounds = np.array([start, stop])
        for bit, plane in self._planes:
            ranks = plane.rank(bounds)
            bounds = plane.zeros + ranks if code >> bit & 1 else bounds - ranks
        return code, range(*bounds)


def _bit_positions(alphabet: np.ndarray) -> range:
    return range(max(len(alphabet) - 1, 0).bit_length() - 1, -1, -1)


def _iter_page_masks(pages: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return ((page, pages == page) for page in np.unique(pages).tolist())
