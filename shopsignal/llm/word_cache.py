"""Word-level token ID cache. A corpus mostly repeats a few words, so each is encoded once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_LISTS = pa.list_(pa.int32())
MAX_CACHE_BYTES = 48 << 20

# Target text size per call, to amortize the full cache scan that each call performs.
CALL_BYTES = 4 << 20


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


class WordCache:
    """Arrow-backed cache of token IDs per word. Evicts the most recently added half when full."""

    def __init__(self, encode_words: Callable[[list[str]], pa.ListArray]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LISTS)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the token IDs of each text, given a flat array of words and the text offsets."""
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = encoded.dictionary.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        token_ids = self._ids.take(cache_indices).take(encoded.indices)
        while self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Arrow's pool would otherwise retain the old arrays' memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(offsets), token_ids.values
        )
