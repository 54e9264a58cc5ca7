"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20

_MAX_CACHE_BYTES = 48 << 20


class WordCache:
    """A size-bounded cache of token ids by word. When full, new words are encoded but not cached."""

    def __init__(self, max_bytes: int = _MAX_CACHE_BYTES):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, word_lists: pa.ListArray, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """Return token ids for each word list, calling ``encode_words`` only for cache misses."""
        dict_array = word_lists.flatten().cast(pa.string()).dictionary_encode()
        ids_per_word = self._look_up(dict_array.dictionary, encode_words).take(
            dict_array.indices
        )
        word_offsets = pc.subtract(word_lists.offsets, word_lists.offsets[0])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def _look_up(
        self, distinct_words: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        if not len(cache_misses):
            return self._ids.take(cache_indices)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        ids = pa.concat_arrays([self._ids, encode_words(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


@lru_cache(maxsize=1)
def cache_of_job(job: str, max_bytes: int = _MAX_CACHE_BYTES) -> WordCache:
    """Return the cache shared by a job's tasks in this worker process. The next job evicts it."""
    return WordCache(max_bytes)
