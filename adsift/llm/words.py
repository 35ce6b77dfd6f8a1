"""Word hashes for numpy: each distinct word is hashed once, the rest looked up."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import xxhash


class WordCache(dict):
    """What a Python worker knows of words, up to about `limit` bytes.

    A worker outlives its tasks and may go on to serve other operators.  So all caches that
    are filled belong to one `owner`: using another owner's cache empties them.
    """

    _filled: list[WordCache] = []

    def __init__(self, owner: str, limit: int = 64_000_000):
        super().__init__()
        self.owner, self.limit, self.size = owner, limit, 0

    def claim(self) -> None:
        """To be called before each use."""
        filled = WordCache._filled
        if filled and filled[0].owner != self.owner:
            for cache in filled:
                cache.clear()
            filled.clear()
        if not any(cache is self for cache in filled):
            filled.append(self)
        if self.size > self.limit:
            self.clear()

    def clear(self) -> None:
        super().clear()
        self.size = 0


class WordHashes(WordCache):
    """Maps words (text or bytes) to 64-bit hashes of `kind(word)`."""

    def __init__(self, owner: str, kind: Callable = lambda word: word):
        super().__init__(owner)
        self._kind = kind

    def __missing__(self, word) -> int:
        if self.size > self.limit:
            self.clear()
        self.size += len(word) + 140  # with the objects that hold word and hash
        value = self[word] = xxhash.xxh3_64_intdigest(self._kind(word))
        return value

    def of(self, words: list) -> np.ndarray:
        self.claim()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ngram_hashes(parts: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash for every run of `n` neighbours in an array of hashes."""
    if len(parts) < n:
        return parts[:0]
    out = parts[:len(parts) - n + 1].copy()
    for i in range(1, n):
        out ^= out >> np.uint64(29)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += parts[i:len(parts) - n + 1 + i]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def joined(arrays: Iterable[np.ndarray], kind=np.uint64) -> np.ndarray:
    """The arrays end to end; of no arrays, an empty one."""
    arrays = list(arrays)
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)
