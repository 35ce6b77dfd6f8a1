"""Whole texts to subword ids with the `tokenizers` library, many words at a time.

Subword merges never cross the boundaries at which a vocabulary file splits
text, so a word always gets the same ids.  Natural text repeats most of its
words: Arrow splits a batch and finds its distinct words, each task encodes a word
the first time it meets it, and numpy lays the ids out again in text order.  The
ids are those of encoding each whole text.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from tokenizers import Tokenizer

from adsift.llm.words import WordCache

CACHE_BYTES = 160_000_000
BATCH_BYTES = 4_000_000  # splitting text into words takes many times its size
# Texts in which white space is more than single spaces and line feeds between
# words are encoded in one go; so are those that use the marks set below.
_UNUSUAL = ("[\x01\t\v\f\r\x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u2581\u3000]"
            "|[ \n][ \n]|^ | $|^$")


def _split_kind(definition: dict) -> str | None:
    """`joined` if a vocabulary keeps a space with the word after it, `dropped` if it drops
    white space and capitals, None if its texts can't be cut without changing ids."""
    before = definition.get("pre_tokenizer") or {}
    if before.get("type") == "ByteLevel" and before.get("use_regex") \
            and not before.get("add_prefix_space") and not definition.get("normalizer"):
        return "joined"
    steps = before.get("pretokenizers") or []
    lower = {"type": "Lowercase"} in (definition.get("normalizer") or {}).get("normalizers", [])
    if lower and steps and steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed" \
            and steps[0].get("invert") and "^\\s" in steps[0]["pattern"].get("Regex", ""):
        return "dropped"
    return None


class SubwordEncoder:
    """Encodes texts with a `tokenizers` tokenizer; special tokens in a text are plain text.

    `kind` tells how words may be looked up: see `_split_kind`, or `prefixed` if a space is
    put before every text and joined with the word after it.
    """

    def __init__(self, tokenizer: Tokenizer, kind: str | None):
        # As many threads as Spark gives a task cores; the library reads both when it first encodes.
        task = TaskContext.get()
        threads = task.cpus() if task else 1
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        self._kind, self._tokenizer = kind, tokenizer
        self._tokenizer.encode_special_tokens = True
        self._known = WordCache("subwords", CACHE_BYTES)

    @classmethod
    def from_file(cls, path: str) -> SubwordEncoder:
        with open(path, encoding="utf-8") as f:
            return cls(Tokenizer.from_file(path), _split_kind(json.load(f)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as unsigned 32-bit integers."""
        return [array("I", e.ids).tobytes() for e in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encodes new words, many in one text: between two words stands a separator whose
        id no word can have."""
        separator = " \x01 " if self._kind == "dropped" else "\n"
        mark, = set(self._encode([separator]))
        lines = [words[i:i + 200] for i in range(0, len(words), 200)]
        ids = self._encode([separator.join(map(self._word_text, line)) for line in lines])
        for line, encoded in zip(lines, ids):
            places = np.flatnonzero(np.frombuffer(encoded, "<u4") == np.frombuffer(mark, "<u4")[0]) * 4
            ends = [*places.tolist(), len(encoded)]
            if len(mark) == 4 and len(ends) == len(line):
                starts = [0, *(end + 4 for end in ends[:-1])]
                self._known.update(zip(line, map(encoded.__getitem__, map(slice, starts, ends))))
            else:  # a word that is itself white space
                self._known.update(zip(line, self._encode([self._word_text(w) for w in line])))

    def _word_text(self, word: str) -> str:
        """The text that a piece between two spaces stands for.  A carriage return marks a
        word without a space before it."""
        if self._kind == "dropped" or word[:1] in ("\r", "\n"):
            return word.lstrip("\r")
        return " " + word

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring(texts, "\n", " \n \r")
        if self._kind != "prefixed":
            mark, nothing = (pa.scalar(x, texts.type) for x in ("\r", ""))
            marked = pc.binary_join_element_wise(mark, marked, nothing)
            # A full stop or comma after a letter is always cut off; so fewer words are new.
            marked = pc.replace_substring_regex(marked, r"(\pL)([.,]) ", "\\1 \r\\2 ")
        if self._kind == "dropped":
            marked = pc.ascii_lower(marked)
        split = pc.split_pattern(marked, " ")
        words = split.flatten().dictionary_encode()  # much faster than Python's own split
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._known.claim()
        if new := [w for w in distinct if w not in self._known]:
            self._learn(new)
            self._known.size += 3 * sum(map(len, new)) + 180 * len(new)  # with the objects that hold word and ids
        ids = list(map(self._known.__getitem__, distinct))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        order = words.indices.to_numpy()
        lengths = sizes[order]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(starts[order] - ends[:-1], lengths) + np.arange(ends[-1])
        return np.frombuffer(b"".join(ids), "<u4")[places], ends[split.offsets.to_numpy()]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """One array of ids per text.  A null text counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if self._kind is None:
            usual = np.zeros(len(texts), bool)
        else:
            usual = ~pc.match_substring_regex(texts, _UNUSUAL).to_numpy(zero_copy_only=False)
        out: list = [None] * len(texts)
        if usual.any():
            ids, ends = self._encode_words(texts.filter(pa.array(usual)))
            for i, start, end in zip(np.flatnonzero(usual), ends, ends[1:]):
                out[i] = ids[start:end]
        rest = np.flatnonzero(~usual)
        whole = texts.take(pa.array(rest, pa.int64())).to_pylist()
        if self._kind == "prefixed":
            whole = [" " + text if text else text for text in whole]
        for i, ids in zip(rest, self._encode(whole)):
            out[i] = np.frombuffer(ids, "<u4")
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> SubwordEncoder:
    """The encoder of a vocabulary file, kept for later tasks of the same worker."""
    return SubwordEncoder.from_file(path)


def small_batches(batches, column: str = "text", size: int = 12_000_000):
    """Record batches of about `size` bytes of `column`, one row at least, so that the
    Python objects made from them stay small whatever the input's batches hold."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def encoded_batches(batches, path: str, end_id: int):
    """`(batch, ids)` for batches with a `text` column: one array of ids per row, closed
    with `end_id`.  A null text counts as empty."""
    end = np.array([end_id], np.uint32)
    for batch in small_batches(batches, size=BATCH_BYTES):
        yield batch, [np.concatenate([ids, end]) for ids in encoder(path).encode(batch["text"])]
        pa.default_memory_pool().release_unused()  # Arrow would keep it for itself
