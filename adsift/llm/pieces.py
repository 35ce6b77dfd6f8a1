"""SentencePiece models run by the `tokenizers` library.

The model file is a protocol buffer message: pieces with scores and types, the training
settings and the normaliser.  They are read here and set up as a `tokenizers` model of the
same kind, byte-pair merges or unigram scores, with characters outside the vocabulary
spelled in bytes where the model does so.  SentencePiece itself serves to verify the ids.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from adsift.llm.subwords import SubwordEncoder, small_batches

SPACE = "▁"  # stands for a space in pieces
UNIGRAM, BYTE_PAIR = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6


def _fields(message: bytes) -> dict[int, list]:
    """The fields of a protocol buffer message by number."""
    out, at = {}, 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at, value, shift = at + 1, value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            value = varint()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or varint()
            value, at = message[at:at + size], at + size
        out.setdefault(key >> 3, []).append(value)
    return out


class PieceModel:
    """The parts of a SentencePiece model file that encoding and decoding need."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            model = _fields(f.read())
        rows = [_fields(piece) for piece in model[1]]
        self.pieces = [row[1][0].decode() for row in rows]
        self.scores = [struct.unpack("<f", row[2][0])[0] if 2 in row else 0.0 for row in rows]
        self.types = [row.get(3, [NORMAL])[0] for row in rows]
        training, normaliser = _fields(model[2][0]), _fields(model[3][0])
        self.kind = training.get(3, [UNIGRAM])[0]
        self.byte_fallback = bool(training.get(35, [0])[0])
        self.charsmap = normaliser.get(2, [b""])[0]
        self.prefix_space = bool(normaliser.get(3, [1])[0])
        self.single_spaces = bool(normaliser.get(4, [1])[0])

    def _merges(self) -> list[tuple[str, str]]:
        """Each way to make a piece of two others, pieces of high score first.  Runs of spaces
        all have the same score and grow from the left, so there a long left part comes first."""
        ids = {p: i for i, p in enumerate(self.pieces) if self.types[i] in (NORMAL, USER_DEFINED)}
        found = [(-self.scores[i], -cut, ids[p[:cut]], ids[p[cut:]], p[:cut], p[cut:]) for p, i in ids.items()
                 for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids]
        return [(left, right) for *_, left, right in sorted(found)]

    def tokenizer(self, prefix: bool) -> Tokenizer:
        """A tokenizer that puts the model's space before the text only if told to."""
        unknown = self.types.index(UNKNOWN)
        if self.kind == BYTE_PAIR:
            model = models.BPE({p: i for i, p in enumerate(self.pieces)}, self._merges(), fuse_unk=True,
                               unk_token=self.pieces[unknown], byte_fallback=self.byte_fallback)
        elif self.kind == UNIGRAM:
            model = models.Unigram(list(zip(self.pieces, self.scores)), unknown, self.byte_fallback)
        else:
            raise ValueError(f"model type {self.kind} is neither unigram nor byte-pair")
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.single_spaces:
            steps += [normalizers.Replace(Regex(r"\A +| +\z| +(?= )"), "")]
        if prefix and self.prefix_space:
            steps += [normalizers.Prepend(" ")]
        out = Tokenizer(model)
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        if self.cuts_at_spaces():
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
        own = [p for p, kind in zip(self.pieces, self.types) if kind == USER_DEFINED]
        out.add_tokens([AddedToken(p, normalized=False) for p in own])
        return out

    def cuts_at_spaces(self) -> bool:
        """Whether no piece runs over from a word into the space after it."""
        return not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)

    def encoder(self) -> SubwordEncoder:
        plain = self.kind == BYTE_PAIR and self.prefix_space and not self.charsmap and not self.single_spaces \
            and self.cuts_at_spaces() and not any(
            "\n" in piece or kind == USER_DEFINED for piece, kind in zip(self.pieces, self.types))
        return SubwordEncoder(self.tokenizer(prefix=not plain), "prefixed" if plain else None)

    def texts(self) -> list[bytes]:
        """What each id adds to a decoded text."""
        return [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind == CONTROL
                else " ⁇ ".encode() if kind == UNKNOWN else p.replace(SPACE, " ").encode()
                for p, kind in zip(self.pieces, self.types)]


@lru_cache(maxsize=1)
def _loaded(path: str) -> tuple[PieceModel, SubwordEncoder, list[bytes]]:
    model = PieceModel(path)
    return model, model.encoder(), model.texts()


def encode(texts: pa.Array, path: str) -> list[np.ndarray]:
    return _loaded(path)[1].encode(texts)


def decode(ids: np.ndarray, path: str) -> str:
    """The text of ids; bytes that are no UTF-8 become replacement characters."""
    model, _, texts = _loaded(path)
    text = b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text[1:] if model.prefix_space and text.startswith(" ") else text


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """Encodes every whole `text` with the SentencePiece model at `path`.

    Returns `doc_id`, `n_tokens`, `ids` (little-endian unsigned 32-bit integers), `verified`
    (whether SentencePiece gives the same ids; a unigram model may have two cuts of equal
    score, such as `e` and `ee` in either order) and `restored` (whether decoding gives the
    text back).  A null text counts as empty and has no ids.
    """
    def run(batches):
        from sentencepiece import SentencePieceProcessor
        verifier = SentencePieceProcessor(model_file=path)
        for batch in small_batches(batches):
            ids = encode(batch["text"], path)
            texts = [text or "" for text in batch["text"].to_pylist()]
            wanted = verifier.encode(texts, num_threads=1)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                "verified": pa.array([np.array_equal(x, w) for x, w in zip(ids, wanted)], pa.bool_()),
                "restored": pa.array([decode(x, path) == t for x, t in zip(ids, texts)], pa.bool_())})

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids binary, verified boolean, restored boolean")
