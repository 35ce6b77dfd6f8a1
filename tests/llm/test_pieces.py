import os
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, models

from adsift.llm import pieces, queries, subwords

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_model_on_odd_texts():
    rng = random.Random(1)
    alphabet = "ab Zé'1½   \n\t.,!<|>ΣςßİÅ😀語▁\x00\x01\r"
    texts = ["", " ", "a ", "  ", "\n", "a\n b", "don't  stop<unk></s><0x41>", " " * 5 + "x" + " " * 37 + "y", "x" * 3000]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    want = sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)
    for text, got, ids in zip(texts, pieces.encode(pa.array(texts), MODEL), want):
        assert got.tolist() == ids, repr(text)
        assert pieces.decode(got, MODEL) == text.replace("▁", " ")


def test_a_task_encodes_with_its_cores(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    monkeypatch.setenv("RAYON_NUM_THREADS", "1")
    for cores, parallel in ((3, "true"), (1, "false")):
        monkeypatch.setattr(subwords.TaskContext, "get", lambda: SimpleNamespace(cpus=lambda: cores))
        subwords.SubwordEncoder(Tokenizer(models.BPE()), None)
        assert (os.environ["TOKENIZERS_PARALLELISM"], os.environ["RAYON_NUM_THREADS"]) == (parallel, str(cores))


def test_null_texts_clashing_columns_and_no_rows(spark):
    data = spark.createDataFrame([(1, None, "x"), (None, "a b", "y")], "doc_id bigint, text string, ids string")
    got = {r.doc_id: (r.n_tokens, r.verified, r.restored) for r in pieces.encode_documents(data, MODEL).collect()}
    assert got == {1: (0, True, True), None: (2, True, True)}
    assert pieces.encode_documents(data.limit(0), MODEL).collect() == []


def unigram_model(path, rule, byte_fallback, own=()):
    """A model file with made-up pieces: letters, syllables and words with and without a space."""
    rng = random.Random(3)
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(normaliser.serialized_model_proto())
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = pieces.UNIGRAM, byte_fallback
    found = {c: 1 for c in "abcdeé語1½\n▁."}
    while len(found) < 400:
        found[rng.choice(["", "▁"]) + "".join(rng.choice("abcdeé語") for _ in range(rng.randint(1, 4)))] = 1
    for piece, kind in [("<unk>", pieces.UNKNOWN), ("<s>", pieces.CONTROL), *((p, pieces.USER_DEFINED) for p in own)]:
        model.pieces.add(piece=piece, score=0, type=kind)
    for i in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{i:02X}>", score=0, type=pieces.BYTE)
    for piece in found:
        model.pieces.add(piece=piece, score=-rng.uniform(2, 12), type=pieces.NORMAL)
    with open(path, "wb") as f:
        f.write(model.SerializeToString())


@pytest.mark.parametrize("rule", ["nmt_nfkc", "identity"])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_models_give_the_ids_of_sentencepiece(scratch, rule, byte_fallback):
    unigram_model(f"{scratch}/unigram.model", rule, byte_fallback)
    rng = random.Random(4)
    texts = ["", " ", "  ", "\n", " a", "a ", "a\n", "\n a  b\n\n", "ﬁ ½ Ａ", "zzz q"]
    texts += ["".join(rng.choice("abcdeé語1½   \nzＡ.\t😀") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    want = sentencepiece.SentencePieceProcessor(model_file=f"{scratch}/unigram.model").encode(texts)
    exact = 0
    for text, got, ids in zip(texts, pieces.encode(pa.array(texts), f"{scratch}/unigram.model"), want):
        exact += got.tolist() == ids
        # `eee` may be cut into `e` and `ee` in either order: both have the same score.
        assert sorted(got.tolist()) == sorted(ids), repr(text)
    assert exact > 0.98 * len(texts)


def test_all_documents(spark, sf):
    rows = queries.sentence_piece_digests(spark, sf).collect()
    assert len(rows) == 1000 and all(r.verified and r.restored for r in rows)
