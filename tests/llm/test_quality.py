import random
from itertools import groupby

import numpy as np
import xxhash

from adsift.llm import quality, queries
from adsift.llm.words import ngram_hashes


def made_up(good, rng):
    words = [rng.choice("river stone light garden window paper summer".split()) for _ in range(rng.randint(5, 60))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_model_tells_noise_from_prose_and_survives_odd_texts(spark):
    rng = random.Random(2)
    rows = [(made_up(i % 4 != 0, rng), int(i % 4 != 0), i) for i in range(300)]
    rows += [(None, None, 1), ("", 1, 1), ("unlabelled", None, 2), ("other label", 7, 3)]
    data = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, label int, score int")
    model = quality.fit_quality(data.drop("label"), data.drop("text"))
    new = spark.createDataFrame([(made_up(True, rng), 1) for _ in range(20)] + [(made_up(False, rng), 0) for _ in range(20)]
                                + [(None, -1), ("", -1), ("stone light " * 50000, -1)], "text string, want int")
    for r in new.select("want", quality.quality_score(model, new.text).alias("score")).collect():
        assert 0 <= r.score <= 1
        assert r.want < 0 or (r.score >= 0.3) == bool(r.want)


def test_one_class_or_no_rows_give_constant_scores(spark):
    for rows, low, high in (([], 0.49, 0.51), ([("a b", 1)], 0.9, 1), ([("a b", 0)], 0, 0.1)):
        data = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id int, text string, label int")
        model = quality.fit_quality(data.drop("label"), data)
        assert low <= model.probability(quality.ngram_set("any text")) <= high


def test_log_count_ratio_follows_the_classes():
    ratios = quality.log_count_ratios([np.array([3, 4]), np.array([4, 5])], np.array([1, 0]))
    assert ratios[3] > ratios[4] > ratios[5]


def test_repetition_has_a_shape_of_its_own():
    once, often = quality.ngram_set("word another"), quality.ngram_set("word word word word")
    assert len(np.setdiff1d(often, once)) > 0


def test_long_words_count_to_their_end():
    start, rest = "river" * 12 + "rive", "?!" * 32 + "0x" * 20
    assert len(start) == 64
    assert quality.ngram_set(start + rest).tolist() == quality.ngram_set(f"{start} {rest[:64]} {rest[64:]}").tolist()


def test_held_out_documents_are_classified(spark, data_root):
    rows = queries.quality_scores(spark, f"{data_root}/sf0.1").join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").where("held_out").collect()
    for label in (0, 1):
        right = [r.predicted == label for r in rows if r.quality == label]
        assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in rows)


def test_ngrams_follow_the_rules_and_shapes_are_known_by_signs():
    def by_rules(text):
        words = [w[i:i + 64] for w in text.split() for i in range(0, len(w), 64)]
        kind = lambda c: "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c
        shape = lambda w: "".join(k for k, _ in groupby(map(kind, w)))
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
        shapes = np.array([1 if i and w == words[i - 1] else xxhash.xxh3_64_intdigest(shape(w))
                           for i, w in enumerate(words)], np.uint64)
        grams = [ngram_hashes(hashes, 1), ngram_hashes(hashes, 2)] + [
            ngram_hashes(shapes, n) ^ np.uint64(n << 40) for n in (1, 2, 3)]
        return sorted({int(g) >> 44 for g in np.concatenate(grams)})

    for text in ["", " \n", "one", "Hello HELLO, hello hello hello 12:30", "Éa ǅ漢字٣ ½ 𝐚𝐀  x\x1fy", "a" * 64 + "B" * 70 + " c"]:
        grams = quality.ngram_set(text)
        assert grams.dtype == np.int32 and grams.tolist() == by_rules(text)
    quality._WORDS.clear()
    quality._WORDS._shapes.clear()
    quality.ngram_set("river stone light garden")
    assert len(quality._WORDS) == 4 and set(quality._WORDS._shapes) == {"aaaaa", "aaaaaa"}
