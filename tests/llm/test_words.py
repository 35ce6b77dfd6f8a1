from adsift.llm.words import WordCache, WordHashes


def test_only_one_owner_keeps_words():
    first, shapes, other = WordHashes("a"), WordHashes("a", str.lower), WordHashes("b")
    wanted = first.of(["x", "Y", "x"]).tolist()
    assert wanted[0] == wanted[2] != wanted[1]
    assert shapes.of(["Y", "y"]).tolist()[0] == shapes["y"]
    assert len(first) == len(shapes) == 2
    assert other.of(["x"]).tolist() == wanted[:1]
    assert len(first) == len(shapes) == 0 and len(other) == 1


def test_a_cache_stays_within_its_bytes():
    hashes = WordHashes("long words")
    hashes.limit = 10_000
    words = [f"{i}" * 100 for i in range(1000)]
    assert hashes.of(words).tolist() == [WordHashes("c").of([w])[0] for w in words]
    assert hashes.size <= 10_000 + 500
    assert WordCache._filled[0].owner == "c"
