import random

import pytest
from pyspark.sql import functions as F

from adsift.llm import queries, repeated_lines


def one_edit_apart(a, b):
    a, b = a.split(" "), b.split(" ")
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > 1:
        return False
    same = 0
    while same < len(b) and a[same] == b[same]:
        same += 1
    return a[same + 1:] == (b[same + 1:] if len(a) == len(b) else b[same:])


def brute_force(rows, min_words=8):
    """Texts by id after removal; lines carry the empty lines after them."""
    lines = []
    for doc, text in sorted((r for r in set(rows) if r[1] is not None), key=lambda r: r[0]):
        cut = []
        for part in text.split("\n"):
            if part or not cut:
                cut.append(part)
            else:
                cut[-1] += "\n"
        lines += [(doc, line) for line in cut]
    kept, firsts = {doc: [] for doc, _ in lines}, []
    for doc, line in lines:
        plain = line.rstrip("\n")
        words = plain.count(" ") + 1
        if any(plain == f or words >= min_words and one_edit_apart(plain, f) for f in firsts):
            firsts.append(plain)
            continue
        firsts.append(plain)
        kept[doc].append(line)
    return {doc: "\n".join(parts) for doc, parts in kept.items()} | {doc: None for doc, text in rows if text is None}


def made_up(n):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    base = [[rng.choice(words) for _ in range(rng.randint(6, 14))] for _ in range(12)]
    rows = []
    for doc in range(n):
        lines = []
        for _ in range(rng.randint(1, 6)):
            line = list(rng.choice(base)) if rng.random() < 0.7 else [rng.choice(words) for _ in range(9)]
            for _ in range(rng.choice([0, 0, 1, 2])):
                at = rng.randrange(len(line))
                line[at:at + rng.randint(0, 1)] = [rng.choice(words)] * rng.randint(0, 1)
            lines.append(" ".join(line))
        rows.append((doc, rng.choice(["\n", "\n", "\n\n"]).join(lines)))
    return rows


def test_kept_lines_match_brute_force(spark):
    hot = "one line that stands in every third of all the documents"
    odd = [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "ab\n\nab\n"), (1004, " "), (1004, " "),
           (1005, "long " * 3000), (1006, "long " * 2999)]
    rows = [(d, f"{t}\n{hot} {d % 7}" if d % 3 == 0 else t) for d, t in made_up(150)] + odd
    data = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id int, text string, kept string, n_kept int")
    got = repeated_lines.drop_repeated_lines(data.repartition(3))
    assert got.columns == ["doc_id", "text", "kept", "n_lines", "n_kept"]
    got = got.collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.text for r in got} == brute_force(rows)


def test_earlier_line_may_be_one_word_shorter(spark):
    rows = [(1, "a b c d e f g"), (2, "a b c d X e f g"), (3, "a b c d e f Y"), (4, "h i j k l m n o"), (5, "h i j k l m n")]
    data = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(data).collect()}
    assert got == dict(rows) | {2: ""}


def test_rows_without_id_and_no_rows(spark):
    data = spark.createDataFrame([(None, "a\na"), (None, "a\na")], "doc_id bigint, text string")
    assert [r.text for r in repeated_lines.drop_repeated_lines(data).collect()] == ["a\na"] * 2
    assert repeated_lines.drop_repeated_lines(data.limit(0)).collect() == []


@pytest.mark.parametrize("a, b, near", [("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "a c", True),
                                        ("a b c", "b c", True), ("a b", "a b c", True), ("a b c", "b c d", False),
                                        ("a b c", "x y c", False), ("a", "b", True)])
def test_one_edit(spark, a, b, near):
    row = spark.range(1).select(repeated_lines._one_edit_apart(F.split(F.lit(a), " "), F.split(F.lit(b), " ")).alias("x"))
    assert row.first().x is near


def test_no_python_in_the_plan(spark, sf):
    plan = queries.documents_without_repeated_lines(spark, sf)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_marks_spare_most_texts_the_move(spark):
    lists = spark.range(3000).selectExpr("xxhash64(id) as hash", "array(0, 2, 3, 5) as kept", "array(1, 4) as lost")
    marks, bucket, unclear = repeated_lines._line_marks(lists)
    stays = lists.withColumn("bucket", bucket).join(marks, "bucket").select("hash", F.filter(
        F.sequence(F.lit(0), F.lit(5)), repeated_lines._stays).alias("stay"))
    wrong = {r.hash for r in stays.collect() if r.stay != [0, 2, 3, 5]}
    assert wrong == {r.hash for r in unclear.collect()}
    assert len(wrong) < 300


def test_more_lost_lines_than_marks_can_tell(spark):
    lines = [f"line {i}" for i in range(9000)]
    rows = [(1, "\n".join(line for line in lines for _ in range(5))), (2, "line 5\nnew\nline 7"), (3, "other")]
    data = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_kept) for r in repeated_lines.drop_repeated_lines(data).collect()}
    assert got == {1: ("\n".join(lines), 45000, 9000), 2: ("new", 3, 1), 3: ("other", 1, 1)}
