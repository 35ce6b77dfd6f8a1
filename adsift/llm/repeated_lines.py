"""Removal of lines that repeat, word for word or with one word changed.

Two lines are one word edit apart exactly when they agree after one word, or none, is
taken out at the same place.  So each line files all its variants with a word deleted,
and itself with a gap at each place, under hashed keys (a deletion neighbourhood).  All
lines under one key are within one edit of each other: the earliest of them stands for
all, and no pairs within a key are formed.

One edit leaves the first or the last half of a line as it is.  Only lines that
share a half with another line file variants, which spares nearly all lines the
work and loses none.

Lines one word below the shortest that may go take part only as earlier partners.

Texts are far larger than the lists of lines to keep.  So these lists come to the texts, as
tables of bits that every task gets, and hardly any text is moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adsift.session import stored

_ID = ["h1", "h2"]


def _halves(line: str, words: str) -> list[Column]:
    """The line's first and last half as `side, size, key`.  A line one word shorter has
    halves as long as this line's or as the second pair's."""
    sizes = [F.floor((F.col(words) - less) / 2).cast("int") for less in (1, 2)]
    return [F.struct(F.lit(side).alias("side"), size.alias("size"), F.xxhash64(
        F.lit(side), size, F.call_function("substring_index", line, F.lit(" "), -size if side else size)
    ).alias("key")) for size in sizes for side in (0, 1)]


def _bits(places: DataFrame, name: str) -> DataFrame:
    """For each `bucket` the bits at all its `place`s, as 512 numbers: they are tested far faster than bytes."""
    numbers = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(F.hex(
        F.substring("bits", i * 8 + 1, F.lit(8))), 16, -10).cast("bigint"))
    return places.groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")).select("bucket", numbers.alias(name))


def _bit(bits: str, place: Column) -> Column:
    """Whether the bit at `place` is set; of no bits, none is."""
    # The first of eight bytes is a number's highest.
    bit = F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), place.bitwiseAND(63).bitwiseXOR(56).cast("int"))
    return F.coalesce(bit == 1, F.lit(False))


def _likely(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """Adds `likely`: false only where `column`, a hash, is not among the `wanted` ones.

    The wanted hashes set bits in a table that every task gets; so rows are told apart where
    they are read, and most need not be moved.  It has 16 bits a hash, up to 32 MB; beyond that
    it lets more rows through, which the join that follows drops.
    """
    value = F.pmod(column, F.lit(32768 * min(1 + wanted.count() // 2048, 8192)))
    bits = _bits(wanted.select(F.bitmap_bucket_number(value).alias("bucket"), F.bitmap_bit_position(value).alias("place")), "bits")
    return rows.withColumn("bucket", F.bitmap_bucket_number(value)).join(F.broadcast(bits), "bucket", "left") \
        .withColumn("likely", _bit("bits", F.bitmap_bit_position(value))).drop("bucket", "bits")


def _place(bits: str, position: Column) -> Column:
    """The bit in table `bits` that stands for a line of the document `hash`."""
    return F.pmod(F.xxhash64(F.lit(bits), "hash", position), F.lit(32768))


def _marked(bits: str, position: Column) -> Column:
    return _bit(bits, _place(bits, position))


def _stays(position: Column) -> Column:
    """Whether a line stays, by its document's marks."""
    return ~_marked("lost_bits", position) | _marked("kept_bits", position)


def _line_marks(lists: DataFrame) -> tuple[DataFrame, Column, DataFrame]:
    """Packs which lines documents lose (`hash`, `kept`, `lost`) into a small table of bits.

    `lost_bits` marks all lost lines and, by chance, some others; `kept_bits` marks those
    others.  A lost line that `kept_bits` marks by chance would stay: the documents with such
    lines are returned too, as they need their list.  Also returns the column that a document
    finds its marks by.  The table takes up to 64 MB; beyond that more documents need their list.
    """
    lost = lists.agg(F.sum(F.size("lost"))).first()[0] or 0
    bucket = F.pmod("hash", F.lit(min(1 + lost // 2048, 8192)))
    lists = lists.withColumn("bucket", bucket)

    def marks(rows: DataFrame, lines: Column, name: str) -> DataFrame:
        return _bits(rows.select("bucket", F.explode(F.transform(lines, lambda i: _place(name, i))).alias("place")), name)

    first = stored(marks(lists, F.col("lost"), "lost_bits"), "lost-lines")
    others = F.filter("kept", lambda i: _marked("lost_bits", i))
    both = stored(first.join(marks(lists.join(F.broadcast(first), "bucket"), others, "kept_bits"), "bucket", "left"),
                  "line-marks")
    unclear = lists.join(F.broadcast(both), "bucket").where(F.exists("lost", _stays)).select("hash")
    return both, bucket, stored(unclear, "unclear-documents")


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by one word inserted, deleted or replaced at most."""
    def after(words: Column, place: Column) -> Column:
        return F.slice(words, place, F.size(words) + 1)

    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    place = F.greatest(differs, F.lit(1))
    return (differs == 0) | (after(a, place + 1) == after(b, place + 1)) \
        | (after(a, place + 1) == after(b, place)) | (after(a, place) == after(b, place + 1))


def _near_copies(distinct: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """`h1, h2` of the distinct lines of `min_words` words or more that are one word edit away
    from an earlier one."""
    # Shorter lines have only one pair of halves; what only they share needs no look.
    halves = distinct.select(*_ID, "at", (F.size("halves") > 2).alias("long"), F.explode(F.array_distinct("halves")).alias("key"))
    shared = stored(halves.groupBy("key").agg(F.count("*").alias("n"), F.max("long").alias("long"))
                    .where("n > 1 and long").select("key"), "shared-halves")
    halves = halves.drop("long")
    # Of equal lines, only the first is read again.
    first = F.xxhash64("h1", "at").alias("first")
    wanted = stored(_likely(halves, "key", shared).where("likely").join(shared, "key").select(*_ID, "at", first).distinct(),
                    "similar-lines")
    texts = _likely(lines.select("*", first), "first", wanted).where("likely").drop("likely", "first") \
        .join(wanted.drop("first"), [*_ID, "at"])
    sides = texts.select(*_ID, "at", "line", F.inline(F.array_distinct(F.array(*_halves("line", "words")))))
    lines = stored(_likely(sides, "key", shared).where("likely").select(
        *_ID, "at", "side", "size", F.transform(F.split("line", " "), lambda word: F.xxhash64(word)).alias("w")),
        "similar-line-words")
    # Gaps lie in the half that is not shared.
    count = F.size("w")
    gaps = F.when(F.col("side") == 0, F.sequence("size", count)).otherwise(
        F.sequence(F.lit(0), count - F.col("size")))
    opened = lines.select(*_ID, "at", "w", F.explode(gaps).alias("gap"))
    rest = F.concat(F.slice("w", 1, F.col("gap")), F.slice("w", F.col("gap") + 2, F.size("w")))
    keys = F.array(F.xxhash64("gap", "w"), F.when(
        (F.col("gap") < F.size("w")) & (F.size("w") >= min_words), F.xxhash64("gap", rest)))
    variants = opened.select(*_ID, "at", F.explode(keys).alias("variant")).where("variant is not null")
    repeated = stored(variants.groupBy("variant").count().where("count > 1").select("variant"), "repeated-variants")
    variants = _likely(variants, "variant", repeated).where("likely").drop("likely")
    # Stored, so that the join is between plain shuffles and a very common variant can be split.
    earliest = stored(variants.groupBy("variant").agg(F.min("at").alias("earliest"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"), "earliest-lines")
    pairs = variants.join(earliest, "variant").where("earliest < at") \
        .groupBy(*_ID, "at").agg(F.min("earliest").alias("earliest"))
    texts = lines.select(*_ID, "at", "w").distinct()
    return pairs.join(texts.drop("at"), _ID).join(
        texts.select(F.col("at").alias("earliest"), F.col("w").alias("v")), "earliest") \
        .where((F.size("w") >= min_words) & _one_edit_apart(F.col("w"), F.col("v"))).select(*_ID).distinct()


def drop_repeated_lines(documents: DataFrame, min_words: int = 8) -> DataFrame:
    """Keeps each line of `text` only where it occurs first, by `doc_id` and place.

    A line of `min_words` words (4 at least) or more also goes if an earlier line becomes equal to it by
    one word inserted, deleted or replaced; shorter lines must be equal.  Words are what
    stands between single spaces.  Empty lines stay with the line before them.

    Returns all rows and columns with the new text, and `n_lines` and `n_kept` (replaced if
    there).  A text that loses all lines becomes empty; a null text stays null.  Rows without
    an id keep their text and are not compared.  Rows that repeat an id with its text count
    as one document, and all keep what it keeps.
    """
    if min_words < 4:
        raise ValueError("lines of fewer than 4 words are compared only as they are")
    own = documents.drop("n_lines", "n_kept")
    split = F.split("text", "\n(?=[^\n])")
    plain = F.rtrim(F.col("line"), F.lit("\n"))
    lines = own.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id"), F.posexplode(split).alias("pos", "line")).select(
        F.xxhash64(plain).alias("h1"), F.xxhash64(F.lit(1), plain).alias("h2"),
        F.struct("doc_id", "pos").alias("at"), plain.alias("line"))
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    lines = lines.withColumn("words", spaces + 1)
    least = min_words
    keys = [h.key for h in _halves("line", "words")]
    halves = F.when(F.col("words") >= least, F.array(*keys)).when(F.col("words") == least - 1, F.array(*keys[:2]))
    distinct = stored(lines.groupBy(*_ID).agg(F.min(F.struct("at", halves.alias("halves"))).alias("first"))
                      .select(*_ID, "first.*"), "distinct-lines")
    kept = distinct.join(_near_copies(distinct, lines, least), _ID, "left_anti").groupBy(
        F.col("at.doc_id").alias("id")).agg(F.collect_set("at.pos").alias("kept"))
    n_lines = F.coalesce(F.size(split), F.lit(0))
    kept_lines = F.coalesce("kept", F.array().cast("array<int>"))
    lists = stored(own.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).groupBy(F.col("doc_id")).agg(
        F.max(n_lines).alias("n")).join(kept, F.col("doc_id") == F.col("id"), "left").select(
        F.col("doc_id").alias("id"), F.xxhash64("doc_id").alias("hash"), kept_lines.alias("kept"),
        F.array_except(F.sequence(F.lit(0), F.col("n") - 1), kept_lines).alias("lost")), "lines-to-keep")
    marks, bucket, unclear = _line_marks(lists)
    # Without an id there is no hash, so no marks: all lines stay.
    rows = _likely(own.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).alias("hash"),
                              F.struct("*").alias("own")), "hash", unclear)
    marked = rows.where("not likely").withColumn("bucket", bucket).join(F.broadcast(marks), "bucket", "left")
    listed = rows.where("likely").join(lists.select("id", "kept"), F.col("doc_id") == F.col("id"), "left")

    def finished(rows: DataFrame, stays: Callable[[Column], Column]) -> DataFrame:
        lines = F.split("own.text", "\n(?=[^\n])")
        rows = rows.select("own", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                           F.filter(lines, lambda _, i: stays(i)).alias("lines"))
        return rows.select(*(F.array_join("lines", "\n").alias(c) if c == "text" else F.col("own")[c].alias(c) for c in own.columns),
                           "n_lines", F.coalesce(F.size("lines"), F.lit(0)).alias("n_kept"))

    return finished(marked, _stays).unionByName(
        finished(listed, lambda i: F.coalesce(F.array_contains("kept", i), F.lit(True))))
