"""Personal data replaced by keyed surrogates of the same kind.

Detected are e-mail and IPv4 addresses, phone, card, account and social security
numbers, passwords and access tokens after their name, and names after a title.  A
surrogate has the form of what it replaces: signs stay, digits become digits, letters become
letters of the same case and script, card numbers keep a valid check digit, and names get
names of the title's gender.  Where a form has no free surrogate left, a longer one is taken.  The same original always gets the same surrogate, also across
documents and runs with the same key; different originals get different ones, and none
gets what occurs as an original.

Each part of a name is replaced on its own, also where it stands without a title elsewhere
in the document, so that `Mr. John Smith`, `Mr. Smith` and `Smith` stay one person.  After a
title that tells no gender, given names follow the gender that the same full name has after
other titles.  Particles (`von`, `de la`) stay, and initials become other initials.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import count
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adsift.session import stored

FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Mlle", "Señora", "Sra", "Госпожа")
MALE_TITLES = ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин")
NEUTRAL_TITLES = ("Dr", "Prof")
LETTERS = {"Latin": "abcdefghijklmnopqrstuvwxyz", "Cyrillic": "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
           "Greek": "αβγδεζηθικλμνξοπρστυφχψω"}
SYLLABLES = {"Latin": ("ba", "den", "fi", "gor", "hal", "jo", "ka", "len", "mi", "nor", "pe", "ras", "so", "tel", "vi", "wan"),
             "Cyrillic": ("ба", "ден", "фи", "гор", "хал", "жо", "ка", "лен", "ми", "нор", "пе", "рас", "со", "тел", "ви", "ван"),
             "Greek": ("βα", "δεν", "φι", "γορ", "χαλ", "ζο", "κα", "λεν", "μι", "νορ", "πε", "ρασ", "σο", "τελ", "βι", "θαν")}
ENDINGS = {"female": {"Latin": "na", "Cyrillic": "на", "Greek": "να"},
           "male": {"Latin": "rik", "Cyrillic": "рик", "Greek": "ρικ"},
           "neutral": {"Latin": "sel", "Cyrillic": "сел", "Greek": "σελ"},
           "surname": {"Latin": "berg", "Cyrillic": "берг", "Greek": "μπεργ"}}

_TITLES = "|".join(FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES)
_INITIALS = "".join(sorted({title[0] for title in FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES}))
_TITLED = rf"(?<!\p{{L}})(?:(?:{_TITLES})\.? )++"
_WORD = r"\p{Lu}[\p{L}\p{M}]++"
# One part of a name, such as `Smith-Jones` or `O'Neill`, and what may stand before it.
_NAME = rf"(?:(?:\p{{Lu}}|d)['’])?{_WORD}(?:[-'’](?:\p{{Lu}}['’])?{_WORD})*+"
_BEFORE = r"(?:(?:\p{Lu}\.|von|van|der|den|de|del|della|di|da|dos|du|la|le|zu|bin|ibn|al|el) )*+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_PHONES = (
    r"\+\d{1,3}(?: ?\(0\))?(?: \d(?= \d\d))?(?:[ .-]?\(?\d{2,4}\)?){2,5}",
    r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",  # 503 555 0100
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})",  # 06 12 34 56 78
    r"\(?0[1-9]\d{1,3}(?:\) ?|[ /-]| / )\d(?:[ -]?\d){4,8}",  # 030 1234567
    r"[6-9]\d\d(?:[ -]\d{3}[ -]\d{3}|(?: \d\d){3})|9\d \d{3} \d\d \d\d",  # 612 345 678
)
_SECRET_NAME = r"(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?\s{0,2}[=:]"
# Each pattern starts at the start of a word, so that long runs are read once.  What rules out
# most places at the least cost stands first.
PATTERNS = {
    "secret": rf"(?<=[=:\"'\s])(?<=[=:]\s{{0,2}}[\"']?)(?<={_SECRET_NAME}\s{{0,2}}[\"']?)(?=[_+/-]*+[A-Za-z0-9])[\w+/-]{{6,}}+",
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?=[.-]*+[\p{L}\p{N}])[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": rf"(?=\d)(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\d]|\.\d)",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}.-])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "ssn": r"(?<![\p{L}\p{N}.-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": rf"(?<![\p{{L}}\p{{N}}.-])(?:{'|'.join(_PHONES)})(?![\p{{L}}\p{{N}}])",
    "name": rf"(?=[{_INITIALS}]){_TITLED}{_BEFORE}{_NAME}(?: {_BEFORE}{_NAME}){{0,3}}",
}
_NUMBER_OR_NAME = "|".join(PATTERNS[kind] for kind in PATTERNS if kind not in ("secret", "email"))
# What a number or a title starts with.  Java finds single signs faster than ranges.
_FIRST = f"[+({digits}{ascii_uppercase}{_INITIALS}]"
_ANY = rf"{PATTERNS['secret']}|{PATTERNS['email']}|(?={_FIRST})(?:{_NUMBER_OR_NAME})"
# Every text with personal data has a place that fits this.  It is looked for from signs that are
# rare in texts, many times faster than `_ANY`.
_HINT = rf"@|[=:](?<={_SECRET_NAME})|{_FIRST}(?<=(?={_NUMBER_OR_NAME}).)"
_MARK = "\x01"
# So often a surrogate of the original's own length is drawn; then each draw is a sign longer.
SAME_LENGTH_DRAWS = 10


def _kind(piece: Column) -> Column:
    """What a detected piece is, by the first pattern that fits it as a whole."""
    # A secret is told by what stands before it; on its own it fits no other pattern.
    return reduce(lambda rest, kind: F.when(piece.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(rest),
                  [k for k in reversed(PATTERNS) if k != "secret"], F.lit("secret"))


def _parts(piece: Column) -> Column:
    """The parts of a piece: `kind, before, original`, where `before` stands before the part and
    stays.  Parts without a kind get no surrogate of their own."""
    title = F.regexp_extract(piece, f"^{_TITLED}", 0)
    name = F.substring(piece, F.length(title) + 1, F.length(piece))
    gender = F.when(title.rlike(rf"(?<!\p{{L}})(?:{'|'.join(FEMALE_TITLES)})(?!\p{{L}})"), "female").when(
        title.rlike(rf"(?<!\p{{L}})(?:{'|'.join(MALE_TITLES)})(?!\p{{L}})"), "male").otherwise("neutral")
    words = F.regexp_extract_all(name, F.lit(r"([ '’-]*[^ '’-]+)"), F.lit(1))
    in_surname = F.size(F.regexp_extract_all(F.substring_index(name, " ", -1), F.lit("([^ '’-]+)"), F.lit(1)))

    def part(word: Column, i: Column) -> Column:
        original = F.regexp_extract(word, "[^ '’-]+", 0)
        kind = F.when(original.rlike(f"^{_WORD}$"), F.when(i >= F.size(words) - in_surname, "surname").otherwise(gender))
        return F.struct(kind.alias("kind"), F.concat(F.when(i == 0, title).otherwise(""), F.regexp_extract(
            word, "^[ '’-]*", 0)).alias("before"), original.alias("original"))

    return F.when(_kind(piece) == "name", F.transform(words, part)).otherwise(
        F.array(F.struct(_kind(piece).alias("kind"), F.lit("").alias("before"), piece.alias("original"))))


def _other_initial(initial: Column, key: str) -> Column:
    """`J.` as another capital with a full stop; anything else as it is."""
    turn = int(hashlib.sha256(key.encode()).hexdigest(), 16)
    capitals = [letters.upper() for letters in LETTERS.values()]
    turned = [c[1 + turn % (len(c) - 1):] + c[:1 + turn % (len(c) - 1)] for c in capitals]
    return F.when(initial.endswith("."), F.translate(initial, "".join(capitals), "".join(turned))).otherwise(initial)


def _numbers(key: str, attempt: int, length: Column) -> Column:
    """A keyed number from 0 to 65535 for each sign of an original."""
    seed = F.concat_ws("\x1f", F.lit(key), "kind", "original", F.lit(str(attempt)))
    digests = F.transform(F.sequence(F.lit(0), F.floor(length / 32).cast("int")),
                          lambda i: F.sha2(F.concat_ws("\x1f", seed, i.cast("string")), 512))
    return F.transform(F.regexp_extract_all(F.array_join(digests, ""), F.lit("([0-9a-f]{4})"), F.lit(1)),
                       lambda x: F.conv(x, 16, 10).cast("int"))


def _pick(values, number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (number % len(values) + 1).cast("int"))


def _same_form(text: Column, keep: Column) -> Column:
    """`text` with new digits and letters from its `numbers`, but for the first `keep` signs."""
    def sign(c: Column, i: Column) -> Column:
        number = F.element_at("numbers", (i + 1).cast("int"))
        new = F.when(c.between("0", "9"), (number % 10).cast("string"))
        for script, letters in LETTERS.items():
            fits = c.rlike(rf"[\p{{L}}&&\p{{Is{script}}}]")
            letter = F.substring(F.lit(letters), (number % len(letters) + 1).cast("int"), F.lit(1))
            new = new.when(fits & (c == F.lower(c)), letter).when(fits, F.upper(letter))
        return F.when((i < keep) | (c == ""), c).otherwise(new.otherwise(
            F.when(c.rlike(r"\p{L}"), F.substring(F.lit(LETTERS["Latin"]), (number % 26 + 1).cast("int"), F.lit(1)))
            .otherwise(c)))

    return F.array_join(F.transform(F.split(text, ""), sign), "")


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes the Luhn sum a multiple of ten."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    weighed = F.transform(digits, lambda d, i: F.when(i == 0, 0).when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    total = F.aggregate(weighed, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), ((10 - total % 10) % 10).cast("string"))


def _surrogate(attempt: int) -> Column:
    """A surrogate for the row's `kind` and `original`, by its `numbers`."""
    number = lambda i: F.element_at("numbers", i + 1)
    longer = max(0, attempt + 1 - SAME_LENGTH_DRAWS)
    form = F.concat("original", F.lit("0" * longer))
    def name(script_name: str) -> Column:
        ending = reduce(lambda rest, kind: F.when(F.col("kind") == kind, ENDINGS[kind][script_name]).otherwise(rest),
                        ENDINGS, F.lit(""))
        return F.initcap(F.concat(*(_pick(SYLLABLES[script_name], number(i)) for i in range(2 + attempt)), ending))

    top_level = F.concat(F.lit("."), F.substring_index("original", ".", -1))
    before = F.substring(F.col("original"), F.lit(1), F.length("original") - F.length(top_level))
    return F.when(F.col("kind").isin(*ENDINGS), reduce(
        lambda rest, script: F.when(F.col("original").rlike(rf"\p{{Is{script}}}"), name(script)).otherwise(rest),
        ("Cyrillic", "Greek"), name("Latin"))) \
        .when(F.col("kind") == "email", F.concat(_same_form(F.concat(F.lit("a" * longer), before), F.lit(0)), top_level)) \
        .when(F.col("kind") == "ip", F.concat_ws(".", *((number(i) % 254 + 1).cast("string") for i in range(4 + longer)))) \
        .when(F.col("kind") == "card", _with_check_digit(_same_form(form, F.lit(1)))) \
        .when(F.col("kind") == "phone", _same_form(form, F.length(F.regexp_extract("original", r"^\+\d", 0)))) \
        .when(F.col("kind") == "iban", _same_form(form, F.lit(2))) \
        .otherwise(_same_form(form, F.lit(0)))


def _distinct_surrogates(originals: DataFrame, key: str) -> DataFrame:
    """`kind, original, surrogate`, one to one.  Originals whose surrogate is taken, or is
    itself an original, draw again."""
    done, waiting = None, originals
    first = Window.partitionBy("surrogate").orderBy("kind", "original")
    for attempt in count():
        drawn = waiting.withColumn("numbers", _numbers(key, attempt, F.length("original") + 8 + attempt)) \
            .withColumn("surrogate", _surrogate(attempt)).drop("numbers")
        taken = originals.select(F.col("original").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("surrogate"))
        drawn = stored(drawn.withColumn("place", F.row_number().over(first)).join(
            taken.distinct().withColumn("taken", F.lit(True)), "surrogate", "left"), "surrogates")
        free = (F.col("place") == 1) & F.col("taken").isNull()
        accepted = drawn.where(free).select("kind", "original", "surrogate")
        done = accepted if done is None else done.unionByName(accepted)
        waiting = drawn.where(~free).select("kind", "original")
        if waiting.isEmpty():
            return done


def _new_pieces(pieces: DataFrame, key: str) -> DataFrame:
    """`piece, entries` for distinct pieces: what becomes of the piece, and of each part of a
    name where it stands alone (marked by `_MARK`), as `old, new`."""
    parts = pieces.select("piece", F.posexplode(_parts(F.col("piece"))).alias("part", "x")).select("piece", "part", "x.*")
    person = F.regexp_replace("piece", f"^{_TITLED}", "")
    given = parts.where(F.col("kind").isin("female", "male", "neutral")).select("piece", person.alias("person"), "kind").distinct()
    known = given.where("kind <> 'neutral'").groupBy("person").agg(F.min("kind").alias("gender"))
    genders = given.where("kind = 'neutral'").join(known, "person").select("piece", "gender")
    parts = stored(parts.join(genders, "piece", "left").withColumn("kind", F.when(
        F.col("kind") == "neutral", F.coalesce("gender", "kind")).otherwise(F.col("kind"))).drop("gender"), "personal-parts")
    surrogates = _distinct_surrogates(stored(parts.where("kind is not null").select("kind", "original").distinct(), "originals"), key)
    alone = F.when(F.col("kind").isin(*ENDINGS), F.struct(F.concat(F.lit(_MARK), "original").alias("old"), F.col("surrogate").alias("new")))
    new = F.concat("before", F.coalesce("surrogate", _other_initial(F.col("original"), key)))
    return parts.join(surrogates, ["kind", "original"], "left").groupBy("piece").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", new.alias("new")))), lambda x: x.new), "").alias("new"),
        F.collect_set(alone).alias("alone")).select("piece", F.concat(
            F.array(F.struct(F.col("piece").alias("old"), "new")), "alone").alias("entries"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Replaces personal data in `text` by surrogates that depend on the secret `key`.

    Returns all rows and columns with the new text, and `n_replaced`, the number of places
    (replaced if there).  Null and empty texts stay as they are.  Texts with personal data lose
    the control character U+0001, which marks places on the way.
    """
    own = documents.drop("n_replaced")
    # Texts without personal data, nearly all, are not moved.
    has_data = F.coalesce(F.col("text").rlike(_HINT) & F.col("text").rlike(_ANY), F.lit(False))
    clean = own.where(~has_data).withColumn("n_replaced", F.lit(0))
    marked = F.regexp_replace(F.translate("text", _MARK, ""), f"({_ANY})", f"{_MARK}$1{_MARK}")
    found = stored(own.where(has_data).select(F.struct("*").alias("own"), F.split(marked, _MARK).alias("pieces"),
                                              F.monotonically_increasing_id().alias("row")), "personal-data")
    places = found.select("row", F.explode(F.array_distinct(F.filter("pieces", lambda _, i: i % 2 == 1))).alias("piece"))
    new = places.join(_new_pieces(stored(places.select("piece").distinct(), "personal-pieces"), key), "piece")
    # A name's part that is a given name here and a surname there has one surrogate without title.
    by_row = new.select("row", F.inline("entries")).groupBy("row", "old").agg(
        F.min("new").alias("new")).groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("old", "new"))).alias("new"))
    has_names = F.exists(F.map_keys("new"), lambda old: old.startswith(_MARK))

    def renewed(piece: Column, i: Column) -> Column:
        """The piece as `old, new`, and text between pieces word by word if names may be in it."""
        words = F.split(F.regexp_replace(piece, rf"(?<![\p{{L}}\p{{M}}])({_WORD})", f"{_MARK}$1{_MARK}"), _MARK)
        return F.when(i % 2 == 1, F.array(F.struct(piece.alias("old"), F.col("new")[piece].alias("new")))).when(
            F.col("has_names"), F.transform(words, lambda word, j: F.struct(word.alias("old"), F.when(
                j % 2 == 1, F.col("new")[F.concat(F.lit(_MARK), word)]).alias("new")))).otherwise(
            F.array(F.struct(piece.alias("old"), F.lit(None).cast("string").alias("new"))))

    replaced = found.join(by_row.withColumn("has_names", has_names), "row").select(
        "own", F.flatten(F.transform("pieces", renewed)).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda x: F.coalesce(x.new, x.old)), "")
    return clean.unionByName(replaced.select(
        *(text.alias(c) if c == "text" else F.col("own")[c].alias(c) for c in own.columns),
        F.size(F.filter("pieces", lambda x: x.new != x.old)).alias("n_replaced")))
