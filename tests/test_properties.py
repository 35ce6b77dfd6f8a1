"""Property tests over small inputs that the tests build."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adsift.functions.text import utf16_length

KEYS = st.sampled_from(["k1", "k2", "k3", "", "k 1"])
QUALS = st.sampled_from(["q", "Q", "q2"])


def _put(pid, day, key, qual, value):
    return (pid, datetime.datetime(2024, 3, 1) + datetime.timedelta(days=day),
            f"{key},{qual},{value}")


PUTS = st.lists(st.tuples(st.integers(0, 3), KEYS, QUALS, st.sampled_from(["1", "2", "x y"])),
                min_size=1, max_size=25)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="ab漢𠂉😀", max_size=5), min_size=1, max_size=20))
def test_utf16_length(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(utf16_length(F.col("w"))).collect()]
    assert got == [len(w.encode("utf-16-be")) // 2 for w in words]


def _decimal_rule(text):
    """Surrounding spaces/tabs ignored; sign, digits, fraction, exponent only."""
    import re
    if text is None or not re.fullmatch(r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*",
                                        text):
        return None
    return float(text.strip(" \t"))


_JSON_VALUES = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10 ** 6, 10 ** 6), st.text(max_size=4)),
    lambda inner: st.one_of(st.lists(inner, max_size=3),
                            st.dictionaries(st.text(max_size=3), inner, max_size=3)),
    max_leaves=6)
_USER_KEYS = st.sampled_from(["email", "phoneNbr", "birthday", "isRegistered", "isLogin", "addr",
                              "gender", "id", "account", "Email", "loc"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.dictionaries(_USER_KEYS, _JSON_VALUES, max_size=6),
                          st.dictionaries(st.sampled_from(["logType", "email", "event"]),
                                          _JSON_VALUES, max_size=3)),
                min_size=1, max_size=10))
def test_redaction_laws(spark, events):
    import json

    from adsift.operators import redact
    # Made-up shop log lines with personal fields, for the test.
    lines = [f"2024-03-01 00:00:00 INFO {json.dumps({**top, 'u': user})}" for user, top in events]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    out = [(json.loads(r.value), r.status) for r in redact.redact_lines(df).collect()]
    for (user, top), (value, status) in zip(events, out):
        assert status == "ok"
        assert not set(value["u"]) & set(redact.PERSONAL_FIELDS)
        assert set(value["u"]) == set(user) - set(redact.PERSONAL_FIELDS)
        assert {k: v for k, v in value.items() if k != "u"} == top
    again = spark.createDataFrame([(f"d t L {json.dumps(v)}",) for v, _ in out], "value string")
    assert [json.loads(r.value) for r in redact.redact_lines(again).collect()] == [v for v, _ in out]
