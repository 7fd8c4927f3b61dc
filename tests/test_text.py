"""Text repair and byte fitting against a direct implementation of the rules."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.text import fit_text_width, repair_text


def fit_by_loop(raw: bytes | None, width: int):
    """The fitting rule applied step by step."""
    if raw is None:
        return None
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        pass
    s = raw.decode("utf-8", "replace")
    while len(s.encode()) > width:
        i = s.rfind("�")
        if i >= 0:
            s = s[:i] + s[i + 1:]
        elif len(s) <= 1:
            return None
        else:
            s = s[:-1]
    return s


FIXTURE = [
    ("616263", 3, "abc", "abc"),
    ("61FF62", 5, "a�b", "a�b"),
    ("61FF62", 3, "a�b", "ab"),
    ("61FF62FF63", 6, "a�b�c", "a�bc"),
    ("61FF62FF63", 5, "a�b�c", "abc"),
    ("616263FF6465", 4, "abc�de", "abcd"),
    ("61C3A9FF", 2, "aé�", "a"),
    ("61F09F9880FF", 3, "a\U0001F600�", "a"),
    ("C3A9FF", 1, "é�", None),
    ("FF", 1, "�", ""),
]


def _run(spark, cases):
    df = spark.createDataFrame([(i, raw, w) for i, (raw, w) in enumerate(cases)], "id int, raw binary, w int")
    out = df.select("id", repair_text(F.col("raw")).alias("r"), fit_text_width(F.col("raw"), F.col("w")).alias("f"))
    return {r.id: (r.r, r.f) for r in out.collect()}


def test_fixture_cases(spark):
    got = _run(spark, [(bytes.fromhex(h), w) for h, w, _, _ in FIXTURE])
    for i, (_, _, repaired, fitted) in enumerate(FIXTURE):
        assert got[i] == (repaired, fitted)


def test_null_stays_null(spark):
    assert _run(spark, [(None, 5)])[0] == (None, None)


def test_readable_text_is_never_cut(spark):
    long = ("é" * 50).encode()
    assert _run(spark, [(long, 10)])[0] == ("é" * 50, "é" * 50)


def test_random_byte_strings_match_the_loop(spark):
    # Made-up byte strings mixing valid characters, stray bytes and cut sequences.
    rng = random.Random(7)
    pieces = [b"a", b"\xc3\xa9", b"\xf0\x9f\x98\x80", b"\xff", b"\xe2\x82", b"\xef\xbf\xbd", b" ", b"\xe4\xb8\xad", b"\x80"]
    cases = [(b"".join(rng.choice(pieces) for _ in range(rng.randint(0, 18))), rng.randint(0, 24)) for _ in range(2000)]
    got = _run(spark, cases)
    for i, (raw, w) in enumerate(cases):
        assert got[i] == (raw.decode("utf-8", "replace"), fit_by_loop(raw, w)), (raw.hex(), w)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=24), st.integers(0, 30)), min_size=1, max_size=40))
def test_property_fit(spark, cases):
    got = _run(spark, cases)
    for i, (raw, w) in enumerate(cases):
        assert got[i] == (raw.decode("utf-8", "replace"), fit_by_loop(raw, w))


def test_valid_text_round_trips(spark, data_dir):
    person = spark.read.parquet(f"{data_dir}/sf0.001/person.parquet")
    rows = person.select("name", repair_text(F.col("name")).alias("r")).collect()
    for r in rows:
        if r.name is None:
            assert r.r is None
            continue
        raw = bytes(r.name)
        assert r.r == raw.decode("utf-8", "replace")
        try:
            assert r.r.encode() == raw.decode("utf-8").encode()
        except UnicodeDecodeError:
            pass


def test_single_byte_charset(spark):
    df = spark.createDataFrame([(bytes([0x63, 0x61, 0x66, 0xE9]),)], "raw binary")
    assert df.select(repair_text(F.col("raw"), "ISO-8859-1").alias("t")).first().t == "café"
