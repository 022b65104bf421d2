"""Vote operators on small rows built here: codec, gate, verdicts, decades, cleaning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotbox.functions import codec
from ballotbox.functions.text import language_code, language_label, parse_int
from ballotbox.operators import votes
from test_wire import VOTES


def test_decode_and_reencode_fixed_payloads(spark):
    rows = [(i, bytes.fromhex(p)) for i, (p, _) in enumerate(VOTES)] + [(len(VOTES), None)]
    df = votes.decode_votes(spark.createDataFrame(rows, "id long, body binary"), "body", "mark")
    got = {r.id: r for r in df.withColumn("payload", codec.encode_vote("language", "age")).collect()}
    for i, (payload, expected) in enumerate(VOTES):
        row = got[i]
        if expected is None:
            assert row.malformed and row.language is None and row.age is None
        else:
            assert not row.malformed and (row.language, row.age) == expected
    assert got[len(VOTES)].malformed
    # Canonical payloads come back byte for byte.
    for i, payload in enumerate(["08031019", "", "0803", "1019", "08051078", "08091019", "080210AC02",
                                 "080110F1FFFFFFFFFFFFFFFF01"]):
        assert got[i].payload.hex().upper() == payload


def test_failing_decode_raises(spark):
    df = spark.createDataFrame([(bytes.fromhex("080310"),)], "value binary")
    with pytest.raises(Exception, match="malformed vote payload"):
        votes.decode_votes(df, "value", "fail").collect()


int32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(int32, int32), min_size=1, max_size=200))
def test_encode_then_decode_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "language int, age int")
    encoded = df.withColumn("payload", codec.encode_vote("language", "age"))
    decoded = votes.decode_votes(encoded, "payload", "fail")
    assert sorted((r.language, r.age) for r in decoded.collect()) == sorted(pairs)


def test_size_gate_boundary(spark):
    ok = bytes.fromhex("080310191AC101") + bytes(193)
    big = bytes.fromhex("080310191AC201") + bytes(194)
    df = spark.createDataFrame([(1, ok), (2, big), (3, b""), (4, None)], "ballot_id long, body binary")
    judged = {r.ballot_id: r for r in votes.judge_ballots(df).collect()}
    assert len(ok) == 200 and len(big) == 201
    assert judged[1].passes and (judged[1].language, judged[1].age) == (3, 25)
    assert not judged[2].passes and judged[2].verdict == "Payload too large" and judged[2].language is None
    assert judged[3].passes and judged[3].verdict == "Pick a language."
    assert judged[4].body_bytes is None and not judged[4].passes and judged[4].verdict == "Could not parse"


# (language, age, verdict, decade, label); nulls count as 0.
VALIDATION = [
    (1, 1, "Thank you!", 0, "ASSEMBLY"),
    (1, 9, "Thank you!", 0, "ASSEMBLY"),
    (2, 10, "Thank you!", 10, "ERLANG"),
    (4, 119, "Thank you!", 110, "BASH"),
    (5, 120, "Thank you!", 120, "HASKELL"),
    (5, 121, "Invalid age", 120, "HASKELL"),
    (3, 0, "Invalid age", 0, "LISP"),
    (3, -9, "Invalid age", 0, "LISP"),
    (3, -15, "Invalid age", -10, "LISP"),
    (0, 25, "Pick a language.", 20, ""),
    (0, 0, "Pick a language.", 0, ""),
    (9, 25, "Thank you!", 20, ""),
    (-1, 25, "Thank you!", 20, ""),
    (None, 25, "Pick a language.", 20, ""),
    (3, None, "Invalid age", None, "LISP"),
]


def test_verdicts_decades_and_labels(spark):
    df = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(VALIDATION)], "id int, language int, age int")
    out = votes.bucket_ages(df).select(
        "id", votes.vote_verdict().alias("verdict"), "decade", language_label("language").alias("label")
    )
    got = {r.id: (r.verdict, r.decade, r.label) for r in out.collect()}
    for i, (_, _, verdict, decade, label) in enumerate(VALIDATION):
        assert got[i] == (verdict, decade, label)


def test_routing_puts_every_row_on_one_side(spark):
    df = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(VALIDATION)], "id int, language int, age int")
    routed = votes.route_votes(df.withColumn("verdict", votes.vote_verdict())).collect()
    for r in routed:
        assert (r.route == "accepted") == (r.reason is None)
        assert r.route == ("accepted" if r.verdict == "Thank you!" else "rejected")


# (text, as age, as factor)
INTEGER_TEXT = [
    ("25", 25, 25), ("+25", 25, 25), ("007", 7, 7), ("0", 0, 0), ("-5", -5, -5), ("", 0, 15),
    ("abc", 0, 15), (" 25 ", 0, 15), ("25\n", 0, 15), ("25.5", 0, 15), ("1e2", 0, 15),
    ("2147483648", 0, 15), ("2147483647", 2147483647, 2147483647), ("-2147483648", -2147483648, -2147483648),
    ("0x10", 0, 15), ("1_0", 0, 15), ("٢٥", 0, 15), ("２５", 0, 15), (None, 0, 15),
    ("9" * 3200, 0, 15),
]


def test_integer_text(spark):
    df = spark.createDataFrame([(i, r[0]) for i, r in enumerate(INTEGER_TEXT)], "id int, text string")
    got = {r.id: (r.age, r.factor) for r in df.select("id", parse_int("text", 0).alias("age"),
                                                         parse_int("text", 15).alias("factor")).collect()}
    for i, (_, age, factor) in enumerate(INTEGER_TEXT):
        assert got[i] == (age, factor)


def test_language_names_match_exactly(spark):
    # Made-up spellings typed into a form.
    names = ["ASSEMBLY", "ERLANG", "LISP", "BASH", "HASKELL", "UNKNOWN", "lisp", " LISP", "LISP\n",
             "LI​SP", "ＬＩＳＰ", "", "COBOL", None]
    expected = [1, 2, 3, 4, 5, 0, 0, 0, 0, 0, 0, 0, 0, 0]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id int, name string")
    got = {r.id: r.code for r in df.select("id", language_code("name").alias("code")).collect()}
    assert [got[i] for i in range(len(names))] == expected


def test_counts_sum_to_rows_and_keep_duplicates(spark):
    rows = [(3, 25), (3, 29), (4, 30), (3, 25), (9, 25), (0, -15)]
    df = votes.bucket_ages(spark.createDataFrame(rows, "language int, age int"))
    counts = {(r.language, r.age): r["count"] for r in votes.count_buckets(df).collect()}
    assert counts == {(3, 20): 3, (4, 30): 1, (9, 20): 1, (0, -10): 1}
