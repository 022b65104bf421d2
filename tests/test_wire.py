"""The protobuf reader on fixed bytes, and round trips through an independent encoder."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotbox.functions import wire

# (payload hex, expected (language, age) or None when malformed). The payloads
# are made up for the test; several are deliberately malformed.
VOTES = [
    ("08031019", (3, 25)),
    ("", (0, 0)),
    ("0803", (3, 0)),
    ("1019", (0, 25)),
    ("08051078", (5, 120)),
    ("08091019", (9, 25)),
    ("080210AC02", (2, 300)),
    ("080110F1FFFFFFFFFFFFFFFF01", (1, -15)),
    ("10190803", (3, 25)),
    ("080108041019", (4, 25)),
    ("080310191807", (3, 25)),
    ("0A01031019", (0, 25)),
    ("0D000000001019", (0, 25)),
    ("090000000000000000", (0, 0)),
    ("080310", None),
    ("08031080", None),
    ("00", None),
    ("0B", None),
    ("0C", None),
    ("0E", None),
    ("0F", None),
    ("0A05", None),
    ("0D0000", None),
    ("08FFFFFFFFFFFFFFFFFF01", (-1, 0)),
    ("08FFFFFFFFFFFFFFFFFFFF01", None),
    ("0880808080808080808080", None),
]


@pytest.mark.parametrize("payload,expected", VOTES)
def test_decode_vote(payload, expected):
    data = bytes.fromhex(payload)
    if expected is None:
        with pytest.raises(wire.MalformedMessage):
            wire.decode_vote(data)
    else:
        assert wire.decode_vote(data) == expected


def test_ten_byte_varint_keeps_low_32_bits():
    # 2**32 + 7 as a varint: the low 32 bits are 7.
    assert wire.decode_vote(bytes.fromhex("088780808010")) == (7, 0)


SNAPSHOTS = [
    ("", []),
    ("0A0408011801", [(1, 0, 1)]),
    ("0A021801", [(0, 0, 1)]),
    ("0A070803101418AC02", [(3, 20, 300)]),
    ("0A060803101418020A060804101E1801", [(3, 20, 2), (4, 30, 1)]),
    ("0A00", [(0, 0, 0)]),
]


@pytest.mark.parametrize("payload,expected", SNAPSHOTS)
def test_decode_survey_result(payload, expected):
    assert wire.decode_survey_result(bytes.fromhex(payload)) == expected


def test_malformed_bucket_fails():
    with pytest.raises(wire.MalformedMessage):
        wire.decode_survey_result(bytes.fromhex("0A03080310"))


def plain_varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while True:
        low = value & 0x7F
        value >>= 7
        out.append(low | (0x80 if value else 0))
        if not value:
            return bytes(out)


int32 = st.integers(min_value=-(2**31), max_value=2**31 - 1)


@settings(max_examples=300, deadline=None)
@given(int32, int32)
def test_decode_matches_plain_encoding(language, age):
    payload = b""
    if language:
        payload += b"\x08" + plain_varint(language)
    if age:
        payload += b"\x10" + plain_varint(age)
    assert wire.decode_vote(payload) == (language, age)
