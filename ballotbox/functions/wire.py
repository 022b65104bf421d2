"""Protocol-buffer wire format readers for the survey's two messages.

A vote is ``Vote { Language language = 1; int32 age = 2; }`` and a published
result is ``SurveyResult { repeated Bucket buckets = 1; }`` with
``Bucket { Language language = 1; int32 age = 2; int32 count = 3; }`` (proto3).

These are the per-row helpers that run inside Arrow UDFs on the executors
(see :mod:`ballotbox.functions.codec`). They only read bytes; encoding is done
with built-in Spark expressions.

Decoding rules:

* fields are read in order and the last occurrence of a field wins;
* varints are read as int32: the low 32 bits, two's complement;
* unknown fields, and known fields sent with wire type 1, 2 or 5, are skipped;
* absent fields are 0, so empty bytes are the vote (0, 0);
* malformed input is an unfinished varint, a varint longer than 10 bytes,
  field number 0, wire type 3, 4, 6 or 7, or a length-delimited or fixed-width
  value that runs past the end of the message.
"""

from __future__ import annotations

from collections.abc import Iterator

# Wire types of the protobuf encoding.
VARINT, FIXED64, LENGTH_DELIMITED, FIXED32 = 0, 1, 2, 5

MAX_VARINT_BYTES = 10


class MalformedMessage(ValueError):
    """Raised when bytes are not a valid protobuf encoding."""


def read_varint(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    """Read one base-128 varint starting at ``pos``; return (value, next position)."""
    value = 0
    shift = 0
    for i in range(MAX_VARINT_BYTES):
        if pos + i >= end:
            raise MalformedMessage("unfinished varint")
        b = buf[pos + i]
        value |= (b & 0x7F) << shift
        if b < 0x80:
            return value, pos + i + 1
        shift += 7
    raise MalformedMessage("varint longer than 10 bytes")


def as_int32(value: int) -> int:
    """Keep the low 32 bits of a varint as a signed 32-bit integer."""
    low = value & 0xFFFFFFFF
    return low - (1 << 32) if low >= (1 << 31) else low


def iter_fields(buf: bytes, start: int = 0, end: int | None = None) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(field, wire_type, value, payload_start)`` for each field in ``buf[start:end]``.

    For varints ``value`` is the raw unsigned value; for length-delimited
    fields it is the payload length and ``payload_start`` its first byte.
    Fixed-width fields yield their width as ``value``.
    """
    end = len(buf) if end is None else end
    pos = start
    while pos < end:
        tag, pos = read_varint(buf, pos, end)
        field, wire_type = tag >> 3, tag & 7
        if field == 0:
            raise MalformedMessage("field number 0")
        if wire_type == VARINT:
            value, pos = read_varint(buf, pos, end)
            yield field, wire_type, value, pos
        elif wire_type == LENGTH_DELIMITED:
            length, pos = read_varint(buf, pos, end)
            if length > end - pos:
                raise MalformedMessage("length-delimited value runs past the end")
            yield field, wire_type, length, pos
            pos += length
        elif wire_type in (FIXED64, FIXED32):
            width = 8 if wire_type == FIXED64 else 4
            if width > end - pos:
                raise MalformedMessage("fixed-width value runs past the end")
            yield field, wire_type, width, pos
            pos += width
        else:
            raise MalformedMessage(f"unsupported wire type {wire_type}")


def _int32_fields(buf: bytes, names: int, start: int = 0, end: int | None = None) -> list[int]:
    """Read varint fields 1..names of a flat message as int32 values, absent ones 0."""
    values = [0] * names
    for field, wire_type, value, _ in iter_fields(buf, start, end):
        if wire_type == VARINT and field <= names:
            values[field - 1] = as_int32(value)
    return values


def decode_vote(buf: bytes) -> tuple[int, int]:
    """Decode a ``Vote`` into ``(language, age)``; raise :class:`MalformedMessage` if invalid."""
    language, age = _int32_fields(buf, 2)
    return language, age


def decode_survey_result(buf: bytes, cache: dict | None = None) -> list[tuple[int, int, int]]:
    """Decode a ``SurveyResult`` into its buckets ``(language, age, count)``, in stored order.

    ``cache`` maps a bucket's bytes to its decoded tuple; snapshots of one key
    share most of their buckets, so decoding a history with one cache reads
    each distinct bucket once.
    """
    buckets = []
    end = len(buf)
    pos = 0
    while pos < end:
        tag = buf[pos]
        if tag == 0x0A and pos + 1 < end and buf[pos + 1] < 0x80:
            # The common case: field 1, length-delimited, with a one-byte length.
            start, stop = pos + 2, pos + 2 + buf[pos + 1]
            if stop > end:
                raise MalformedMessage("length-delimited value runs past the end")
            pos = stop
            field, wire_type = 1, LENGTH_DELIMITED
        else:
            # Any other field: read one with the general reader. For a varint
            # its position is already past the value; otherwise skip the payload.
            field, wire_type, value, start = next(iter_fields(buf, pos, end))
            stop = start if wire_type == VARINT else start + value
            pos = stop
            if not (field == 1 and wire_type == LENGTH_DELIMITED):
                continue
        if cache is None:
            buckets.append(tuple(_int32_fields(buf, 3, start, stop)))
            continue
        key = buf[start:stop]
        bucket = cache.get(key)
        if bucket is None:
            bucket = cache[key] = tuple(_int32_fields(key, 3))
        buckets.append(bucket)
    return buckets
