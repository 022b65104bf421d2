"""Column functions that decode and encode the survey's protobuf messages.

Decoding runs in Arrow UDFs, because a varint stream with
skippable fields has no built-in Spark equivalent (``from_protobuf`` needs the
optional spark-protobuf package and maps enums and defaults differently).
Within each Arrow batch every distinct byte string is decoded once: bodies
repeat heavily, since a vote has only a few hundred common encodings.

Encoding is the reverse and needs no Python: canonical varints are assembled
from 7-bit groups with built-in expressions, so it stays in whole-stage codegen.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotbox.functions import wire

# Executors rebuild the UDFs from their pickled code, so they do not need this
# package installed.
cloudpickle.register_pickle_by_value(wire)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOTE_TYPE = T.StructType(
    [
        T.StructField("language", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("malformed", T.BooleanType(), False),
    ]
)

BUCKET_TYPE = T.StructType(
    [
        T.StructField("language", T.IntegerType(), False),
        T.StructField("age", T.IntegerType(), False),
        T.StructField("count", T.LongType(), False),
    ]
)
BUCKETS_TYPE = T.ArrayType(BUCKET_TYPE, False)

# Largest count a Bucket can hold: its count field is an int32.
MAX_BUCKET_COUNT = 2**31 - 1


def _distinct(values: pa.Array) -> tuple[list, pa.Array]:
    """Distinct non-null values of a batch and, per row, the index of its value (null for null)."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary.to_pylist(), encoded.indices


def _decode_votes(bodies: pa.Array, fail: bool) -> pa.Array:
    uniques, indices = _distinct(bodies)
    if fail and indices.null_count:
        raise ValueError("null vote payload")
    language = np.zeros(len(uniques), dtype=np.int32)
    age = np.zeros(len(uniques), dtype=np.int32)
    ok = np.zeros(len(uniques), dtype=bool)
    for i, body in enumerate(uniques):
        try:
            language[i], age[i] = wire.decode_vote(body)
            ok[i] = True
        except wire.MalformedMessage as err:
            if fail:
                raise ValueError(f"malformed vote payload {body.hex()}: {err}") from err
    good = pa.array(ok)
    fields = pa.StructArray.from_arrays(
        [
            pa.array(language, mask=~ok),
            pa.array(age, mask=~ok),
            pc.invert(good),
        ],
        fields=[pa.field("language", pa.int32()), pa.field("age", pa.int32()), pa.field("malformed", pa.bool_(), False)],
    )
    picked = fields.take(indices)
    # A null body is malformed, with null fields.
    malformed = pc.fill_null(picked.field("malformed"), True)
    return pa.StructArray.from_arrays(
        [picked.field("language"), picked.field("age"), malformed],
        fields=[pa.field("language", pa.int32()), pa.field("age", pa.int32()), pa.field("malformed", pa.bool_(), False)],
    )


@F.arrow_udf(VOTE_TYPE)
def _decode_votes_marking(bodies: pa.Array) -> pa.Array:
    return _decode_votes(bodies, fail=False)


@F.arrow_udf(VOTE_TYPE)
def _decode_votes_failing(bodies: pa.Array) -> pa.Array:
    return _decode_votes(bodies, fail=True)


# Decoding is deterministic, but Catalyst copies deterministic expressions into
# filters it pushes below them, and a copied Python UDF is evaluated twice.
# Marked this way, each UDF runs once per row; filters on raw columns belong
# before the decode, where they still reach the scan.
_decode_votes_marking = _decode_votes_marking.asNondeterministic()
_decode_votes_failing = _decode_votes_failing.asNondeterministic()


def decode_vote(body: Column | str, on_error: str = "mark") -> Column:
    """Decode a ``Vote`` payload into ``struct<language, age, malformed>``.

    With ``on_error="mark"`` a null or malformed payload gives ``malformed``
    true and null fields, so one bad request fails alone. With
    ``on_error="fail"`` it fails the job, as a corrupt log record should.
    """
    if on_error not in ("mark", "fail"):
        raise ValueError("on_error must be 'mark' or 'fail'")
    udf = _decode_votes_marking if on_error == "mark" else _decode_votes_failing
    return udf(F.col(body) if isinstance(body, str) else body)


_ARROW_BUCKET = pa.struct(
    [pa.field("language", pa.int32(), False), pa.field("age", pa.int32(), False), pa.field("count", pa.int64(), False)]
)


@F.arrow_udf(BUCKETS_TYPE)
def _decode_survey_results(values: pa.Array) -> pa.Array:
    uniques, indices = _distinct(values)
    offsets, flat, cache = [0], [], {}
    for value in uniques:
        try:
            buckets = wire.decode_survey_result(value, cache)
        except wire.MalformedMessage as err:
            raise ValueError(f"malformed snapshot value {value.hex()}: {err}") from err
        flat.extend(buckets)
        offsets.append(len(flat))
    columns = list(zip(*flat)) if flat else [(), (), ()]
    items = pa.StructArray.from_arrays(
        [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64())],
        fields=list(_ARROW_BUCKET),
    )
    per_value = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
    return per_value.take(indices)


_decode_survey_results = _decode_survey_results.asNondeterministic()


def decode_snapshot(value: Column | str) -> Column:
    """Decode a ``SurveyResult`` into its bucket array, in stored order.

    Empty bytes give an empty array; a malformed value fails the job.
    """
    return _decode_survey_results(F.col(value) if isinstance(value, str) else value)


def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


# Bytes 6 to 10 of the varint of every negative int32: its sign extension.
NEGATIVE_INT32_TAIL = bytes.fromhex("FFFFFFFF01")


def varint_bytes(value: Column) -> Column:
    """Bytes of the base-128 varint of an int32-range integer column, as binary.

    Non-negative values take one byte per started 7 bits, at most five.
    Negative values are sign-extended to 64 bits, as protobuf does for int32
    and enum fields: their first five bytes carry the low 35 bits and the
    last five are always ``FF FF FF FF 01``. The five leading bytes are packed
    into one long and turned into binary once. The expression has no
    branches, so its generated code stays small enough to be compiled to
    machine code. Callers pass int32 values (counts are checked first).
    """
    u = value.cast("long")
    # A shifted value is non-zero while bytes remain; for a negative long it
    # always is, so every one of its five leading bytes continues.
    remaining = [(F.shiftrightunsigned(u, 7 * i) != 0).cast("long") for i in range(1, 6)]
    packed = None
    for i in range(5):
        group = F.shiftrightunsigned(u, 7 * i).bitwiseAND(0x7F).bitwiseOR(remaining[i] * 0x80)
        part = F.shiftleft(group, 56 - 8 * i)
        packed = part if packed is None else packed.bitwiseOR(part)
    size = F.lit(1) + sum(remaining[:4])
    head = F.substring(F.unhex(F.lpad(F.hex(packed), 16, "0")), 1, size.cast("int"))
    tail = F.substring(F.lit(bytearray(NEGATIVE_INT32_TAIL)), 1, (u < 0).cast("int") * len(NEGATIVE_INT32_TAIL))
    return F.concat(head, tail)


def varint_hex(value: Column) -> Column:
    """Hex text of the base-128 varint of an integer column (see :func:`varint_bytes`)."""
    return F.hex(varint_bytes(value))


def field_hex(tag_hex: str, value: Column) -> Column:
    """Hex of one varint field, or null when the value is 0 (proto3 omits zeros)."""
    return F.when(value != 0, F.concat(F.lit(tag_hex), varint_hex(value)))


# Tags of the varint fields: field number << 3 | wire type 0.
TAG_LANGUAGE, TAG_AGE, TAG_COUNT = "08", "10", "18"
# Tag of a repeated bucket in SurveyResult: field 1, wire type 2.
TAG_BUCKET = "0A"


def vote_hex(language: Column, age: Column) -> Column:
    """Hex of the canonical ``Vote`` encoding; ``(0, 0)`` is the empty string."""
    return F.hex(encode_vote(language, age))


# A varint field is its one-byte tag and at most ten varint bytes.
MAX_FIELD_BYTES = 1 + wire.MAX_VARINT_BYTES


def _field_bytes(tag_hex: str, value: Column) -> Column:
    """A varint field with its tag byte, or empty bytes when the value is 0.

    The zero case keeps none of the field's bytes instead of branching, which
    keeps the generated code small.
    """
    field = F.concat(F.lit(bytearray.fromhex(tag_hex)), varint_bytes(value))
    return F.substring(field, 1, (value != 0).cast("int") * MAX_FIELD_BYTES)


def encode_vote(language: Column | str, age: Column | str) -> Column:
    """Canonical ``Vote`` bytes: language then age, each omitted when 0."""
    language = F.col(language) if isinstance(language, str) else language
    age = F.col(age) if isinstance(age, str) else age
    return F.concat(_field_bytes(TAG_LANGUAGE, language), _field_bytes(TAG_AGE, age))


def bucket_hex(language: Column, age: Column, count: Column) -> Column:
    """Hex of one length-prefixed ``Bucket`` entry of a ``SurveyResult``.

    Arguments should be plain columns: each is referenced several times.
    A bucket body is at most three tags and three 10-byte varints, 33 bytes,
    so its length prefix is always a single byte.
    """
    body = F.concat_ws("", field_hex(TAG_LANGUAGE, language), field_hex(TAG_AGE, age), field_hex(TAG_COUNT, count))
    return F.concat(F.lit(TAG_BUCKET), _hex_byte((F.length(body) / 2).cast("int")), body)


def checked_count(count: Column) -> Column:
    """A bucket count, failing the job when it exceeds the int32 field that holds it."""
    return F.when(
        count > MAX_BUCKET_COUNT,
        F.raise_error(F.concat(F.lit("bucket count above 2147483647: "), count.cast("string"))),
    ).otherwise(count)


def snapshot_from_hex_parts(parts: Column) -> Column:
    """Bytes of a ``SurveyResult`` from an ordered array of bucket hex strings."""
    return F.unhex(F.array_join(parts, ""))
