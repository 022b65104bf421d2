"""Protobuf wire decoding and encoding written as DuckDB SQL expressionpb_s.

These state the expected results of the decoding and encoding jobs in plain
SQL, independently of the Python decoder the jobs use, so the two can be
compared on whole tablepb_s. A message is read byte by byte with ``list_reduce``
over a state that holds the reading mode (0 tag, 1 varint value, 2 length,
3 skipping a payload, 9 malformed), the varint being accumulated, the last
value of fields 1 to 3, and the offsets of every field-1 length-delimited
payload (the buckets of a ``SurveyResult``).
"""

from __future__ import annotations

_HEX_DIGITS = "'0123456789ABCDEF'"

# The varint accumulated so far, including the current byte ``b``.
_ACC = "(pb_s.acc + ((pb_b & 127)::HUGEINT << (7 * pb_s.nb)))"


def _int32(x: str) -> str:
    low = f"(({x}) % 4294967296)"
    return f"(CASE WHEN {low} >= 2147483648 THEN {low} - 4294967296 ELSE {low} END)::INTEGER"


def _bytes(hex_expr: str) -> str:
    return (
        f"list_transform(range(0, length({hex_expr}) // 2), lambda pb_i: "
        f"(instr({_HEX_DIGITS}, substr({hex_expr}, 2 * pb_i + 1, 1)) - 1) * 16 "
        f"+ instr({_HEX_DIGITS}, substr({hex_expr}, 2 * pb_i + 2, 1)) - 1)"
    )


def _field(n: int) -> str:
    return f"CASE WHEN pb_s.mode = 1 AND pb_b < 128 AND pb_s.fld = {n} THEN {_int32(_ACC)} ELSE pb_s.f{n} END"


_STEP = f"""{{
    'mode': (CASE
        WHEN pb_s.mode = 9 THEN 9
        WHEN pb_s.mode = 3 THEN CASE WHEN pb_s.skip = 1 THEN 0 ELSE 3 END
        WHEN pb_b >= 128 AND pb_s.nb >= 9 THEN 9
        WHEN pb_b >= 128 THEN pb_s.mode
        WHEN pb_s.mode = 0 THEN CASE
            WHEN ({_ACC} >> 3) = 0 THEN 9
            WHEN ({_ACC} & 7) = 0 THEN 1
            WHEN ({_ACC} & 7) = 2 THEN 2
            WHEN ({_ACC} & 7) IN (1, 5) THEN 3
            ELSE 9 END
        WHEN pb_s.mode = 1 THEN 0
        ELSE CASE WHEN {_ACC} > pb_s.n - pb_s.pos - 1 THEN 9 WHEN {_ACC} = 0 THEN 0 ELSE 3 END
    END)::INTEGER,
    'acc': (CASE WHEN pb_s.mode IN (0, 1, 2) AND pb_b >= 128 THEN {_ACC} ELSE 0 END)::HUGEINT,
    'nb': (CASE WHEN pb_s.mode IN (0, 1, 2) AND pb_b >= 128 THEN pb_s.nb + 1 ELSE 0 END)::INTEGER,
    'fld': (CASE WHEN pb_s.mode = 0 AND pb_b < 128 THEN {_ACC} >> 3 ELSE pb_s.fld END)::HUGEINT,
    'skip': (CASE
        WHEN pb_s.mode = 3 THEN pb_s.skip - 1
        WHEN pb_s.mode = 0 AND pb_b < 128 THEN CASE {_ACC} & 7 WHEN 1 THEN 8 WHEN 5 THEN 4 ELSE 0 END
        WHEN pb_s.mode = 2 AND pb_b < 128 THEN {_ACC}
        ELSE pb_s.skip END)::HUGEINT,
    'f1': {_field(1)},
    'f2': {_field(2)},
    'f3': {_field(3)},
    'pos': pb_s.pos + 1,
    'n': pb_s.n,
    'subs': CASE WHEN pb_s.mode = 2 AND pb_b < 128 AND pb_s.fld = 1
        THEN list_append(pb_s.subs, {{'start': pb_s.pos + 1, 'len': {_ACC}::BIGINT}})
        ELSE pb_s.subs END
}}"""


def message_state(hex_expr: str) -> str:
    """SQL for the final reading state of the message whose upper-case hex is ``hex_expr``.

    The message is well formed when ``.mode = 0``; ``.f1``, ``.f2``, ``.f3``
    hold the last int32 value of fields 1 to 3 (0 when absent) and ``.subs``
    the ``start`` and ``len`` of each field-1 length-delimited payload.
    """
    init = (
        "{'mode': 0::INTEGER, 'acc': 0::HUGEINT, 'nb': 0::INTEGER, 'fld': 0::HUGEINT, 'skip': 0::HUGEINT, "
        "'f1': 0::INTEGER, 'f2': 0::INTEGER, 'f3': 0::INTEGER, 'pos': 0::BIGINT, "
        f"'n': (length({hex_expr}) // 2)::BIGINT, 'subs': []::STRUCT(start BIGINT, len BIGINT)[]}}"
    )
    return f"list_reduce({_bytes(hex_expr)}, lambda pb_s, pb_b: {_STEP}, {init})"


def buckets_of(hex_expr: str, state: str) -> str:
    """SQL list of ``{language, age, count}`` for the field-1 payloads of a decoded ``state``.

    Each bucket is itself decoded from its slice of ``hex_expr``; a bucket
    that is not well formed yields a null element.
    """
    inner = message_state(f"substr({hex_expr}, 2 * pb_x.start + 1, 2 * pb_x.len)")
    return (
        f"list_transform(list_transform({state}.subs, lambda pb_x: {inner}), lambda pb_t: CASE WHEN pb_t.mode = 0 "
        f"THEN {{'language': pb_t.f1, 'age': pb_t.f2, 'count': pb_t.f3::BIGINT}} END)"
    )


def varint_hex(value: str) -> str:
    """SQL upper-case hex of the varint of an integer; negatives are sign-extended to ten bytepb_s."""
    u = f"(CASE WHEN ({value}) < 0 THEN ({value})::HUGEINT + 18446744073709551616 ELSE ({value})::HUGEINT END)"
    groups = (
        f"list_transform(range(0, 10), lambda pb_i: {{'g': ({u} >> (7 * pb_i)) & 127, 'more': ({u} >> (7 * (pb_i + 1))) > 0, "
        f"'keep': pb_i = 0 OR ({u} >> (7 * pb_i)) > 0}})"
    )
    return (
        f"array_to_string(list_transform(list_filter({groups}, lambda pb_g: pb_g.keep), "
        f"lambda pb_g: lpad(upper(to_hex(CASE WHEN pb_g.more THEN pb_g.g + 128 ELSE pb_g.g END)), 2, '0')), '')"
    )


def vote_hex(language: str, age: str) -> str:
    """SQL hex of the canonical ``Vote`` encoding, zero fields omitted."""
    return (
        f"(CASE WHEN ({language}) <> 0 THEN '08' || {varint_hex(language)} ELSE '' END"
        f" || CASE WHEN ({age}) <> 0 THEN '10' || {varint_hex(age)} ELSE '' END)"
    )


def bucket_hex(language: str, age: str, count: str) -> str:
    """SQL hex of one length-prefixed ``Bucket`` entry of a ``SurveyResult``."""
    body = (
        f"(CASE WHEN ({language}) <> 0 THEN '08' || {varint_hex(language)} ELSE '' END"
        f" || CASE WHEN ({age}) <> 0 THEN '10' || {varint_hex(age)} ELSE '' END"
        f" || CASE WHEN ({count}) <> 0 THEN '18' || {varint_hex(count)} ELSE '' END)"
    )
    return f"('0A' || lpad(upper(to_hex(length({body}) // 2)), 2, '0') || {body})"
