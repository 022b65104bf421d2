"""Parsing of typed text and naming of language codes, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotbox.functions.constants import LANGUAGES, UNKNOWN_LANGUAGE

# An optional sign and ASCII digits, nothing else: no spaces, no trailing newline.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str, default: int) -> Column:
    """Value of integer text that fits in int32, else ``default`` (null included).

    Only a whole-string sign and ASCII digits count; leading zeros are fine.
    Decimals, exponents, spaces, non-ASCII digits and overflow give the default.
    """
    text = _col(text)
    return F.coalesce(F.when(text.rlike(INTEGER_TEXT), text.try_cast("int")), F.lit(default))


def _name_map() -> Column:
    pairs = []
    for code, name in LANGUAGES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.create_map(*pairs)


def language_code(name: Column | str) -> Column:
    """Code of an exactly spelled, choosable language name; anything else, null included, is 0."""
    return F.coalesce(F.try_element_at(_name_map(), _col(name)), F.lit(UNKNOWN_LANGUAGE))


def language_label(code: Column | str) -> Column:
    """Name of a declared language code 1..5; every other code, 0 included, gives ''."""
    labels = []
    for c, name in LANGUAGES.items():
        labels += [F.lit(c), F.lit(name)]
    return F.coalesce(F.try_element_at(F.create_map(*labels), _col(code)), F.lit(""))
