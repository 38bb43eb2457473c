"""Strict JSON acceptance for lines, messages and request bodies.

Spark's JSON readers stop after the first value and ignore whatever follows,
so ``{"a":1} junk`` would parse. A text is accepted here only when it is valid
UTF-8 and holds exactly one JSON value (an object, where required) with
optional JSON white space around it. All checks are JVM expressions:

* the text is wrapped as ``[text]`` and parsed with strict JSON options (no
  single quotes, unquoted keys, comments, raw control characters, unknown
  escapes or leading zeros); exactly one element must come back, which also
  rejects trailing text, extra values and stray closing braces;
* wrapping it as ``{"k":text}`` rejects a stray closing bracket, the one case
  the array wrapper cannot see.

Fields of an accepted object are then read by name; a repeated key keeps its
last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_WS = r"[ \t\n\r]"

# Strings in a JSON text may be as long as a column value can be.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}

# Jackson options that make Spark's JSON parser follow the JSON grammar.
STRICT_JSON = ANY_LENGTH | {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
}


def _as_text(col: Column) -> Column:
    return col.cast("string")


def first_char(text: Column) -> Column:
    """First character after leading JSON white space ('' for blank text)."""
    return F.regexp_extract(text, f"^{_JSON_WS}*(.)", 1)


def is_single_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value; never null."""
    text = _as_text(text)
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    wrapped_object = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    ok = F.is_valid_utf8(text) & (F.size(values) == 1) & wrapped_object.isNotNull()
    return F.coalesce(ok, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object; never null."""
    text = _as_text(text)
    return is_single_json_value(text) & (first_char(text) == "{")


def parse_json_object(text: Column, ddl: str) -> Column:
    """Fields of an accepted JSON object read by name with the given schema.

    Keys are matched by name, extra keys are ignored and missing or null
    fields are null. Returns null when the text is not accepted.
    """
    text = _as_text(text)
    return F.when(is_json_object(text), F.from_json(text, ddl, ANY_LENGTH))
