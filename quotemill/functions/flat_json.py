"""Parse lines containing one flat JSON object, preserving the original number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON token patterns (RFC 8259).
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

_MEMBER = f"{_STRING}{_WHITESPACE}:{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null)"
_MEMBERS = f"{_MEMBER}{_WHITESPACE}(?:,{_WHITESPACE}{_MEMBER}{_WHITESPACE})*+"
_OBJECT = rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{_MEMBERS})?\}}{_WHITESPACE}\z"

_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"0-9-]++)*+)({_NUMBER})'
# Only fractions, exponents and negative zero have more than one representation.
_NONCANONICAL_NUMBER_HINT = f":{_WHITESPACE}(?:-0|-?[0-9]++[.eE])"


def is_flat_object(line: Column) -> Column:
    """Return true if the line is exactly one valid JSON object with no nested values.

    ``from_json`` alone would accept trailing text and nested values.
    """
    return line.rlike(_OBJECT)


def object_members(line: Column) -> Column:
    """Return a flat object's (key, value) pairs as strings, including duplicate keys.

    Numbers are quoted first because ``from_json`` would normalize 1.50 to 1.5.
    """
    with_quoted_numbers = F.regexp_replace(line, _NEXT_NUMBER, '$1"$2"')
    json_text = F.when(
        line.rlike(_NONCANONICAL_NUMBER_HINT), with_quoted_numbers
    ).otherwise(line)
    return F.map_entries(F.from_json(json_text, "map<string, string>"))
