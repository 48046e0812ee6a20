"""Validate and split individual lines of a delimited file.

A double-quoted field may contain separators and doubled quotes. Backslashes, and quotes inside an
unquoted field, are literal characters. Spark's CSV reader is not used because it silently repairs
malformed lines and drops fields after NUL or U+FFFF. All patterns use possessive quantifiers, so
they run in linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE = '"'
_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+"'


def field_count(line: Column, separator: str) -> Column:
    """Count the fields, returning 0 if a quote is unclosed or text follows a closing quote."""
    field_pattern = _field_pattern(separator)
    has_valid_quoting = line.rlike(
        rf"\A{field_pattern}(?:{separator}{field_pattern})*+\z"
    )
    separator_count = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(separator))
    )
    return (
        F.when(~line.contains(_QUOTE), separator_count + 1)
        .when(has_valid_quoting, F.size(_extract_raw_fields(line, separator)))
        .otherwise(0)
    )


def record_problem(
    line: Column, separator: str, expected_count: Column | int
) -> Column:
    """Return why the line is malformed, or null if it has ``expected_count`` valid fields."""
    actual_count = field_count(line, separator)
    reason = F.when(actual_count == 0, "broken_quoting").otherwise("wrong_field_count")
    return F.when(actual_count != expected_count, reason)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line with valid quoting into unquoted fields, preserving whitespace."""
    unquoted_fields = F.transform(_extract_raw_fields(line, separator), _unquote)
    return F.when(line.contains(_QUOTE), unquoted_fields).otherwise(
        F.split(line, separator)
    )


def _field_pattern(separator: str) -> str:
    return f'(?>{_QUOTED_FIELD}|(?!")[^{separator}]*+)'


def _extract_raw_fields(line: Column, separator: str) -> Column:
    terminated_field_pattern = rf"\G({_field_pattern(separator)}){separator}"
    return F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(terminated_field_pattern)
    )


def _unquote(written: Column) -> Column:
    unescaped = F.replace(
        written.substr(F.lit(2), F.length(written) - 2), F.lit('""'), F.lit(_QUOTE)
    )
    return F.when(written.startswith(_QUOTE), unescaped).otherwise(written)
