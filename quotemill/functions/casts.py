"""Strict parsing of strings as numbers, booleans and timestamps.

Spark's casts are more lenient than the feed allows, so each is guarded by a regex. Invalid input
returns null and never raises, whether ANSI mode is on or off. Callers can distinguish invalid
from missing values by checking the original string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's formats for integers, booleans and timestamps (dd/MM/yyyy HH:mm).
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
BOOLEAN_PATTERN = r"(?i)\A *(?:true|t|yes|y|1|false|f|no|n|0) *\z"
DAY_FIRST_TIMESTAMP_PATTERN = (
    r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}\z"
)

# Patterns for schema inference. A value with a leading zero is treated as an identifier rather
# than a number, so phone numbers remain strings.
_PLAIN_NUMBER_PATTERN = r"\A[+-]?(?!0[0-9])[0-9]+(?:\.[0-9]+)?\z"
_BOOLEAN_LITERAL_PATTERN = r"(?i)\A(?:true|false)\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIMESTAMP_PATTERN = rf"{_ISO_DATE_PATTERN} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]"


def parse_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits that fit ``sql_type``, allowing surrounding spaces."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_boolean(text: Column) -> Column:
    """Parse a case-insensitive boolean string, allowing surrounding spaces."""
    return F.when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse a valid dd/MM/yyyy HH:mm timestamp by component to avoid time zone conversion."""
    day, month, year, hour, minute = (
        text.substr(start, length).try_cast("int")
        for start, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2))
    )
    timestamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0))
    return F.when(text.rlike(DAY_FIRST_TIMESTAMP_PATTERN), timestamp)


def strict_cast(text: Column, sql_type: str) -> Column:
    """Cast ``text`` to a numeric, boolean or timestamp type, returning null for invalid input."""
    match sql_type:
        case "int" | "bigint":
            return parse_integer(text, sql_type)
        case "double":
            return F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast(sql_type))
        case "boolean":
            return parse_boolean(text)
        case "timestamp_ntz":
            return parse_day_first_timestamp(text)
    raise ValueError(f"no strict reading for type {sql_type!r}")


def infer_value_type(text: Column, iso_dates: bool = False) -> Column:
    """Infer the first matching type: 'bigint', 'double', 'boolean', 'timestamp' or 'string'.

    With ``iso_dates``, also infer yyyy-MM-dd HH:mm:ss as 'timestamp' and yyyy-MM-dd as 'date'.
    """
    is_integer = parse_integer(text, "bigint").isNotNull()
    inferred_type = (
        F.when(
            text.rlike(_PLAIN_NUMBER_PATTERN),
            F.when(is_integer, "bigint").otherwise("double"),
        )
        .when(text.rlike(_BOOLEAN_LITERAL_PATTERN), "boolean")
        .when(parse_day_first_timestamp(text).isNotNull(), "timestamp")
    )
    if iso_dates:
        is_valid_datetime = text.try_cast("timestamp_ntz").isNotNull()
        inferred_type = inferred_type.when(
            text.rlike(rf"{_ISO_TIMESTAMP_PATTERN}\z") & is_valid_datetime, "timestamp"
        )
        inferred_type = inferred_type.when(
            text.rlike(rf"{_ISO_DATE_PATTERN}\z") & is_valid_datetime, "date"
        )
    return inferred_type.when(text.isNotNull(), "string")


def narrowest_common_type(value_types: Column) -> Column:
    """Aggregate value types to the narrowest type compatible with all, defaulting to 'string'."""
    distinct_types = F.collect_set(value_types)
    widest_type = F.array_max(distinct_types)
    common_type = F.when(
        F.forall(
            distinct_types,
            lambda value_type: is_compatible_type(value_type, widest_type),
        ),
        widest_type,
    )
    return F.coalesce(common_type, F.lit("string"))


def is_compatible_type(value_type: Column, column_type: Column) -> Column:
    """Return true if the types match, the column is a string, or a bigint widens to a double."""
    is_widened = (value_type == "bigint") & (column_type == "double")
    return (column_type == "string") | (value_type == column_type) | is_widened
