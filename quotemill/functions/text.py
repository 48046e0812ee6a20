"""Normalization of headers, codes, postcodes and phone numbers, and record hashing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normal_code(text: Column | str) -> Column:
    """Normalize a code or postcode by removing spaces and uppercasing ASCII letters."""
    return F.translate(text, ascii_lowercase + " ", ascii_uppercase)


def normal_header(header: Column) -> Column:
    """Normalize a header by lowercasing it and removing spaces and underscores."""
    return F.lower(F.replace(F.replace(header, F.lit(" ")), F.lit("_")))


def null_if(text: Column, placeholder: str) -> Column:
    """Replace exact ``placeholder`` matches with null. Plans much faster than ``nullif`` in bulk."""
    return F.when(text != placeholder, text)


def phone_digits(phone_number: Column | str) -> Column:
    """Extract a phone number's ASCII digits, or null if there are too few or all are zeros."""
    digits = F.regexp_replace(phone_number, "[^0-9]+", "")
    valid_digits = F.regexp_extract(digits, f"^(?!0*$).{{{MIN_PHONE_DIGITS},}}", 0)
    return F.nullif(valid_digits, F.lit(""))


def postcode_area(postcode: Column | str) -> Column:
    """Extract the one or two letters before a postcode's first digit, uppercased, or 'unknown'."""
    letters = F.regexp_substr(postcode, F.lit("^[A-Za-z]{1,2}(?=[0-9])"))
    return F.coalesce(normal_code(letters), F.lit("unknown"))


def fingerprint(*columns: str) -> Column:
    """Return the 32-byte SHA-256 hash of the columns serialized as JSON."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), json_options), 256))
