"""Licence expressions such as ``mit or (gpl-2.0 with classpath-exception-2.0)``.

Operators bind as in SPDX: ``with`` before ``and`` before ``or``. Everything is in lower case.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

# Restriction score per licence family, from 0 (unrestricted) to 1 (no reuse allowed).
RESTRICTION_SCORES = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd", "wtfpl"], 0.0),
    **dict.fromkeys(["mit", "isc", "bsd", "zlib", "bsl", "apache"], 0.1),
    **dict.fromkeys(["cc-by", "odc-by", "artistic"], 0.2),
    **dict.fromkeys(["lgpl", "mpl", "epl", "cddl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "eupl", "odbl", "cc-by-sa"], 0.6),
    **dict.fromkeys(["agpl", "sspl"], 0.7),
    **dict.fromkeys(["cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"], 0.9),
    "reserved": 1.0,
}
UNKNOWN, UNKNOWN_RESTRICTION = "other", 0.8

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9][a-z0-9.:+-]*(?<![.:-])|\S")
# Multiplier applied to the restriction score of a licence that has an exception.
_EXCEPTION_RESTRICTION_FACTOR = 0.7


@dataclass(frozen=True, order=True)
class LicenceTerms:
    """Licences that must all be complied with, and their highest restriction score."""

    restriction: float
    licences: tuple[str, ...]


def get_licence_family(identifier: str) -> str:
    """Return the licence family by longest prefix match, e.g. ``gpl`` for ``gpl-3.0-only``."""
    parts = re.split(r"[-+]|v(?=\d)", identifier, maxsplit=4)
    prefixes = ("-".join(parts[:length]) for length in range(len(parts), 0, -1))
    return next(
        (prefix for prefix in prefixes if prefix in RESTRICTION_SCORES), UNKNOWN
    )


def parse_leading_expression(line: str) -> list[str]:
    """Return the tokens of the longest valid expression at the start of the line, or ``[]``."""
    tokens = []
    valid_length = 0
    depth = 0
    expects_operand = True
    for token in (match[0] for match in _TOKEN_PATTERN.finditer(line)):
        if token == ("(" if expects_operand else ")") and (expects_operand or depth):
            depth += 1 if expects_operand else -1
        elif _is_identifier(token) if expects_operand else token in _PRECEDENCE:
            expects_operand = not expects_operand
        else:
            break
        tokens.append(token)
        if not expects_operand and not depth:
            valid_length = len(tokens)
    return tokens[:valid_length]


def extract_licence_ids(tokens: Sequence[str]) -> list[str]:
    """Return the licence identifiers in ``tokens``, excluding exception identifiers."""
    previous_tokens = [None, *tokens]
    return [
        t
        for t, previous in zip(tokens, previous_tokens)
        if _is_identifier(t) and previous != "with"
    ]


def to_postfix(tokens: Sequence[str]) -> list[str]:
    """Convert a well-formed infix expression to postfix with the shunting-yard algorithm."""
    output, operator_stack = [], []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    return output + operator_stack[::-1]


def evaluate(tokens: Sequence[str]) -> LicenceTerms:
    """Return the least restrictive terms satisfying an expression, breaking ties alphabetically."""
    stack = []
    for token in to_postfix(tokens):
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(_apply_operator(token, left, right))
        else:
            stack.append(
                LicenceTerms(
                    RESTRICTION_SCORES.get(
                        get_licence_family(token), UNKNOWN_RESTRICTION
                    ),
                    (token,),
                )
            )
    return stack.pop() if stack else LicenceTerms(0.0, ())


def _apply_operator(
    operator: str, left: LicenceTerms, right: LicenceTerms
) -> LicenceTerms:
    if operator == "or":
        return min(left, right)
    if operator == "and":
        licences = tuple(sorted({*left.licences, *right.licences}))
        return LicenceTerms(max(left.restriction, right.restriction), licences)
    licences_with_exception = tuple(
        f"{licence} with {right.licences[0]}" for licence in left.licences
    )
    return LicenceTerms(
        left.restriction * _EXCEPTION_RESTRICTION_FACTOR, licences_with_exception
    )


def _is_identifier(token: str) -> bool:
    return token.isascii() and token[0].isalnum() and token not in _PRECEDENCE
