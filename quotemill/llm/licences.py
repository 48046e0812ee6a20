"""Detect a text's licences from SPDX identifier tags and licence notices.

An Aho-Corasick automaton matches all phrases in a single pass over the text's words. The tags and
notices are then combined into one licence expression and evaluated.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import islice
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from quotemill.llm.batches import with_batch_columns, vectorize_row_function
from quotemill.llm.columns import utf8_or_empty
from quotemill.llm.licence_expressions import (
    evaluate,
    get_licence_family,
    parse_leading_expression,
    extract_licence_ids,
)

# Lowercase phrases mapped to licence labels. Base phrase matches are also counted separately.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
_NAMED_LICENCES = {
    "mit": "mit",
    "isc": "isc",
    "bsd": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "zlib": "zlib",
    "boost software": "bsl",
    "apache": "apache",
    "apache 2 0": "apache",
    "apache software": "apache",
    "mozilla public": "mpl",
    "eclipse public": "epl",
    "general public": "gpl",
    "lesser general public": "lgpl",
    "library general public": "lgpl",
    "affero general public": "agpl",
    "free documentation": "gfdl",
    "european union public": "eupl",
    "open database": "odbl",
}
_COMMONS_CONDITIONS = {
    "": "",
    "-sa": " sharealike",
    "-nc": " noncommercial",
    "-nd": " noderivatives",
    "-nc-sa": " noncommercial sharealike",
    "-nc-nd": " noncommercial noderivatives",
}
NOTICE_PHRASES = {
    **{
        f"{name} licen{c}e": label
        for name, label in _NAMED_LICENCES.items()
        for c in "sc"
    },
    **{
        f"cc by{suffix}".replace("-", " "): f"cc-by{suffix}"
        for suffix in _COMMONS_CONDITIONS
    },
    **{
        f"creative commons attribution{v}": f"cc-by{k}"
        for k, v in _COMMONS_CONDITIONS.items()
    },
    **{f"gnu {label}": label for label in ("gpl", "lgpl", "agpl")},
    "cc0": "cc0",
    "the unlicense": "unlicense",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
_EXCEPTION_PHRASES = (
    "classpath exception",
    "llvm exception",
    "runtime library exception",
)
_TAG_PHRASE = "spdx license identifier"

_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATOR_TO_SPACE_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 32 for byte in range(256)
)
_REST_OF_LINE_PATTERN = re.compile(rb"[ \t:]*([^\r\n]*)")
# Matches the text between alternative licences ("or") or a licence and its exception ("with").
_CONNECTOR_PATTERN = re.compile(
    r"(?: \S+){0,4}? (or|with)(?! later | any later )(?: \S+){0,6} "
)


class _Phrase(NamedTuple):
    """A search phrase. ``kind`` is "licence", "exception" or "tag"."""

    words: str
    kind: str
    label: str


class _PhraseMatch(NamedTuple):
    """A match from ``start`` to ``end`` in the normalised text, starting at word index ``word``."""

    start: int
    end: int
    word: int
    phrase: _Phrase


def scan_licences(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES, text_col: str = "text"
) -> DataFrame:
    """Scan each row's full text and add columns describing the detected licences.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased,
    so phrases match across punctuation and line breaks. The added columns are:

    * ``n_words``; ``n_base``, the number of ``BASE_PHRASES`` matches; ``first_word`` and
      ``last_word``, the zero-based word indexes where the first and last of those matches start,
      or null; and ``base_labels``;
    * ``labels``: the base labels plus those from ``notices`` and tags, sorted and comma-separated;
    * ``expression``: all tags and notices, joined by "and" unless the text joins them by "or" or
      "with". Overlapping notices resolve to the leftmost-longest match. Only the well-formed
      prefix of a tag is used;
    * ``terms``: the least restrictive licences that satisfy the expression;
    * ``score``: the restriction score of those terms, from 0 to 1.

    Texts with no licence information, including null and empty texts, get empty strings and a
    score of 0. Rows are scanned independently, including duplicates.
    """
    phrases = [
        *(
            _Phrase(words, "licence", label)
            for words, label in {**notices, **BASE_PHRASES}.items()
        ),
        *(
            _Phrase(words, "exception", words.replace(" ", "-"))
            for words in _EXCEPTION_PHRASES
        ),
        _Phrase(_TAG_PHRASE, "tag", ""),
    ]

    def scan_batch(texts):
        automaton = ahocorasick.Automaton()
        for phrase in phrases:
            automaton.add_word(
                _join_with_padding(phrase.words.encode().split()), phrase
            )
        automaton.make_automaton()
        return vectorize_row_function(partial(_scan, automaton))(texts)

    output_schema = (
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, expression string, terms string"
    )
    return with_batch_columns(
        docs, utf8_or_empty(text_col).cast("binary"), scan_batch, output_schema
    )


def _scan(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    text = text.lower()
    words = text.translate(_SEPARATOR_TO_SPACE_TABLE).split()
    padded_text = _join_with_padding(words)
    matches = sorted(
        _find_phrase_matches(automaton, padded_text),
        key=lambda match: (match.start, -match.end),
    )
    base_matches = [match for match in matches if match.phrase.words in BASE_PHRASES]
    base_labels = {match.phrase.label for match in base_matches}
    tags = dict(_parse_spdx_tags(text, matches))
    labels = base_labels | {
        get_licence_family(name)
        for tag in tags.values()
        for name in extract_licence_ids(tag)
    }
    disjoint_matches = list(_drop_overlapping_matches(matches, tags))
    labels |= {
        match.phrase.label
        for match in disjoint_matches
        if match.phrase.kind == "licence"
    }
    tokens = _join_with_and(
        [
            *filter(None, tags.values()),
            *_notices_to_expressions(padded_text, disjoint_matches),
        ]
    )
    terms = evaluate(tokens)
    return (
        len(words),
        len(base_matches),
        base_matches[0].word if base_matches else None,
        base_matches[-1].word if base_matches else None,
        ",".join(sorted(base_labels)),
        ",".join(sorted(labels)),
        terms.restriction,
        " ".join(tokens).replace("( ", "(").replace(" )", ")"),
        ",".join(terms.licences),
    )


def _join_with_padding(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends. Latin-1 decoding keeps one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[_PhraseMatch]:
    word_count, previous_end = 0, 0
    for end, phrase in automaton.iter(padded_text):
        word_count += padded_text.count(" ", previous_end, end)
        previous_end = end
        first_word = word_count - len(phrase.words.split())
        yield _PhraseMatch(end - len(phrase.words.encode()), end, first_word, phrase)


def _parse_spdx_tags(
    text: bytes, matches: list[_PhraseMatch]
) -> Iterator[tuple[_PhraseMatch, list[str]]]:
    """Yield each SPDX tag with its expression, parsed up to the end of the line or the next tag."""
    words = _WORD_PATTERN.finditer(text)
    n_consumed = 0
    tag_ends = {}
    for match in (match for match in matches if match.phrase.kind == "tag"):
        end_word = match.word + len(_TAG_PHRASE.split())
        tag_ends[match] = next(islice(words, end_word - n_consumed - 1, None)).end()
        n_consumed = end_word
    for (match, end), limit in zip(
        tag_ends.items(), [*list(tag_ends.values())[1:], len(text)]
    ):
        yield match, parse_leading_expression(
            _REST_OF_LINE_PATTERN.match(text, end, limit)[1].decode("latin-1")
        )


def _drop_overlapping_matches(
    matches: list[_PhraseMatch], tags: dict[_PhraseMatch, list[str]]
) -> Iterator[_PhraseMatch]:
    """Yield the matches that do not start inside an earlier match or a tag's expression."""
    next_free_word = 0
    for match in matches:
        if match.word >= next_free_word:
            matched_text = " ".join([match.phrase.words, *tags.get(match, [])])
            next_free_word = match.word + len(
                _WORD_PATTERN.findall(matched_text.encode())
            )
            yield match


def _notices_to_expressions(
    padded_text: str, matches: list[_PhraseMatch]
) -> list[list[str]]:
    """Convert notices to expressions, merging those that the text connects by "or" or "with"."""
    expressions, previous_end = [], None
    for start, end, _, phrase in matches:
        connector = previous_end and _CONNECTOR_PATTERN.fullmatch(
            padded_text, previous_end, start
        )
        if connector and (connector[1], phrase.kind) in (
            ("or", "licence"),
            ("with", "exception"),
        ):
            expressions[-1] += [connector[1], phrase.label]
        elif phrase.kind == "licence":
            expressions.append([phrase.label])
        else:
            continue
        previous_end = end
    return expressions


def _join_with_and(expressions: list[list[str]]) -> list[str]:
    """Deduplicate the expressions and join them with "and"."""
    distinct = dict.fromkeys(map(tuple, expressions))
    operands = (
        ("(", *expr, ")") if len(expr) > 1 < len(distinct) else expr
        for expr in distinct
    )
    return [token for expr in operands for token in ("and", *expr)][1:]
