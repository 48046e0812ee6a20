"""Tests for licence phrase matching (against a brute-force search) and expression evaluation."""

import random
import re

import pytest

from quotemill.llm.licence_expressions import (
    evaluate,
    parse_leading_expression,
    to_postfix,
)
from quotemill.llm.licences import BASE_PHRASES, scan_licences
from tests.llm.prose import EDGE_CASE_TEXTS, collect_by_id, sentence, create_text_df
from tests.support import assert_same_rows

# Synthetic notices mapped to their expected (labels, expression, terms, score).
NOTICES = {
    "Released under the MIT License.": ("mit", "mit", "mit", 0.1),
    "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", "cc-by-nc", "cc-by-nc", 0.9),
    "the GNU Lesser General\nPublic License": ("gpl,lgpl", "lgpl", "lgpl", 0.4),
    "MIT licence. All rights reserved": (
        "mit,reserved",
        "mit and reserved",
        "mit,reserved",
        1.0,
    ),
    "GNU GPL or, if you like, the BSD license": ("bsd,gpl", "gpl or bsd", "bsd", 0.1),
    "GNU GPL 2 or later. Icons: MIT license": (
        "gpl,mit",
        "gpl and mit",
        "gpl,mit",
        0.6,
    ),
    "GNU GPL with the Classpath exception": (
        "gpl",
        "gpl with classpath-exception",
        "gpl with classpath-exception",
        0.42,
    ),
    "é /* SPDX-License-Identifier: MIT OR CC-BY-NC-4.0 */\nApache License": (
        "apache,cc-by,cc-by-nc,mit",
        "(mit or cc-by-nc-4.0) and apache",
        "apache,mit",
        0.1,
    ),
    "SPDX-License-Identifier: LicenseRef-Ours AND (": (
        "other",
        *["licenseref-ours"] * 2,
        0.8,
    ),
    "SPDX-License-Identifier:\nsubmit licenses": ("", "", "", 0.0),
}


def compute_expected_matches(text: str | None) -> tuple:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (pos, label)
        for phrase, label in BASE_PHRASES.items()
        for pos in range(len(tokens))
        if tokens[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_scan_matches_brute_force_search(spark):
    rng = random.Random(1)
    parts = [
        "cc",
        "CC",
        "by",
        "byé",
        "general public",
        "License",
        "all rights",
        "reserved",
        "x",
    ]
    separators = [" ", "-", "_", "\n", "\x00", "\u00a0", "", ", "]
    texts = [
        "".join(rng.choice(options) for options in [parts, separators] * n)
        for n in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, *NOTICES, f"{sentence(1, 100_000)} cc by cc by"]
    scanned = scan_licences(create_text_df(spark, list(enumerate(texts))))
    base_matches = scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert_same_rows(
        base_matches,
        [
            (doc_id, *compute_expected_matches(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_combines_spdx_tags_and_notices_into_evaluated_expression(spark):
    scanned = collect_by_id(
        scan_licences(create_text_df(spark, list(enumerate(NOTICES)))), "text"
    )
    for text, expected in NOTICES.items():
        actual = [
            scanned[text][name] for name in ("labels", "expression", "terms", "score")
        ]
        assert actual == [*expected[:3], pytest.approx(expected[3])], text


@pytest.mark.parametrize(
    "line, postfix",
    [
        ("a or b and c with d", "a b c d with and or"),
        ("(a or b) and c", "a b or c and"),
        ("a and b or c and d", "a b and c d and or"),
        ("((gpl-2.0+)) -->", "gpl-2.0+"),
        ("a or (b and", "a"),
        ("a) or b", "a"),
        ("or a", ""),
        ("()", ""),
    ],
)
def test_parses_valid_prefix_with_operator_precedence(line, postfix):
    assert to_postfix(parse_leading_expression(line)) == postfix.split()


def test_disjunction_is_least_restrictive_and_conjunction_is_most_restrictive():
    terms = evaluate(
        parse_leading_expression("(mit or isc or gplv3) and (agpl-3.0 or mpl-2.0)")
    )
    assert (terms.restriction, terms.licences) == (0.4, ("isc", "mpl-2.0"))
    assert evaluate(
        parse_leading_expression("(" * 5_000 + "mit" + ")" * 5_000)
    ).licences == ("mit",)
