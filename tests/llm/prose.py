"""Synthetic test data: generated text in three languages, plus edge cases."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.corpus import SCHEMAS
from quotemill.operators.reshape import create_local_dataframe

SYLLABLES_BY_LANG = {
    "aa": "ka ri mo tu se na lo pi he ya".split(),
    "bb": "sch ung ber ein keit ach ver lich ö tz".split(),
    "cc": "é que eau ment ç ier oi aux è tre".split(),
}
VOCABULARIES = {
    lang: [
        "".join(parts)
        for length in (2, 3)
        for parts in product(syllables, repeat=length)
    ]
    for lang, syllables in SYLLABLES_BY_LANG.items()
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "One TWO three",
    "12 34 !? 5.6",
    "ÉCOLE école İi ẞ ǅ",
    "no\u00a0break\u2003wide\u0085next\u2028line\x1cfile",
    "nul\x00byte \uffff \U0001f600 日本語のテキスト e\u0301",
    "a a a a a a a a",
    "same line\nsame line\nsame line\r\n \nsame line",
    "  two  spaces   and a tail  ",
    "#*$%&|<> <s> </s> <0x41>",
    "w" * 5_000,
]


def words(seed: object, count: int, lang: str = "aa") -> list[str]:
    return random.Random(f"{seed} {lang}").choices(VOCABULARIES[lang], k=count)


def sentence(seed: object, count: int = 12, lang: str = "aa") -> str:
    return " ".join(words(seed, count, lang))


def lines(seed: object, count: int, lang: str = "aa") -> list[str]:
    return [sentence((seed, line_no), 10, lang) for line_no in range(count)]


def create_text_df(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)


def create_document_df(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) rows."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_local_dataframe(
        spark, rows_with_length, SCHEMAS["documents"]
    ).repartition(3)


def collect_by_id(table: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows as dictionaries keyed by ``id_col``, asserting that IDs are unique."""
    rows = table.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}
