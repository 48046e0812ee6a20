"""Quality filtering with adaptive thresholds per language and source, in plain Spark SQL.

Typical word lengths and symbol ratios vary by language and source. Each signal is therefore
summarized in a quantile sketch per (language, source) group, and a text fails if it lies far
outside its group's interquartile range. Unlike a fixed percentile cutoff, this drops nothing from
a clean group.

The sketch counts values in logarithmic bins (DDSketch; Masson, Rim and Lee, 2019). Sketches merge
by adding counts, so they can be stored and updated incrementally, and are independent of row order.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.columns import unused_name, utf8_or_empty
from quotemill.operators.joins import lookup
from quotemill.storage.scratch import materialize

GROUP = ("lang", "source")
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Quantiles have at most 1% relative error; values below _LEAST_VALUE are clamped to it.
_BIN_RATIO, _LEAST_VALUE = 1.02, 1e-4


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two per-text counts.

    ``least_spread`` is a lower bound on the interquartile range, needed because some signals are
    exactly 0 for most clean texts.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    can_be_too_low: bool = False

    def value(self) -> Column:
        return F.col(self.part) / F.greatest(self.whole, F.lit(1))


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, can_be_too_low=True),
    Signal("symbols", "n_symbols", "word_chars", 0.01),
    Signal("capitals", "n_capitals", "word_chars", 0.04),
    Signal("non_letters", "n_non_letters", "word_chars", 0.04),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.12),
)


def assess_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id, ``lang`` and ``source`` with its text statistics and rule results.

    See ``add_text_stats`` and ``apply_quality_rules`` for the added columns. Texts are read once
    and never shuffled. Duplicate rows are preserved.
    """
    stats = materialize(
        add_text_stats(docs.select(id_col, text_col, *GROUP), text_col).drop(text_col)
    )
    return apply_quality_rules(stats, compute_thresholds(build_sketches(stats))).drop(
        "text_hash"
    )


def filter_by_quality(
    docs: DataFrame, thresholds: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass ``thresholds`` from ``compute_thresholds``, columns unchanged."""
    row_col = unused_name("row")
    packed = docs.select(F.struct("*").alias(row_col), text_col, *GROUP)
    return (
        apply_quality_rules(add_text_stats(packed, text_col), thresholds)
        .where("kept")
        .select(f"{row_col}.*")
    )


def add_text_stats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts used by the quality rules; all are 0 for null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once in the text. ``base_failed`` flags texts that are too short or too
    repetitive regardless of language.
    """
    text = F.col(clean_text_col := unused_name("text"))
    words_col, lines_col, chars_col = map(unused_name, ("words", "lines", "joined"))
    tokenized = docs.withColumn(clean_text_col, utf8_or_empty(text_col)).withColumns(
        {
            words_col: F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            lines_col: F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words_col),
        "word_chars": F.length(chars_col),
        "n_symbols": F.regexp_count(chars_col, F.lit(_SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(chars_col, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(chars_col, F.lit(r"[^\p{L}\p{M}]")),
        "n_lines": F.size(lines_col),
        "n_dup_lines": F.size(lines_col) - F.size(F.array_distinct(lines_col)),
        "n_repeat_words": _count_words_in_repeated_trigrams(F.col(words_col)),
        "text_hash": F.xxhash64(text),
    }
    stats = tokenized.withColumn(chars_col, F.concat_ws("", words_col)).withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    flagged = stats.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    return flagged.drop(clean_text_col, words_col, lines_col, chars_col)


def build_sketches(stats: DataFrame) -> DataFrame:
    """Build quantile sketches as (lang, source, signal, bin, texts) rows, mergeable by union.

    Texts that fail the base rules are excluded and the rest are deduplicated within each group,
    so neither failures nor duplicates can bias the quartiles.
    """
    bins = [
        F.struct(
            F.lit(signal.name).alias("signal"), _log_bin(signal.value()).alias("bin")
        )
        for signal in SIGNALS
    ]
    count_cols = sorted(
        {name for signal in SIGNALS for name in (signal.part, signal.whole)}
    )
    deduped = (
        stats.where(~F.col("base_failed"))
        .select(*GROUP, "text_hash", *count_cols)
        .distinct()
    )
    binned = deduped.select(*GROUP, F.inline(F.array(*bins)))
    return binned.groupBy(*GROUP, "signal", "bin").agg(F.count("*").alias("texts"))


def compute_thresholds(
    sketches: DataFrame, iqr_factor: float = 3.0, min_texts: int = 100
) -> DataFrame:
    """Compute ``limits``, a map from signal to (low, high), for each language and source.

    Thresholds lie ``iqr_factor`` interquartile ranges beyond the quartiles. A group with fewer than
    ``min_texts`` texts falls back to its language's merged sketch, then to the corpus-wide sketch
    if the language is also too small. A null language or source is treated as a regular group key.
    """
    sketches = materialize(sketches)
    by_group, by_language = (
        _compute_quartiles(sketches, keys, name).where(
            F.col(name)["texts"] >= min_texts
        )
        for keys, name in ((GROUP, "own"), (GROUP[:1], "of_language"))
    )
    groups = sketches.select(*GROUP, "signal").distinct()
    for level in (by_group, by_language, _compute_quartiles(sketches, (), "of_corpus")):
        groups = lookup(groups, level, level.columns[:-1], match_nulls=True)

    quartiles = F.coalesce("own", "of_language", "of_corpus")
    min_iqrs = F.map_from_arrays(
        F.lit([signal.name for signal in SIGNALS]),
        F.lit([signal.least_spread for signal in SIGNALS]),
    )
    lower = quartiles["lower"]
    upper = quartiles["upper"]
    margin = iqr_factor * F.greatest(upper - lower, min_iqrs[F.col("signal")])
    bounds = F.struct((lower - margin).alias("low"), (upper + margin).alias("high"))
    thresholds = F.map_from_entries(F.collect_list(F.struct("signal", bounds)))
    return materialize(groups.groupBy(*GROUP).agg(thresholds.alias("limits")))


def apply_quality_rules(stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``failed_rules`` (comma-separated out-of-range signals) and the ``kept`` flag.

    Bounds are inclusive. Groups without thresholds are checked against the base rules only.
    """
    join_key = unused_name("group")
    limits_col = unused_name("limits")
    keyed = thresholds.select(
        F.struct(*GROUP).alias(join_key), F.col("limits").alias(limits_col)
    )
    joined = lookup(stats.withColumn(join_key, F.struct(*GROUP)), keyed, [join_key])

    def check_signal(signal: Signal) -> Column:
        bounds = F.col(limits_col)[signal.name]
        value = signal.value()
        is_low = F.lit(signal.can_be_too_low) & (value < bounds["low"])
        return F.when(is_low | (value > bounds["high"]), signal.name)

    flagged = joined.withColumn(
        "failed_rules", F.concat_ws(",", *map(check_signal, SIGNALS))
    )
    is_kept = ~F.col("base_failed") & (F.col("failed_rules") == "")
    return flagged.withColumn("kept", is_kept).drop(join_key, limits_col)


def _log_bin(value: Column) -> Column:
    return F.round(
        F.ln(F.greatest(value, F.lit(_LEAST_VALUE))) / math.log(_BIN_RATIO)
    ).cast("int")


def _compute_quartiles(
    sketches: DataFrame, keys: tuple[str, ...], output_col: str
) -> DataFrame:
    """Merge sketches by ``keys`` and signal, and summarize each as (texts, lower, upper)."""
    merged = sketches.groupBy(*keys, "signal", "bin").agg(F.sum("texts").alias("texts"))
    window = Window.partitionBy(*keys, "signal")
    rank = F.sum("texts").over(window.orderBy("bin")) / F.sum("texts").over(window)
    lower, upper = (
        F.pow(_BIN_RATIO, F.min(F.when(F.col("rank") >= quantile, F.col("bin"))))
        for quantile in (0.25, 0.75)
    )
    summary = F.struct(
        F.sum("texts").alias("texts"), lower.alias("lower"), upper.alias("upper")
    )
    return (
        merged.withColumn("rank", rank)
        .groupBy(*keys, "signal")
        .agg(summary.alias(output_col))
    )


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""
    n_trigrams = F.size(words) - 2
    shifted = [
        F.slice(words, 1 + shift, n_trigrams).alias(f"word{shift}")
        for shift in range(3)
    ]
    trigrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("start"))

    def count_covered(ordered: Column) -> Column:
        def is_duplicate(i: Column) -> Column:
            matches = [
                ordered[i][f"word{n}"] == ordered[i - 1][f"word{n}"] for n in range(3)
            ]
            return matches[2] & matches[1] & matches[0]

        def get_word_positions(i: Column) -> Column:
            return F.array(
                *(ordered[i - lag]["start"] + n for lag in (0, 1) for n in range(3))
            )

        duplicates = F.filter(F.sequence(F.lit(1), n_trigrams - 1), is_duplicate)
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicates, get_word_positions)))
        )

    return F.when(
        n_trigrams >= 2, _evaluate_once(F.sort_array(trigrams), count_covered)
    ).otherwise(0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` per array element inside ``func``."""
    return F.transform(F.array(value), func)[0]
