"""Queries that run each corpus operator on a full table in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import sentence_pieces
from quotemill.llm.columns import in_fold
from quotemill.llm.corpus import read_corpus_table
from quotemill.llm.decontamination import find_contamination
from quotemill.llm.html_extraction import extract_main_text
from quotemill.llm.language_id import fit_language_model, identify_languages
from quotemill.llm.licences import scan_licences
from quotemill.llm.line_dedup import remove_repeated_chunks
from quotemill.llm.lm_scoring import score_texts
from quotemill.llm.quality_rules import assess_quality
from quotemill.llm.simhash import near_duplicate_groups
from quotemill.llm.toxicity import fit_toxicity, score_toxicity
from quotemill.operators.joins import lookup


def line_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    deduped = remove_repeated_chunks(_read_texts(spark, dataset))
    return deduped.withColumn("changed", F.col("n_removed_lines") > 0)


def toxicity(spark: SparkSession, dataset: str) -> DataFrame:
    """Predict each document's toxicity probability, training on labels from four of five folds."""
    held_out = in_fold("doc_id", 5, 0)
    texts = _read_texts(spark, dataset)
    model = fit_toxicity(
        texts, read_corpus_table(spark, dataset, "labels").where(~held_out)
    )
    return score_toxicity(texts.withColumn("held_out", held_out), model).drop("text")


def licence_scan(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect each document's licence tags and notices, and classify how restrictive they are."""
    return scan_licences(_read_texts(spark, dataset)).drop("text")


def lm_scoring(spark: SparkSession, dataset: str) -> DataFrame:
    """Score each document's log probability with a trigram model trained on six of seven folds."""
    return score_texts(
        _read_texts(spark, dataset), is_training=~in_fold("doc_id", 7, 2)
    )


def simhash_dedup(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, dataset))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def decontamination(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document with the benchmark items it contains as exact or fuzzy matches."""
    texts = _read_texts(spark, dataset)
    matches = find_contamination(texts, read_corpus_table(spark, dataset, "benchmark"))
    by_document = matches.groupBy("doc_id").agg(
        F.max("similarity").alias("similarity"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return lookup(
        texts.select("doc_id"), by_document, ["doc_id"], match_nulls=True
    ).select(
        "doc_id",
        F.isnotnull("similarity").alias("contaminated"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        F.concat_ws(",", F.col("item_ids").cast("array<string>")).alias("items"),
    )


def sentencepiece_tokens(spark: SparkSession, dataset: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    return sentence_pieces.encode(
        _read_texts(spark, dataset), sentence_pieces.load_model()
    ).drop("text")


def language_id(spark: SparkSession, dataset: str) -> DataFrame:
    """Detect each document's language and language switches, training on three of four folds."""
    held_out = in_fold("doc_id", 4, 2)
    model = fit_language_model(
        read_corpus_table(spark, dataset, "documents").where(~held_out)
    )
    texts = _read_texts(spark, dataset).withColumn("held_out", held_out)
    return identify_languages(texts, model).drop("text")


def quality_rules(spark: SparkSession, dataset: str) -> DataFrame:
    """Return each document's text statistics and rule results for its language and source."""
    return assess_quality(read_corpus_table(spark, dataset, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def html_extraction(spark: SparkSession, dataset: str) -> DataFrame:
    """Extract each page's main text, using the consensus content location for its host."""
    return extract_main_text(read_corpus_table(spark, dataset, "pages"))


def _read_texts(spark: SparkSession, dataset: str) -> DataFrame:
    return read_corpus_table(spark, dataset, "documents").select("doc_id", "text")
