"""Corpus preprocessing pipeline: language ID, deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
is the dataset directory. All stages except the last preserve the input columns, including any extra
ones. Every stage returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import sentence_pieces
from quotemill.llm.corpus import read_corpus_table
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.language_id import fit_language_model, filter_by_language_score
from quotemill.llm.line_dedup import remove_repeated_chunks
from quotemill.llm.simhash import drop_near_duplicates
from quotemill.session import build_session
from quotemill.storage.scratch import materialize, workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where no language scores at least 0.5, or the text is null or has no letters.

    The model is trained on documents with a ``lang`` label and applied to all documents.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for shortened documents. All others pass through unchanged, as do
    null texts, empty texts and duplicate rows.
    """
    # Pack the input columns into a struct to avoid name collisions with the added columns.
    packed_row = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped = remove_repeated_chunks(docs.select("doc_id", "text", packed_row))
    is_shortened = F.col("n_removed_lines") > 0
    n_chars = F.when(is_shortened, F.length("text")).otherwise(F.col("row.n_chars"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered = deduped.where(~is_shortened | F.col("text").rlike(r"\S"))
    return filtered.select(updated_row.alias("row")).select("row.*")


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest ``doc_id`` in each cluster.

    Uses SimHash over 4-word shingles with a maximum Hamming distance of 4. Duplicate rows collapse
    to one, and texts with no words, including nulls, form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``. Null and empty texts produce no tokens.

    ``round_trip`` indicates whether decoding the tokens reproduces the original text.
    """
    return sentence_pieces.encode(docs, sentence_pieces.load_model()).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    spark = build_session()
    with workspace(spark):
        run(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
