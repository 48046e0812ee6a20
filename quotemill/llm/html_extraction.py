"""Extract the main text of web pages using a per-host consensus on the content path.

Each page scores its containers and votes for the highest-scoring path. Pages on a host share
templates, so the vote corrects pages whose article is shorter than a neighbouring container.
Votes are deduplicated by text, so repeated boilerplate cannot win, however many pages select it.
Each page is parsed once; voting and extraction run in Spark SQL over the materialized outlines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.batches import with_batch_columns, vectorize_row_function
from quotemill.llm.columns import utf8_or_empty
from quotemill.llm.html_outline import outline
from quotemill.operators.joins import lookup
from quotemill.storage.scratch import materialize

MIN_VOTE_SHARE = 0.2
MIN_VOTES = 2

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
)


def extract_main_text(
    pages: DataFrame,
    min_vote_share: float = MIN_VOTE_SHARE,
    min_votes: int = MIN_VOTES,
    id_col: str = "page_id",
) -> DataFrame:
    """Parse each row's full ``html`` and return its id, ``url``, main ``text`` and ``n_chars``.

    Each page uses the host's most-voted winning path that it contains, falling back to its own
    highest-scoring path; ``path`` and ``by_consensus`` record the choice. The text consists of the
    non-boilerplate blocks of all containers at that path, with whitespace collapsed and blocks
    joined by newlines. A ``<br>`` ends a block.

    Null or empty HTML yields empty text. A page whose URL is null or has no host uses its own best
    path. Ties go to the path that sorts last. Duplicate rows vote once but each get an output row.
    """
    outlines = materialize(
        parse_pages(pages.select(F.col(id_col).alias("id"), "url", "html"))
    )
    host_paths = materialize(select_content_paths(outlines, min_vote_share, min_votes))
    page_paths = F.col("containers.path")
    consensus_path = F.get(
        F.filter("winners", lambda path: F.array_contains(page_paths, path)), 0
    )
    with_path = lookup(outlines, host_paths, ["host"]).withColumns(
        {
            "path": F.coalesce(consensus_path, "best_path"),
            "by_consensus": consensus_path.isNotNull(),
        }
    )
    extracted = with_path.withColumn("text", _text_at(F.col("path"))).withColumnRenamed(
        "id", id_col
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select(id_col, "url", "text", n_chars, "path", "by_consensus")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with its ``blocks`` and ``containers``, and add the columns used for voting.

    These are ``host``, ``best_path`` and ``text_hash``, the hash of the text at that path.
    """
    schema = (
        "blocks array<struct<zone int, text string>>, "
        "containers array<struct<path string, score double, zone int, first int, count int>>"
    )
    outlines = with_batch_columns(
        pages, utf8_or_empty("html"), vectorize_row_function(outline), schema
    )
    scored_paths = F.transform(
        "containers", lambda container: F.struct(container["score"], container["path"])
    )
    best = F.array_max(scored_paths.cast("array<struct<score double, path string>>"))
    derived_cols = {
        "host": F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit("")),
        "best_path": F.when(best["score"] > 0, best["path"]),
    }
    text_hash = F.xxhash64(_text_at(F.col("best_path")))
    return (
        outlines.withColumns(derived_cols)
        .withColumn("text_hash", text_hash)
        .drop("html")
    )


def select_content_paths(
    outlines: DataFrame,
    min_vote_share: float = MIN_VOTE_SHARE,
    min_votes: int = MIN_VOTES,
) -> DataFrame:
    """Return up to 1 / ``min_vote_share`` paths (``winners``) per ``host``, most votes first."""
    votes = outlines.select("host", "best_path", "text_hash").dropna().distinct()
    vote_counts = votes.groupBy("host", "best_path").agg(F.count("*").alias("votes"))
    host_totals = vote_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    threshold = F.greatest(min_vote_share * F.col("turnout"), F.lit(min_votes))
    winning_paths = lookup(vote_counts, host_totals, ["host"]).where(
        F.col("votes") >= threshold
    )
    ranked_paths = F.sort_array(
        F.collect_list(F.struct("votes", "best_path")), asc=False
    )
    return winning_paths.groupBy("host").agg(ranked_paths["best_path"].alias("winners"))


def _text_at(path: Column) -> Column:
    def get_zone_blocks(container: Column) -> Column:
        container_blocks = F.slice("blocks", container["first"] + 1, container["count"])
        return F.filter(
            container_blocks, lambda block: block["zone"] == container["zone"]
        )

    matching_containers = F.filter(
        "containers", lambda container: container["path"] == path
    )
    return F.array_join(
        F.flatten(F.transform(matching_containers, get_zone_blocks))["text"], "\n"
    )
