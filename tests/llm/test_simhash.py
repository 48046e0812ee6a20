"""Compare SimHash fingerprints and near-duplicate groups with a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from quotemill.llm.hamming import find_spanning_edges, split_into_segments
from quotemill.llm.simhash import drop_near_duplicates, near_duplicate_groups
from quotemill.operators.reshape import create_local_dataframe
from tests.llm.prose import EDGE_CASE_TEXTS, sentence, create_text_df, words
from tests.support import assert_same_rows, arrow_to_rows


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def fingerprint(text: str | None) -> int:
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_corpus() -> list[tuple]:
    """Generate edge cases, unrelated texts and a chain of near-duplicates one word edit apart."""
    texts = [*EDGE_CASE_TEXTS, *(sentence(n, 40) for n in range(20))]
    edited_words = words("drift", 600)
    for step in range(40):
        edited_words[step * 15] = f"Edit{step}"
        texts += [" ".join(edited_words)] * (1 + step % 2)
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("count", [2, 3, 5, 7])
def test_segment_radii_cover_max_hamming_distance(count):
    assert sum(segment.radius + 1 for segment in split_into_segments(count, 4)) == 5


@pytest.mark.parametrize("segments, tile_rows", [(2, 1000), (3, 1000), (3, 7), (5, 20)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, segments, tile_rows
):
    rng, values = random.Random(segments), {0, 2**64 - 1, 2**63, 15, 31}
    for size in [2] * 150 + [80]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randrange(1, 6)) for _ in range(size - 1)
        )
        values |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    expected_edges = [
        (signed(a), signed(b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= 4
    ]
    nodes = list(map(signed, values))

    fingerprint_df = create_local_dataframe(
        spark, [(node,) for node in nodes], "fingerprint bigint"
    )
    actual_edges = arrow_to_rows(
        find_spanning_edges(fingerprint_df, 4, segments, tile_rows)
    )
    assert find_connected_components(nodes, actual_edges) == find_connected_components(
        nodes, expected_edges
    )


def test_near_duplicate_groups_match_brute_force(split_spark):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in make_near_duplicate_corpus()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = find_connected_components(fingerprints, edges)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[min_id]).bit_count() > 4
        for doc_id, min_id in components.items()
    )

    actual_df = near_duplicate_groups(
        create_text_df(split_spark, make_near_duplicate_corpus())
    )
    assert_same_rows(
        actual_df,
        [(key, signed(fingerprints[key]), components[key]) for key in fingerprints],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b = sentence(1, 30), sentence(2, 30)
    rows = [
        (None, text_a, "a"),
        (7, text_a.upper(), "b"),
        (8, text_a, "c"),
        (3, text_b, "e"),
        (3, text_b, "d"),
        (3, text_b, "d"),
        (3, sentence(3, 30), None),
        (None, sentence(4, 30), "f"),
        (9, None, "g"),
        (10, " ", "h"),
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, count string"
    )
    assert_same_rows(drop_near_duplicates(docs), [rows[i] for i in (1, 4, 6, 7, 8)])
