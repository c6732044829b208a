"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opsflow.llm import queries, sql
from opsflow.llm.jaccard import (
    SimilarityConfig,
    count_links,
    jaccard_join,
    similar_pairs,
)
from opsflow.llm.shingles import count_overlaps, build_shingle_sets, spanning_links
from tests.llm.support import make_corpus, ascii_lower, random_text, split_words
from tests.support import assert_matches_sql, collect_sorted_rows


def get_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def all_links(
    shingle_sets: list[set], threshold_percent: int
) -> list[tuple[int, int, float]]:
    links = []
    for (a, left), (b, right) in itertools.combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        union_size = len(left) + len(right) - intersection_size
        if (
            intersection_size > 0
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            links.append((a, b, intersection_size / union_size))
    return links


def connected_component_ids(n_nodes: int, links) -> list[int]:
    component_ids = list(range(n_nodes))
    for left, right in links:
        min_id, max_id = sorted((component_ids[left], component_ids[right]))
        if min_id != max_id:
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return component_ids


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = random_text(rng, rng.randint(0, 2)).split()
    return " ".join(words)


def make_mixed_texts(rng: random.Random) -> list[str | None]:
    """Generate a large near-threshold cluster, chains of successive edits, boilerplate and short texts."""
    base_text = random_text(rng, 90)
    boilerplate = random_text(rng, 40)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(150)]
    for _ in range(15):
        texts.append(random_text(rng, rng.randint(20, 120)))
        for _ in range(7):
            texts.append(apply_random_edits(rng, texts[-1], rng.randint(0, 2)))
    texts += [
        f"{boilerplate} {random_text(rng, rng.randint(0, 12))}" for _ in range(60)
    ]
    texts += [random_text(rng, rng.randint(1, 14), vocabulary=2) for _ in range(100)]
    texts += [None, None, "", " ", "One two", "ONE\ntwo ", "É", "é"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(3, 85, block_shingles=4000)]
)
def test_components_match_brute_force(spark, similarity):
    rng = random.Random(similarity.percent)
    long_text = random_text(rng, 100_000)
    texts = [*make_mixed_texts(rng), long_text, apply_random_edits(rng, long_text, 30)]
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    component_ids = connected_component_ids(
        len(shingle_sets),
        (link[:2] for link in all_links(shingle_sets, similarity.percent)),
    )
    expected = list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids)
    )
    result = jaccard_join(make_corpus(spark, texts), similarity)
    assert collect_sorted_rows(result.components()) == expected
    for a, b, jaccard in collect_sorted_rows(result.links):
        assert jaccard == len(shingle_sets[a] & shingle_sets[b]) / len(
            shingle_sets[a] | shingle_sets[b]
        )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_mixed_texts(random.Random(6))
    similarity = SimilarityConfig(3, 85, block_shingles=4000)
    shingle_sets = [get_shingles(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    result = similar_pairs(make_corpus(spark, texts), similarity)
    assert collect_sorted_rows(result.members) == list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), canonical_ids)
    )
    expected_pairs = [
        link for link in all_links(shingle_sets, 85) if {*link[:2]} <= {*canonical_ids}
    ]
    assert collect_sorted_rows(result.pairs) == expected_pairs


def test_link_counts_match_brute_force(spark):
    texts = make_mixed_texts(random.Random(7))
    shingle_sets = [get_shingles(text, 5) for text in texts]
    counts = Counter(
        doc_id for link in all_links(shingle_sets, 80) for doc_id in link[:2]
    )
    actual_df = count_links(
        make_corpus(spark, texts), SimilarityConfig(block_shingles=4000)
    )
    assert collect_sorted_rows(actual_df) == [
        (doc_id, len(shingles), counts[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_empty_input_returns_no_pairs_or_counts(spark):
    assert collect_sorted_rows(similar_pairs(make_corpus(spark, [])).pairs) == []
    assert collect_sorted_rows(count_links(make_corpus(spark, []))) == []


def test_count_overlaps_returns_exact_intersection_sizes():
    texts = make_mixed_texts(random.Random(8))
    blocks = texts[:200], texts[200:]
    overlaps = count_overlaps(
        *(build_shingle_sets(pa.array(block), 4) for block in blocks)
    )
    left, right = ([get_shingles(text, 4) for text in block] for block in blocks)
    assert overlaps.tolist() == [[len(a & b) for b in right] for a in left]


@pytest.mark.parametrize("density", [0, 0.02, 1])
def test_spanning_links_preserve_connected_components(density):
    adjacency = np.random.default_rng(9).random((40, 50)) < density
    (rows, columns), (all_rows, all_columns) = (
        spanning_links(adjacency),
        adjacency.nonzero(),
    )
    assert adjacency[rows, columns].all() and len(rows) < 90
    expected = connected_component_ids(90, zip(all_rows, all_columns + 40))
    assert connected_component_ids(90, zip(rows, columns + 40)) == expected


def test_sample_corpus_components_match_reference_sql(spark, data_dir):
    actual_df = queries.near_duplicate_components(spark, data_dir)
    assert_matches_sql(actual_df, sql.NEAR_DUPLICATE_COMPONENTS, data_dir)
