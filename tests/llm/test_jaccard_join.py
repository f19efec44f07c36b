"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.samples import (
    as_texts,
    as_multiset,
    make_edge_case_documents,
    generate_text,
)
from tillhouse.llm import jaccard_join
from tillhouse.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from tillhouse.llm.lsh_forest import LshForest, ShingleSets
from tillhouse.llm.queries import near_duplicate_classes


def shingles(text: str | None) -> set[tuple]:
    words = tuple((text or "").encode().lower().split())
    return {
        words[start : start + 5]
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def compute_expected_duplicates(documents) -> list[tuple]:
    shingle_sets = [
        shingles(text) if doc_id is not None else set() for doc_id, text in documents
    ]
    cluster_ids, degrees = [doc_id for doc_id, _ in documents], [0] * len(documents)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 5 * overlap >= 4 * (len(a) + len(b) - overlap):
            degrees[i], degrees[j], merged_ids = (
                degrees[i] + 1,
                degrees[j] + 1,
                (cluster_ids[i], cluster_ids[j]),
            )
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, *values)
        for (doc_id, _), *values in zip(documents, cluster_ids, degrees, strict=True)
    ]


def numbered(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(start, end))


def make_near_duplicates(count: int) -> list[str]:
    """Generate variants of one text, with many pairs just above or below the similarity threshold."""
    rng = random.Random(0)
    variants = [generate_text(50, 120).split() for _ in range(count)]
    for words in variants:
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"changed{rng.randrange(3)}"
    return [" ".join(words) for words in variants]


CASES = [
    *[
        numbered("w", 0, 104),
        numbered("w", 0, 84),
        numbered("v", 0, 104),
        numbered("v", 0, 83),
    ],
    *(numbered("chain", 8 * step, 8 * step + 100) for step in (5, 0, 3, 1, 6, 4, 2)),
    *["Two words", "two\nWORDS ", "two words more", "", "la " * 30, "la " * 60],
]


def test_shingle_overlaps_are_exact():
    texts = [*CASES, *make_near_duplicates(10)]
    shingle_sets = ShingleSets.of(as_texts(texts), 5)
    overlaps = shingle_sets.overlaps()
    assert shingle_sets.sizes.tolist() == [len(shingles(text)) for text in texts]
    assert all(
        overlaps[i, j] == len(shingles(a) & shingles(b))
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
    )


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_lsh_prefix_lengths_meet_target_recall(recall):
    forest = LshForest(recall=recall, trees=10)
    small, large = (
        forest.plant(
            ShingleSets.of(as_texts(numbered(f"d{n}w", 0, end) for n in range(3000)), 5)
        )
        for end in (84, 104)
    )
    (labels, depths), (neighbour_labels, _) = small, large
    is_candidate = (
        (labels ^ neighbour_labels) >> (64 - 8 * depths[:, None]).astype(np.uint64) == 0
    ).any(axis=1)
    assert recall <= is_candidate.mean() < 1
    assert len(set(depths)) > 1


def test_rejects_too_few_trees_for_target_recall():
    with pytest.raises(ValueError, match="recall"):
        LshForest(threshold=Fraction(1, 10))


def test_threshold_boundaries_transitive_matches_and_edge_cases(corpus):
    documents = [
        *enumerate(CASES),
        *make_edge_case_documents(),
        (50, generate_text(1, 29_000)),
        (51, generate_text(2, 40)),
    ]
    expected = compute_expected_duplicates(documents)
    assert expected[:4] == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]
    assert as_multiset(cluster_by_jaccard(corpus(documents))) == as_multiset(expected)


@pytest.mark.usefixtures("as_if_large")
def test_tiling_large_buckets_preserves_all_matches(corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 20)
    documents = list(enumerate(make_near_duplicates(200)))
    assert as_multiset(cluster_by_jaccard(corpus(documents))) == as_multiset(
        compute_expected_duplicates(documents)
    )


def test_large_buckets_with_duplicates_transitive_matches_and_edge_cases(
    corpus, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 8)
    shifted_texts = [numbered("d", step, step + 100) for step in range(0, 120, 2)]
    documents = [
        *enumerate(
            [
                *make_near_duplicates(60),
                *shifted_texts,
                *make_near_duplicates(20),
                *CASES,
            ]
        ),
        (3, make_near_duplicates(4)[3]),
        *make_edge_case_documents(),
    ]
    docs = corpus(documents)
    expected = compute_expected_duplicates(documents)
    assert as_multiset(cluster_by_jaccard(docs)) == as_multiset(expected)
    assert {row.doc_id for row in drop_near_duplicates(docs).collect()} == {
        cluster_id for _, cluster_id, _ in expected
    }


def test_dense_cluster_is_counted_without_tiling(corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 20)
    make_leaves = jaccard_join._leaves
    leaf_counts = []

    def spy_on_leaves(*args):
        leaves = make_leaves(*args)
        leaf_counts.append(leaves.count())
        return leaves

    monkeypatch.setattr(jaccard_join, "_leaves", spy_on_leaves)
    documents = [
        (n, f"{numbered('w', 0, n)} changed {numbered('w', n + 1, 400)}")
        for n in range(400)
    ]
    assert as_multiset(cluster_by_jaccard(corpus(documents))) == as_multiset(
        (n, 0, 399) for n in range(400)
    )
    assert leaf_counts == [0]


def test_keeps_one_document_per_cluster(corpus):
    documents = [*enumerate(CASES), *make_edge_case_documents()]
    docs = corpus(documents)
    canonical_ids = {
        cluster_id for _, cluster_id, _ in compute_expected_duplicates(documents)
    }
    assert as_multiset(drop_near_duplicates(docs)) == as_multiset(
        {row for row in docs.collect() if row.doc_id in canonical_ids}
    )


def test_empty_corpus(corpus):
    assert drop_near_duplicates(corpus([])).count() == 0


def test_sample_tables_match_reference(spark, smallest, sample_documents):
    assert as_multiset(near_duplicate_classes(spark, smallest)) == as_multiset(
        compute_expected_duplicates(sample_documents)
    )
