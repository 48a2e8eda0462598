import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tallycast.llm import jaccard, jobs
from tallycast.llm.components import connected_components
from tallycast.llm.shingles import SimilarityConfig
from tallycast.runtime import create_local_df
from tests.helpers import to_tuples
from tests.llm.corpora import (
    to_multiset,
    apply_random_edits,
    make_documents_df,
    random_words,
    words_of,
)


def brute_force_components(texts: list[tuple], width: int, threshold: str) -> Counter:
    """Compute (doc_id, n_shingles, component_id, n_links) rows by all-pairs comparison."""
    shingle_sets = []
    min_similarity = Fraction(threshold)
    for _, text in texts:
        words = words_of(text.encode().lower().decode())
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    components = [{i} for i in range(len(shingle_sets))]
    degrees = Counter()
    for left, right in combinations(range(len(shingle_sets)), 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        if (
            min_size
            and min_size * min_similarity.denominator
            >= max_size * min_similarity.numerator
        ):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if overlap and overlap >= min_similarity * (min_size + max_size - overlap):
                degrees.update((left, right))
                merged = components[left] | components[right]
                for i in merged:
                    components[i] = merged
    doc_ids = [doc_id for doc_id, _ in texts]
    component_ids = [
        min({doc_ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (doc_ids[i], len(shingle_sets[i]), component_ids[i], degrees[i])
        for i in range(len(shingle_sets))
    )


def test_components_and_edge_counts_match_brute_force(spark, corpus):
    assert to_multiset(
        jobs.near_duplicates(spark, corpus.folder)
    ) == brute_force_components(corpus.texts(), 4, "0.85")


@pytest.mark.parametrize("width, threshold", [(5, "0.8"), (1, "0.5"), (2, "1")])
def test_no_missing_or_duplicate_edges_across_blocks(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 16)
    rng = random.Random(1)
    base_words = random_words(1, 150)
    texts = [
        apply_random_edits(base_words, seed, rng.randrange(5)) for seed in range(150)
    ]
    texts += [base_words[: rng.randrange(90, 150)] for _ in range(30)]
    texts += [
        base_words[:40] + random_words(seed, rng.randrange(30))
        for seed in range(100, 160)
    ]
    texts += [random_words(seed, rng.randrange(9), vocabulary=3) for seed in range(80)]
    rng.shuffle(texts)
    texts = [" ".join(words) for words in texts]
    config = SimilarityConfig(width, float(threshold))
    actual = jaccard.find_near_duplicates(make_documents_df(spark, texts), config)
    assert to_multiset(actual) == brute_force_components(
        list(enumerate(texts)), width, threshold
    )


def test_transitive_matches_at_threshold_deduplicate_to_one_document(spark):
    words = [f"w{i}" for i in range(200)]
    chain = [" ".join(words[start : start + 13]) for start in range(60)]
    docs = make_documents_df(
        spark, [*reversed(chain), " ".join(words[61:74]), "", None]
    )
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert (
        sorted(deduped_df.collect())
        == docs.filter("doc_id IN (0, 60, 61, 62)").collect()
    )


def test_drop_near_duplicates_handles_identical_rows_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (None, "A B"),
        (None, "e"),
        (None, "e"),
        (0, "f"),
    ]
    deduped_df = jaccard.drop_near_duplicates(
        create_local_df(spark, rows, "doc_id int, text string")
    )
    assert to_multiset(deduped_df) == Counter(
        [(1, "a b"), (1, "c d"), (None, "e"), (0, "f")]
    )


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    path = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2_000, leaf) for leaf in range(1_000, 2_000)),
        (5_000, 5_000),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long"), "a", "b"
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        range(1_001, 2_001), 1_000
    )
    assert sorted(to_tuples(actual)) == sorted(expected.items())
