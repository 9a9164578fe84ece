"""Test MinHash near-duplicate grouping against all-pairs Jaccard similarity."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    make_document,
    create_documents_df,
    reference_connected_components,
    mutate_text,
    prose,
    words,
)
from tests.rows import values
from ticklake.llm import near_duplicates
from ticklake.llm.minhash import BAND_SIZE, BATCH_SIZE, BATCHES, MinHash
from ticklake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ticklake.storage.scratch import materialize


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + size]) for start in starts}


def brute_force_groups(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    edges = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    )
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def collect_groups(groups) -> list[tuple]:
    return values(groups, "doc_id", "n_shingles", "component_id", "kept")


@pytest.fixture
def seats(monkeypatch) -> list[list[int]]:
    """Record the number of texts per tile for each call to `_compare`."""
    original_compare = near_duplicates._compare
    tile_sizes = []

    def record_sizes_and_compare(tile_assignments, *args):
        tile_sizes.append(values(tile_assignments.groupBy("tile").count(), "count"))
        return original_compare(tile_assignments, *args)

    monkeypatch.setattr(near_duplicates, "_compare", record_sizes_and_compare)
    return tile_sizes


def test_transitive_groups_match_brute_force_with_small_blocks(
    spark, no_broadcasts, seats
):
    rng = random.Random(11)
    cluster_words = words(rng, 150)
    chain_words = words(rng, 150)
    texts = [mutate_text(rng, cluster_words, rng.randrange(2, 9)) for _ in range(150)]
    texts += [mutate_text(rng, text.split(), 2) for text in texts[:40]]
    for _ in range(60):
        texts.append(mutate_text(rng, chain_words, rng.choice([2, 3, 4, 5])))
        chain_words = texts[-1].split()
    texts += [prose(rng, 100) for _ in range(40)] + texts[:10]
    rng.shuffle(texts)

    docs = create_documents_df(spark, texts)
    groups = group_near_duplicates(docs, MinHash(3, 0.85), block_bytes=50_000)

    assert collect_groups(groups) == brute_force_groups(texts, 3, 85)
    assert len(seats[1]) > 10 and max(seats[1]) < 80


def test_large_near_duplicate_group_scales_linearly(spark, seats):
    rng = random.Random(12)
    base_words = words(rng, 200)
    texts = [mutate_text(rng, base_words, 1) for _ in range(1500)] + [
        " ".join(base_words)
    ] * 1500
    groups = group_near_duplicates(
        create_documents_df(spark, texts), block_bytes=300_000
    )
    assert set(values(groups, "component_id")) == {0}
    assert max(seats[0]) < 400 and sum(map(sum, seats)) < 3 * 1500


def test_large_bucket_with_sparse_matches_scales_linearly(spark, seats):
    rng = random.Random(27)
    template = " ".join(words(rng, 200))
    suffix_lengths = [30] * 700 + [0] + [55] * 700
    texts = (
        f"{template} {mutate_text(rng, ['x'] * count, count)}"
        for count in suffix_lengths
    )
    groups = group_near_duplicates(
        create_documents_df(spark, texts), block_bytes=100_000
    )
    assert values(groups, "component_id") == [0] * 701 + list(range(701, 1401))
    assert sum(map(sum, seats)) < 3 * len(suffix_lengths)


def test_handles_edge_case_texts_and_exact_threshold(spark):
    tokens = [f"w{i}" for i in range(102)]
    long_text = prose(random.Random(13), 60_000)
    texts = [
        None,
        "",
        " \t\n",
        None,
        "a",
        "A",
        "a b",
        "a\vB\r",
        "b a",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [" ".join(tokens), " ".join(tokens[:87]), " ".join(tokens[16:])]
    texts += ["x x x", "x x x x x", long_text, f"{long_text} end", long_text[:100_000]]
    groups = collect_groups(
        group_near_duplicates(create_documents_df(spark, texts), MinHash(3, 0.85))
    )
    assert groups == brute_force_groups(texts, 3, 85)
    assert [component for _, _, component, _ in groups[12:15]] == [12, 12, 14]


def test_keeps_one_row_per_group_even_with_duplicate_rows(spark):
    rows = [
        make_document(2, "same"),
        make_document(1, "same"),
        make_document(1, "same"),
        make_document(3, "other"),
    ]
    docs = create_documents_df(
        spark, [*rows, make_document(None, "same"), make_document(None, "same")]
    )
    groups = materialize(group_near_duplicates(docs))
    assert values(groups, "doc_id", "component_id", "kept") == [
        *[(None, None, True)] * 2,
        *[(1, 1, True)] * 2,
        (2, 1, False),
        (3, 3, True),
    ]
    assert values(drop_near_duplicates(docs, groups), "doc_id") == [None, None, 1, 3]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_false_negative_rate_at_threshold_is_within_miss_probability(threshold):
    minhash = MinHash(threshold=threshold, miss_probability=0.01)
    prune_probability = sum(
        math.comb(n_hashes, matches)
        * threshold**matches
        * (1 - threshold) ** (n_hashes - matches)
        for n_hashes, min_matches in zip(
            range(BATCH_SIZE, 10**6, BATCH_SIZE), minhash.min_matches
        )
        for matches in range(min_matches)
    )
    assert prune_probability + (1 - threshold**BAND_SIZE) ** minhash.bands <= 0.01


def test_pruning_drops_dissimilar_candidates_and_keeps_similar_ones():
    similarities = np.repeat([1.0, 0.8, 0.55], [1, 500, 500])
    draws = np.random.default_rng(14).random((len(similarities), BATCHES, BATCH_SIZE))
    signatures = draws < similarities[:, None, None]
    retained_indices = MinHash().survivors(
        signatures, 0, np.arange(1, len(similarities))
    )
    assert retained_indices.tolist() == list(range(1, 501))
