"""Test projection-based embedding deduplication against all-pairs cosine similarity."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.llm.corpus import reference_connected_components
from tests.rows import values
from ticklake.llm.embedding_duplicates import ProjectionPasses, group_similar_vectors

COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def create_embeddings_df(spark, vectors: list, ids: list | None = None) -> DataFrame:
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    unit_vectors = normalize_vectors(vectors)
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(1, keepdims=True) * unit_vectors
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_meets_recall_target_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(21)
    originals = rng.standard_normal((3000, 64))
    rotated = rotate_vectors(rng, originals[:1000], np.repeat([0.9001, 0.8999], 500))
    vectors = np.vstack([originals, rotated])
    groups = group_similar_vectors(
        create_embeddings_df(spark, list(vectors)), ProjectionPasses(window=32)
    )
    actual, expected = np.array(
        [values(groups, *COLUMNS), brute_force_groups(vectors)]
    )[:, :, 1]
    assert expected.sum() == 1000 and (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


def test_clusters_much_larger_than_window_match_brute_force(
    spark, tiny_slices, no_broadcasts
):
    rng = np.random.default_rng(22)
    tight_centres, loose_centres = (
        np.tile(centre, (300, 1)) for centre in rng.standard_normal((2, 32))
    )
    vectors = np.vstack(
        [
            rotate_vectors(rng, tight_centres, 0.999),
            rotate_vectors(rng, loose_centres, rng.uniform(0.93, 1, 300)),
            loose_centres[:100],
            rng.standard_normal((300, 32)),
        ]
    )
    rng.shuffle(vectors)
    groups = group_similar_vectors(
        create_embeddings_df(spark, list(vectors)), ProjectionPasses(window=16)
    )
    assert values(groups, *COLUMNS) == brute_force_groups(vectors)


def test_meets_recall_target_in_large_cluster_just_below_threshold(spark):
    rng = np.random.default_rng(23)
    centres = np.tile(rng.standard_normal(64), (1000, 1))
    cluster = rotate_vectors(rng, centres, np.sqrt(rng.uniform(0.82, 0.86, 1000)))
    vectors = np.vstack([cluster, cluster[:50], rng.standard_normal((2100, 64))])
    rng.shuffle(vectors)
    groups = group_similar_vectors(
        create_embeddings_df(spark, list(vectors)), ProjectionPasses(window=16)
    )
    actual, expected = np.array([values(groups, *COLUMNS), brute_force_groups(vectors)])
    assert expected[:, 1].sum() > 300 and (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.98 * expected[:, 1].sum()
    assert (actual[:, 2] == expected[:, 2])[expected[:, 1] > 0].mean() >= 0.98


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [
        None,
        [],
        [0, 0, 0, 0],
        [1, None, 0, 0],
        [1, math.nan, 0, 0],
        [math.inf, 0, 0, 0],
    ]
    similar = [[1, 0, 0, 0], [9, 3, 3, 1], [2.0**1000, 0, 0, 0], [1, 0, 0, 0]]
    vectors = [
        *similar,
        [-1, 0, 0, 0],
        [1, 0, 0],
        *invalid,
        *invalid,
        similar[0],
        similar[0],
    ]
    ids = [*range(len(vectors) - 2), 3, None]
    assert values(
        group_similar_vectors(create_embeddings_df(spark, vectors, ids)), *COLUMNS
    ) == [
        (None, 0, None, True),
        (0, 3, 0, True),
        *((vec_id, 3, 0, False) for vec_id in (1, 2, 3, 3)),
        *((vec_id, 0, vec_id, True) for vec_id in range(4, 18)),
    ]


def test_pass_count_grows_with_table_size_to_maintain_recall():
    pass_counts = [
        ProjectionPasses().passes_for(size) for size in (0, 10**4, 10**6, 10**8)
    ]
    assert pass_counts == sorted(set(pass_counts)) and pass_counts[0] >= 1
