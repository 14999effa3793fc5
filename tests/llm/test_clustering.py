"""Lookup-table clustering matches a reference k-means that computes squared distances directly."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType

from garoa.llm import clustering
from garoa.llm.clustering import CodedBlock, cluster_vectors
from garoa.schemas import DOUBLE, LONG, TEXT, build_schema
from garoa.session import create_small_df
from tests.compare import tuples
from tests.llm.texts import sort_rows

points = st.lists(
    st.lists(st.integers(-4, 4), min_size=3, max_size=3), min_size=1, max_size=12
)


def embeddings(spark, rows, partitions=3):
    conflicting_columns = dict.fromkeys(("vector", "cluster", "distance"), TEXT)
    schema = build_schema(
        vec_id=LONG, embedding=ArrayType(DOUBLE), **conflicting_columns
    )
    padded_rows = [(*row, "a", None, "b") for row in rows]
    return create_small_df(spark, padded_rows, schema).repartition(partitions)


def nearest(vector, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(rows, k, rounds, seed=0):
    rows = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in rows
    ]

    def sample_key(vec_id):
        return (
            "last"
            if vec_id is None
            else hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest()
        )

    centroids = [
        vector
        for _, vector in sorted((sample_key(i), vector) for i, vector in rows)[:k]
    ]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[nearest(vector, centroids)[0]].append(vector)
        centroids = [
            (
                [sum(column) // len(members) for column in zip(*members)]
                if members
                else centroid
            )
            for members, centroid in zip(clusters, centroids)
        ]
    return (
        sort_rows((vec_id, *nearest(vector, centroids)) for vec_id, vector in rows),
        centroids,
    )


@given(points, points, st.sampled_from([1, 40, 1 << 22]))
def test_lookup_distances_are_exact_and_ties_pick_first_centroid(
    vectors, centroids, table_entries
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(clustering, "_TABLE_ENTRIES", table_entries)
        result = CodedBlock.of(np.array(vectors)).nearest(np.array(centroids))
    assert list(zip(*result)) == [nearest(vector, centroids) for vector in vectors]


@pytest.mark.parametrize(("rounds", "partitions"), [(0, 1), (3, 1), (3, 5)])
def test_clusters_match_reference_kmeans_for_any_partitioning(
    spark, rounds, partitions
):
    rows = list(enumerate(np.random.default_rng(0).normal(0, 0.3, (400, 5)).tolist()))
    result = cluster_vectors(
        embeddings(spark, rows, partitions), 6, 5, rounds=rounds, seed=9
    )
    assignments, centroids = reference_kmeans(rows, 6, rounds, seed=9)
    assert tuples(result.assignments) == assignments
    distances = [
        [row[2] for row in assignments if row[1] == cluster] for cluster in range(6)
    ]
    assert tuples(result.clusters) == [
        (cluster, centroids[cluster], len(dists), sum(dists))
        for cluster, dists in enumerate(distances)
    ]


def test_drops_invalid_vectors_and_counts_duplicates(spark):
    valid_rows = [(1, [0.5, -1e-4])] * 3 + [
        (2, [0.5, -1e-4]),
        (2, [900.0, 1.0]),
        (None, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = valid_rows + list(enumerate(invalid_vectors, 10))
    result = cluster_vectors(embeddings(spark, rows), 8, 2)
    assignments, centroids = reference_kmeans(valid_rows, 8, 10)
    assert tuples(result.assignments) == assignments
    assert [row[1] for row in tuples(result.clusters)] == centroids
    assert sorted(size for (size,) in tuples(result.clusters, "size")) == [
        0,
        0,
        0,
        1,
        1,
        4,
    ]


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(embeddings(spark, []), 8, 2)
    assert result.assignments.isEmpty() and result.clusters.isEmpty()


@pytest.mark.parametrize("component", [3e6, -1e300])
def test_raises_when_distances_would_overflow(spark, component):
    with pytest.raises(ValueError, match="too large"):
        cluster_vectors(embeddings(spark, [(1, [0.0]), (2, [component])]), 2, 1)
