"""Test lookup-table k-means against Lloyd's algorithm implemented with Python integers."""

import math

import numpy as np
import pytest

from riskloom.execution import create_literal_df
from riskloom.llm import clustering
from riskloom.llm.clustering import cluster_vectors
from tests.llm.brute_force import lloyd_kmeans
from tests.llm.corpus import physical_plan, with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def assert_equals_lloyd(result, rows, k, rounds, seed):
    members, centroids = lloyd_kmeans(rows, k, rounds, seed)
    assert_rows(result.members, members)
    for cluster, size, inertia, centroid in result.clusters.collect():
        distances = [
            distance
            for _, assigned_cluster, distance in members
            if assigned_cluster == cluster
        ]
        assert (size, centroid) == (len(distances), centroids[cluster])
        assert inertia == (sum(distances) if sum(distances) < 2**63 else None)
    return members


@pytest.mark.parametrize(("spread", "rounds"), [(0.004, 3), (1, 0), (1, 4), (3_000, 2)])
def test_handles_ties_duplicates_and_large_values_across_blocks_and_lookup_tables(
    spark, monkeypatch, spread, rounds
):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 64)
    monkeypatch.setattr(clustering, "_CENTROIDS_PER_TABLE", 5)
    values = np.random.default_rng(0).normal(0, spread, (600, 6))
    values[::3] = values[0]
    rows = list(enumerate(values.tolist(), -50))
    df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "vector cluster distance"
    ).repartition(3)

    result = cluster_vectors(df, 12, 6, rounds, seed=7)
    members = assert_equals_lloyd(result, rows, 12, rounds, 7)
    assert result.inertia == sum(distance for _, _, distance in members)
    assert "Exchange" not in physical_plan(result.members)


def test_drops_invalid_vectors_and_keeps_null_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [0.0, 0.0]),
        (2, [-0.001, 0.5]),
        (2, [-0.001, 0.5]),
        (2, [-3.0, 0.5]),
        (None, [1.0, 0.0]),
    ]
    result = cluster_vectors(
        create_literal_df(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10)], SCHEMA
        ),
        40,
        2,
    )
    assert_equals_lloyd(result, valid_rows, 40, 5, 0)
    assert sorted(row.size for row in result.clusters.collect()) == [0, 1, 1, 1, 2]


def test_inertia_overflow_returns_null_and_distance_overflow_raises(spark):
    rows = [(vec_id, [(-1) ** vec_id * 5e6]) for vec_id in range(8)]
    result = cluster_vectors(create_literal_df(spark, rows, SCHEMA), 1, 1)
    assert_equals_lloyd(result, rows, 1, 5, 0)
    assert result.inertia is None
    with pytest.raises(Exception, match="choose a smaller scale"):
        cluster_vectors(create_literal_df(spark, rows, SCHEMA), 1, 1, scale=512)


def test_empty_input_returns_no_clusters(spark):
    result = cluster_vectors(create_literal_df(spark, [], SCHEMA), 3, 2)
    assert (result.members.collect(), result.clusters.collect(), result.inertia) == (
        [],
        [],
        0,
    )
