"""Test assignment of new vectors to stored clusters against a brute-force reference."""

import math

import numpy as np

from riskloom.execution import create_literal_df
from riskloom.llm.clustering import assign_vectors, cluster_vectors
from riskloom.sources.workspace import Workspace
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def test_assigns_training_and_new_vectors_to_nearest_stored_centroid(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=(400, 6))
    vectors_df = create_literal_df(spark, enumerate(values.tolist()), SCHEMA).coalesce(
        2
    )
    result = cluster_vectors(
        vectors_df.filter("vec_id < 200"), k=7, dimensions=6, rounds=2
    )
    clusters_df = Workspace(spark, str(tmp_path)).write("clusters", result.clusters)
    assert_rows(
        assign_vectors(vectors_df.filter("vec_id < 200"), clusters_df),
        result.members.collect(),
    )

    odd_clusters = sorted(clusters_df.filter("cluster % 2 = 1").collect())
    distances = np.square(
        np.floor(256 * values)[:, None] - [row.centroid for row in odd_clusters]
    ).sum(axis=2)
    expected = [
        (i, odd_clusters[dists.argmin()].cluster, int(dists.min()))
        for i, dists in enumerate(distances)
    ]
    assert_rows(
        assign_vectors(vectors_df, clusters_df.filter("cluster % 2 = 1")), expected
    )


def test_handles_ties_invalid_vectors_and_empty_inputs(spark):
    clusters_df = create_literal_df(
        spark, [(9, [2, 0]), (4, [0, 0])], "cluster int, centroid array<long>"
    )
    invalid_vectors = [None, [], [1.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [3.5, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA), "vector cluster distance"
    ).coalesce(1)
    assert_rows(
        assign_vectors(vectors_df, clusters_df, scale=1),
        [(1, 4, 1), (1, 4, 1), (None, 9, 1)],
    )
    assert assign_vectors(vectors_df.limit(0), clusters_df).collect() == []
    assert assign_vectors(vectors_df, clusters_df.limit(0)).collect() == []
