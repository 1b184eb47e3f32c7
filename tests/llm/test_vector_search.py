"""Tests comparing the one-bit quantized vector index with brute-force search."""

import math

import numpy as np
import pytest

from riskloom.execution import create_literal_df
from riskloom.llm import vector_search
from riskloom.llm.one_bit_codes import MIN_BITS
from riskloom.llm.vector_search import OneBitIndex
from tests.llm.brute_force import find_exact_neighbours
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    values = (
        rng.standard_normal((3_000, 48))
        + rng.standard_normal((6, 48))[rng.integers(6, size=3_000)]
        + 0.5
    )
    values *= rng.uniform(0.1, 10, (3_000, 1))
    values[::3] = values[0]
    return dict(enumerate(values.tolist()))


@pytest.fixture(scope="module")
def table(spark, vectors):
    return with_conflicting_columns(
        create_literal_df(spark, vectors.items(), SCHEMA), "vector code score rank"
    )


@pytest.fixture(scope="module")
def index(table):
    return OneBitIndex.build(table)


@pytest.mark.parametrize(
    ("confidence", "cell_rows", "recall"),
    [(2.5, 8_192, 0.97), (2.5, 200, 0.97), (9, 15, 1)],
)
def test_recall_scores_and_ties(
    table, vectors, monkeypatch, confidence, cell_rows, recall
):
    monkeypatch.setattr(vector_search, "MAX_CELLS", 20)
    monkeypatch.setattr(vector_search, "MAX_TASKS", 7)
    expected = find_exact_neighbours(vectors, range(0, 3_000, 20))
    result_df = OneBitIndex.build(table, cell_rows=cell_rows).search(
        table.filter("vec_id % 20 = 0"), confidence=confidence
    )
    actual = {
        (row.query_id, row.vec_id): (row.score, row["rank"])
        for row in result_df.collect()
    }
    matches = [
        pair
        for pair in actual.keys() & expected
        if actual[pair] == pytest.approx(expected[pair], abs=1e-12)
    ]
    assert len(actual) == len(expected)
    assert len(matches) >= recall * len(expected)


def test_estimates_are_unbiased_and_upper_bounds_are_valid_and_selective(index):
    index_rows = index.rows.dropDuplicates(["vector"]).toArrow()
    unit_vectors = np.array(index_rows["vector"].to_pylist())
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    estimates, bounds = (
        index.cells.open(index_rows).upper_bounds(unit_vectors[:100], confidence).T
        for confidence in (0, 2.5)
    )
    cosines = unit_vectors[:100] @ unit_vectors.T

    assert len(index_rows["code"][0].as_py()) == MIN_BITS // 8
    assert abs((estimates - cosines).mean()) < 0.01
    assert (cosines > bounds).mean() < 0.01
    assert (bounds >= np.sort(cosines)[:, [-6]]).mean() < 0.05


def test_blocks_probed_per_query_stay_bounded_as_cluster_count_grows(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    probe_counts = []
    original_receive = OneBitIndex._receive

    def receive_spy(index, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_receive(index, probes_df, *args)

    monkeypatch.setattr(OneBitIndex, "_receive", receive_spy)
    for n_clusters in (8, 32):
        values = np.repeat(
            rng.standard_normal((n_clusters, 32)), 200, axis=0
        ) + rng.normal(0, 0.2, (200 * n_clusters, 32))
        vectors_df = create_literal_df(spark, enumerate(values.tolist()), SCHEMA)
        result_df = OneBitIndex.build(vectors_df, cell_rows=100).search(
            vectors_df.filter("vec_id % 20 = 0")
        )
        expected = find_exact_neighbours(
            dict(enumerate(values)), range(0, len(values), 20)
        )
        assert len(
            {(row.query_id, row.vec_id) for row in result_df.collect()}
            & expected.keys()
        ) >= 0.97 * len(expected)
        assert sum(probe_counts[-2:]) < 4 * len(values) / 20


def test_queries_only_match_vectors_of_same_dimension(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (3, [0.0, 1.0]),
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0, 0.0, 0.0]),
        (6, [1.0]),
    ]
    queries_df = create_literal_df(
        spark, [rows[0], rows[3], rows[5], (7, [1.0] * 4)], SCHEMA
    )
    result_df = OneBitIndex.build(create_literal_df(spark, rows, SCHEMA)).search(
        queries_df
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (1, 1, 2),
        (1, 2, 3),
        (4, 1, 5),
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 1e-300]),
        (3, [-2.0, 0.0]),
        (3, [-2.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = create_literal_df(
        spark, [*valid_vector_rows, *enumerate(invalid_vectors, 10)], SCHEMA
    )
    rows = (
        OneBitIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id NOT IN (2, 3)"))
        .collect()
    )
    assert sorted(map(tuple, rows)) == [
        (1, 1, 2, pytest.approx(math.sqrt(0.5))),
        (1, 2, 3, -1),
    ]


def test_handles_empty_table_and_single_vector(spark):
    single_vector_df = create_literal_df(spark, [(1, [3.0])], SCHEMA)
    assert (
        OneBitIndex.build(single_vector_df.limit(0)).search(single_vector_df).collect()
        == []
    )
    assert OneBitIndex.build(single_vector_df).search(single_vector_df).collect() == []
