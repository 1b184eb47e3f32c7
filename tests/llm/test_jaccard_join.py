"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from riskloom.execution import create_literal_df
from riskloom.llm import jaccard_join as module
from riskloom.llm import relay
from riskloom.llm.batches import mark_run_starts
from riskloom.llm.components import connected_components
from riskloom.llm.frames import ScratchStorage
from riskloom.llm.jaccard_join import drop_near_duplicates, jaccard_join
from riskloom.llm.set_families import (
    Family,
    group_similar_sets,
    difference_lower_bounds,
    probe_inverted_lists,
)
from tests.llm.brute_force import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(4)
    frequent_text = generator.text(120)
    boilerplate = generator.text(60)
    long_text = generator.text(20_000)
    boundary_words = generator.text(44).split()
    edit_chain = [generator.text(100)]
    for _ in range(40):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    passages = [generator.text(25) for _ in range(6)]
    corpus = [
        *EDGE_CASE_TEXTS * 2,
        *[frequent_text] * 40,
        *(generator.edited(frequent_text, edits % 7) for edits in range(120)),
        *edit_chain,
        *(f"{boilerplate} {generator.text(length)}" for length in range(0, 60, 2)),
        *(
            " ".join(generator.draw.sample(passages, generator.draw.randint(3, 5)))
            for _ in range(60)
        ),
        *(" ".join(boundary_words[:length]) for length in (44, 34, 26)),
        long_text,
        generator.edited(long_text, 100),
    ]
    return dict(zip(generator.draw.sample(range(-500, 500), len(corpus)), corpus))


def test_links_and_components_match_brute_force(spark, texts):
    docs = with_conflicting_columns(
        documents(spark, texts.items()), "block size kin component_id"
    )
    assert sorted(
        map(tuple, jaccard_join(docs, count_links=True).collect())
    ) == find_near_duplicates(texts)


@pytest.mark.parametrize("count_links", [False, True])
def test_splitting_groups_and_inverted_lists_preserves_links(
    spark, texts, monkeypatch, as_if_large, count_links
):
    monkeypatch.setattr(module, "FAMILY_SETS", 6)
    monkeypatch.setattr(module, "SEGMENT_ENTRIES", 5)
    monkeypatch.setattr(relay, "MAX_FAN_OUT", 4)
    threshold_pct, shingle_size = (60, 3) if count_links else (75, 5)
    docs = documents(spark, texts.items())
    result_df = jaccard_join(
        docs,
        threshold_pct / 100,
        shingle_size,
        count_links=count_links,
        block_bytes=50_000,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        row[: 3 + count_links]
        for row in find_near_duplicates(texts, threshold_pct, shingle_size)
    ]


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(module, "FAMILY_SETS", 10)
    generator = TextGenerator(5)
    comparison_counts = []
    original_links = module._links
    base_text = generator.text(150)

    def links_spy(families, candidates, threshold):
        sizes = dict(families.groupBy("unit").count().collect())
        comparison_counts.extend(
            sizes[pair.one] * sizes[pair.other] for pair in candidates.collect()
        )
        return original_links(families, candidates, threshold)

    monkeypatch.setattr(module, "_links", links_spy)
    result_df = jaccard_join(
        documents(
            spark, ((doc_id, generator.edited(base_text, 2)) for doc_id in range(3_000))
        )
    )
    assert result_df.filter("component_id = 0").count() == 3_000
    assert sum(comparison_counts) < 0.03 * (3_000 / 10) ** 2 / 2


def test_sets_sharing_a_passage_are_grouped_separately_and_pruned_by_signature():
    rng = np.random.default_rng(2)
    threshold = Fraction(3, 4)
    passages = rng.integers(-(2**63), 2**63 - 1, (400, 50))
    originals = [
        passages[[0, *rng.choice(np.arange(1, 400), 5, replace=False)]].ravel()
        for _ in range(20)
    ]
    sets = [
        original[rng.random(300) > rng.uniform(0, 0.2)]
        for original in originals
        for _ in range(4)
    ]
    lengths = np.array(list(map(len, sets)))
    groups = sorted(
        group.tolist() for group in group_similar_sets(np.concatenate(sets), lengths)
    )
    assert groups == np.arange(80).reshape(20, 4).tolist()

    def build_family(members: np.ndarray) -> Family:
        metadata = pa.table(
            {
                "set_id": members,
                "size": lengths[members] + members % 30,
                "copies": [1, 1],
            }
        )
        return Family.of(
            metadata,
            np.concatenate([sets[member] for member in members]),
            lengths[members],
        )

    passed_filter = []
    for left, right in combinations(map(build_family, np.arange(80).reshape(40, 2)), 2):
        signatures = (
            (signature, np.array([len(signature)]))
            for signature in (left.signature(), right.signature())
        )
        passed_filter.append(
            difference_lower_bounds(*signatures)[0]
            <= left.slack(threshold) + right.slack(threshold)
        )
        assert passed_filter[-1] or not left.links(right, threshold).size
    assert 0 < np.mean(passed_filter) < 0.1


def test_inverted_list_probe_returns_exactly_the_pairs_within_mutual_size_bounds():
    list_ids, sizes, max_sizes = (
        np.random.default_rng(0).integers([0, 5, 1], [4, 12, 16], (150, 3)).T
    )
    order = np.lexsort((-max_sizes, sizes, list_ids))
    list_ids, sizes, max_sizes = list_ids[order], sizes[order], max_sizes[order]
    pairs = set(
        map(
            frozenset,
            zip(*probe_inverted_lists(mark_run_starts(list_ids), sizes, max_sizes)),
        )
    )
    assert pairs == {
        frozenset((left, right))
        for left, right in product(range(150), repeat=2)
        if list_ids[left] == list_ids[right]
        and sizes[left] <= max_sizes[right]
        and sizes[right] <= max_sizes[left]
    }


def test_connected_components_on_long_shuffled_chain(spark):
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = create_literal_df(
        spark,
        [*zip(chain, chain[1:]), (100, 101), (101, 100), (102, 102)],
        "one long, other long",
    )
    with ScratchStorage(spark, "test") as scratch:
        assert dict(connected_components(edges, scratch).collect()) == {
            **dict.fromkeys(range(1, 60), 0),
            101: 100,
        }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (3, "A  B"),
        (None, "c"),
        (7, "x"),
        (7, "y"),
        (8, None),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "rank later_id")
    )
    expected = [(3, "A  B"), (7, "y"), (8, None), (9, None)]
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (*row, "clash", "clash") for row in expected
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert list(map(tuple, jaccard_join(documents(spark, rows)).collect())) == [
        (1, 0, 1)
    ] * len(rows)
