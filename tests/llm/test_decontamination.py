"""Test block-max WAND against exhaustive scoring and check that injected benchmark items are detected."""

import numpy as np
import pytest

from riskloom.execution import create_literal_df
from riskloom.llm.block_max_index import BlockMaxIndex
from riskloom.llm.decontamination import (
    MatchCriteria,
    mark_contamination,
    find_empty_items,
)
from tests.llm.brute_force import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    physical_plan,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.01, 0.8, 1.6, 2.5])
def test_search_returns_all_entries_meeting_threshold(threshold):
    rng = np.random.default_rng(0)
    weights = rng.random((40, 600)) ** 6 * (
        rng.random((40, 600)) < rng.uniform(0.02, 0.9, (40, 1))
    )
    index = BlockMaxIndex(*np.nonzero(weights), weights[weights > 0])
    for size in range(0, 40, 3):
        terms = rng.choice(40, size, replace=False)
        scores = weights[terms].sum(axis=0)
        expected = {
            entry: scores[entry] for entry in np.flatnonzero(scores >= threshold)
        }
        assert dict(index.search(terms.tolist(), threshold)) == pytest.approx(expected)


def test_detects_injected_items_without_flagging_clean_texts(spark):
    gen = TextGenerator(7, vocabulary=300)
    items = [
        (item_id, gen.text(12 + 9 * item_id), gen.text(1 + 7 * (item_id % 5)))
        for item_id in range(30)
    ]
    items += [
        (30, gen.text(20), None),
        (31, "very short", "yes"),
        (32, None, None),
        items[0],
    ]
    format_item = lambda item_id: " ".join(filter(None, items[item_id][1:]))

    contaminated = {
        **{
            f"{gen.text(5 * item_id)} {format_item(item_id)} {gen.text(40)}": [item_id]
            for item_id in range(32)
        },
        f"{gen.text(40_000)} {format_item(3)}": [3],
        f"{format_item(9)} {gen.text(300)} {format_item(2)}": [2, 9],
        format_item(4).upper().replace(" ", ",\n"): [4],
        gen.edited(format_item(6), 5): [6],
        f"{gen.text(30)} {items[4][1]}": [4],
    }
    clean = [
        *EDGE_CASE_TEXTS,
        "very short",
        " ".join(sorted(format_item(5).split())),
        *(gen.text(500) for _ in range(30)),
    ]
    texts = [*contaminated, *clean]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "matches index"
    )
    benchmark_df = create_literal_df(spark, items, ITEM_SCHEMA)

    marked_df = mark_contamination(docs_df, benchmark_df)
    rows_by_id = collect_by_id(marked_df)
    assert "Exchange" not in physical_plan(marked_df)
    for row in rows_by_id.values():
        assert [match.item_id for match in row.matches] == contaminated.get(
            row.text, []
        )
        assert (row.contaminated, row["index"]) == (row.text in contaminated, "clash")
    assert [tuple(rows_by_id[doc_id].matches[0]) for doc_id in (8, 30)] == [
        (8, 1, 1, 1),
        (30, 1, 1, None),
    ]
    assert tuple(rows_by_id[len(contaminated) - 1].matches[0]) == (4, 1, 1, 0)

    assert (
        collect_by_id(mark_contamination(docs_df, benchmark_df, index_bytes=16_000))
        == rows_by_id
    )


def test_short_and_cjk_items_require_full_match(spark):
    items = [
        (1, "What is the capital of France?", "Paris."),
        (2, "法国的首都是哪个城市？", "巴黎。"),
        (3, "Supercalifragilistic", None),
        (4, "?!", "…"),
        (None, "2 + 2 =", "4"),
    ]
    expected = {
        "We asked: What is the capital of France? Paris. Easy.": [1],
        "Q: “what is the capital of France”\nA: Paris": [1],
        "What is the capital of Spain? Not Paris.": [],
        "What is the capital of France? Nobody knew.": [],
        "老师问法国的首都是哪个城市?巴黎,我们回答。": [2],
        "巴黎是法国的一个城市。": [],
        "supercalifragilistic": [3],
        "2+2=4, supercalifragilistic!": [None, 3],
        "?! …": [],
    }
    benchmark_df = create_literal_df(spark, items, ITEM_SCHEMA)
    marked_df = mark_contamination(documents(spark, enumerate(expected)), benchmark_df)
    assert {
        row.text: [match.item_id for match in row.matches]
        for row in marked_df.collect()
    } == expected
    assert [row.item_id for row in find_empty_items(benchmark_df).collect()] == [4]


def test_contamination_matches_brute_force(spark):
    gen = TextGenerator(21, vocabulary=25)
    sizes = [
        (gen.draw.choice([1, 2, 4, 7, 8, 20, 150]), gen.draw.choice([0, 1, 3, 12]))
        for _ in range(60)
    ]
    items = [
        (i, gen.text(question_len), gen.text(answer_len))
        for i, (question_len, answer_len) in enumerate(sizes)
    ]
    snippets = (
        gen.edited(" ".join([gen.text(9), *item[1:]]), num_edits)
        for item in items
        for num_edits in (0, 6)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{gen.text(gen.draw.randrange(200))} {snippet} {gen.text(30)}"
            for snippet in snippets
        ),
    ] * 2

    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "digest further"
    )
    marked_df = mark_contamination(
        docs_df, create_literal_df(spark, items, ITEM_SCHEMA), index_bytes=8_000
    )
    assert marked_df.columns == [*docs_df.columns, "matches", "contaminated"]
    actual = [list(map(tuple, row.matches)) for row in sorted(marked_df.collect())]
    assert actual == find_contamination(texts, items, MatchCriteria())


def test_handles_empty_inputs_and_duplicate_rows(spark):
    text = TextGenerator(8).text(20)
    docs_df = documents(spark, [(1, text), (1, text), (None, text)])
    items_df = create_literal_df(spark, [(1, text, "")], ITEM_SCHEMA)
    assert [
        row.contaminated for row in mark_contamination(docs_df, items_df).collect()
    ] == [True] * 3
    assert [
        row.contaminated
        for row in mark_contamination(docs_df, items_df.limit(0)).collect()
    ] == [False] * 3
    assert mark_contamination(docs_df.limit(0), items_df).collect() == []
