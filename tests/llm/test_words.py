"""Tests for vectorized tokenization, rebatching and scratch table storage."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.batches import rebatch_by_group
from riskloom.llm.frames import ScratchStorage
from riskloom.llm.words import TokenizedTexts, distinct_hashes
from tests.llm.corpus import words_of


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("aAbÉé \n\x00", max_size=40) | st.text("aA", max_size=40),
        min_size=1,
        max_size=8,
    )
)
def test_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in words_of(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_distinct_hashes_distinguishes_low_order_bits(values):
    hashes = np.array(values * 2, np.uint64)
    distinct, inverse_indices, source_indices = distinct_hashes(hashes)
    assert distinct.tolist() == hashes[source_indices].tolist() == sorted(set(values))
    assert distinct[inverse_indices].tolist() == values * 2


def test_groups_are_never_split_between_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2, 2], [3, 4])
    ]
    rebatched = [
        (table["key"].to_pylist(), starts.tolist())
        for table, starts in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [
        ([1, 1, 1], [True, False, False]),
        ([2, 2, 2, 3], [True, False, False, True]),
        ([4], [True]),
    ]


def test_cleanup_on_failure_deletes_only_temporary_tables(spark):
    with pytest.raises(RuntimeError), ScratchStorage(spark, "test") as scratch:
        temp_df = scratch.store("numbers", spark.range(10))
        temp_dir = Path(urlparse(temp_df.inputFiles()[0]).path).parent
        retained_df = scratch.keep("even", temp_df.filter("id % 2 = 0"))
        raise RuntimeError
    assert not temp_dir.exists()
    assert retained_df.count() == 5
