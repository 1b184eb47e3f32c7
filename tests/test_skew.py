"""Tests for the operators that mitigate data skew by spreading hot keys and large groups across tasks."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.execution import collect_bounded, create_literal_df
from riskloom.operators.lookup import join_lookup, estimate_size_bytes
from riskloom.operators.ordering import (
    get_key_ranges,
    find_keys_at_ranks,
    with_row_number,
    running_totals,
)
from tests.support import assert_rows


def largest_partition_share(df) -> float:
    sizes = (
        df.withColumn("partition", F.spark_partition_id())
        .toPandas()
        .partition.value_counts()
    )
    return sizes.max() / sizes.sum()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows share one hot key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 != 0 THEN id DIV 4 END AS key"
    return spark.range(0, 6000, 1, 24).selectExpr("id", key_expr, "id % 5 AS w")


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_split_hot_key_across_partitions(
    skewed, as_if_large, descending
):
    totals_df = running_totals(skewed, ["key"], "id", ["w"], descending)
    pdf = skewed.toPandas().sort_values("id", ascending=not descending)
    groups = pdf.groupby("key", dropna=False).w
    expected = zip(pdf.id, groups.cumsum() - pdf.w, groups.transform("sum"))
    assert_rows(totals_df.select("id", "w_before", "w_total"), expected)
    assert largest_partition_share(totals_df) < 0.2


def test_running_totals_handle_empty_input(skewed):
    assert running_totals(skewed.where("id < 0"), ["key"], "id", ["w"]).count() == 0


def test_row_numbers_are_ordered_across_range_partitions(skewed, as_if_large):
    numbered_df = with_row_number(skewed.repartition(5), "id", "number")
    assert numbered_df.where("id = number").count() == 6000
    assert largest_partition_share(numbered_df) < 0.2


@pytest.mark.parametrize("hot_key_is_known", [True, False])
def test_large_lookup_join_spreads_hot_keys_across_partitions(
    skewed, as_if_large, hot_key_is_known
):
    lookup_df = skewed.groupBy("key").count().where(f"{hot_key_is_known} OR key != 7")
    joined_df = join_lookup(skewed, lookup_df, ["key"])
    counts = dict(lookup_df.collect())
    assert_rows(joined_df, [(*row, counts.get(row.key)) for row in skewed.collect()])
    assert largest_partition_share(joined_df) < 0.3


def test_size_estimate_includes_string_lengths(spark):
    assert (
        estimate_size_bytes(
            spark.range(10).selectExpr("id", "repeat('x', 5000) AS remark")
        )
        > 50_000
    )


def test_size_estimate_includes_nested_arrays(spark):
    assert (
        estimate_size_bytes(
            spark.range(10).selectExpr(
                "struct(id, sequence(1L, 1000L) AS `a.b`) AS nested"
            )
        )
        > 80_000
    )


def test_find_keys_at_ranks_handles_clustered_and_extreme_keys(spark):
    rng = random.Random(1)
    keys = {
        -(2**63),
        2**63 - 1,
        *range(10**10, 10**10 + 5000),
        *rng.sample(range(-(2**40), 2**40), 500),
    }
    pdf = pd.DataFrame(
        {"stratum": [rng.choice(["a", None]) for _ in keys], "key": sorted(keys)},
        dtype=object,
    )
    keyed_df = create_literal_df(
        spark, pdf.itertuples(index=False), "stratum string, key bigint"
    )
    targets = [
        (key_range, rank)
        for key_range in get_key_ranges(keyed_df)
        for rank in (0, 17, key_range.rows // 2, key_range.rows - 1)
    ]
    for (key_range, rank), key in find_keys_at_ranks(keyed_df, targets).items():
        assert (
            key
            == [
                row.key for row in pdf.itertuples() if row.stratum == key_range.stratum
            ][rank]
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 10 levels"):
        collect_bounded(spark.range(11), 10, "levels")
