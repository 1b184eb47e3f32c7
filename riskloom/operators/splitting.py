"""Train/test splits and cross-validation folds of exact sizes.

Each row gets a sort key derived from its id, and a few scans of that key find the split boundaries
for each class. Rows are then assigned by comparison, so the table is never sorted or shuffled
and the result does not depend on row order or partitioning. Ids must be unique integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from riskloom.execution import cached
from riskloom.functions.draws import DEFAULT_SEED, random_key
from riskloom.functions.sql import literal, named, quote, balanced_sum, with_columns
from riskloom.operators.ordering import get_key_ranges, find_keys_at_ranks
from riskloom.schema import LABEL, ROW_ID

DEFAULT_FOLDS = 5


def allocate_test_counts(class_sizes: Sequence[int], test_fraction: float) -> list[int]:
    """Allocate ``ceil(n * test_fraction)`` rows to classes by largest remainder, breaking ties by class order."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_fraction}"
        )
    total = sum(class_sizes)
    test_size = math.ceil(total * Fraction(str(test_fraction)))
    quotas = [test_size * size // total for size in class_sizes]
    by_remainder = sorted(
        range(len(quotas)), key=lambda index: -(test_size * class_sizes[index] % total)
    )
    for index in by_remainder[: test_size - sum(quotas)]:
        quotas[index] += 1
    return quotas


def _rank_bucket_expr(
    df: DataFrame,
    stratum: str,
    key: str,
    get_boundary_ranks: Callable[[list[int]], list[list[int]]],
) -> str:
    """Return a bucket index expression: the number of boundaries at or below a row's ``key`` rank in its stratum.

    ``get_boundary_ranks`` maps the stratum sizes to the zero-based boundary ranks of each stratum.
    """
    with cached(df.select(*named(stratum=stratum, key=f"bigint({key})"))) as keys_df:
        key_ranges = get_key_ranges(keys_df)
        boundary_ranks = get_boundary_ranks(
            [key_range.rows for key_range in key_ranges]
        )
        boundaries = [
            (key_range, rank)
            for key_range, ranks in zip(key_ranges, boundary_ranks)
            for rank in ranks
            if rank < key_range.rows
        ]
        boundary_keys = find_keys_at_ranks(keys_df, boundaries)
    boundary_checks = [
        f"int({stratum} <=> {literal(key_range.stratum)} AND {key} >= {boundary_keys[key_range, rank]})"
        for key_range, rank in boundaries
    ]
    return balanced_sum(boundary_checks)


def with_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    stratify: str | None = LABEL,
    seed: int = DEFAULT_SEED,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Add a ``split`` column: ``'test'`` for exactly ``ceil(n * test_fraction)`` random rows, otherwise ``'train'``.

    Each class of ``stratify`` is sampled proportionally; pass ``None`` to disable stratification.
    """
    bucket_expr = _rank_bucket_expr(
        df,
        quote(stratify) if stratify else "0",
        random_key(quote(id_column), "split", seed),
        lambda sizes: [[quota] for quota in allocate_test_counts(sizes, test_fraction)],
    )
    return with_columns(df, split=f"IF({bucket_expr} = 0, 'test', 'train')")


def get_train_and_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame that has a ``split`` column."""
    train_df, test_df = (
        df.filter(f"split = '{split}'").drop("split") for split in ("train", "test")
    )
    return train_df, test_df


def with_folds(
    df: DataFrame,
    num_folds: int = DEFAULT_FOLDS,
    shuffle: bool = False,
    output: str = "fold",
    stratify: str = LABEL,
    seed: int = DEFAULT_SEED,
    id_column: str = ROW_ID,
) -> DataFrame:
    """Add a fold index from 0 to ``num_folds - 1``, computed as ``floor(num_folds * rank / count)`` within each class.

    Rows are ranked by id, or in random order if ``shuffle`` is set.
    """
    if num_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    bucket_expr = _rank_bucket_expr(
        df,
        quote(stratify),
        random_key(quote(id_column), "folds", seed) if shuffle else quote(id_column),
        lambda sizes: [
            [
                math.ceil(Fraction(fold * size, num_folds))
                for fold in range(1, num_folds)
            ]
            for size in sizes
        ],
    )
    return with_columns(df, **{output: bucket_expr})
