"""All-pairs Pearson correlations for hundreds of columns, using pairwise-complete observations.

Each task multiplies row blocks by themselves and by their validity masks to get the count, means and centred sums of
every pair at once. Results are merged across blocks and then tasks with the update formula of Chan, Golub and
LeVeque (1983), which avoids subtracting large sums. The input is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import literal, named, quote, quote_all
from riskloom.operators.reshape import union_all

STRONG_CORRELATION = 0.8
# Maximum columns on each side of a task's moment matrices. Wider tables need one scan per pair of tiles.
TILE_COLUMNS = 1000
BLOCK_VALUES = 2**21

# Recompute a pair separately if centring leaves less than this fraction of its sum of squares (e.g. a constant column).
_CANCELLATION_TOLERANCE = 1e-6
_NUM_MOMENTS = 6


def correlation_triangle(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the upper triangle of each group's correlation matrix, including the diagonal.

    Rows are (``feature_a``, ``feature_b``, ``n``, ``r``) with ``feature_a <= feature_b``. ``n`` counts the rows where
    both are finite, and ``r`` is null if either is constant on those rows. Null keys form their own group, and an empty
    input gives no rows. Each task computes partial aggregates one group at a time.
    """
    columns = sorted(set(columns))
    tiles = [
        columns[start : start + TILE_COLUMNS]
        for start in range(0, len(columns), TILE_COLUMNS)
    ]
    return union_all(
        _correlate_tiles(df, left, right, by)
        for left, right in combinations_with_replacement(tiles, 2)
    )


def all_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the off-diagonal pairs of the ungrouped ``correlation_triangle``."""
    if len(set(columns)) < 2:
        raise ValueError("At least two columns are needed")
    return correlation_triangle(df, columns).filter("feature_a != feature_b")


def find_correlated_pairs(
    df: DataFrame, columns: Sequence[str], threshold: float = STRONG_CORRELATION
) -> DataFrame:
    """Return the pairs from ``all_correlations`` whose absolute ``r`` exceeds ``threshold``."""
    return all_correlations(df, columns).filter(f"abs(r) > {literal(threshold)}")


def _correlate_tiles(
    df: DataFrame, left: list[str], right: list[str], by: Sequence[str]
) -> DataFrame:
    names = left if left == right else left + right
    keys = {f"key{index}": name for index, name in enumerate(quote_all(by))}
    input_exprs = {
        f"x{index}": f"double({quote(name)})" for index, name in enumerate(names)
    }
    block_rows = max(BLOCK_VALUES // len(names), 1)

    def iter_block_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                values = (
                    batch[start : start + block_rows]
                    .to_tensor(null_to_nan=True, row_major=False)
                    .to_numpy()
                    .T
                )
                left_block = _ShiftedColumns(values[: len(left)])
                yield _block_moments(
                    left_block,
                    (
                        left_block
                        if left == right
                        else _ShiftedColumns(values[len(left) :])
                    ),
                )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_key, group_batches in groupby(
            _split_batches_by_key(batches, keys),
            lambda batch: [batch[key][0] for key in keys],
        ):
            moments = reduce(
                _merge_moments,
                iter_block_moments(
                    batch.select(list(input_exprs)) for batch in group_batches
                ),
            )
            serialised = [
                feature_moments.tobytes() for feature_moments in moments.swapaxes(0, 1)
            ]
            yield pa.record_batch(
                {
                    **_repeat_as_columns(keys, group_key, len(left)),
                    "feature_a": left,
                    "moments": serialised,
                }
            )

    def finalise_correlations(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_moments = (
            np.frombuffer(blob.as_buffer()).reshape(_NUM_MOMENTS, -1)
            for batch in batches
            for blob in batch["moments"]
        )
        n, _, _, m2_a, m2_b, comoment = reduce(_merge_moments, partial_moments)
        denominator = np.sqrt(m2_a) * np.sqrt(m2_b)
        is_defined = (denominator > 0) & (denominator < np.inf)
        r = pa.array(
            (comoment / np.where(is_defined, denominator, 1)).clip(-1, 1),
            mask=~is_defined,
        )
        key_columns = _repeat_as_columns([*keys, "feature_a"], key, len(right))
        yield pa.record_batch(
            {**key_columns, "feature_b": right, "n": n.astype(int), "r": r}
        )

    input_df = df.select(*named(**keys, **input_exprs))
    key_schema = (
        "".join(f"{key} {dtype}, " for key, dtype in input_df.dtypes[: len(keys)])
        + "feature_a string"
    )
    partials_df = (input_df.sortWithinPartitions(*keys) if by else input_df).mapInArrow(
        aggregate_partition, f"{key_schema}, moments binary"
    )
    pairs_df = partials_df.groupBy(*keys, "feature_a").applyInArrow(
        finalise_correlations, f"{key_schema}, feature_b string, n bigint, r double"
    )
    return pairs_df.filter("feature_a <= feature_b").toDF(
        *by, *pairs_df.columns[len(by) :]
    )


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Iterable[str]
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the value of a key column changes."""
    for batch in filter(len, batches):
        key_changed = np.zeros(len(batch) - 1, bool)
        for key in keys:
            key_changed |= (
                np.diff(
                    batch[key]
                    .dictionary_encode(null_encoding="encode")
                    .indices.to_numpy()
                )
                != 0
            )
        yield from (
            batch[start:end]
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1), len(batch)]
            )
        )


def _repeat_as_columns(
    names: Iterable[str], values: Iterable[pa.Scalar], num_rows: int
) -> dict[str, pa.Array]:
    return {name: pa.repeat(value, num_rows) for name, value in zip(names, values)}


class _ShiftedColumns:
    """The columns of a block, each shifted by its first finite value, with missing values set to zero.

    Columns derived from the same inputs share a missing-value pattern, so only the distinct ``masks`` are multiplied.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.present = np.isfinite(values)
        first_present = values[np.arange(len(values)), self.present.argmax(axis=1)]
        self.shifts = np.where(self.present.any(axis=1), first_present, 0)[:, None]
        self.shifted = np.where(self.present, values - self.shifts, 0)
        first_column_by_mask = {}
        mask_ids = [
            first_column_by_mask.setdefault(mask.tobytes(), column)
            for column, mask in enumerate(self.present)
        ]
        distinct_ids, self.mask_of = np.unique(mask_ids, return_inverse=True)
        self.masks = self.present[distinct_ids].astype(float)

    def sums_beside(self, other: _ShiftedColumns) -> tuple[np.ndarray, np.ndarray]:
        """Return each shifted column's sum and sum of squares over rows where each column of ``other`` is present."""
        return tuple(
            (terms @ other.masks.T)[:, other.mask_of]
            for terms in (self.shifted, np.square(self.shifted))
        )


def _block_moments(left: _ShiftedColumns, right: _ShiftedColumns) -> np.ndarray:
    """Compute each pair's count, both means, both sums of squared deviations (M2) and co-moment."""
    n = (left.masks @ right.masks.T)[np.ix_(left.mask_of, right.mask_of)]
    sum_a, sum_sq_a = left.sums_beside(right)
    sum_b, sum_sq_b = (
        sums.T
        for sums in ((sum_a, sum_sq_a) if left is right else right.sums_beside(left))
    )
    shifted_mean_a = sum_a / np.maximum(n, 1)
    shifted_mean_b = sum_b / np.maximum(n, 1)
    means = (left.shifts + shifted_mean_a) * (n > 0), (
        right.shifts.T + shifted_mean_b
    ) * (n > 0)
    m2 = sum_sq_a - sum_a * shifted_mean_a, sum_sq_b - sum_b * shifted_mean_b
    moments = np.array(
        [n, *means, *m2, left.shifted @ right.shifted.T - sum_a * shifted_mean_b]
    )

    for a, b in np.argwhere(
        (m2[0] < _CANCELLATION_TOLERANCE * sum_sq_a)
        | (m2[1] < _CANCELLATION_TOLERANCE * sum_sq_b)
    ):
        pair = np.array([left.values[a], right.values[b]])[
            :, left.present[a] & right.present[b]
        ]
        moments[1:, a, b] = _pair_moments(pair)
    return moments


def _pair_moments(pair: np.ndarray) -> list[float]:
    """Compute a pair's moments in two passes, shifting by its first row so a constant column's M2 is exactly 0."""
    shifted = pair - pair[:, :1]
    shifted_means = shifted.mean(axis=1)
    a, b = shifted - shifted_means[:, None]
    return [*(pair[:, 0] + shifted_means), a @ a, b @ b, a @ b]


def _merge_moments(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge the moments of two disjoint sets of rows."""
    merged = one + other
    other_weight = other[0] / np.maximum(merged[0], 1)
    delta_a, delta_b = deltas = other[1:3] - one[1:3]
    merged[1:3] = one[1:3] + deltas * other_weight
    merged[3:] += (
        one[0]
        * other_weight
        * np.array([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
    )
    return merged
