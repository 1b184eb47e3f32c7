"""Batched Newton solver that fits many logistic models in a few shared passes over the data.

Feature selection and tuning need dozens of fits that differ only in their columns, penalty or
held-out fold. Fitted separately, each would take tens of passes. Here one pass aggregates the loss,
gradient and Hessian of all of them, and Newton's method needs about six such passes to reach the
exact optimum. Only the aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.execution import cached, partition_count
from riskloom.functions.sql import named, quote
from riskloom.schema import LABEL

MAX_PASSES = 60
# A fit has converged when its next step would change every row's log-odds by at most this much.
TOLERANCE = 1e-7
# Above this condition number, the coefficients are treated as not identifiable.
MAX_CONDITION = 1e12
# Maximum number of sums collected to the driver per pass.
MAX_FETCHED_SUMS = 2**22
# Approximate sample size used to warm-start fits without initial coefficients on much larger tables.
WARM_UP_ROWS = 400_000
WARM_UP_PASSES = 8

# A step this small, relative to its coefficient, is floating-point error.
_ROUNDOFF_TOLERANCE = 1e-11
# Rows per chunk when accumulating the Hessian, small enough to stay in the CPU cache.
_CACHED_ROWS = 2048
# Block layout: row 0 holds the labels, row 1 is all ones for the intercept, and the rest are features.
_INTERCEPT_ROW = 1
# Each block row is stored as the first of these dtypes that represents it losslessly.
_STORED_TYPES = (np.int8, np.int16, np.float32, np.float64)
# A fit's sums start with its training loss, then the log loss, tn, fp, fn and tp of its scored rows.
_HEADER_SIZE = 6


@dataclass(frozen=True)
class Problem:
    """Specification of one fit. Arrays have an entry for the intercept, then one for each of ``features``.

    ``tables`` maps coefficient indices to lookup tables; the feature value is used as an index into its table.
    ``margin`` is subtracted from the log-odds of each row's true class before computing the loss.
    """

    features: Sequence[int]
    penalty: np.ndarray
    start: np.ndarray
    largest_values: np.ndarray
    default_weight: float
    held_out: int | None
    tables: Mapping[int, np.ndarray] = field(default_factory=dict)
    margin: float = 0.0
    tolerance: float = TOLERANCE

    @property
    def design(self) -> tuple:
        """Hashable key shared by problems that use the same design matrix."""
        return tuple(self.features), tuple(
            (index, table.tobytes()) for index, table in self.tables.items()
        )

    @property
    def sum_count(self) -> int:
        return _HEADER_SIZE + len(self.start) * (len(self.start) + 1)


class Solution(NamedTuple):
    """Result of a fit, evaluated on its held-out fold, or on its training rows if there is none."""

    coefficients: np.ndarray
    covariance: np.ndarray | None  # None unless the optimum is finite and unique.
    converged: bool
    log_loss: float
    tn: int
    fp: int
    fn: int
    tp: int

    def rescaled(self, offsets: np.ndarray, scales: np.ndarray) -> Solution:
        """Return the equivalent solution for features shifted by ``offsets`` and divided by ``scales``."""
        transform = np.diag(np.append(1.0, scales))
        transform[0, 1:] = offsets
        covariance = (
            None
            if self.covariance is None
            else transform @ self.covariance @ transform.T
        )
        return self._replace(
            coefficients=transform @ self.coefficients, covariance=covariance
        )


def pack_blocks(df: DataFrame, features: Sequence[str], fold: str) -> DataFrame:
    """Pack rows into dense matrix blocks of one fold each. Indicators and small integers take one byte."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds, *columns = (column.to_numpy() for column in batch.columns)
            matrix = np.stack(columns)
            for fold_id in np.unique(folds):
                yield _packed(int(fold_id), matrix.compress(folds == fold_id, axis=1))

    feature_exprs = {
        f"x{index}": f"double({quote(name)})" for index, name in enumerate(features)
    }
    numeric_df = df.select(
        fold, *named(label=f"double({LABEL})", one="1D", **feature_exprs)
    )
    return numeric_df.mapInArrow(
        pack_partition, "fold bigint, types binary, matrix binary"
    )


def _packed(fold: int, matrix: np.ndarray) -> pa.RecordBatch:
    types, encoded_rows = zip(*map(_downcast_values, matrix))
    return pa.record_batch(
        {"fold": [fold], "types": [bytes(types)], "matrix": [b"".join(encoded_rows)]}
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for fold, types, packed in zip(
            batch["fold"].to_pylist(), batch["types"].to_pylist(), batch["matrix"]
        ):
            yield fold, _decode_matrix(types, packed.as_buffer())


def _downcast_values(values: np.ndarray) -> tuple[int, bytes]:
    with np.errstate(invalid="ignore", over="ignore"):
        for type_code, downcast in enumerate(map(values.astype, _STORED_TYPES)):
            if (downcast == values).all():
                break
    return type_code, downcast.tobytes()


def _decode_matrix(types: bytes, buffer: pa.Buffer) -> np.ndarray:
    offsets = np.cumsum(
        [0, *(np.dtype(_STORED_TYPES[code]).itemsize for code in types)]
    ).tolist()
    size = len(buffer) // offsets[-1]
    rows = [
        np.frombuffer(buffer, _STORED_TYPES[code], size, offset * size)
        for code, offset in zip(types, offsets)
    ]
    return np.stack(rows, dtype=float)


def solve(
    blocks: DataFrame, problems: Sequence[Problem], max_passes: int | None = None
) -> list[Solution]:
    """Solve all problems over the cached output of ``pack_blocks``, with one Spark job per Newton step."""
    solvers = [_NewtonSolver(problem, max_passes or MAX_PASSES) for problem in problems]
    partitions = partition_count(blocks)
    while pending := [solver for solver in solvers if not solver.finished]:
        cumulative_sizes = np.cumsum([solver.problem.sum_count for solver in pending])
        active = pending[: max(np.searchsorted(cumulative_sizes, MAX_FETCHED_SUMS), 1)]
        points = [(solver.problem, solver.point) for solver in active]
        for solver, sums in zip(active, _sum_over_blocks(blocks, partitions, points)):
            solver.advance(sums)
    return [solver.solution for solver in solvers]


def warm_start(
    blocks: DataFrame, row_count: int, problems: Sequence[Problem]
) -> list[Problem]:
    """Initialise coefficients by fitting on a sample, which saves full passes without changing the optimum."""
    cold_mask = [not problem.start.any() for problem in problems]
    stride = row_count // WARM_UP_ROWS
    if stride < 10 or not any(cold_mask):
        return list(problems)

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples_by_fold = {}
        for index, (fold, matrix) in enumerate(_unpack_blocks(batches)):
            samples_by_fold.setdefault(fold, []).append(
                matrix[:, index % stride :: stride].copy()
            )
        return (
            _packed(fold, np.hstack(samples))
            for fold, samples in samples_by_fold.items()
        )

    warm_ups = [
        replace(problem, penalty=problem.penalty / stride)
        for problem in compress(problems, cold_mask)
    ]
    with cached(blocks.mapInArrow(sample_partition, blocks.schema)) as sample_df:
        # Keep the zero start if the sample fit does not converge, e.g. when a rare level has no sampled defaults.
        starts = iter(
            [
                result.converged * result.coefficients
                for result in solve(sample_df, warm_ups, WARM_UP_PASSES)
            ]
        )
    return [
        replace(problem, start=next(starts)) if cold else problem
        for problem, cold in zip(problems, cold_mask)
    ]


class _NewtonSolver:
    """Newton's method for one problem, with step halving whenever the objective increases."""

    def __init__(self, problem: Problem, max_passes: int) -> None:
        self.problem = problem
        self.max_passes = max_passes
        self.point = problem.start
        self.objective = np.inf
        self.solution: Solution | None = None
        self.passes = 0
        self.finished = False

    def advance(self, sums: np.ndarray) -> None:
        """Run one iteration, updating ``point`` from the sums evaluated at its current value."""
        penalty = self.problem.penalty
        size = len(self.point)
        self.passes += 1
        self.finished = self.passes >= self.max_passes
        objective = sums[0] + penalty @ self.point**2 / 2
        if not objective <= self.objective * (1 + 1e-10):
            self.point = (self.point + self.solution.coefficients) / 2
            return

        gradient = sums[_HEADER_SIZE : _HEADER_SIZE + size] + penalty * self.point
        inverse, is_full_rank = invert_hessian(
            sums[_HEADER_SIZE + size :].reshape(size, size) + np.diag(penalty)
        )
        step = inverse @ gradient
        effective_step = np.maximum(
            np.abs(step) - _ROUNDOFF_TOLERANCE * np.abs(self.point), 0
        )
        converged = (
            effective_step @ self.problem.largest_values <= self.problem.tolerance
        )
        covariance = inverse if converged and is_full_rank else None
        self.solution = Solution(
            self.point,
            covariance,
            converged,
            float(sums[1]),
            *map(int, sums[2:_HEADER_SIZE]),
        )
        self.objective, self.point = objective, self.point - step
        self.finished |= converged


def invert_hessian(hessian: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the Hessian's inverse on its well-conditioned subspace, and whether it has full numerical rank."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / np.outer(scale, scale))
    well_conditioned = eigenvalues > eigenvalues[-1] / MAX_CONDITION
    basis = eigenvectors[:, well_conditioned] / scale[:, None]
    return basis / eigenvalues[well_conditioned] @ basis.T, bool(well_conditioned.all())


def _sum_over_blocks(
    blocks: DataFrame, partitions: int, points: Sequence[tuple[Problem, np.ndarray]]
) -> list[np.ndarray]:
    """Aggregate each problem's sums at its current coefficients in a single pass over the data."""
    end_offsets = np.cumsum([problem.sum_count for problem, _ in points])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_offsets[-1])
        fits_by_design = {}
        for (problem, point), sums in zip(points, np.split(totals, end_offsets[:-1])):
            fits_by_design.setdefault(problem.design, []).append((problem, point, sums))
        for fold, matrix in _unpack_blocks(batches):
            for fits in fits_by_design.values():
                x = _build_design_matrix(fits[0][0], matrix)
                for problem, point, sums in fits:
                    _accumulate_block(sums, problem, point, matrix[0], x, fold)
        yield pa.record_batch(
            {"sums": pa.ListArray.from_arrays([0, len(totals)], totals)}
        )

    partial_sums_df = blocks.mapInArrow(sum_partition, "sums array<double>")
    if partitions * end_offsets[-1] <= MAX_FETCHED_SUMS:
        totals = np.sum([row.sums for row in partial_sums_df.collect()], axis=0)
    else:
        totals_df = (
            partial_sums_df.selectExpr("posexplode(sums)")
            .groupBy("pos")
            .agg(*named(total="sum(col)"))
        )
        totals = totals_df.toArrow().sort_by("pos")["total"].to_numpy()
    return np.split(totals, end_offsets[:-1])


def _build_design_matrix(problem: Problem, matrix: np.ndarray) -> np.ndarray:
    x = matrix[
        [
            _INTERCEPT_ROW,
            *(_INTERCEPT_ROW + 1 + feature for feature in problem.features),
        ]
    ]
    for index, table in problem.tables.items():
        x[index] = table[x[index].astype(np.intp)]
    return x


def _accumulate_block(
    sums: np.ndarray,
    problem: Problem,
    point: np.ndarray,
    labels: np.ndarray,
    x: np.ndarray,
    fold: int,
) -> None:
    log_odds = point @ x
    # Compute the loss and its derivatives from the wrong class's log-odds, in a form that cannot overflow.
    sign = 1 - 2 * labels
    wrong_class_log_odds = sign * log_odds
    if problem.margin:
        wrong_class_log_odds += problem.margin
        # Clip the exponent: most rows lie far from a wide margin, where exp would underflow to slow subnormals.
        exp_term = np.exp(-np.minimum(np.abs(wrong_class_log_odds), 80))
    else:
        exp_term = np.exp(-np.abs(wrong_class_log_odds))
    losses = np.maximum(wrong_class_log_odds, 0) + np.log1p(exp_term)

    if problem.held_out in (None, fold):
        sums[1] += losses.sum()
        sums[2:_HEADER_SIZE] += np.bincount(
            2 * labels.astype(np.intp) + (log_odds > 0), minlength=4
        )
    if problem.held_out != fold:
        weights = 1 + (problem.default_weight - 1) * labels
        residuals = (
            sign * np.maximum(wrong_class_log_odds > 0, exp_term) / (1 + exp_term)
        )
        sums[0] += weights @ losses
        sums[_HEADER_SIZE : _HEADER_SIZE + len(point)] += x @ (weights * residuals)
        sqrt_hessian_weights = np.sqrt(weights * exp_term) / (1 + exp_term)
        for start in range(0, len(sqrt_hessian_weights), _CACHED_ROWS):
            chunk = (
                x[:, start : start + _CACHED_ROWS]
                * sqrt_hessian_weights[start : start + _CACHED_ROWS]
            )
            sums[_HEADER_SIZE + len(point) :] += (chunk @ chunk.T).ravel()
