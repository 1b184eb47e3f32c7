"""Logistic regression with one coefficient per level of a categorical column of any cardinality (the wide column).

Each row has at most one active indicator for that column. Given the few shared coefficients, each level's
coefficient therefore depends only on that level's rows. Rows are grouped by level once. In each pass, a task solves
for its levels' coefficients and emits only the reduced gradient and Hessian of the shared coefficients (a Schur
complement). Newton's method then converges to the exact optimum in about seven passes, and the amount of data
collected or broadcast does not grow with the number of levels.

Skewed levels with too many rows for one task are split across several. The driver holds their few coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.execution import cached, truncate_lineage, create_literal_df
from riskloom.functions.scalars import finite_or_null, sigmoid
from riskloom.functions.sql import (
    all_of,
    array,
    literal,
    literal_array,
    named,
    quote,
    quote_all,
    balanced_sum,
    with_columns,
)
from riskloom.models.newton import MAX_PASSES, invert_hessian
from riskloom.models.training import MAX_TASKS, NotConverged, NoTrainingRows
from riskloom.operators.lookup import join_lookup, estimate_size_bytes
from riskloom.operators.sparse_encoding import ACTIVE
from riskloom.schema import LABEL, ROW_ID
from riskloom.stage import Stage

BLOCK_ROWS = 20_000
# Levels larger than a block are split, most frequent first. Any beyond this cap has under 1/MAX_SPLIT_LEVELS of rows.
MAX_SPLIT_LEVELS = 100_000
# The fit has converged when its next step would lower the objective by less than this.
TOLERANCE = 1e-10

# Sentinel level for rows with no active wide-column indicator. It is always split, and its coefficient is 0.
_NO_LEVEL = -1
_LEVEL_TOLERANCE = 1e-9
_BLOCK_SCHEMA = "levels binary, labels binary, numbers binary, indicators binary"
_COEFFICIENT_SCHEMA = "feature bigint, coefficient double"


@dataclass(eq=False)
class WideLogit(Stage, Estimator):
    """Minimises ``c`` times the log loss plus half the squared L2 norm of the coefficients, excluding the intercept.

    The features are the ``numeric`` columns, indexed from 0, followed by the indicators that a ``SparseOneHotModel``
    lists in ``active``. Indices at or above ``shared_width`` belong to the wide column, which is encoded last.
    """

    numeric: Sequence[str]
    shared_width: int
    c: float = 1.0

    def _fit(self, df: DataFrame) -> WideLogitModel:
        if not 0 < self.c < math.inf:
            raise ValueError(
                "Rare levels have no finite coefficient without a penalty; c must be positive and finite"
            )
        packed_df, split_levels = self._pack(df)
        with cached(packed_df) as blocks_df:
            initial = _Coefficients(
                np.zeros(self.shared_width + 1),
                split_levels,
                np.zeros(len(split_levels)),
                1 / self.c,
            )
            solution = _solve_newton(blocks_df, initial)
            split_df = create_literal_df(
                df.sparkSession,
                zip(split_levels[1:], solution.split[1:]),
                _COEFFICIENT_SCHEMA,
            )
            levels_df = truncate_lineage(
                blocks_df.mapInArrow(solution.whole_levels, _COEFFICIENT_SCHEMA).union(
                    split_df
                )
            )
        intercept, *shared = solution.shared.tolist()
        return WideLogitModel(
            list(self.numeric),
            intercept,
            shared,
            levels_df,
            estimate_size_bytes(levels_df),
        )

    def _pack(self, df: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Pack rows into blocks by level, salting skewed levels. Return the blocks and the sorted split levels."""
        numeric_exprs = [finite_or_null(name) for name in quote_all(self.numeric)]
        checks = [
            f"{LABEL} IN (0, 1)",
            f"coalesce(try_element_at({ACTIVE}, -2), -1) < {self.shared_width}",
        ]
        is_valid = all_of(
            [*checks, *(f"{expr} IS NOT NULL" for expr in [ACTIVE, *numeric_exprs])]
        )
        level_expr = _level_index_expr(self.shared_width)
        train_df = df.select(
            ROW_ID,
            LABEL,
            ACTIVE,
            *named(
                numbers=array(["1D", *numeric_exprs]), level=level_expr, usable=is_valid
            ),
        )

        with cached(
            train_df.groupBy("level").agg(
                *named(size="count(1)", usable="count_if(usable)")
            )
        ) as counts_df:
            row_count, valid_count = counts_df.selectExpr(
                "sum(size)", "sum(usable)"
            ).first()
            skewed_levels = (
                counts_df.filter(f"size > {BLOCK_ROWS}")
                .orderBy(F.desc("size"), "level")
                .take(MAX_SPLIT_LEVELS)
            )
        if not row_count:
            raise NoTrainingRows("There are no rows to train on")
        if valid_count < row_count:
            raise ValueError(
                "Training needs finite features, a 0/1 label and at most one wide indicator per row"
            )

        salt_counts = {
            _NO_LEVEL: 1,
            **{level: math.ceil(size / BLOCK_ROWS) for level, size, _ in skewed_levels},
        }
        num_blocks = math.ceil(row_count / BLOCK_ROWS)
        first_indicator = len(self.numeric)
        width = self.shared_width
        salt_counts_df = create_literal_df(
            df.sparkSession, salt_counts.items(), "level bigint, parts bigint"
        )
        salted_df = with_columns(
            train_df.join(F.broadcast(salt_counts_df), "level", "left"),
            block=f"int(pmod(xxhash64(level) DIV 2 + pmod(xxhash64({ROW_ID}), coalesce(parts, 1)), {num_blocks}))",
        )
        salted_df = salted_df.drop(ROW_ID, "usable", "parts")
        grouped = salted_df.repartitionById(
            min(num_blocks, MAX_TASKS), "block"
        ).groupBy("block")
        packed_df = grouped.applyInArrow(
            lambda table: _Block.pack(table, first_indicator, width), _BLOCK_SCHEMA
        )
        return packed_df, np.array(sorted(salt_counts))


@dataclass(eq=False)
class WideLogitModel(Stage, Model):
    """Adds ``score`` and ``prediction`` columns, which are null for rows missing a numeric feature or the encoding."""

    numeric: Sequence[str]
    intercept: float
    shared: Sequence[float]
    levels: DataFrame
    level_bytes: int

    def coefficients(self) -> DataFrame:
        """Return every ``feature`` index with its ``coefficient``."""
        return create_literal_df(
            self.levels.sparkSession, enumerate(self.shared), _COEFFICIENT_SCHEMA
        ).union(self.levels)

    def _transform(self, df: DataFrame) -> DataFrame:
        enriched_df = with_columns(df, _level=_level_index_expr(len(self.shared)))
        enriched_df = join_lookup(
            enriched_df,
            self.levels.toDF("_level", "_effect"),
            ["_level"],
            self.level_bytes,
        )
        coefficient_expr = f"{literal_array([*self.shared, 0.0])}[int(least(feature, {len(self.shared)}))]"
        terms = [
            f"aggregate({ACTIVE}, {literal(self.intercept)}, (total, feature) -> total + {coefficient_expr})",
            *(
                f"{literal(coefficient)} * {quote(name)}"
                for name, coefficient in zip(self.numeric, self.shared)
            ),
            "coalesce(_effect, 0D)",
        ]
        scored_df = with_columns(
            enriched_df, score=f"nanvl({sigmoid(balanced_sum(terms))}, NULL)"
        ).drop("_level", "_effect")
        return with_columns(scored_df, prediction="int(score > 0.5D)")


def _level_index_expr(shared_width: int) -> str:
    return f"IF(array_max({ACTIVE}) >= {shared_width}, bigint(array_max({ACTIVE})), {_NO_LEVEL})"


class _Block(NamedTuple):
    """Rows sorted by level. ``design`` has an intercept row and one per shared feature; ``slots`` index ``levels``."""

    levels: np.ndarray
    firsts: np.ndarray
    slots: np.ndarray
    labels: np.ndarray
    design: np.ndarray

    @staticmethod
    def pack(rows: pa.Table, first_indicator: int, width: int) -> pa.Table:
        rows = rows.sort_by("level").combine_chunks().to_batches()[0]
        indicators = np.zeros((width + 1, len(rows)), bool)
        indicators[
            rows[ACTIVE].flatten().to_numpy().clip(max=width),
            rows[ACTIVE].value_parent_indices(),
        ] = True
        arrays = {
            "levels": rows["level"].to_numpy(),
            "labels": rows[LABEL].to_numpy() == 1,
            "numbers": rows["numbers"].flatten().to_numpy().reshape(len(rows), -1).T,
            "indicators": indicators[first_indicator:width],
        }
        return pa.table({name: [values.tobytes()] for name, values in arrays.items()})

    @classmethod
    def all_in(cls, batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
        for batch in batches:
            for fields in zip(*batch.columns):
                buffers = (field.as_buffer() for field in fields)
                levels, labels, *feature_arrays = map(
                    np.frombuffer, buffers, (np.int64, bool, float, bool)
                )
                design = np.concatenate(feature_arrays).reshape(-1, len(labels))
                yield cls(
                    *np.unique(levels, return_index=True, return_inverse=True),
                    labels,
                    design,
                )


@dataclass(frozen=True)
class _Coefficients:
    """The intercept, shared coefficients and split-level coefficients, from which all others are derived."""

    shared: np.ndarray
    split_levels: np.ndarray
    split: np.ndarray
    penalty: float

    def solve_levels(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block's per-level coefficients, a mask of its unsplit levels, and each row's log-odds."""
        split_indices = np.searchsorted(self.split_levels, block.levels, "right") - 1
        is_unsplit = self.split_levels[split_indices] != block.levels
        effects = np.where(is_unsplit, 0, self.split[split_indices])
        offsets = self.shared @ block.design
        steps = np.inf
        while np.abs(steps).max() > _LEVEL_TOLERANCE:
            probs = _sigmoid(offsets + effects[block.slots])
            gradient = (
                np.add.reduceat(probs - block.labels, block.firsts)
                + self.penalty * effects
            )
            steps = (
                is_unsplit
                * gradient
                / (np.add.reduceat(probs * (1 - probs), block.firsts) + self.penalty)
            )
            # Logarithmic damping prevents the Newton step from overshooting on the log loss.
            effects -= np.sign(steps) * np.log1p(np.abs(steps))
        return effects, is_unsplit, offsets + effects[block.slots]

    def whole_levels(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in _Block.all_in(batches):
            effects, is_unsplit, _ = self.solve_levels(block)
            yield pa.record_batch(
                {
                    "feature": block.levels[is_unsplit],
                    "coefficient": effects[is_unsplit],
                }
            )

    def empty_sums(self) -> np.ndarray:
        """Return a zeroed accumulator with one row per shared coefficient and split level, plus one for the objective.

        Column 0 holds the gradient (the objective in the last row); the rest are the Hessian's shared columns.
        """
        return np.zeros((len(self.shared) + len(self.split) + 1, 1 + len(self.shared)))

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = self.empty_sums()
        num_shared = len(self.shared)
        for block in _Block.all_in(batches):
            effects, is_unsplit, log_odds = self.solve_levels(block)
            probs = _sigmoid(log_odds)
            terms = np.vstack(
                [probs - block.labels, block.design * (probs * (1 - probs))]
            )
            level_sums = np.add.reduceat(terms, block.firsts, axis=1).T
            cross_hessian = level_sums[is_unsplit, 1:]
            sums[:num_shared] += block.design @ terms.T
            sums[:num_shared, 1:] -= cross_hessian.T @ (
                cross_hessian / (cross_hessian[:, :1] + self.penalty)
            )
            sums[
                num_shared
                + np.searchsorted(self.split_levels, block.levels[~is_unsplit])
            ] += level_sums[~is_unsplit]
            losses = np.logaddexp(0, np.where(block.labels, -log_odds, log_odds))
            sums[-1, 0] += (
                losses.sum() + self.penalty / 2 * np.square(effects[is_unsplit]).sum()
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "part": sums.ravel()[nonzero_indices]}
        )

    def newton_step(self, blocks_df: DataFrame) -> tuple[float, np.ndarray, float]:
        """Compute the objective, the step for shared and split coefficients, and its expected decrease in one pass."""
        totals = (
            blocks_df.mapInArrow(self.add_up, "cell bigint, part double")
            .groupBy("cell")
            .sum("part")
            .toArrow()
        )
        sums = self.empty_sums()
        num_shared = len(self.shared)
        sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
        sums[num_shared] = 0  # Keep the _NO_LEVEL coefficient fixed at zero.

        penalised = np.concatenate([[0], self.shared[1:], self.split])
        gradient = sums[:-1, 0] + self.penalty * penalised
        cross_hessian = sums[num_shared:-1, 1:]
        curvatures = cross_hessian[:, 0] + self.penalty
        hessian = (
            sums[:num_shared, 1:]
            + np.diag(self.penalty * (np.arange(num_shared) > 0))
            - cross_hessian.T / curvatures @ cross_hessian
        )
        shared_step = invert_hessian(hessian)[0] @ (
            gradient[:num_shared] - gradient[num_shared:] / curvatures @ cross_hessian
        )
        step = np.append(
            shared_step,
            (gradient[num_shared:] - cross_hessian @ shared_step) / curvatures,
        )
        return (
            sums[-1, 0] + self.penalty / 2 * penalised @ penalised,
            step,
            gradient @ step / 2,
        )

    def less(self, step: np.ndarray) -> _Coefficients:
        num_shared = len(self.shared)
        return _Coefficients(
            self.shared - step[:num_shared],
            self.split_levels,
            self.split - step[num_shared:],
            self.penalty,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _solve_newton(blocks_df: DataFrame, coefficients: _Coefficients) -> _Coefficients:
    """Run Newton's method with backtracking, halving any step that increases the objective."""
    best_objective, step, decrease = coefficients.newton_step(blocks_df)
    for _ in range(MAX_PASSES):
        if decrease < TOLERANCE:
            return coefficients.less(step)
        objective, next_step, next_decrease = coefficients.less(step).newton_step(
            blocks_df
        )
        if objective <= best_objective * (1 + 1e-10):
            coefficients = coefficients.less(step)
            best_objective = objective
            step = next_step
            decrease = next_decrease
        else:
            step = step / 2
    raise NotConverged(
        f"The wide logistic fit has not converged after {MAX_PASSES} passes"
    )
