"""Jointly tune a model's hyperparameters and its categorical encoding.

Each fit learns its encoding from its own training rows only. A single pass counts rows and defaults per level and fold,
and every fold's encodings are derived from those counts. The training data is stored once with levels replaced by
indices, and each fit maps them through its own small lookup tables, so no encoded copy is ever materialized.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from riskloom.execution import collect_bounded
from riskloom.functions.sql import quote
from riskloom.models.learners import Learner
from riskloom.models.scoring import Metric
from riskloom.models.training import FOLD, RecodedFeature, TrainingSet, Trial
from riskloom.models.tuning import Settings, Validation, validate_trials
from riskloom.operators.encoding import ManualEncoder, OneHotModel
from riskloom.operators.reshape import MAX_LEVELS, aggregate_values
from riskloom.operators.scaling import ScalingModel
from riskloom.operators.splitting import DEFAULT_FOLDS, with_folds
from riskloom.schema import LABEL

# One-hot (first level dropped), ordinal (user-supplied value), target (default rate) and count (rows per level).
ENCODINGS = ("one_hot", "ordinal", "target", "count")

_SUFFIX = "_encoded"


class _Encoding(NamedTuple):
    """The encoding and scaling stages, plus the equivalent lookups by level index that are used during training."""

    stages: list[Transformer]
    features: dict[str, RecodedFeature]


@dataclass(frozen=True)
class EncodingSearch:
    """Cross-validates the hyperparameters of ``learner`` along with an ``encoding`` setting from ``ENCODINGS``.

    Encoded features are min-max scaled using the training rows. Depending on the encoding, a level unseen in training
    maps to all zeros, its ordinal value, the overall default rate or a count of 0.
    """

    training: TrainingSet
    learner: Learner
    numeric: Sequence[str]
    ordinals: Mapping[str, Mapping[str, float]]
    counts: pd.DataFrame

    @classmethod
    @contextmanager
    def over(
        cls,
        df: DataFrame,
        learner: Learner,
        numeric: Sequence[str],
        ordinals: Mapping[str, Mapping[str, float]],
        folds: int = DEFAULT_FOLDS,
    ) -> Iterator[EncodingSearch]:
        """Prepare a search over rows with no missing values.

        ``ordinals`` maps every level of each categorical column to its ordinal value.
        """
        folds_df = with_folds(df, folds)
        level_exprs = {name: f"string({quote(name)})" for name in ordinals}
        counts_df = aggregate_values(
            folds_df, level_exprs, [FOLD], rows="count(1)", defaults=f"sum({LABEL})"
        )
        counts = pd.DataFrame(
            collect_bounded(counts_df, MAX_LEVELS * folds, "levels of folds"),
            columns=counts_df.columns,
        )
        level_indices = {
            name: {level: i for i, level in enumerate(levels)}
            for name, levels in ordinals.items()
        }
        with TrainingSet(
            ManualEncoder(level_indices, fallback=None).transform(folds_df),
            [*numeric, *ordinals],
        ) as training:
            yield cls(training, learner, numeric, ordinals, counts)

    def cross_validate(
        self, param_grid: Sequence[Settings], metric: Metric = "f1"
    ) -> list[Validation]:
        return validate_trials(self.training, param_grid, self._trial, metric)

    def refit(self, settings: Settings) -> list[Transformer]:
        """Fit and return the encoder, scaler and model on the full training set with the given settings."""
        model = self.training.run([self._trial(settings, None)])[0].model
        return [*self._encoding(settings["encoding"], None).stages, model]

    def _trial(self, settings: Settings, held_out: int | None) -> Trial:
        recoded = self._encoding(settings["encoding"], held_out).features
        learner = self.learner.with_settings(
            **{name: value for name, value in settings.items() if name != "encoding"}
        )
        return Trial(learner, [*self.numeric, *recoded], held_out, recoded=recoded)

    def _encoding(self, encoding: str, held_out: int | None) -> _Encoding:
        train_counts = (
            self.counts[self.counts[FOLD] != held_out]
            .groupby(["attribute", "value"])[["rows", "defaults"]]
            .sum()
        )
        encoder = self._encoder(encoding, train_counts)
        features, scaling = {}, {}
        for name, levels in self.ordinals.items():
            train_levels = train_counts.loc[name].index
            for feature, encoded_values in _get_level_encodings(
                encoder, name, levels
            ).items():
                low, high = (
                    agg_fn(map(encoded_values.get, train_levels))
                    for agg_fn in (min, max)
                )
                _, scale = scaling[feature] = (float(low), float(high - low) or 1.0)
                features[feature] = RecodedFeature(
                    name, [(encoded_values[level] - low) / scale for level in levels]
                )
        return _Encoding([encoder, ScalingModel(scaling)], features)

    def _encoder(
        self, encoding: str, train_counts: pd.DataFrame
    ) -> OneHotModel | ManualEncoder:
        if encoding not in ENCODINGS:
            raise ValueError(
                f"Unknown encoding {encoding!r}; use one of {', '.join(ENCODINGS)}"
            )
        if encoding == "one_hot":
            return OneHotModel(
                {name: sorted(train_counts.loc[name].index) for name in self.ordinals},
                "",
                False,
                "zeros",
            )
        if encoding == "ordinal":
            return ManualEncoder(self.ordinals, None, _SUFFIX)
        overall_rate = float(train_counts.defaults.sum() / train_counts.rows.sum())
        encoded_values, fallback = (
            (train_counts.defaults / train_counts.rows, overall_rate)
            if encoding == "target"
            else (train_counts.rows, 0)
        )
        return ManualEncoder(
            {name: encoded_values.loc[name].to_dict() for name in self.ordinals},
            fallback,
            _SUFFIX,
        )


def _get_level_encodings(
    encoder: OneHotModel | ManualEncoder, name: str, levels: Sequence[str]
) -> dict[str, dict]:
    """Return a level-to-value mapping for each feature that the encoder derives from column ``name``."""
    if isinstance(encoder, ManualEncoder):
        return {
            name
            + encoder.suffix: {
                level: encoder.maps[name].get(level, encoder.fallback)
                for level in levels
            }
        }
    indicator_levels = zip(encoder.indicators(name), encoder.levels[name][1:])
    return {
        feature: {level: float(level == active_level) for level in levels}
        for feature, active_level in indicator_levels
    }
