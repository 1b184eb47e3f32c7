"""Feature encodings of complete loan records, shared by the modelling jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from riskloom.models.experiments import Dataset
from riskloom.operators.encoding import CountEncoder, OneHotEncoder, TargetEncoder
from riskloom.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    ORDINAL_COLUMNS,
    NUMERIC_COLUMNS,
)
from riskloom.sources.code_book import CodeBook
from riskloom.sources.tables import (
    filter_complete_rows,
    read_applications,
    read_code_book,
    read_holdout,
)

# The ten numeric or ordinal attributes, in schema order.
ORDERED_ATTRIBUTES = tuple(
    name for name in ATTRIBUTES if name in NUMERIC_COLUMNS or name in ORDINAL_COLUMNS
)


@dataclass(frozen=True)
class Loans:
    """Complete loan records with raw category codes, and methods to encode their attributes as features.

    Each encoding returns a ``Dataset`` whose stages transform raw rows into features, so saving
    the stages with a model gives a pipeline that can score raw rows.
    """

    book: CodeBook
    data: Dataset

    @classmethod
    def with_holdout(cls, spark: SparkSession, data_dir: str) -> Loans:
        """Load the booked loans as the training set and the out-of-time holdout as the test set."""
        code_book = read_code_book(spark, data_dir)
        train_df, test_df = (
            filter_complete_rows(read(spark, data_dir), code_book)
            for read in (read_applications, read_holdout)
        )
        return cls(code_book, Dataset(train_df, test_df))

    @classmethod
    def for_training(
        cls, spark: SparkSession, data_dir: str, condition: str = "TRUE"
    ) -> Loans:
        """Load only the booked loans matching ``condition``, for jobs that need no test set."""
        code_book = read_code_book(spark, data_dir)
        return cls(
            code_book,
            Dataset(
                filter_complete_rows(
                    read_applications(spark, data_dir), code_book
                ).filter(condition)
            ),
        )

    def ordinal(self, attributes: Sequence[str] = ATTRIBUTES) -> Dataset:
        """Encode categorical attributes with the analyst-defined ordinals from the code book."""
        return self.data.then(
            self.book.ordinal_encoder(_get_categorical_attributes(attributes))
        ).using(attributes)

    def one_hot(self, attributes: Sequence[str] = ATTRIBUTES) -> Dataset:
        """One-hot encode categorical attributes, dropping each one's first training level. Numerics come first."""
        dataset = self.data.then(
            self.book, OneHotEncoder(_get_categorical_attributes(attributes))
        )
        return dataset.using(
            [
                *(name for name in attributes if name not in CATEGORICAL_COLUMNS),
                *dataset.stages[-1].indicators(),
            ]
        )

    def mixed(self) -> Dataset:
        """Target-encode ``purpose``, count-encode ``job`` and ordinal-encode the other categorical attributes."""
        ordinal_encoder = self.book.ordinal_encoder(
            name for name in CATEGORICAL_COLUMNS if name not in ("purpose", "job")
        )
        encoders = TargetEncoder("purpose", output="purpose"), CountEncoder(
            "job", output="job"
        )
        return self.data.then(
            *(encoder.fit(self.data.train) for encoder in encoders), ordinal_encoder
        ).using(ATTRIBUTES)


def _get_categorical_attributes(attributes: Sequence[str]) -> list[str]:
    return [name for name in attributes if name in CATEGORICAL_COLUMNS]
