"""Code book that maps categorical codes to level names and ordinals."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from riskloom.execution import collect_bounded
from riskloom.functions.scalars import lookup_value
from riskloom.functions.sql import all_of, is_in, quote, with_columns
from riskloom.operators.encoding import ManualEncoder
from riskloom.schema import CATEGORICAL_COLUMNS
from riskloom.stage import Stage

MAX_CODES = 10_000


@dataclass(eq=False)
class CodeBook(Stage, Transformer):
    """Transformer that decodes categorical codes into readable level names.

    Matching is exact; null and unknown codes map to null, and attributes missing from the input are
    skipped. The mapping is small, so it is inlined in the query plan to avoid a join.
    """

    levels: dict[str, dict[str, str]]
    ordinals: dict[str, dict[str, int]]

    @classmethod
    def from_frame(
        cls, entries_df: DataFrame, attributes: Iterable[str] = CATEGORICAL_COLUMNS
    ) -> CodeBook:
        """Build a code book from ``attribute_name``, ``code``, ``level_name`` and ``ordinal`` columns.

        All ``attributes`` are treated as categorical, even those with no rows in ``entries_df``.
        """
        code_book = cls(
            {name: {} for name in attributes}, {name: {} for name in attributes}
        )
        for entry in sorted(collect_bounded(entries_df, MAX_CODES, "codes")):
            code_book.levels.setdefault(entry.attribute_name, {})[
                entry.code
            ] = entry.level_name
            code_book.ordinals.setdefault(entry.attribute_name, {})[
                entry.code
            ] = entry.ordinal
        return code_book

    def _transform(self, df: DataFrame) -> DataFrame:
        coded_columns = [name for name in df.columns if name in self.levels]
        return with_columns(
            df,
            **{
                name: f"string({lookup_value(quote(name), self.levels[name])})"
                for name in coded_columns
            },
        )

    def ordinal_encoder(
        self,
        attributes: Iterable[str] = CATEGORICAL_COLUMNS,
        fallback: int | None = None,
    ) -> ManualEncoder:
        """Return an encoder that maps the codes of ``attributes`` to their analyst-defined ordinals."""
        return ManualEncoder(
            {name: self.ordinals[name] for name in attributes}, fallback
        )

    def ordinals_by_level(
        self, attributes: Iterable[str] = CATEGORICAL_COLUMNS
    ) -> dict[str, dict[str, int]]:
        """Return each attribute's ordinals keyed by level name, for tables that are already decoded."""
        return {
            name: dict(zip(self.levels[name].values(), self.ordinals[name].values()))
            for name in attributes
        }

    def all_listed(self, attributes: Iterable[str]) -> str:
        """Return a SQL predicate that checks that all ``attributes`` contain known codes."""
        return all_of(is_in(quote(name), self.levels[name]) for name in attributes)
