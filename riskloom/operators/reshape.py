"""Unpivot columns or column pairs into rows so they can all be processed in a single scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, combinations, count

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StringType

from riskloom.execution import collect_bounded, create_literal_df
from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import literal, literal_array, named, quote, quote_all
from riskloom.schema import ROW_ID

Pair = tuple[str, str]
PAIR_KEYS = ("attribute_a", "attribute_b")
# Maximum number of levels that can be expanded into separate columns.
MAX_LEVELS = 2000


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = (ROW_ID,)) -> list[str]:
    numeric_names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_names if name not in exclude]


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` present in ``df``, raising ``ValueError`` if there are none."""
    columns = list(columns)
    existing = [name for name in columns if name in df.columns]
    if not existing:
        raise ValueError(f"The table has none of the columns {columns}")
    return existing


def are_integers(df: DataFrame, columns: Iterable[str]) -> bool:
    return all(isinstance(df.schema[name].dataType, IntegralType) for name in columns)


def numeric_exprs(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Return same-typed expressions for numeric columns: bigints if all are integral, otherwise finite doubles."""
    columns = list(columns)
    if are_integers(df, columns):
        return {name: f"bigint({quote(name)})" for name in columns}
    return {name: finite_or_null(quote(name)) for name in columns}


def categorical_exprs(df: DataFrame, columns: Iterable[str]) -> dict[str, str]:
    """Return same-typed expressions for categorical columns, casting to string if their types differ."""
    types = {name: df.schema[name].dataType for name in columns}
    template = "{}" if len(set(types.values())) == 1 else "string({})"
    return {name: template.format(quote(name)) for name in types}


def sorted_pairs(columns: Iterable[str]) -> list[Pair]:
    """Return every unordered column pair once, with its names in alphabetical order."""
    return list(combinations(sorted(columns), 2))


def get_pair_columns(pairs: Iterable[Pair]) -> list[str]:
    return list(dict.fromkeys(name for pair in pairs for name in pair))


def explode_exprs(
    df: DataFrame, index_column: str, /, **columns: Iterable[str]
) -> DataFrame:
    """Emit one row per input row and expression, with the expression's zero-based index in ``index_column``.

    Each keyword names an output column and lists its expressions, which must share a type. Unlike
    exploding an array, ``UNPIVOT`` evaluates every expression once per row and allocates nothing.
    """
    exprs_by_column = {name: list(expressions) for name, expressions in columns.items()}
    expr_groups = list(zip(map(str, count()), *exprs_by_column.values()))
    if not expr_groups:
        raise ValueError("At least one column is needed")
    aliases = {
        expr: f"_choice{index}"
        for index, expr in enumerate(dict.fromkeys(chain(*expr_groups)))
    }
    wide_df = df.selectExpr(
        "*", *(f"{expr} AS {alias}" for expr, alias in aliases.items())
    )
    groups_sql = ", ".join(
        f"({', '.join(map(aliases.get, group))})" for group in expr_groups
    )
    unpivot = f"UNPIVOT INCLUDE NULLS (({', '.join([index_column, *exprs_by_column])}) FOR _choices IN ({groups_sql}))"
    return df.sparkSession.sql(
        f"SELECT * EXCEPT (_choices) FROM {{wide}} {unpivot}", wide=wide_df
    )


def aggregate_values(
    df: DataFrame,
    values: Mapping[str, str],
    by: Sequence[str] = (),
    /,
    **aggregates: str,
) -> DataFrame:
    """Aggregate several attributes at once, grouping by ``by``, ``attribute`` and non-null ``value``.

    ``values`` maps each attribute to its expression. The aggregates can reference any column of ``df``
    as well as ``_position``, the attribute's index in ``values``.
    """
    long_df = explode_exprs(df, "_position", _value=values.values())
    grouped = long_df.filter("_value IS NOT NULL").groupBy(
        *quote_all(by), "_position", "_value"
    )
    return grouped.agg(*named(**aggregates)).select(
        *quote_all(by),
        *named(attribute=f"{literal_array(values)}[_position]", value="_value"),
        *quote_all(aggregates),
    )


def collect_distinct_levels(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str | None]]:
    """Collect each categorical column's distinct values as strings, sorted by value with null last."""
    levels = {name: [] for name in columns}
    if columns:
        long_df = explode_exprs(
            df, "_position", _level=[f"string({quote(name)})" for name in columns]
        )
        for position, level in collect_bounded(
            long_df.select("_position", "_level").distinct(), MAX_LEVELS, "levels"
        ):
            levels[columns[position]].append(level)
    numeric = numeric_columns(df)
    for name, values in levels.items():
        non_null = sorted(
            (level for level in values if level is not None),
            key=float if name in numeric else str,
        )
        levels[name] = [*non_null, None] if None in values else non_null
    return levels


def explode_pairs(
    df: DataFrame, values: Sequence[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Emit one row (``pair``, ``a``, ``b``) per input row and expression pair, with pairs indexed from 0."""
    pairs_df = explode_exprs(
        df, "_pair", _a=(a for a, _ in values), _b=(b for _, b in values)
    )
    return pairs_df.select(*quote_all(keep), *named(pair="_pair", a="_a", b="_b"))


def with_pair_names(
    df: DataFrame, pairs: Sequence[Pair], by: Sequence[str] = (), **fill_values: int
) -> DataFrame:
    """Replace the ``pair`` index in a per-pair result with the pair's two column names.

    If ``fill_values`` is given and ``by`` is empty, each missing pair gets a row with those values.
    """
    metric_columns = [name for name in df.columns if name not in ("pair", *by)]
    if fill_values and not by:
        pair_indices_df = create_literal_df(
            df.sparkSession, [(index,) for index in range(len(pairs))], "pair int"
        )
        df = pair_indices_df.join(df, "pair", "left").fillna(fill_values)
    name_exprs = {
        key: f"{literal_array(names)}[pair]"
        for key, names in zip(PAIR_KEYS, zip(*pairs))
    }
    return df.select(*quote_all(by), *named(**name_exprs), *quote_all(metric_columns))


def fill_missing_attributes(
    df: DataFrame, attributes: Iterable[str], **fill_values: object
) -> DataFrame:
    """Add a row for each attribute missing from a per-attribute result, filling nulls from ``fill_values``."""
    attributes_df = create_literal_df(
        df.sparkSession, [(name,) for name in attributes], "attribute string"
    )
    return attributes_df.join(df, "attribute", "left").fillna(fill_values)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def tagged(df: DataFrame, /, **tags: object) -> DataFrame:
    """Prepend a literal column for each of ``tags``."""
    return df.select(
        *named(**{name: literal(value) for name, value in tags.items()}), "*"
    )


def stack_tables(
    tables: Mapping[str, DataFrame], tag_column: str = "dataset"
) -> DataFrame:
    """Union tables with the same columns, recording each row's source table name in ``tag_column``."""
    return union_all(tagged(df, **{tag_column: name}) for name, df in tables.items())
