"""Data profiling: table shape, missing values, constant columns, duplicates and default rates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from riskloom.execution import truncate_lineage
from riskloom.functions.scalars import fingerprint, finite_or_null
from riskloom.functions.sql import (
    any_of,
    array,
    literal,
    literal_array,
    named,
    over,
    quote,
    quote_all,
    with_columns,
)
from riskloom.operators.lookup import join_lookup
from riskloom.operators.quantiles import (
    HIGH_FENCE,
    LOW_FENCE,
    QUARTILES,
    rank_values,
    summarize,
    value_counts,
)
from riskloom.operators.reshape import (
    aggregate_values,
    categorical_exprs,
    existing_columns,
    fill_missing_attributes,
    numeric_columns,
)
from riskloom.schema import LABEL, ROW_ID

_TYPE_CATEGORIES = {
    "numeric": NumericType,
    "text": StringType,
    "time": (DateType, TimestampType, TimestampNTZType),
    "boolean": BooleanType,
}
_FINGERPRINT_COLUMNS = ("_hash1", "_hash2")


def _get_type_category(data_type: DataType) -> str:
    return next(
        (
            category
            for category, types in _TYPE_CATEGORIES.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


def _nan_to_null_expr(df: DataFrame, name: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    is_float = isinstance(df.schema[name].dataType, (FloatType, DoubleType))
    return f"nanvl({quote(name)}, NULL)" if is_float else quote(name)


def _fingerprint_rows(
    df: DataFrame, columns: Sequence[str], *keep_columns: str
) -> DataFrame:
    hash_exprs = fingerprint([_nan_to_null_expr(df, name) for name in columns])
    return df.select(
        *quote_all(keep_columns), *named(**dict(zip(_FINGERPRINT_COLUMNS, hash_exprs)))
    )


def profile_table(df: DataFrame, id_column: str = ROW_ID) -> DataFrame:
    """Return one row per column with its type category, null statistics and whether it is constant.

    ``missing_rank`` ranks columns by descending null count. Every row also includes the table's shape
    and ``repeated_rows``, the number of duplicate rows when ``id_column`` is ignored.
    """
    fields = [field for field in df.schema if field.name != id_column]
    # Detect constant columns with min/max over hashes, which is much cheaper than min/max over strings.
    hash_exprs, entries = {}, []
    for position, field in enumerate(fields):
        value = _nan_to_null_expr(df, field.name)
        alias = f"hash{position}"
        hash_exprs[alias] = f"IF({value} IS NULL, NULL, xxhash64({value}))"
        entries.append(
            f"struct({literal(field.name)} AS column_name, '{_get_type_category(field.dataType)}' AS kind, "
            f"count(1) - count({alias}) AS null_count, min({alias}) <=> max({alias}) AS is_constant)"
        )
    column_stats = (
        df.select(*named(**hash_exprs))
        .agg(*named(total_rows="count(1)", entries=array(entries)))
        .selectExpr("total_rows", "posexplode(entries) AS (position, entry)")
        .select("total_rows", "position", "entry.*")
    )
    duplicate_count = count_duplicate_rows(df, [field.name for field in fields])
    return column_stats.select(
        "column_name",
        "kind",
        "null_count",
        *named(
            null_pct="try_divide(100D * null_count, total_rows)",
            missing_rank=f"row_number() {over(['total_rows'], 'null_count DESC, position')}",
        ),
        "is_constant",
        "total_rows",
        *named(total_columns=literal(len(fields))),
        duplicate_count.scalar().alias("repeated_rows"),
    )


def count_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single-row count of duplicates on ``columns``, excluding first occurrences. Nulls compare equal."""
    group_sizes = (
        _fingerprint_rows(df, columns)
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(*named(copies="count(1)"))
    )
    return group_sizes.agg(*named(repeated_rows="coalesce(sum(copies - 1), 0)"))


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], id_column: str = ROW_ID
) -> DataFrame:
    """Find the rows that duplicate a row with a smaller id on all ``columns``.

    ``first_row_id`` is the smallest id in the duplicate group and ``copies`` is the group size.
    """
    row_id = quote(id_column)
    hashed = _fingerprint_rows(df, columns, id_column)
    groups = hashed.groupBy(*_FINGERPRINT_COLUMNS).agg(
        *named(first_row_id=f"min({row_id})", copies="count(1)")
    )
    joined = join_lookup(
        hashed, truncate_lineage(groups.filter("copies > 1")), _FINGERPRINT_COLUMNS
    )
    return joined.filter(f"{row_id} > first_row_id").drop(*_FINGERPRINT_COLUMNS)


def count_incomplete_rows(
    df: DataFrame, columns: Sequence[str], subsets: Mapping[str, str]
) -> DataFrame:
    """Count all rows (``n``) and rows missing a value in any of ``columns`` (``missing_rows``) per ``subset``.

    ``subsets`` maps names to SQL conditions. Subsets may overlap, and empty ones still appear in the output.
    """
    flagged = with_columns(
        df,
        _incomplete=any_of(
            f"{_nan_to_null_expr(df, name)} IS NULL" for name in columns
        ),
    )
    counts = array(
        f"struct({literal(name)} AS subset, count_if({condition}) AS n, "
        f"count_if(({condition}) AND _incomplete) AS missing_rows)"
        for name, condition in subsets.items()
    )
    subset_counts = flagged.agg(*named(counts=counts)).selectExpr("inline(counts)")
    return with_columns(subset_counts, missing_pct="try_divide(100D * missing_rows, n)")


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values.

    Defaults to all numeric columns. Column names that are not in ``df`` are ignored.
    """
    columns = existing_columns(df, columns or numeric_columns(df))
    summary = summarize(
        rank_values(value_counts(df, columns), ["attribute"]), ["attribute"]
    )
    summary = with_columns(
        summary, min_value="double(min_value)", max_value="double(max_value)"
    )
    return fill_missing_attributes(summary, columns, n=0)


def describe_approximately(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Estimate quartiles, outlier fences and distinct counts in a single scan using fixed-size sketches.

    Quartiles are actual column values with a rank error of at most ``n / accuracy``. Distinct counts
    have a standard error below 1%. Count, min and max are exact.
    """
    entries = [
        f"struct({literal(name)} AS attribute, count({value}) AS n, "
        f"min({value}) AS min_value, max({value}) AS max_value, "
        f"approx_percentile({value}, {literal_array(QUARTILES.values())}, {accuracy}) AS quartiles, "
        f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({quote(name)})), 14) AS sketch)"
        for name, value in ((name, finite_or_null(quote(name))) for name in columns)
    ]
    sketches = df.agg(*named(entries=array(entries))).selectExpr("inline(entries)")
    quartile_exprs = {
        name: f"quartiles[{position}]" for position, name in enumerate(QUARTILES)
    }
    return with_columns(
        with_columns(sketches, **quartile_exprs),
        low_fence=LOW_FENCE,
        high_fence=HIGH_FENCE,
        distinct_values="hll_sketch_estimate(sketch)",
    ).drop("quartiles", "sketch")


def default_rates(
    df: DataFrame, columns: Sequence[str], label: str = LABEL
) -> DataFrame:
    """Compute the default rate for each level of the given categorical columns.

    ``rate_rank`` ranks an attribute's levels by ascending default rate, which shows whether the
    attribute is suitable for ordinal encoding.
    """
    counts = aggregate_values(
        df,
        categorical_exprs(df, columns),
        labelled=f"count({quote(label)})",
        defaults=f"count_if({quote(label)} = 1)",
    )
    rates = with_columns(
        counts.withColumnRenamed("value", "level"),
        default_pct="try_divide(100D * defaults, labelled)",
    )
    return with_columns(
        rates,
        rate_rank=f"row_number() {over(['attribute'], 'default_pct NULLS LAST, level')}",
    )
