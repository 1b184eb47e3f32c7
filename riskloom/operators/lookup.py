"""Skew-resistant left join to a lookup table with unique keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from riskloom.execution import truncate_lineage
from riskloom.functions.sql import all_of, named, quote, quote_all, with_columns

BROADCAST_BYTES = 64 * 2**20
# Any key outside the MAX_HOT_KEYS most frequent accounts for less than 1/MAX_HOT_KEYS of the rows.
HOT_KEYS = 10_000
# Fraction of rows sampled to detect hot keys. This affects how the join runs, never its result.
HOT_KEY_SAMPLE = 0.01


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression estimating the bytes that one row of ``df`` uses in a hash table."""
    return " + ".join(["32L", *_field_size_exprs(df.schema, "")])


def _field_size_exprs(fields: StructType, prefix: str) -> Iterator[str]:
    yield f"{8 * len(fields)}L"
    for field in fields:
        field_path = prefix + quote(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            yield f"coalesce(octet_length({field_path}), 0)"
        elif isinstance(field.dataType, ArrayType):
            yield f"coalesce(16 + {_array_size_expr(field.dataType, field_path)}, 0)"
        elif isinstance(field.dataType, StructType):
            yield from _field_size_exprs(field.dataType, f"{field_path}.")


def _array_size_expr(array_type: ArrayType, value: str) -> str:
    size_exprs = list(
        _field_size_exprs(StructType().add("element", array_type.elementType), "")
    )
    if len(size_exprs) == 1:
        return f"8L * array_size({value})"
    return (
        f"aggregate({value}, 0L, (total, element) -> total + {' + '.join(size_exprs)})"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    return df.selectExpr(f"coalesce(sum({row_size_expr(df)}), 0)").first()[0]


def fits_broadcast(lookup_bytes: int) -> bool:
    return lookup_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    lookup_bytes: int | None = None,
    shuffle_join: str = "merge",
) -> DataFrame:
    """Add the non-key columns of ``lookup`` to ``rows`` with a null-safe left join on ``keys``.

    ``lookup`` is read more than once, so it should be persisted or checkpointed. It is broadcast if
    its estimated size is within the threshold. Otherwise only its hot-key entries are broadcast, and
    hot-key rows are salted to avoid skew in the join for the remaining keys. ``shuffle_join`` is the
    strategy hint for that join.
    """
    if lookup_bytes is None:
        lookup_bytes = estimate_size_bytes(lookup)
    value_columns = [name for name in lookup.columns if name not in keys]
    key_aliases = {f"_key{position}": quote(key) for position, key in enumerate(keys)}
    join_condition = F.expr(
        all_of(f"{key} <=> {alias}" for alias, key in key_aliases.items())
    )

    if fits_broadcast(lookup_bytes):
        entries = lookup.select(*named(**key_aliases), *quote_all(value_columns))
        return rows.join(F.broadcast(entries), join_condition, "left").drop(
            *key_aliases
        )

    key_hash = f"xxhash64({', '.join(quote_all(keys))})"
    entries = lookup.select(
        *named(
            **key_aliases,
            _entry_route=key_hash,
            _entry=f"struct({', '.join(quote_all(value_columns))})",
        )
    )
    key_counts = (
        rows.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy(*quote_all(keys))
        .agg(*named(_rows="count(1)"))
    )
    hot_keys = truncate_lineage(
        key_counts.filter("_rows > 1")
        .orderBy(F.desc("_rows"))
        .limit(HOT_KEYS)
        .drop("_rows")
    )
    hot_entries = entries.join(F.broadcast(hot_keys), join_condition, "left_semi")
    hot_lookup = truncate_lineage(
        hot_keys.join(hot_entries, join_condition, "left").select(
            *named(**key_aliases, _hot="struct(_entry)")
        )
    )
    salted = with_columns(
        rows.join(F.broadcast(hot_lookup), join_condition, "left").drop(*key_aliases),
        _route=f"IF(_hot IS NULL, {key_hash}, spark_partition_id())",
    )
    joined = salted.join(
        entries.hint(shuffle_join),
        join_condition & F.expr("_route = _entry_route"),
        "left",
    )
    value_exprs = {
        name: f"coalesce(_hot._entry, _entry).{quote(name)}" for name in value_columns
    }
    return joined.select(*quote_all(rows.columns), *named(**value_exprs))
