"""Row ranks, computed by ranking each distinct value once and joining the ranks back to the rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.execution import truncate_lineage
from riskloom.functions.sql import array, is_in, literal, named, quote_all, with_columns
from riskloom.operators.lookup import fits_broadcast, join_lookup, row_size_expr
from riskloom.operators.ordering import running_totals
from riskloom.operators.reshape import aggregate_values, numeric_exprs


def centred_rank(weight: str) -> str:
    """Return SQL over ``running_totals`` output for the average rank of tied rows minus the overall mean rank.

    Centred ranks sum to zero, so rank statistics reduce to simple sums without catastrophic
    cancellation, and their sum of squares already includes the tie correction.
    """
    return f"({weight}_before + ({weight} - {weight}_total) / 2D)"


class RankedRows(NamedTuple):
    """A ranked DataFrame and a mapping from each input column name to its rank column name."""

    rows: DataFrame
    ranks: dict[str, str]


def rank_rows(
    df: DataFrame,
    columns: Sequence[str],
    subsets: Sequence[str],
    by: Sequence[str] = (),
) -> RankedRows:
    """Add an array of within-group centred ranks for each finite value, with one element per row subset.

    ``subsets`` are SQL conditions, and a rank is only valid for rows in its subset. Pairwise tests
    rank only the rows where both columns are non-null. Counting all those subsets in one aggregation
    lets every pair share a single sort.
    """
    rank_columns = {name: f"_ranks{position}" for position, name in enumerate(columns)}
    value_exprs = numeric_exprs(df, columns)
    count_exprs = {
        f"n{index}": f"count_if({condition})" for index, condition in enumerate(subsets)
    }
    keys = [*by, "attribute"]
    totals = running_totals(
        aggregate_values(df, value_exprs, by, **count_exprs),
        keys,
        "value",
        list(count_exprs),
    )
    ranks = truncate_lineage(
        totals.select(
            *quote_all(keys),
            "value",
            *named(ranks=array(map(centred_rank, count_exprs))),
        )
    )
    size_estimates = ranks.groupBy("attribute").agg(
        *named(size=f"sum({row_size_expr(ranks)})")
    )
    lookup_sizes = dict.fromkeys(columns, 0) | dict(size_estimates.collect())
    broadcastable = [name for name in columns if fits_broadcast(lookup_sizes[name])]
    # Materialise the broadcastable ranks separately so each small lookup avoids scanning the large ones.
    broadcast_ranks = (
        ranks
        if len(broadcastable) == len(columns)
        else truncate_lineage(ranks.filter(is_in("attribute", broadcastable)))
    )

    # Join the largest lookups first so any shuffle happens while the rows are still narrow.
    for name in sorted(columns, key=lookup_sizes.get, reverse=True):
        entries = (broadcast_ranks if name in broadcastable else ranks).filter(
            f"attribute = {literal(name)}"
        )
        lookup = entries.select(
            *quote_all(by), *named(_ranked="value", **{rank_columns[name]: "ranks"})
        )
        keyed = with_columns(df, _ranked=value_exprs[name])
        df = join_lookup(keyed, lookup, [*by, "_ranked"], lookup_sizes[name]).drop(
            "_ranked"
        )
    return RankedRows(df, rank_columns)
