"""Kernel density estimation for continuous columns in pure Spark SQL, using an error-bounded fast Gauss transform.

In units of the bandwidth, let ``t`` and ``u`` be the offsets of a value and a grid point from the centre of the value's
box. The kernel ``exp(-(u - t)^2 / 2)`` factors into ``exp(-u^2 / 2) * exp(-t^2 / 2) * exp(u * t)``, and a truncated
Taylor series of the last factor separates ``u`` from ``t`` (Yang et al., 2003). Each box thus reduces to a few moments,
regardless of its row count. Only these are shuffled and evaluated at the grid points within the cutoff radius.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from riskloom.execution import truncate_lineage
from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import (
    literal,
    literal_array,
    named,
    quote,
    quote_all,
    balanced_sum,
    with_columns,
)
from riskloom.operators.lookup import join_lookup
from riskloom.operators.reshape import explode_exprs

# In units of the bandwidth.
BOX_WIDTH = 0.25

_NORMAL_PDF_PEAK = 1 / math.sqrt(2 * math.pi)


def count_series_terms(tolerance: float) -> int:
    """Return the minimum number of terms to approximate the standard normal PDF within ``tolerance`` everywhere.

    After ``p`` terms, the truncation error is at most ``|u * t|^p / p! * exp(-(|u| - |t|)^2 / 2)``,
    which peaks at ``worst_u``.
    """
    max_t = BOX_WIDTH / 2
    for num_terms in count(1):
        worst_u = (max_t + math.sqrt(max_t**2 + 4 * num_terms)) / 2
        if (
            _NORMAL_PDF_PEAK
            * (worst_u * max_t) ** num_terms
            / math.factorial(num_terms)
            * math.exp(-((worst_u - max_t) ** 2) / 2)
            <= tolerance
        ):
            return num_terms


def approx_density_curves(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    points: int = 200,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Approximate Gaussian kernel densities with Scott's bandwidth, on a uniform grid from minimum to maximum.

    Returns ``by``, ``attribute``, ``point``, the number ``n`` of finite values, ``x``, ``bandwidth`` and ``density``,
    which is non-negative and within ``tolerance / bandwidth`` of the exact result. Groups with a single distinct value
    have no curve. The input is scanned twice, and raw values are never shuffled.
    """
    if points < 2 or not 0 < tolerance < _NORMAL_PDF_PEAK:
        raise ValueError(
            f"A curve needs two points or more, and a tolerance between 0 and {_NORMAL_PDF_PEAK:.2f}"
        )
    # Reserve half of the tolerance for rounding. A value incurs series truncation error or cutoff error, never both.
    powers = range(count_series_terms(tolerance / 2))
    cutoff_radius = literal(
        math.sqrt(2 * math.log(2 * _NORMAL_PDF_PEAK / tolerance)) + BOX_WIDTH / 2
    )

    keys = [*by, "_position"]
    unpivoted = explode_exprs(
        df, "_position", _value=[finite_or_null(quote(name)) for name in columns]
    )
    values = unpivoted.filter("_value IS NOT NULL").select(*quote_all(keys), "_value")
    stat_exprs = {
        "n": "count(1)",
        "_low": "min(_value)",
        "_span": "max(_value) - min(_value)",
        "bandwidth": "stddev_samp(_value) * pow(count(1), -0.2D)",
    }
    group_stats = truncate_lineage(
        values.groupBy(*quote_all(keys)).agg(*named(**stat_exprs)).filter("_span > 0")
    )
    group_columns = quote_all(group_stats.columns)

    scaled = with_columns(
        join_lookup(values, group_stats, keys).filter("n > 0"),
        _place="(_value - _low) / bandwidth",
    )
    scaled = with_columns(
        scaled, _centre=f"rint(_place / {literal(BOX_WIDTH)}) * {literal(BOX_WIDTH)}"
    )
    scaled = with_columns(
        with_columns(scaled, _t="_place - _centre"), _weight="exp(-_t * _t / 2)"
    )
    moments = {
        f"_moment{power}": f"sum(_weight{' * _t' * power}) / {math.factorial(power)}"
        for power in powers
    }
    boxes = scaled.groupBy(*group_columns, "_centre").agg(*named(**moments))

    points_per_bandwidth = f"bandwidth / _span * {points - 1}"
    first_point = (
        f"greatest(floor((_centre - {cutoff_radius}) * {points_per_bandwidth}), 0)"
    )
    last_point = f"least(ceil((_centre + {cutoff_radius}) * {points_per_bandwidth}), {points - 1})"
    x = f"_low + point * _span / {points - 1}"
    nearby_points = with_columns(
        boxes, point=f"explode(sequence(int({first_point}), int({last_point})))"
    )
    nearby_points = with_columns(
        nearby_points, _u=f"({x} - _low) / bandwidth - _centre"
    )
    series = balanced_sum([f"_moment{power} * pow(_u, {power})" for power in powers])
    contributions = nearby_points.select(
        *group_columns, "point", *named(_part=f"exp(-_u * _u / 2) * {series}")
    )

    grid = group_stats.select(
        *group_columns, *named(point=f"explode(sequence(0, {points - 1}))", _part="0D")
    )
    curves = (
        contributions.unionByName(grid)
        .groupBy(*group_columns, "point")
        .agg(*named(_total="greatest(sum(_part), 0D)"))
    )
    return curves.select(
        *quote_all(by),
        *named(
            attribute=f"{literal_array(columns)}[_position]",
            point="point",
            n="n",
            x=x,
            bandwidth="bandwidth",
        ),
        *named(density=f"_total * {literal(_NORMAL_PDF_PEAK)} / n / bandwidth"),
    )
