"""Row-wise feature standardisation (z-scores).

Unlike the usual per-column scaling, no statistics are shared between rows, so there is no fit step
and a new row can be scaled independently. A row whose values are all equal, or not all finite, can't
be scaled, and all of its outputs are null.

Values are first min-max scaled to 0..1 within the row. This leaves the z-scores unchanged, but
prevents overflow and underflow when squaring, and preserves differences between nearly equal values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.functions.numeric import is_finite
from barsignal.functions.sql import column_list, with_columns, quoted

# Bounds are halved because the full range between two finite values can overflow, while half of it can't.
_RANGE = f"if(_high > _low AND {is_finite('_high - _low')}, _high - _low, NULL)"
_TEMP_COLUMNS = ("_low", "_high", "_range", "_mean", "_stretch")


def scale_columns(
    df: DataFrame, names: Sequence[str], into: Sequence[str]
) -> DataFrame:
    """Add row-wise z-scores of the named columns, using ``into`` as the output column names."""
    if len(names) < 2:
        raise ValueError(
            f"a row can only be scaled across two or more features, not {list(names)}"
        )
    min_max_exprs = {
        f"_unit{i}": _min_max_scale_expr(quoted(name)) for i, name in enumerate(names)
    }
    stats_df = with_columns(
        _with_range(
            df, f"least({column_list(names)})", f"greatest({column_list(names)})"
        ),
        min_max_exprs,
    )
    stats_df = with_columns(
        stats_df, {"_mean": f"({' + '.join(min_max_exprs)}) / {len(min_max_exprs)}"}
    )
    sum_of_squares = " + ".join(f"pow({column} - _mean, 2)" for column in min_max_exprs)
    stats_df = with_columns(
        stats_df, {"_stretch": f"sqrt({len(min_max_exprs)} / ({sum_of_squares}))"}
    )
    z_scores = {
        name: f"({column} - _mean) * _stretch"
        for name, column in zip(into, min_max_exprs, strict=True)
    }
    return with_columns(stats_df, z_scores, drop=[*min_max_exprs, *_TEMP_COLUMNS])


def can_scale(names: Sequence[str]) -> str:
    """Build a SQL predicate for rows where ``scale_columns`` produces non-null values."""
    first, *others = values = [quoted(name) for name in names]
    not_all_equal = " OR ".join(["false", *(f"{first} <> {other}" for other in others)])
    return " AND ".join([*map(is_finite, values), f"({not_all_equal})"])


def scale_array(
    df: DataFrame, column: str = "features", into: str = "scaled"
) -> DataFrame:
    """Add the z-scores of an array's elements within that array, for arrays of any length."""
    array_column = quoted(column)
    stats_df = _with_range(
        df, f"array_min({array_column})", f"array_max({array_column})"
    )
    stats_df = with_columns(
        stats_df,
        {"_units": f"transform({array_column}, x -> {_min_max_scale_expr('x')})"},
    )
    stats_df = with_columns(
        stats_df,
        {
            "_mean": "try_divide(aggregate(_units, 0D, (total, x) -> total + x), size(_units))"
        },
    )
    sum_of_squares = "aggregate(_units, 0D, (total, x) -> total + pow(x - _mean, 2))"
    stats_df = with_columns(
        stats_df, {"_stretch": f"sqrt(try_divide(size(_units), {sum_of_squares}))"}
    )
    # Reference _stretch twice so Spark doesn't inline it and recompute it for every element.
    z_scores = (
        "transform(_units, x -> if(_stretch IS NULL, NULL, (x - _mean) * _stretch))"
    )
    return with_columns(stats_df, {into: z_scores}, drop=["_units", *_TEMP_COLUMNS])


def _with_range(df: DataFrame, min_expr: str, max_expr: str) -> DataFrame:
    return with_columns(
        with_columns(df, {"_low": f"{min_expr} * 0.5D", "_high": f"{max_expr} * 0.5D"}),
        {"_range": _RANGE},
    )


def _min_max_scale_expr(value: str) -> str:
    return f"({value} * 0.5D - _low) / _range"
