"""Approximate quantiles from mergeable sketches, without sorting or collecting any group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.functions.sql import literal, project, quoted, aggregate_by


def approximate_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group and ``quantile_pct``, with the exact ``n_values`` and an approximate ``quantile_value``.

    The result is an actual value from the column, within ``n_values / accuracy`` ranks of the true quantile.
    Nulls are ignored.
    """
    value_column = quoted(column)
    fractions = ", ".join(literal(percentile / 100) for percentile in percentiles)
    aggregated_df = aggregate_by(
        df.where(f"{value_column} IS NOT NULL"),
        group_keys,
        {
            "n_values": "count(*)",
            "_values": f"percentile_approx({value_column}, array({fractions}), {accuracy})",
        },
    )
    pairs_expr = f"arrays_zip(array({', '.join(map(str, percentiles))}), _values)"
    exploded_df = aggregated_df.selectExpr(
        "*", f"inline({pairs_expr}) AS (quantile_pct, quantile_value)"
    )
    return project(
        exploded_df, *group_keys, "quantile_pct", "n_values", "quantile_value"
    )
