"""Chronological train/test splits: earlier rows of each series are used for training, later rows for testing."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from barsignal.functions.sql import with_columns, project, quoted, aggregate_by
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.lookups import Lookup
from barsignal.operators.series import WindowStep, add_row_numbers

IS_TRAIN = "split_name = 'train'"
IS_TEST = "split_name = 'test'"


def chronological_split(
    df: DataFrame,
    spec: SeriesSpec,
    *steps: WindowStep,
    keep: str = "true",
    only: Sequence[str] | None = None,
    train_share: float = 0.8,
) -> DataFrame:
    """Add ``row_no`` and ``split_name``, after applying the steps, ``keep`` and ``only`` as in ``add_row_numbers``.

    In a series of N rows, those numbered strictly below ``train_share * N`` are 'train' and the rest
    'test', so 100 rows split 79/21. There is no gap between the sets, so a forward-looking label can leak
    test-period prices into the last few training rows. Use ``mark_purged_rows`` to exclude those rows.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    # Compare as integers, since a product such as 0.07 * 100 isn't exact in floating point.
    train_fraction = Fraction(train_share).limit_denominator(100_000)
    is_train = f"row_no * {train_fraction.denominator} < series_rows * {train_fraction.numerator}"
    numbered_df = add_row_numbers(df, spec, *steps, keep=keep, only=only)
    return with_columns(
        numbered_df,
        {"split_name": f"if({is_train}, 'train', 'test')"},
        drop=["series_rows"],
    )


def mark_purged_rows(
    split_df: DataFrame, spec: SeriesSpec, label_position_col: str = "label_time"
) -> DataFrame:
    """Set ``split_name`` to 'purged' for training rows whose label comes from the test period.

    Expects a materialized split. The test period starts at each series' first test row. Test rows are unchanged.
    """
    test_starts_df = aggregate_by(
        split_df,
        spec.keys,
        {"_test_start": f"min({spec.position}) FILTER (WHERE {IS_TEST})"},
    )
    split_name_expr = f"if({IS_TRAIN} AND {quoted(label_position_col)} >= _test_start, 'purged', split_name)"
    return project(
        with_columns(
            Lookup(test_starts_df, spec.keys).attach(split_df),
            {"split_name": split_name_expr},
        ),
        *split_df.columns,
    )


def summarize_splits(split_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return the size and class balance of the train and test sets, and the start time of the test period."""
    return aggregate_by(
        split_df,
        group_cols,
        {
            "n_rows": "count(*)",
            "n_train": f"count_if({IS_TRAIN})",
            "n_test": f"count_if({IS_TEST})",
            "train_buys": f"count_if({IS_TRAIN} AND buy_label = 1)",
            "test_buys": f"count_if({IS_TEST} AND buy_label = 1)",
            "first_test_time": f"min(bar_time) FILTER (WHERE {IS_TEST})",
        },
    )
