"""Prepare labelled examples, with features stored either as one array or as columns x1, x2, ..."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsignal.functions.numeric import is_finite
from barsignal.functions.sql import column_list, with_columns, quoted
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.splits import chronological_split
from barsignal.operators.versions import get_latest_versions

#: The number of features in the standard model.
N_FEATURES = 5

#: A symbol may have several examples with the same timestamp. Repeated rows of one example are deduplicated.
EXAMPLE_SERIES = SeriesSpec(
    keys=("symbol",), order=("bar_time", "example_id"), version="example_id"
)


def numbered_columns(prefix: str, n: int = N_FEATURES) -> tuple[str, ...]:
    """Return column names for the elements of a vector, e.g. ``x1, x2, ...`` for the prefix ``x``."""
    return tuple(f"{prefix}{i}" for i in range(1, n + 1))


#: The feature columns of the standard model.
FEATURES = numbered_columns("x")


def assemble_features(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES, into: str = "features"
) -> DataFrame:
    """Replace the feature columns with one array of their values, in order."""
    return with_columns(
        df, {into: f"CAST(array({column_list(feature_cols)}) AS array<double>)"}
    ).drop(*feature_cols)


def expand_vector(
    df: DataFrame, column: str = "features", into: Sequence[str] = FEATURES
) -> DataFrame:
    """Replace an array with one column per element; the inverse of ``assemble_features``.

    Rows are dropped if the array has the wrong length or contains a null or non-finite element.
    """
    vector = quoted(column)
    rows = df.where(f"array_size({vector}) = {len(into)}")
    rows = with_columns(
        rows, {name: f"get({vector}, {i})" for i, name in enumerate(into)}
    ).drop(column)
    return rows.where(" AND ".join(is_finite(quoted(name)) for name in into))


def filter_scorable_examples(
    examples: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return deduplicated examples with a complete, finite feature vector, regardless of label."""
    rows = expand_vector(examples, into=numbered_columns("x", n_features))
    # The ID determines the symbol, but grouping by the string instead of aggregating it avoids a sort-based aggregate.
    return get_latest_versions(rows, ["example_id", "symbol"], "example_id")


def filter_training_examples(
    examples: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return the scorable examples that are labelled buy (1) or sell (0)."""
    return filter_scorable_examples(_filter_labelled(examples), n_features)


def split_examples(
    examples: DataFrame,
    n_features: int = N_FEATURES,
    train_fraction: float = 0.8,
    spec: SeriesSpec = EXAMPLE_SERIES,
) -> DataFrame:
    """Split the training examples chronologically within each symbol, adding ``row_no`` and ``split_name``."""
    rows = expand_vector(
        _filter_labelled(examples), into=numbered_columns("x", n_features)
    )
    return chronological_split(rows, spec, train_share=train_fraction)


def _filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.where("buy_label IN (0, 1)")
