"""Tests for feature tables, train/test splits and row scaling."""

import math
from dataclasses import replace

import pytest

from barsignal.functions.sql import with_columns
from barsignal.jobs.models import store_train_test_sets
from barsignal.operators.bars import BAR_KEY, BAR_SERIES, PRICES
from barsignal.operators.blocks import SeriesSpec
from barsignal.operators.examples import (
    EXAMPLE_SERIES,
    FEATURES,
    assemble_features,
    numbered_columns,
    split_examples,
    expand_vector,
)
from barsignal.operators.features import (
    DEFAULT_FEATURE_CONFIG,
    FeatureRecipe,
    add_features_and_label,
    feature_table,
    train_test_rows,
)
from barsignal.operators.scaling import scale_array, scale_columns
from barsignal.operators.splits import chronological_split, summarize_splits
from barsignal.plans import datasets_sql
from barsignal.small_tables import double_columns_ddl, create_small_df
from barsignal.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    collect_column,
    is_close,
)

SQRT_2 = math.sqrt(2)
SCALING_CASES = [
    ([1.0, 2.0, 3.0, 4.0, 5.0], [-SQRT_2, -SQRT_2 / 2, 0, SQRT_2 / 2, SQRT_2]),
    ([1e15, 1e15, 1e15, 1e15 + 0.125, 1e15], [-0.5, -0.5, -0.5, 2, -0.5]),
    ([-1.7e308, -1.7e308, -1.7e308, 1.7e308, -1.7e308], [-0.5, -0.5, -0.5, 2, -0.5]),
    ([0.0, 0.0, 0.0, 1e-300, 0.0], [-0.5, -0.5, -0.5, 2, -0.5]),
    ([0.11] * 5, [None] * 5),
    *(
        ([1.0, 2.0, invalid_value, 4.0, 5.0], [None] * 5)
        for invalid_value in (None, NAN, -INF)
    ),
]


def create_zigzag_bars(spark, n_bars):
    """Create a series of valid bars with zigzag prices."""
    price_exprs = [f"double(100 + id % 3) AS {column}" for column in PRICES]
    time_expr = "timestamp_ntz'2020-01-01' + make_dt_interval(int(id)) AS bar_time"
    return spark.range(n_bars).selectExpr(
        "id AS bar_id", "'A' AS symbol", time_expr, *price_exprs, "10 + id AS volume"
    )


@pytest.mark.parametrize(("n_bars", "n_usable"), [(205, 0), (206, 1), (230, 25)])
def test_drops_warmup_and_horizon_rows(spark, n_bars, n_usable):
    assert feature_table(create_zigzag_bars(spark, n_bars)).count() == n_usable


def test_drops_row_with_nan_in_unused_price_column(spark):
    bars = with_columns(
        create_zigzag_bars(spark, 230),
        {"low_price": "if(bar_id = 210, double('nan'), low_price)"},
    )
    assert feature_table(bars).count() == 24


@pytest.mark.parametrize(
    "recipe",
    [DEFAULT_FEATURE_CONFIG, FeatureRecipe(periods=(20, 2), volume_indicators=True)],
)
def test_is_usable_requires_no_missing_values(spark, awkward_dir, recipe):
    features_df = add_features_and_label(
        read_table(spark, awkward_dir, "price_bars"), recipe
    )
    assert set(recipe.all_features) < set(features_df.columns)
    assert_rows(
        features_df.where(recipe.is_usable),
        features_df.where("past_warmup AND is_complete").na.drop(),
    )


def test_feature_config_sets_periods_horizon_and_features(spark):
    config = FeatureRecipe(
        periods=(3, 10),
        lookback=2,
        horizon=1,
        features=("rsi3_adj_close", "adj_close_pct2"),
    )
    features_df = feature_table(create_zigzag_bars(spark, 30), config)
    assert features_df.columns == [
        *BAR_KEY,
        "rsi3_adj_close",
        "adj_close_pct2",
        "buy_label",
    ]
    assert features_df.count() == 19
    with pytest.raises(ValueError, match="unknown features"):
        FeatureRecipe(features=("rsi3_adj_close",))


def test_block_partitioning_preserves_train_and_test_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    split_df = train_test_rows(
        read_table(spark, data_dir, "price_bars"),
        spec=replace(BAR_SERIES, block_rows=400),
    )
    split_df = split_df.select(*BAR_KEY, "split_name", "buy_label", *FEATURES)
    assert_matches_sql(split_df, datasets_sql.TRAIN_TEST_SETS, data_dir)


def test_block_partitioning_preserves_example_splits(spark, awkward_dir):
    examples = read_table(spark, awkward_dir, "labeled_examples")
    split_df = split_examples(examples, spec=replace(EXAMPLE_SERIES, block_rows=7))
    split_df = split_df.select("example_id", *BAR_KEY, "row_no", "split_name")
    assert_matches_sql(split_df, datasets_sql.SPLIT_EXAMPLES, awkward_dir)


@pytest.mark.parametrize(
    ("train_share", "n_train"),
    [
        (0.8, {1: 0, 2: 1, 5: 3, 9: 7, 10: 7, 11: 8, 100: 79}),
        (0.07, {100: 6}),
        (1 / 3, {3: 0, 4: 1, 300: 99}),
    ],
)
def test_train_share_is_an_exclusive_upper_bound(spark, train_share, n_train):
    rows = [(str(n), t, 1) for n in n_train for t in range(n)]
    df = create_small_df(spark, rows, "symbol string, bar_time int, buy_label int")
    counts = summarize_splits(
        chronological_split(df, SeriesSpec(), train_share=train_share), ["symbol"]
    )
    assert_rows(
        counts.select("n_rows", "n_train", "first_test_time"),
        [(n, k, k) for n, k in n_train.items()],
    )


def test_column_and_array_scaling_match(spark):
    rows = [(i, *values) for i, (values, _) in enumerate(SCALING_CASES)]
    df = create_small_df(spark, rows, f"i int, {double_columns_ddl(*FEATURES)}")
    scaled_columns_df = assemble_features(
        scale_columns(df, FEATURES, numbered_columns("z")),
        numbered_columns("z"),
        "scaled",
    )
    for result in (scaled_columns_df, scale_array(assemble_features(df))):
        assert is_close(
            collect_column(result, "scaled", order="i"),
            [expected for _, expected in SCALING_CASES],
        )


def test_assemble_and_expand_vector_round_trip(spark):
    df = create_small_df(
        spark, [(1, 5.0, 4.0, 3.0, 2.0, 1.0)], f"i int, {double_columns_ddl(*FEATURES)}"
    )
    assert_rows(expand_vector(assemble_features(df)), df)


def test_train_and_test_partitions_can_be_read_independently(spark, tmp_path):
    store_train_test_sets(create_zigzag_bars(spark, 305), f"{tmp_path}/sets")
    train_df, test_df = (
        spark.read.parquet(f"{tmp_path}/sets/split_name={name}")
        for name in ("train", "test")
    )
    assert (train_df.count(), test_df.count()) == (79, 21)
    assert train_df.dtypes[-2:] == [("buy_label", "int"), ("features", "array<double>")]
