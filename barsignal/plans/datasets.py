"""Queries that build feature tables and training datasets."""

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import new_temp_path, write_and_reload
from barsignal.functions.sql import project
from barsignal.jobs.history import FeatureStore, PriceHistory
from barsignal.jobs.models import store_purged_sets, store_train_test_sets
from barsignal.operators import examples, features, splits
from barsignal.operators.bars import BAR_KEY
from barsignal.operators.features import DEFAULT_FEATURE_CONFIG
from barsignal.operators.scaling import scale_array
from barsignal.sources.tables import read_table


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with the five default features and the label for every usable bar."""
    return write_and_reload(
        features.feature_table(read_table(spark, data_dir, "price_bars")),
        new_temp_path(spark, "features"),
    )


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a feature table and refresh it incrementally, recomputing only the rows affected by the updates."""
    history = PriceHistory(spark, new_temp_path(spark, "price-history"))
    history.load(read_table(spark, data_dir, "price_bars"))
    feature_store = FeatureStore(spark, new_temp_path(spark, "feature-store"), history)
    feature_store.build()

    history.merge(1, read_table(spark, data_dir, "bar_updates"))
    feature_store.refresh(1)
    return feature_store.table.read()


def model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable bars with all fourteen features and the label, for models that need more than the default five."""
    usable_df = features.add_features_and_label(
        read_table(spark, data_dir, "price_bars")
    ).where(DEFAULT_FEATURE_CONFIG.is_usable)
    return features.select_model_columns(usable_df, DEFAULT_FEATURE_CONFIG.all_features)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable bars as labeled examples, with the five unscaled features assembled into one vector."""
    features_df = features.feature_table(read_table(spark, data_dir, "price_bars"))
    return examples.assemble_features(
        features_df, DEFAULT_FEATURE_CONFIG.model_features
    )


def row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars dropped from the model input, by symbol and reason."""
    return features.count_dropped_rows(read_table(spark, data_dir, "price_bars"))


def train_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write chronologically split, row-wise scaled train and test sets, and return them with one column per input."""
    split_df = store_train_test_sets(
        read_table(spark, data_dir, "price_bars"), new_temp_path(spark, "train-test")
    )
    return project(
        examples.expand_vector(split_df),
        *BAR_KEY,
        "split_name",
        "buy_label",
        *DEFAULT_FEATURE_CONFIG.inputs
    )


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return train and test sets, marking training rows whose labels leak test-period data as 'purged'."""
    split_df = store_purged_sets(
        read_table(spark, data_dir, "price_bars"), new_temp_path(spark, "purged-sets")
    )
    return project(
        split_df, *BAR_KEY, "buy_label", "row_no", "label_time", "split_name"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable example's chronological row number within its symbol and its train/test assignment."""
    split_df = examples.split_examples(read_table(spark, data_dir, "labeled_examples"))
    return project(split_df, "example_id", *BAR_KEY, "row_no", "split_name")


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of the train and test sets per symbol."""
    return splits.summarize_splits(
        examples.split_examples(read_table(spark, data_dir, "labeled_examples")),
        ["symbol"],
    )


def row_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores within each feature vector and return one row per element."""
    vectors_df = project(
        read_table(spark, data_dir, "labeled_examples"), "example_id", "features"
    ).distinct()
    exploded_df = scale_array(vectors_df).selectExpr(
        "example_id", "posexplode_outer(scaled) AS (place, value)"
    )
    return project(
        exploded_df.where("place IS NOT NULL"),
        "example_id",
        feature_no="place + 1",
        scaled_value="value",
    )
