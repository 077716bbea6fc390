"""Tests that results are unchanged when Spark recomputes completed stages, as it does after executor loss."""

from dataclasses import replace

import pytest

from barsignal.folders import materialize
from barsignal.operators.bars import BAR_KEY, BAR_SERIES
from barsignal.operators.examples import FEATURES
from barsignal.operators.features import train_test_rows
from barsignal.plans import datasets_sql
from barsignal.sources.tables import read_table
from tests.support import assert_matches_sql


def lose_shuffle_outputs(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("is_stored", [False, True])
def test_block_partitioned_train_test_rows_are_unchanged_after_executor_loss(
    spark, awkward_dir, is_stored
):
    split_df = train_test_rows(
        read_table(spark, awkward_dir, "price_bars"),
        spec=replace(BAR_SERIES, block_rows=250),
    )
    split_df = split_df.select(*BAR_KEY, "split_name", "buy_label", *FEATURES)
    split_df = materialize(split_df, "rows") if is_stored else split_df
    for _ in range(2):
        assert_matches_sql(split_df, datasets_sql.TRAIN_TEST_SETS, awkward_dir)
        lose_shuffle_outputs(spark)
