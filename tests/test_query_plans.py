"""Tests for the physical plan properties that determine whether jobs scale to large inputs."""

import re
from dataclasses import replace

import pytest

from barsignal.operators.bars import BAR_SERIES
from barsignal.operators.calls import find_signal_runs
from barsignal.operators.evaluation import current_calls
from barsignal.operators.features import (
    feature_table,
    get_latest_model_inputs,
    train_test_rows,
)
from barsignal.operators.logs import epoch_records, logged_metrics, run_summaries
from barsignal.operators.versions import get_latest_versions
from barsignal.plans import bars, datasets, evaluation, indicators, scoring
from barsignal.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows
from tests.test_queries_against_sql import SQL_BY_QUERY


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def delivered(spark, awkward_dir):
    return read_table(spark, awkward_dir, "price_bars")


@pytest.mark.parametrize("build", [feature_table, train_test_rows])
def test_feature_pipeline_uses_single_shuffle_sort_and_scan(plan_of, delivered, build):
    plan = plan_of(build(delivered))
    assert (plan.count("Exchange "), plan.count("Sort "), plan.count("FileScan ")) == (
        1,
        1,
        1,
    )


def test_long_series_windows_are_evaluated_once(plan_of, delivered):
    short_series_plan = plan_of(train_test_rows(delivered))
    long_series_plan = plan_of(
        train_test_rows(delivered, spec=replace(BAR_SERIES, block_rows=250))
    )
    # Long series are already materialized, so they only add scans and per-block counts to the short-series plan.
    assert long_series_plan.count("Window ") <= short_series_plan.count("Window ") + 2
    assert len(re.findall(r"FileScan .*bar_id", long_series_plan)) == 1
    assert len(re.findall(r"\bExchange ", long_series_plan)) <= 3


def test_unversioned_long_and_short_series_share_one_scan(plan_of, delivered):
    plan = plan_of(
        feature_table(delivered, spec=replace(BAR_SERIES, version=None, block_rows=250))
    )
    assert re.search(r"hashpartitioning\(symbol#\d+, _block", plan)
    assert plan.count("FileScan ") == 1


def test_indicator_scan_prunes_columns_and_pushes_down_filters(
    spark, plan_of, awkward_dir
):
    plan = plan_of(indicators.rsi(spark, awkward_dir))
    assert (
        "ReadSchema: struct<bar_id:bigint,symbol:string,bar_time:timestamp_ntz,adj_close:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(bar_time)]" in plan


def test_signal_runs_avoid_python_udfs_cross_joins_and_single_partition(
    spark, plan_of, awkward_dir
):
    plan = plan_of(find_signal_runs(read_table(spark, awkward_dir, "issued_signals")))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_versions_are_partially_aggregated_before_shuffle(plan_of, delivered):
    plan = plan_of(get_latest_versions(delivered, BAR_SERIES.row_key, "bar_id"))
    assert re.search(r"Exchange .*\n.*HashAggregate.*partial_max_by", plan)


def test_predictions_and_labels_are_each_shuffled_and_sorted_once(
    spark, plan_of, awkward_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(evaluation.align_predictions(session, awkward_dir))
    assert plan.count("Exchange ") == 2 and "Broadcast" not in plan
    # The third sort feeds a partial WindowGroupLimit that reduces the label rows before the shuffle.
    assert plan.count("Sort ") == 3 and re.search(
        r"Exchange .*\n.*WindowGroupLimit .*example_id.*Partial", plan
    )


def test_hot_key_signals_are_partially_aggregated_before_shuffle(spark, plan_of):
    signals_df = spark.range(120_000).selectExpr(
        "id AS signal_id",
        "string(id % 2) AS model_name",
        "'A' AS symbol",
        "least(id, 1) AS bar_time",
    )
    latest_df = current_calls(signals_df)
    assert re.search(
        r"Exchange .*\n.*HashAggregate.*partial_max_by", plan_of(latest_df)
    )
    assert_rows(
        latest_df, [(0, "0", "A", 0), (119_998, "0", "A", 1), (119_999, "1", "A", 1)]
    )


def test_window_group_limit_is_applied_before_shuffle(
    spark, plan_of, delivered, awkward_dir
):
    for df in (
        get_latest_model_inputs(delivered),
        scoring.daily_top_buys(spark, awkward_dir),
    ):
        assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of(df))


@pytest.mark.parametrize("parse", [epoch_records, run_summaries, logged_metrics])
def test_logs_are_parsed_without_shuffle(spark, plan_of, awkward_dir, parse):
    assert "Exchange" not in plan_of(
        parse(read_table(spark, awkward_dir, "training_logs"))
    )


LAZY_QUERIES = [
    bars.bar_quality_report,
    bars.csv_type_inference,
    indicators.indicator_bank,
    indicators.indicator_return_correlation,
    datasets.row_zscore,
    datasets.split_counts,
    scoring.l2_logloss_gradient,
    scoring.signal_forward_returns,
    evaluation.threshold_sweep,
    evaluation.model_agreement,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_queries_avoid_python_udfs_cross_joins_and_single_partition(
    spark, plan_of, awkward_dir, query
):
    assert not re.search(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(query(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "query", [*LAZY_QUERIES, evaluation.signal_spells], ids=lambda query: query.__name__
)
def test_results_do_not_depend_on_session_settings(spark, awkward_dir, query):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_matches_sql(query(session, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
