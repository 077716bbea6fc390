"""Tests that every deterministic query matches its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barsignal.plans import (
    bars,
    bars_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    indicators,
    indicators_sql,
    logs,
    logs_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    bars.csv_reject_report: bars_sql.LINES_BY_KIND,
    bars.csv_type_inference: bars_sql.COLUMN_TYPES,
    bars.ordered_preview: bars_sql.EARLIEST_ROWS,
    bars.drop_incomplete: bars_sql.COMPLETE_ROWS,
    bars.bar_quality_report: bars_sql.BAR_QUALITY,
    bars.daily_bars_rollup: bars_sql.DAILY_BARS,
    bars.bars_upsert: bars_sql.MERGED_HISTORY,
    indicators.lag_value: indicators_sql.LAG_VALUES,
    indicators.lead_value: indicators_sql.LEAD_VALUES,
    indicators.first_difference: indicators_sql.DIFFERENCES,
    indicators.price_pct_change: indicators_sql.TRAILING_RETURNS,
    indicators.volume_pct_change: indicators_sql.VOLUME_CHANGES,
    indicators.forward_return: indicators_sql.FORWARD_RETURNS,
    indicators.price_volume_changes: indicators_sql.PRIMARY_FEATURES,
    indicators.direction_label: indicators_sql.DIRECTION_LABELS,
    indicators.gain_loss: indicators_sql.GAINS_AND_LOSSES,
    indicators.rolling_mean: indicators_sql.ROLLING_MEANS,
    indicators.ma_ratio: indicators_sql.MOVING_AVERAGE_RATIOS,
    indicators.rsi: indicators_sql.RELATIVE_STRENGTH_INDEX,
    indicators.indicator_bank: indicators_sql.ALL_INDICATORS,
    indicators.volume_indicators: indicators_sql.VOLUME_INDICATORS,
    indicators.row_index: indicators_sql.ROW_NUMBERS,
    indicators.warmup_trim: indicators_sql.BARS_AFTER_WARMUP,
    indicators.rsi_band_outcomes: indicators_sql.OUTCOMES_BY_BAND,
    indicators.indicator_return_correlation: indicators_sql.RETURN_CORRELATIONS,
    datasets.feature_table: datasets_sql.FEATURE_TABLE,
    datasets.feature_table_refresh: datasets_sql.REFRESHED_FEATURES,
    datasets.model_columns: datasets_sql.ALL_FEATURES,
    datasets.assemble_features: datasets_sql.FEATURE_VECTORS,
    datasets.row_loss_report: datasets_sql.DROPPED_ROW_COUNTS,
    datasets.train_test_sets: datasets_sql.TRAIN_TEST_SETS,
    datasets.chronological_split: datasets_sql.SPLIT_EXAMPLES,
    datasets.purged_split: datasets_sql.PURGED_SETS,
    datasets.split_counts: datasets_sql.SPLIT_COUNTS,
    datasets.row_zscore: datasets_sql.ROW_ZSCORES,
    scoring.logistic_score: scoring_sql.EXAMPLE_SCORES,
    scoring.predict_threshold: scoring_sql.EXAMPLE_PREDICTIONS,
    scoring.logloss_gradient: scoring_sql.LOSS_GRADIENT,
    scoring.weighted_logloss_gradient: scoring_sql.WEIGHTED_GRADIENT,
    scoring.l2_logloss_gradient: scoring_sql.PENALISED_GRADIENT,
    scoring.latest_signals: scoring_sql.LAST_BAR_SIGNALS,
    scoring.daily_top_buys: scoring_sql.DAILY_TOP_BUYS,
    scoring.signal_forward_returns: scoring_sql.RETURNS_AFTER_SIGNALS,
    scoring.signal_backtest: scoring_sql.EQUITY_CURVES,
    training.fit_gradient_descent: training_sql.FIXED_RATE_MODEL,
    training.fit_bold_driver: training_sql.ADAPTIVE_RATE_MODEL,
    training.fit_class_weighted: training_sql.CLASS_WEIGHTED_MODEL,
    training.training_history: training_sql.EPOCH_HISTORY,
    training.fit_resume: training_sql.STOPPED_AND_FINISHED_STATES,
    training.fit_warm_start: training_sql.RETRAINED_MODELS,
    training.settings_sweep: training_sql.SETTINGS_GRID,
    training.walk_forward_evaluation: training_sql.YEARLY_SCORES,
    training.buy_sell_signals: training_sql.HOLDOUT_SIGNALS,
    training.per_symbol_models: training_sql.SYMBOL_MODELS,
    evaluation.align_predictions: evaluation_sql.PREDICTIONS_WITH_LABELS,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.precision_recall_f1: evaluation_sql.MODEL_SCORES,
    evaluation.per_label_metrics: evaluation_sql.SCORES_PER_LABEL,
    evaluation.threshold_sweep: evaluation_sql.SCORES_PER_THRESHOLD,
    evaluation.model_auc: evaluation_sql.RANKING_SCORES,
    evaluation.always_buy_baseline: evaluation_sql.MONTHLY_BASELINE,
    evaluation.model_agreement: evaluation_sql.MODEL_AGREEMENT,
    evaluation.rolling_signal_f1: evaluation_sql.ROLLING_F1,
    evaluation.signal_spells: evaluation_sql.PREDICTION_STREAKS,
    logs.training_log_parse: logs_sql.EPOCH_RECORDS,
    logs.training_run_summary: logs_sql.RUN_SUMMARIES,
    logs.logged_model_metrics: logs_sql.LOGGED_SCORES,
    logs.cost_curve_bands: logs_sql.COST_BANDS,
    streams.stream_csv_ingest: streams_sql.INGESTED_LINES,
    streams.stream_bars_upsert: streams_sql.LATEST_UPDATES,
    streams.stream_indicators: streams_sql.CURRENT_INDICATORS,
    streams.stream_direction_labels: streams_sql.KNOWN_LABELS,
    streams.stream_latest_signals: streams_sql.LIVE_SIGNALS,
    streams.stream_signal_metrics: streams_sql.MONTHLY_SCORES,
    streams.stream_training_monitor: streams_sql.DAILY_RUN_TOTALS,
}


@pytest.fixture(scope="module")
def checks(request, spark, data_root, awkward_dir, empty_dir):
    """Yield futures for the selected cases, run in a thread pool because their Spark jobs are tiny and mostly idle."""
    data_dirs = {"sample": f"{data_root}/sf0.01", "awkward": awkward_dir}

    def check_query(query, tables):
        if tables == "empty":
            assert query(spark, empty_dir).collect() == []
        else:
            assert_matches_sql(
                query(spark, data_dirs[tables]), SQL_BY_QUERY[query], data_dirs[tables]
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["tables"]): pool.submit(check_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query, tables):
    checks[query, tables].result()
