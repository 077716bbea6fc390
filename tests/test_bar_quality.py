"""Tests for the bar quality report on large tables and tables with skewed keys."""

import re

import pytest

from barsignal.functions.sql import project
from barsignal.operators.bars import PRICES, build_quality_report
from barsignal.operators.hot_keys import HOT_KEY_ROWS
from tests.support import assert_rows, day

SKEWED_ROW_COUNT = 2 * HOT_KEY_ROWS


def timestamp_sql(days):
    return f"timestampadd(DAY, {days}, timestamp_ntz'{day(0)}')"


def generate_bar_versions(spark, n_rows, **overrides):
    """Generate synthetic versions of one valid bar, with optional column overrides as SQL expressions over ``id``."""
    defaults = {
        "bar_id": "id",
        "symbol": "'A'",
        "bar_time": timestamp_sql(0),
        "volume": "1L",
        "received_at": timestamp_sql(0),
    }
    return project(
        spark.range(n_rows), **defaults | dict.fromkeys(PRICES, "1D") | overrides
    )


@pytest.fixture(scope="module")
def crowded_report(spark):
    batches = [
        generate_bar_versions(
            spark,
            SKEWED_ROW_COUNT,
            volume=f"if(id = {SKEWED_ROW_COUNT - 1}, -1L, NULL)",
        ),
        generate_bar_versions(spark, SKEWED_ROW_COUNT, bar_id="0L", volume="NULL"),
        generate_bar_versions(
            spark, SKEWED_ROW_COUNT, bar_id=f"id + {SKEWED_ROW_COUNT}", bar_time="NULL"
        ),
        generate_bar_versions(
            spark,
            3,
            bar_id=f"id + {2 * SKEWED_ROW_COUNT}",
            bar_time=timestamp_sql("id + 1"),
            received_at=timestamp_sql(3),
        ),
        generate_bar_versions(
            spark, SKEWED_ROW_COUNT, bar_id="-1L", symbol="'B'", bar_time="NULL"
        ),
        generate_bar_versions(spark, SKEWED_ROW_COUNT, bar_id="NULL", symbol="NULL"),
    ]
    bars = generate_bar_versions(
        spark, 1, bar_id="-2L", symbol="NULL", low_price="double('nan')"
    )
    for batch in batches:
        bars = bars.unionByName(batch)
    return build_quality_report(bars)


@pytest.mark.parametrize("n_rows", [10_000_000, 40_000_000])
def test_shuffle_partition_count_scales_with_input_size(spark, capsys, n_rows):
    bars = generate_bar_versions(
        spark, n_rows, symbol="string(id DIV 1000)", bar_time=timestamp_sql("id % 1000")
    )
    build_quality_report(bars).explain()
    plan = capsys.readouterr().out
    shuffles = list(
        re.finditer(r"hashpartitioning\(symbol#\d+, bar_time[^)]*, (\d+)\)", plan)
    )
    assert max(n_rows / int(shuffle[1]) for shuffle in shuffles) <= 500_000
    assert "Aggregate" not in plan[shuffles[-1].end() :]


def test_counts_are_exact_for_skewed_keys(crowded_report):
    expected = [
        (
            "A",
            3 * SKEWED_ROW_COUNT + 3,
            SKEWED_ROW_COUNT,
            SKEWED_ROW_COUNT,
            SKEWED_ROW_COUNT - 1,
            4,
            0,
            1,
            1,
            day(0),
            day(3),
        ),
        ("B", SKEWED_ROW_COUNT, SKEWED_ROW_COUNT - 1, 1, 0, 0, 0, 0, 0, None, None),
        (
            None,
            SKEWED_ROW_COUNT + 1,
            SKEWED_ROW_COUNT - 1,
            0,
            1,
            1,
            1,
            0,
            0,
            day(0),
            day(0),
        ),
    ]
    assert_rows(crowded_report, expected)


def test_skewed_keys_are_repartitioned_by_bar_id_and_duplicates_are_aggregated_map_side(
    crowded_report, capsys
):
    crowded_report.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"Exchange hashpartitioning\([^)]*bar_id.*REPARTITION_BY_NUM", plan
    )
    assert re.search(
        r"Exchange hashpartitioning\([^)]*bar_id.*\n.*HashAggregate.*partial_count",
        plan,
    )
