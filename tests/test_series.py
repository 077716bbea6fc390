"""Tests that splitting long series into blocks distributes them across tasks without changing results."""

import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsignal.operators import blocks, hot_keys, lookups
from barsignal.operators.blocks import (
    BLOCK_COL,
    OWNED_COL,
    SeriesSpec,
    split_into_blocks,
)
from barsignal.operators.indicators import rolling_mean
from barsignal.operators.series import (
    RunningAggregate,
    add_running_aggregates,
    recompute_affected_rows,
    apply_window_steps,
    compute_last_row,
    get_last_rows,
    add_row_numbers,
    drop_warmup_rows,
)
from barsignal.operators.windows import lag_value, lead_value
from barsignal.small_tables import create_small_df
from tests.support import assert_rows, collect_sorted_rows

SCHEMA = "name string, t bigint, id bigint, v double"
SPEC = SeriesSpec(keys=("name",), order=("t",), version="id", block_rows=10)


def get_latest_rows_by_series(rows):
    """Return the latest version of each row, grouped by series and sorted by time."""
    latest = {
        (row[0], row[1]): row
        for row in sorted(rows, key=lambda row: row[2])
        if row[1] is not None
    }
    names = {name for name, _ in latest}
    return [
        sorted(
            (row for row in latest.values() if row[0] == name), key=lambda row: row[1]
        )
        for name in names
    ]


def expected_lag_and_lead(rows, before, after):
    """Return the deduplicated rows with their expected lag and lead values appended."""
    return [
        (
            *row,
            *(
                series[j][3] if 0 <= j < len(series) else None
                for j in (i - before, i + after)
            ),
        )
        for series in get_latest_rows_by_series(rows)
        for i, row in enumerate(series)
    ]


@pytest.fixture(scope="module")
def mixed_rows():
    """Return rows for two long series (one skewed in time) and shorter ones, with versions, duplicates and nulls."""
    rng = random.Random(3)
    row_keys = [("even", t) for t in range(400)] + [
        ("bunched", t) for t in [-(10**15), *range(300), 10**15]
    ]
    row_keys += (
        [("short", t) for t in range(4)]
        + [(None, t) for t in range(30)]
        + [("even", None)]
    )
    row_keys += rng.sample(row_keys, 80)
    rows = [
        (name, t, i, rng.choice([None, *[rng.random()] * 9]))
        for i, (name, t) in enumerate(row_keys)
    ]
    return rng.sample(rows * 2, len(rows) + 500)


@given(
    points=st.lists(
        st.tuples(st.sampled_from("aaab"), st.integers(-60, 60)),
        min_size=40,
        max_size=150,
    ),
    block_rows=st.integers(1, 30),
    before=st.integers(1, 12),
    after=st.integers(1, 6),
)
@settings(max_examples=12, deadline=None, derandomize=True, database=None)
def test_lag_and_lead_are_independent_of_block_size(
    spark, points, block_rows, before, after
):
    rows = [(name, t, i, float(i)) for i, (name, t) in enumerate(points)]
    spec = replace(SPEC, block_rows=block_rows)
    result_df = apply_window_steps(
        create_small_df(spark, rows, SCHEMA),
        spec,
        lag_value("v", before),
        lead_value("v", after),
    )
    assert_rows(result_df, expected_lag_and_lead(rows, before, after))


def test_chained_steps_accumulate_lookback_and_lookahead(spark, mixed_rows):
    df = create_small_df(spark, mixed_rows, SCHEMA)
    steps = (
        lag_value("v", 7, "a"),
        lead_value("a", 2, "b"),
        rolling_mean({"b": 23}),
        lead_value("mean23_b", 3),
    )
    assert_rows(
        apply_window_steps(df, SPEC, *steps),
        apply_window_steps(df, replace(SPEC, block_rows=None), *steps),
    )


@pytest.mark.parametrize(
    "counted",
    [None, {}, {"even": 400, "bunched": 302, "short": 11, None: 30, "gone": 99}],
)
def test_unversioned_series_results_are_independent_of_precomputed_sizes(
    spark, mixed_rows, counted
):
    df = create_small_df(
        spark,
        [row for series in get_latest_rows_by_series(mixed_rows) for row in series],
        SCHEMA,
    )
    sizes_df = (
        None
        if counted is None
        else create_small_df(spark, counted.items(), "name string, n_rows bigint")
    )
    spec = replace(SPEC, version=None, sizes=sizes_df)
    steps = (lag_value("v", 3), lead_value("v", 2))
    assert_rows(
        apply_window_steps(df, spec, *steps), expected_lag_and_lead(mixed_rows, 3, 2)
    )
    assert_rows(apply_window_steps(df.limit(0), spec, *steps), [])


def test_find_long_series_skips_scan_when_sizes_are_precomputed(spark):
    unreadable_df = spark.range(9).selectExpr(
        "string(raise_error('read')) AS name", "id AS t", "id"
    )
    sizes_df = create_small_df(
        spark, [("long", 6), ("long", 5), ("short", 10)], "name string, n_rows bigint"
    )
    long_series = blocks.find_long_series(unreadable_df, replace(SPEC, sizes=sizes_df))
    assert (collect_sorted_rows(long_series.values), long_series.n_rows) == (
        [("long",)],
        11,
    )


def test_unversioned_recompute_matches_with_and_without_blocks(spark, mixed_rows):
    df = create_small_df(
        spark,
        [row for series in get_latest_rows_by_series(mixed_rows) for row in series],
        SCHEMA,
    )
    changes_df = df.where("t IN (2, 350)")
    spec = replace(SPEC, version=None)
    steps = (lag_value("v", 9), lead_value("v"))
    expected_df = recompute_affected_rows(
        df, changes_df, replace(spec, block_rows=None), *steps
    )
    assert_rows(recompute_affected_rows(df, changes_df, spec, *steps), expected_df)
    assert (
        split_into_blocks(df, spec, 9, 1, around=changes_df)
        .rows.where("t BETWEEN 100 AND 200")
        .isEmpty()
    )


@pytest.mark.parametrize("block_rows", [None, 3, 50])
def test_filtered_rows_are_numbered_across_blocks(spark, mixed_rows, block_rows):
    result_df = add_row_numbers(
        create_small_df(spark, mixed_rows, SCHEMA),
        replace(SPEC, block_rows=block_rows),
        keep="v > 0.6",
    )
    filtered = [
        [row for row in series if (row[3] or 0) > 0.6]
        for series in get_latest_rows_by_series(mixed_rows)
    ]
    assert_rows(
        result_df,
        [
            (*row, n, len(series))
            for series in filtered
            for n, row in enumerate(series, start=1)
        ],
    )


def test_table_without_keys_is_treated_as_single_series(spark):
    df = spark.range(100).selectExpr("99 - id AS t")
    spec = SeriesSpec(keys=(), order=("t",), block_rows=10)
    assert_rows(
        drop_warmup_rows(df, spec, rows=95), [(t, t + 1) for t in range(95, 100)]
    )
    assert_rows(compute_last_row(df, spec, lag_value("t", 20)), [(99, 79)])
    assert_rows(
        recompute_affected_rows(df, df.where("t = 98"), spec, lag_value("t", 20)),
        [(98, 78), (99, 79)],
    )


def test_tied_timestamps_are_split_by_secondary_order_column(spark):
    df = spark.range(500).selectExpr("'a' AS name", "0 AS t", "id")
    spec = SeriesSpec(keys=("name",), order=("t", "id"), block_rows=50)
    assert split_into_blocks(df, spec).rows.select(BLOCK_COL).distinct().count() >= 10
    assert_rows(
        add_row_numbers(df, spec).select("id", "row_no"),
        [(i, i + 1) for i in range(500)],
    )


@pytest.mark.parametrize(
    "position",
    [
        "timestamp_ntz'2018-11-03 22:00' + make_dt_interval(0, 0, int(id) * 5)",
        "timestamp_seconds(1550451600 + id * 300)",
        "date_from_unix_date(int(id) * 5000 - 300000)",
        "format_string('é%03d', id)",
        "id / 7",
    ],
    ids=["skipped-hour", "repeated-hour", "date", "string", "double"],
)
def test_block_splitting_supports_any_order_column_type(spark, position):
    df = spark.range(60).selectExpr(
        "timestamp_ntz'2018-11-04' AS name", f"{position} AS t", "id"
    )
    result_df = apply_window_steps(
        df, SeriesSpec(keys=("name",), order=("t",), block_rows=4), lag_value("id", 2)
    )
    assert_rows(
        result_df.select("id", "past_id"),
        [(i, i - 2 if i > 1 else None) for i in range(60)],
    )


def test_block_sizes_stay_near_target_with_skewed_timestamps(spark):
    df = spark.range(300_000).selectExpr(
        "'hot' AS name", "id * id * id AS t", "id", "double(id) AS v"
    )
    spec = replace(SPEC, block_rows=2000)
    sizes_df = (
        split_into_blocks(df, spec, before=10, after=2)
        .rows.groupBy(BLOCK_COL, OWNED_COL)
        .count()
    )
    max_size, n_total, n_owned = sizes_df.selectExpr(
        "max(count)", "sum(count)", f"sum(if({OWNED_COL}, count, 0))"
    ).first()
    assert max_size < 3 * 2000
    assert n_owned == 300_000
    assert n_total < 1.15 * n_owned

    result_df = apply_window_steps(df, spec, lag_value("v", 10), lead_value("v", 2))
    matches_expected = "past_v <=> if(v < 10, NULL, v - 10) AND future_v <=> if(v >= 299998, NULL, v + 2)"
    assert result_df.where(matches_expected).count() == 300_000


def test_block_size_grows_to_respect_max_blocks(spark, mixed_rows, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_BLOCKS", 2)
    monkeypatch.setattr(hot_keys, "MAX_HOT_KEYS", 2)
    df = create_small_df(spark, mixed_rows, SCHEMA)
    assert (
        split_into_blocks(df, SPEC)
        .rows.where(f"{BLOCK_COL} IS NOT NULL")
        .select("name", BLOCK_COL)
        .distinct()
        .count()
        <= 4
    )
    assert_rows(
        apply_window_steps(df, SPEC, lag_value("v", 3), lead_value("v", 2)),
        expected_lag_and_lead(mixed_rows, 3, 2),
    )


def test_row_with_many_versions_is_deduplicated_to_latest(spark):
    df = spark.range(50_000).selectExpr(
        "'a' AS name", "least(id, 2) AS t", "id", "double(id) AS v"
    )
    result_df = apply_window_steps(df, replace(SPEC, block_rows=1000), lag_value("v"))
    assert_rows(
        result_df,
        [
            ("a", 0, 0, 0.0, None),
            ("a", 1, 1, 1.0, 0.0),
            ("a", 2, 49_999, 49_999.0, 1.0),
        ],
    )


@pytest.mark.parametrize("n", [25, 1200])
def test_get_last_rows_counts_deduplicated_rows(spark, mixed_rows, n):
    rows = mixed_rows + [("long", i // 2, i, 1.0) for i in range(2500)]
    last_rows_df = get_last_rows(
        create_small_df(spark, rows, SCHEMA), replace(SPEC, block_rows=600), n
    )
    assert_rows(
        last_rows_df,
        [row for series in get_latest_rows_by_series(rows) for row in series[-n:]],
    )


@pytest.mark.parametrize(
    ("max_broadcast_rows", "hot_key_rows"), [(100, 100), (1, 100), (1, 10_000)]
)
def test_lookup_results_match_across_join_strategies(
    spark, mixed_rows, monkeypatch, max_broadcast_rows, hot_key_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", hot_key_rows)
    codes = {"even": 1, "short": 2, "absent": 3}
    lookup = lookups.Lookup(
        create_small_df(spark, codes.items(), "name string, code int"), ["name"]
    )
    df = create_small_df(spark, mixed_rows, SCHEMA)
    assert_rows(
        lookup.attach(df),
        [(*row, codes[row[0]]) for row in mixed_rows if row[0] in codes],
    )
    assert_rows(lookup.others(df), [row for row in mixed_rows if row[0] not in codes])


def test_lookup_above_broadcast_byte_limit_is_materialized(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", 1000)
    wide_df = spark.range(2).selectExpr("id", "repeat('x', 600) AS text")
    assert lookups.Lookup(wide_df, ["id"], row_bytes="length(text)").table.inputFiles()
    assert not lookups.Lookup(
        wide_df.limit(1), ["id"], row_bytes="length(text)"
    ).table.inputFiles()


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_only_affected_rows_are_recomputed(
    spark, mixed_rows, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    changes = [
        ("even", 350, 9000, 5.0),
        ("even", 1000, 9001, 6.0),
        ("short", 0, 9002, 7.0),
        ("new", 1, 9003, 8.0),
    ]
    merged_df = create_small_df(spark, mixed_rows + changes, SCHEMA)
    changes_df = create_small_df(spark, changes, SCHEMA)
    recomputed = collect_sorted_rows(
        recompute_affected_rows(
            merged_df, changes_df, SPEC, lag_value("v", 9), lead_value("v", 2)
        )
    )

    rows_by_key = {row[:2]: row for row in expected_lag_and_lead(mixed_rows, 9, 2)} | {
        row[:2]: row for row in recomputed
    }
    assert_rows(
        list(rows_by_key.values()), expected_lag_and_lead(mixed_rows + changes, 9, 2)
    )
    assert {row[0] for row in recomputed} == {"even", "short", "new"}
    assert len(recomputed) < 60


@pytest.mark.parametrize("seed", range(4))
def test_sparse_changes_to_long_series_recompute_only_affected_windows(spark, seed):
    rng = random.Random(seed)
    rows = [("long", 2 * i, i, rng.random()) for i in range(3000)]
    changes = [
        ("long", t, 9000 + i, 5.0)
        for i, t in enumerate([-1, *rng.sample(range(6000), 20)])
    ]
    merged_df = create_small_df(spark, rows + changes, SCHEMA)
    changes_df = create_small_df(spark, changes, SCHEMA)
    recomputed = collect_sorted_rows(
        recompute_affected_rows(
            merged_df, changes_df, SPEC, lag_value("v", 9), lead_value("v", 2)
        )
    )

    rows_by_key = {row[:2]: row for row in expected_lag_and_lead(rows, 9, 2)} | {
        row[:2]: row for row in recomputed
    }
    assert_rows(list(rows_by_key.values()), expected_lag_and_lead(rows + changes, 9, 2))
    assert len(recomputed) <= len(changes) * (9 + 1 + 2)


def test_running_aggregates_carry_across_blocks(spark, mixed_rows):
    first_stage = [
        RunningAggregate("total", "sum", "coalesce(past_v, 0) - 0.45D"),
        RunningAggregate("start", "first", "t"),
    ]
    df = create_small_df(spark, mixed_rows, SCHEMA)
    result_df = add_running_aggregates(
        df,
        SPEC,
        [lag_value("v")],
        first_stage,
        [RunningAggregate("peak", "max", "total")],
    )
    expected = []
    for series in get_latest_rows_by_series(mixed_rows):
        totals = [
            sum(row[3] or 0 for row in series[:n]) - 0.45 * (n + 1)
            for n in range(len(series))
        ]
        expected += [
            (*row[:2], totals[n], series[0][1], max(totals[: n + 1]))
            for n, row in enumerate(series)
        ]
    assert_rows(result_df.select("name", "t", "total", "start", "peak"), expected)


def test_lag_rejects_zero_offset():
    with pytest.raises(ValueError, match="at least one row"):
        lag_value("v", 0)
