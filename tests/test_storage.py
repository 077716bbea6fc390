"""Tests for stored tables and the batch jobs that merge into them."""

import re
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import AnalysisException

from barsignal import folders
from barsignal.folders import (
    materialize,
    scratch_scope,
    shared_folder,
    write_and_reload,
)
from barsignal.jobs.history import STORED_SERIES, FeatureStore, PriceHistory
from barsignal.operators.features import feature_table
from barsignal.operators.versions import get_latest_versions
from barsignal.plans import bars_sql, datasets_sql, training
from barsignal.small_tables import create_small_df
from barsignal.sources.keyed_table import DELETED, KeyedTable, Partitioning
from barsignal.sources.tables import SCHEMAS, read_table
from tests.support import assert_matches_sql, assert_rows, collect_column, day

SCHEMA = "k string, v int"
FIRST_MONTH = 12 * day(0).year


def create_changes_df(spark, **values):
    """Create a DataFrame with one change per key; a value of ``None`` marks a delete."""
    return create_small_df(
        spark,
        [(k, v, v is None) for k, v in values.items()],
        f"{SCHEMA}, {DELETED} boolean",
    )


def create_daily_bars(spark, days, id_column="bar_id", version=0):
    """Create daily bars for one symbol, with ``version`` as the ID and values derived from the day and version."""
    rows = [
        (version, "A", day(n), *[10.0 + (n * n + version) % 7] * 5, 100 + n, day(n))
        for n in days
    ]
    return create_small_df(spark, rows, SCHEMAS["price_bars"]).withColumnRenamed(
        "bar_id", id_column
    )


@contextmanager
def unreadable(partitions, unless):
    """Temporarily corrupt the files of all partitions not listed in ``unless`` so that reading them fails."""
    partitions_to_corrupt = [
        folder
        for folder in partitions
        if int(folder.name.removeprefix("part=")) not in unless
    ]
    original_contents = {
        file: file.read_bytes()
        for folder in partitions_to_corrupt
        for file in folder.glob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def create_stub_session(master, checkpoint_dir):
    """Create a minimal SparkSession stub for testing ``shared_folder``."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=recorded_dirs.append,
        getCheckpointDir=lambda: next(iter(recorded_dirs), None),
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_shared_folder_requires_checkpoint_dir_unless_local():
    assert (
        shared_folder(create_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    local_session = create_stub_session("local[2]", None)
    assert Path(shared_folder(local_session)).is_dir() and shared_folder(
        local_session
    ) == shared_folder(local_session)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_stub_session("yarn", None))


def test_write_and_reload_never_overwrites(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_and_reload(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_scratch_scope_removes_only_its_own_scratch_tables(spark, tmp_path):
    before_scope_df = materialize(spark.range(3), "earlier")
    with scratch_scope():
        scratch_df = materialize(before_scope_df, "scratch")
        saved_df = write_and_reload(scratch_df, f"{tmp_path}/kept")
    after_scope_df = materialize(saved_df, "later")
    assert not any(
        Path(urlsplit(file).path).exists() for file in scratch_df.inputFiles()
    )
    assert before_scope_df.count() == saved_df.count() == after_scope_df.count() == 3


@pytest.mark.parametrize("max_change_sets", [1, 2, 32])
def test_time_travel_reflects_inserts_updates_and_deletes(
    spark, tmp_path, max_change_sets
):
    table = KeyedTable(
        spark, f"{tmp_path}/t", SCHEMA, ["k"], max_change_sets=max_change_sets
    )
    commits = [
        {"a": 1, "b": 2, "z": None},
        {"a": None, "c": 3},
        {},
        {"a": 4, "b": 0},
        {"c": None},
    ]
    for commit_id, changes in enumerate(commits):
        table.write_changes(commit_id, create_changes_df(spark, **changes))

    expected = {}
    assert_rows(table.read(as_of=-1), [])
    for commit_id, changes in enumerate(commits):
        expected = {k: v for k, v in (expected | changes).items() if v is not None}
        assert dict(table.read(as_of=commit_id).collect()) == expected
        assert dict(table.written_by(commit_id).collect()) == {
            k: v for k, v in changes.items() if v is not None
        }
    assert_rows(
        table.read(within=create_changes_df(spark, b=0, c=0).select("k")), [("b", 0)]
    )


def test_lower_version_never_overwrites_higher_version(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", SCHEMA, ["k"], version="v")
    for commit_id, changes in enumerate(
        [{"a": 5, "b": 5}, {"a": 4, "b": 7}, {"b": 6, "c": 1}]
    ):
        table.write_changes(
            commit_id, create_changes_df(spark, **changes).drop(DELETED)
        )
    assert dict(table.read().collect()) == {"a": 5, "b": 7, "c": 1}


@pytest.mark.parametrize("max_change_sets", [1, 32])
def test_duplicate_keys_within_commit_are_merged_on_read(
    spark, tmp_path, max_change_sets
):
    def deduplicate(df):
        return get_latest_versions(df, ["k"], "v")

    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["k"],
        "v",
        max_change_sets=max_change_sets,
        combine=deduplicate,
    )
    assert_rows(table.read(), [])
    commits = [
        [("a", 5), ("a", 3), ("b", 5), (None, 1), (None, 2)] * 2,
        [],
        [("a", 4), ("b", 7), ("b", 6)],
    ]
    for commit_id, rows in enumerate(commits):
        table.write_changes(commit_id, create_small_df(spark, rows, SCHEMA))
    assert_rows(table.read(as_of=0), [("a", 5), ("b", 5), (None, 2)])
    assert_rows(table.read(), [("a", 5), ("b", 7), (None, 2)])
    assert_rows(
        table.read(within=create_changes_df(spark, b=0).select("k")), [("b", 7)]
    )
    with pytest.raises(ValueError, match="version column"):
        KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], combine=deduplicate)


def test_compaction_rewrites_only_partitions_over_change_set_limit_and_bounds_storage(
    spark, tmp_path
):
    def open_table():
        partitioning = Partitioning("k", "ascii(k)")
        return KeyedTable(
            spark,
            str(tmp_path),
            SCHEMA,
            ["k"],
            None,
            partitioning,
            max_change_sets=2,
            keep_commits=1,
        )

    table, folder_counts = open_table(), []
    table.write_snapshot(0, create_changes_df(spark, a=0, b=0, c=0))
    for commit_id in range(1, 10):
        table.write_changes(commit_id, create_changes_df(spark, a=commit_id, c=None))
        folder_counts.append(len(list(tmp_path.glob("*/part=*"))))
        assert dict(table.read(as_of=commit_id - 1).collect())["a"] == commit_id - 1
    assert max(folder_counts[5:]) <= max(folder_counts[:5])
    assert [folder.parent.name[:12] for folder in tmp_path.glob("*/part=98")] == [
        "0" * 12
    ]
    assert dict(open_table().read().collect()) == {"a": 9, "b": 0}
    assert table.unused_folders() == []
    with pytest.raises(LookupError, match="commit 8 or later"):
        table.read(as_of=7)

    # A later run reports superseded folders from earlier runs but does not delete them.
    existing_paths = set(tmp_path.iterdir())
    reopened_table = open_table()
    for commit_id in range(10, 14):
        reopened_table.write_changes(commit_id, create_changes_df(spark, a=commit_id))
    assert existing_paths <= set(tmp_path.iterdir()) and reopened_table.unused_folders()


def test_merge_does_not_read_rewrite_or_shuffle_unaffected_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    history = PriceHistory(session, str(tmp_path))
    history.load(create_daily_bars(session, range(120)))
    with unreadable(tmp_path.glob("bars/*/part=*"), unless=[FIRST_MONTH + 1]):
        history.merge(1, create_daily_bars(session, [40, 45], "update_id"))
    assert [folder.name for folder in tmp_path.glob("bars/*1-changes-*/part=*")] == [
        f"part={FIRST_MONTH + 1}"
    ]

    merged_df = history.bars.read()
    passthrough_plan = merged_df._jdf.queryExecution().sparkPlan().children().head()
    assert not re.search("Join|Aggregate|Exchange", passthrough_plan.toString())
    assert (
        passthrough_plan.collectLeaves().head().relation().location().rootPaths().size()
        == 3
    )
    assert dict(merged_df.groupBy("change_kind").count().collect()) == {
        "kept": 118,
        "replaced": 2,
    }


def test_merge_ignores_stale_update_in_later_batch(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    history.load(create_daily_bars(spark, [0, 1], version=99))
    history.merge(1, create_daily_bars(spark, [0], "update_id", version=7))
    history.merge(2, create_daily_bars(spark, [0, 1], "update_id", version=6))
    assert collect_column(history.bars.read(), "update_id") == [7, 6]


def test_refresh_reads_only_partitions_within_window_frames(spark, tmp_path):
    history = PriceHistory(spark, f"{tmp_path}/history")
    history.load(create_daily_bars(spark, range(700)))
    feature_store = FeatureStore(spark, f"{tmp_path}/features", history)
    feature_store.build()
    with unreadable(
        tmp_path.glob("history/bars/*/part=*"),
        unless=range(FIRST_MONTH + 15, FIRST_MONTH + 24),
    ):
        for batch_id in (1, 2):
            history.merge(
                batch_id,
                create_daily_bars(
                    spark,
                    [690 - batch_id, 699 + batch_id],
                    "update_id",
                    version=batch_id,
                ),
            )
        with pytest.raises(ValueError, match="follows 1"):
            feature_store.refresh(2)
        feature_store.refresh(1)
        feature_store.refresh(2)
    assert_rows(
        feature_store.table.read(),
        feature_table(history.bars.read(), spec=STORED_SERIES),
    )
    assert feature_store.table.written_by(2).count() < 20


def test_historical_corrections_skip_unaffected_partitions(spark, tmp_path):
    history = PriceHistory(spark, f"{tmp_path}/history")
    history.load(create_daily_bars(spark, [n for n in range(1300) if n != 30]))
    feature_store = FeatureStore(spark, f"{tmp_path}/features", history)
    feature_store.build()
    # Merge a late-arriving bar that shifts the warm-up period, and a correction to a bar two years later.
    affected_months = [
        *range(FIRST_MONTH, FIRST_MONTH + 10),
        *range(FIRST_MONTH + 18, FIRST_MONTH + 35),
    ]
    with unreadable(tmp_path.glob("history/bars/*/part=*"), unless=affected_months):
        history.merge(1, create_daily_bars(spark, [30, 800], "update_id", version=1))
        feature_store.refresh(1)
    assert_rows(
        feature_store.table.read(),
        feature_table(history.bars.read(), spec=STORED_SERIES),
    )
    assert feature_store.table.written_by(1).count() < 260


@pytest.mark.parametrize(
    ("query", "outputs"),
    [
        (training.fit_bold_driver, []),
        (training.fit_max_likelihood, ["best-model"]),
        (training.model_comparison, ["model_comparison"]),
        (training.per_symbol_models, ["per_symbol_models", "symbol-models"]),
    ],
)
def test_training_cleans_up_intermediate_tables(
    spark, awkward_dir, tmp_path, monkeypatch, query, outputs
):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path))
    assert query(spark, awkward_dir).count() > 0
    assert (
        sorted(path.name.rpartition("-")[0] for path in tmp_path.glob("*/*/*"))
        == outputs
    )


def test_shared_folder_without_scheme_resolves_to_default_file_system(spark, tmp_path):
    session = create_stub_session("yarn", f"{tmp_path}/shared")
    session._jvm, session._jsc = spark._jvm, spark._jsc
    assert shared_folder(session) == f"file:{tmp_path}/shared"


def test_commits_are_idempotent_and_atomic(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.write_changes(0, create_changes_df(spark, a=1))
    table.write_changes(0, create_changes_df(spark, a=2))
    table.write_changes(1, create_changes_df(spark, b=3))
    incomplete_commit_dir = max(tmp_path.iterdir())
    (incomplete_commit_dir / "_SUCCESS").unlink()
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    assert dict(table.read().collect()) == {"a": 1}

    table.write_changes(1, create_changes_df(spark, c=4))
    assert dict(table.read().collect()) == {"a": 1, "c": 4}
    assert table.unused_folders() == [str(incomplete_commit_dir)]


def test_rejects_out_of_order_commits_and_versioned_table_deletes(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", SCHEMA, ["k"])
    table.write_changes(5, create_changes_df(spark, a=1))
    with pytest.raises(ValueError, match="too late"):
        table.write_changes(3, create_changes_df(spark, a=2))
    with pytest.raises(ValueError, match="no deletes"):
        KeyedTable(spark, f"{tmp_path}/u", SCHEMA, ["k"], version="v").write_changes(
            0, create_changes_df(spark, a=None)
        )


def test_history_and_features_apply_multiple_batches_idempotently(
    spark, awkward_dir, tmp_path
):
    updates_df = read_table(spark, awkward_dir, "bar_updates")
    history = PriceHistory(spark, f"{tmp_path}/history")
    history.load(read_table(spark, awkward_dir, "price_bars"))
    feature_store = FeatureStore(spark, f"{tmp_path}/features", history)
    feature_store.build()

    batches = {
        1: updates_df.where("day(bar_time) % 2 = 0"),
        2: updates_df.where("day(bar_time) % 2 IS DISTINCT FROM 0"),
    }
    for batch_id in (1, 2, 2):
        history.merge(batch_id, batches[batch_id])
        feature_store.refresh(batch_id)

    assert_matches_sql(
        history.bars.read().drop("update_id"), bars_sql.MERGED_HISTORY, awkward_dir
    )
    assert_matches_sql(
        feature_store.table.read(), datasets_sql.REFRESHED_FEATURES, awkward_dir
    )
    assert_rows(
        history.set_aside.read(), updates_df.where("bar_time IS NULL").distinct()
    )
    assert (
        feature_store.table.written_by(2).join(updates_df, "symbol", "anti").isEmpty()
    )
