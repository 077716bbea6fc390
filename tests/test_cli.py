"""End-to-end tests that run the CLI commands in sequence, as a user would."""

import math

import pytest

from barsignal.cli import main
from barsignal.jobs.downloads import to_price_bars
from barsignal.operators.features import FeatureRecipe, train_test_rows
from barsignal.training.epochs import DescentSettings
from tests.awkward_tables import HEADER
from tests.brute_force import (
    arrays_of,
    confusion_counts,
    run_gradient_descent,
    min_log_loss,
)
from tests.support import assert_rows, day


def write_download(download_dir, symbol, n_days):
    """Write a price CSV that follows a slow sine wave plus a zigzag, so that its direction is learnable."""
    prices = [
        100 + 20 * math.sin(i / 12) + 1.5 * (i % 5 == 0) + 2 * (i % 5 == 2)
        for i in range(n_days)
    ]
    lines = [
        f"{day(i):%Y-%m-%d},{p},{p},{p},{p},{p},{1000 + i % 7 * 100}"
        for i, p in enumerate(prices)
    ]
    (download_dir / f"{symbol}.csv").write_text("\n".join([HEADER, *lines]))


def test_train_curves_and_signals_commands_end_to_end(spark, tmp_path, capsys):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    for symbol, n_days in {"LONG": 705, "MID": 305, "NEW": 50}.items():
        write_download(download_dir, symbol, n_days)

    main(["train", str(download_dir), f"{tmp_path}/run", "--epochs", "30"])
    assert "max_likelihood" in capsys.readouterr().out
    report = spark.read.parquet(f"{tmp_path}/run/report")
    split_sizes = report.select("model_name", "n_train", "n_test")
    assert_rows(split_sizes, [("bold_driver", 478, 122), ("max_likelihood", 478, 122)])
    split_df = train_test_rows(
        to_price_bars(spark.read.parquet(f"{tmp_path}/run/lines/kind=good"))
    )
    min_loss = min_log_loss(
        *arrays_of(split_df.where("split_name = 'train'").toArrow())
    )
    assert report.where(
        "model_name = 'max_likelihood'"
    ).first().train_loss == pytest.approx(min_loss, abs=1e-8)

    main(["curves", f"{tmp_path}/run/logs", f"{tmp_path}/curves"])
    history = spark.read.parquet(f"{tmp_path}/run/history").where("epoch > 0")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/curves").select("epoch", "cost"),
        history.select("epoch", "cost"),
    )
    assert history.count() == 29

    main(
        [
            "signals",
            str(download_dir),
            f"{tmp_path}/today",
            "--models",
            f"{tmp_path}/run/models",
        ]
    )
    signals = spark.read.parquet(f"{tmp_path}/today/signals")
    assert_rows(
        signals.select("model_id", "symbol"),
        [(m, s) for m in (1, 2) for s in ("LONG", "MID")],
    )


def test_training_options_are_applied_to_models(spark, tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    write_download(download_dir, "ONLY", 305)
    options = "--features adj_close_pct5 rsi14_volume ma30_volume --fixed-rate --rate 0.3 --epochs 7 --l2 2 --init 0.1"
    main(
        [
            "train",
            str(download_dir),
            f"{tmp_path}/run",
            *options.split(),
            "--sell-weight",
            "3",
            "--threshold",
            "0",
        ]
    )

    config = FeatureRecipe(
        features=("adj_close_pct5", "rsi14_volume", "ma30_volume"),
        volume_indicators=True,
    )
    split_df = train_test_rows(
        to_price_bars(spark.read.parquet(f"{tmp_path}/run/lines/kind=good")), config
    )
    x, y = arrays_of(split_df.where("split_name = 'train'").toArrow(), config.inputs)
    expected = run_gradient_descent(
        x, y, DescentSettings.fixed_rate(7, 0.3, l2=2, init=0.1), row_weights=3 - 2 * y
    )
    model = (
        spark.read.parquet(f"{tmp_path}/run/models")
        .where("model_name = 'bold_driver'")
        .first()
    )
    assert [*model.weights, model.bias, model.threshold] == pytest.approx(
        [*expected.point, 0]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/run/report").select("fn", "tn"),
        [(0, 0), (0, 0)],
    )

    main(
        [
            "signals",
            str(download_dir),
            f"{tmp_path}/today",
            "--models",
            f"{tmp_path}/run/models",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/today/signals").select(
            "model_id", "prediction"
        ),
        [(1, 1), (2, 1)],
    )


def test_lbfgs_model_is_evaluated_and_saved_with_default_models(spark, tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    write_download(download_dir, "ONLY", 705)
    main(["train", str(download_dir), f"{tmp_path}/run", "--epochs", "5", "--lbfgs"])

    report = {
        row.model_name: row
        for row in spark.read.parquet(f"{tmp_path}/run/report").collect()
    }
    max_likelihood, lbfgs, bold_driver = (
        report[name] for name in ("max_likelihood", "lbfgs", "bold_driver")
    )
    assert (
        max_likelihood.train_loss - 1e-9
        <= lbfgs.train_loss
        < bold_driver.train_loss - 0.1
    )
    split_df = train_test_rows(
        to_price_bars(spark.read.parquet(f"{tmp_path}/run/lines/kind=good"))
    )
    x, y = arrays_of(split_df.where("split_name = 'test'").toArrow())
    model = (
        spark.read.parquet(f"{tmp_path}/run/models")
        .where("model_name = 'lbfgs'")
        .first()
    )
    assert (lbfgs.tp, lbfgs.fp, lbfgs.fn, lbfgs.tn) == tuple(
        confusion_counts(x @ model.weights, y)
    )


def test_rejects_non_empty_output_directory(spark, tmp_path, capsys):
    (tmp_path / "earlier.txt").write_text("")
    with pytest.raises(SystemExit):
        main(["curves", "logs", str(tmp_path)])
    assert "already holds files" in capsys.readouterr().err


def test_query_command_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    main(["query", "precision_recall_f1", awkward_dir, "--out", f"{tmp_path}/scores"])
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 6
