"""Command-line interface for the main jobs. See ``python -m barsignal --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barsignal.folders import children, write_and_reload
from barsignal.jobs.curves import build_loss_curves
from barsignal.jobs.downloads import to_price_bars, load_csv_folder
from barsignal.jobs.models import report_from_csv
from barsignal.jobs.signals import generate_latest_signals
from barsignal.operators.features import DEFAULT_FEATURE_CONFIG, FeatureRecipe
from barsignal.operators.scoring import DEFAULT_THRESHOLD
from barsignal.plans import (
    bars,
    datasets,
    evaluation,
    indicators,
    logs,
    scoring,
    streams,
    training,
)
from barsignal.training.epochs import DescentSettings


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"barsignal {args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.out and children(spark, args.out):
        parser.error(f"{args.out} already holds files; choose a new folder")
    args.run(spark, args).show(truncate=False)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``barsignal.plans``, keyed by name."""
    return {
        name: function
        for module in (
            bars,
            indicators,
            datasets,
            scoring,
            training,
            evaluation,
            logs,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = DescentSettings(
        args.epochs, args.rate, args.l2, args.init, bold_driver=not args.fixed_rate
    )
    feature_config = _build_recipe(args.features)
    class_weights = (args.buy_weight, args.sell_weight)
    return report_from_csv(
        spark,
        args.csv_folder,
        args.out,
        feature_config,
        settings,
        class_weights,
        args.threshold,
        with_lbfgs=args.lbfgs,
    )


def _signals(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    models_df = spark.read.parquet(args.models)
    feature_config = _build_recipe(_get_model_features(models_df))
    bars_df = to_price_bars(
        load_csv_folder(spark, args.csv_folder, f"{args.out}/lines")
    )
    return generate_latest_signals(bars_df, models_df, args.out, feature_config)


def _curves(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return build_loss_curves(spark, args.log_folder, args.out)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result_df = get_builtin_queries()[args.name](spark, args.data_dir)
    return write_and_reload(result_df, args.out) if args.out else result_df


def _build_recipe(features: Sequence[str]) -> FeatureRecipe:
    needs_volume = not set(features) <= set(DEFAULT_FEATURE_CONFIG.all_features)
    return FeatureRecipe(features=tuple(features), volume_indicators=needs_volume)


def _get_model_features(models_df: DataFrame) -> Sequence[str]:
    """Return the feature names the models were trained on, or the defaults if none are recorded."""
    feature_sets = (
        models_df.select("feature_names").distinct().take(2)
        if "feature_names" in models_df.columns
        else []
    )
    if len(feature_sets) > 1:
        raise SystemExit(
            "the models were trained on different features; score them separately"
        )
    return (
        feature_sets and feature_sets[0].feature_names
    ) or DEFAULT_FEATURE_CONFIG.model_features


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barsignal", description="Buy and sell signals from price bars."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    out_help = "where to write; existing tables are never overwritten"
    csv_help = "downloads named SYMBOL.csv or SYMBOL_DATE.csv"

    defaults = DescentSettings()
    train = commands.add_parser(
        "train", help="fit and test both models on a folder of CSV files"
    )
    train.add_argument("csv_folder", help=csv_help)
    train.add_argument("out", help=out_help)
    train.add_argument(
        "--features",
        nargs="+",
        choices=FeatureRecipe(volume_indicators=True).all_features,
        default=DEFAULT_FEATURE_CONFIG.model_features,
        metavar="FEATURE",
        help="the model's inputs, in order, from: %(choices)s",
    )
    train.add_argument(
        "--epochs",
        type=int,
        default=defaults.max_epochs,
        help="at most (default: %(default)s)",
    )
    train.add_argument(
        "--rate",
        type=float,
        default=defaults.learning_rate,
        help="at first (default: %(default)s)",
    )
    train.add_argument(
        "--l2",
        type=float,
        default=defaults.l2,
        help="weight penalty (default: %(default)s)",
    )
    train.add_argument(
        "--init",
        type=float,
        default=defaults.init,
        help="start value (default: %(default)s)",
    )
    train.add_argument(
        "--fixed-rate", action="store_true", help="don't adapt the learning rate"
    )
    train.add_argument(
        "--buy-weight", type=float, default=1.0, help="factor on the loss of a buy"
    )
    train.add_argument(
        "--sell-weight", type=float, default=1.0, help="factor on the loss of a sell"
    )
    train.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="buy above this probability",
    )
    train.add_argument(
        "--lbfgs",
        action="store_true",
        help="also fit and test a model by Spark ML's L-BFGS solver",
    )
    train.set_defaults(run=_train)

    signals = commands.add_parser(
        "signals", help="score each symbol's newest bar with saved models"
    )
    signals.add_argument("csv_folder", help=csv_help)
    signals.add_argument("out", help=out_help)
    signals.add_argument(
        "--models", required=True, help="a table of saved models, such as train writes"
    )
    signals.set_defaults(run=_signals)

    curves = commands.add_parser(
        "curves", help="turn a folder of training logs into cost by epoch"
    )
    curves.add_argument("log_folder", help="one text file per run")
    curves.add_argument("out", help=out_help)
    curves.set_defaults(run=_curves)

    queries = get_builtin_queries()
    query = commands.add_parser(
        "query",
        help="run a ready-made query over a data folder",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}: {function.__doc__}" for name, function in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    query.add_argument("data_dir", help="a folder of Parquet tables")
    query.add_argument("--out", help=out_help)
    query.set_defaults(run=_query)
    return parser
