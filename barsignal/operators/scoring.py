"""Score rows with logistic regression models: probabilities, buy/sell predictions, losses and gradients."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barsignal.functions.logistic import (
    predict_label,
    safe_log_odds,
    log_loss,
    log_odds,
    sigmoid,
)
from barsignal.functions.numeric import is_finite
from barsignal.functions.sql import (
    column_list,
    with_columns,
    literal,
    project,
    quoted,
    aggregate_by,
)
from barsignal.operators.examples import FEATURES, N_FEATURES, numbered_columns

DEFAULT_THRESHOLD = 0.5

#: Maximum number of saved models to inline as literals in the query plan. Above this, a shuffle join is used.
MAX_INLINE_MODELS = 256

_SHARDS_PER_PARTITION = 16


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model that predicts buy when the probability is strictly above ``threshold``."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float = 0.0
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def untrained(cls, features: Sequence[str] = FEATURES) -> "LogisticModel":
        """Create a model with all-zero coefficients, which predicts a probability of 0.5 for every row."""
        return cls(tuple(features), (0.0,) * len(features))

    @classmethod
    def from_coefficients(
        cls, features: Sequence[str], coefficients: Iterable[float]
    ) -> "LogisticModel":
        """Create a model from its coefficients: the weights followed by the bias."""
        *weights, bias = map(float, coefficients)
        return cls(tuple(features), tuple(weights), bias)

    @property
    def log_odds(self) -> str:
        """SQL expression for the model's log odds over its feature columns."""
        return log_odds(
            map(literal, self.weights), map(quoted, self.features), literal(self.bias)
        )


def predict(rows: DataFrame, model: LogisticModel) -> DataFrame:
    """Add ``log_odds``, ``probability`` and ``prediction``."""
    return _with_predictions(
        with_columns(rows, {"log_odds": model.log_odds}), literal(model.threshold)
    )


def predict_with_models(
    rows: DataFrame, models: Mapping[str | int, LogisticModel], name: str = "model_name"
) -> DataFrame:
    """Score with a few models in one scan: one row per input row and model, with the model key in column ``name``."""
    stack_args = ", ".join(
        f"{literal(key)}, {model.log_odds}, {literal(float(model.threshold))}"
        for key, model in models.items()
    )
    scored_df = rows.selectExpr(
        "*",
        f"stack({len(models)}, {stack_args}) AS ({quoted(name)}, log_odds, threshold)",
    )
    return _with_predictions(scored_df, "threshold").drop("threshold")


def predict_with_row_model(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Score each row with the model stored in its w1, w2, ..., ``bias`` and optional ``threshold`` columns."""
    log_odds_expr = safe_log_odds(
        numbered_columns("w", len(features)),
        [quoted(name) for name in features],
        "bias",
    )
    threshold = (
        "threshold" if "threshold" in rows.columns else literal(DEFAULT_THRESHOLD)
    )
    return _with_predictions(with_columns(rows, {"log_odds": log_odds_expr}), threshold)


def find_invalid_models(
    saved_models: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return the saved models that fail validation, with the reason in ``problem``."""
    validation_df = project(
        saved_models,
        "model_id",
        "model_name",
        problem=_validation_error_expr(n_features),
    )
    return validation_df.where("problem IS NOT NULL")


def filter_valid_models(
    saved_models: DataFrame, n_features: int = N_FEATURES
) -> DataFrame:
    """Return the saved models with one finite weight per feature and a finite bias."""
    return saved_models.where(f"{_validation_error_expr(n_features)} IS NULL")


def predict_with_saved_models(
    rows: DataFrame, saved_models: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Score with every valid saved model: one row per input row and model, with ``model_id`` and w1, w2, ...

    A null or NaN threshold falls back to ``DEFAULT_THRESHOLD``.
    """
    weights = numbered_columns("w", len(features))
    default_threshold = literal(DEFAULT_THRESHOLD)
    models = project(
        filter_valid_models(saved_models, len(features)),
        "model_id",
        "bias",
        threshold=f"coalesce(nanvl(threshold, {default_threshold}), {default_threshold})",
        **{weight: f"get(weights, {i})" for i, weight in enumerate(weights)},
    )
    return predict_with_row_model(_cross_join_models(rows, models), features)


def compute_loss_gradient(
    examples: DataFrame,
    saved_models: DataFrame,
    features: Sequence[str] = FEATURES,
    pos_weight: float = 1.0,
    neg_weight: float = 1.0,
    l2: float = 0.0,
) -> DataFrame:
    """Compute each valid saved model's cost and gradient (``dw1``, ..., ``db``) over all examples.

    The cost is the mean log loss, with buys weighted by ``pos_weight`` and sells by ``neg_weight``,
    plus ``penalty = l2 * dot(w, w) / (2 * n_rows)``. The bias isn't regularised.
    """
    weights = numbered_columns("w", len(features))
    class_weight = f"if(buy_label = 1, {literal(pos_weight)}, {literal(neg_weight)})"
    scored_df = with_columns(
        predict_with_saved_models(examples, saved_models, features),
        {
            "loss": f"{class_weight} * {log_loss('log_odds', 'buy_label')}",
            "residual": f"{class_weight} * (probability - buy_label)",
        },
    )
    means_df = aggregate_by(
        scored_df,
        ["model_id"],
        {"n_rows": "count(*)", "loss": "avg(loss)", "db": "avg(residual)"}
        | {
            f"d{weight}": f"avg(residual * {quoted(feature)})"
            for weight, feature in zip(weights, features)
        }
        | {weight: f"first({weight})" for weight in weights},
    )
    l2_factor = f"{literal(l2)} / n_rows"
    # Skip the penalty when l2 is 0, or overflowing squared weights would make the cost NaN (0 * infinity).
    penalty = f"{l2_factor} / 2 * {log_odds(weights, weights, '0D')}" if l2 else "0D"
    return project(
        means_df,
        "model_id",
        "n_rows",
        penalty=penalty,
        cost=f"loss + {penalty}",
        **{f"d{weight}": f"d{weight} + {l2_factor} * {weight}" for weight in weights},
        db="db",
    )


def _validation_error_expr(n_features: int) -> str:
    return f"""CASE
        WHEN weights IS NULL THEN 'no weights'
        WHEN size(weights) <> {n_features} THEN 'wrong number of weights'
        WHEN NOT forall(weights, w -> {is_finite("w")}) THEN 'weight is not finite'
        WHEN NOT {is_finite("bias")} THEN 'bias is not finite'
    END"""


def _with_predictions(scored_df: DataFrame, threshold: str) -> DataFrame:
    scored_df = with_columns(scored_df, {"probability": sigmoid("log_odds")})
    return with_columns(
        scored_df, {"prediction": predict_label("probability", threshold)}
    )


def _cross_join_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Cross join rows with models, inlining a small set of models and otherwise using a salted sort-merge join."""
    collected_models = models.take(MAX_INLINE_MODELS + 1)
    if 0 < len(collected_models) <= MAX_INLINE_MODELS:
        structs = ", ".join(
            f"struct({', '.join(map(literal, model))})" for model in collected_models
        )
        return rows.selectExpr(
            "*", f"inline(array({structs})) AS ({column_list(models.columns)})"
        )

    n_shards = _SHARDS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows = with_columns(
        rows, {"_shard": f"pmod(hash({column_list(rows.columns)}), {n_shards})"}
    )
    replicated_models_df = with_columns(
        models, {"_shard": f"explode(sequence(0, {n_shards - 1}))"}
    )
    return rows.join(replicated_models_df.hint("merge"), "_shard").drop("_shard")
