"""Row-level expressions for logistic regression."""

from collections.abc import Iterable, Sequence

from barsignal.functions.sql import literal

# Scaling by a power of two is exact. Once scaled down, the product of any two doubles is finite.
_SHRINK = literal(2.0**-520)
_GROW = literal(2.0**520)


def log_odds(weights: Iterable[str], features: Iterable[str], bias: str) -> str:
    """Compute ``dot(weights, features) + bias``, unrolled so that it stays eligible for codegen."""
    terms = [
        f"{weight} * {feature}"
        for weight, feature in zip(weights, features, strict=True)
    ]
    return "(" + " + ".join([*terms, bias]) + ")"


def safe_log_odds(weights: Sequence[str], features: Sequence[str], bias: str) -> str:
    """Compute ``log_odds``, rescaling to avoid NaN when products overflow with opposite signs."""
    scaled_dot = log_odds(
        (f"({w} * {_SHRINK})" for w in weights),
        (f"({x} * {_SHRINK})" for x in features),
        "0D",
    )
    return f"nanvl({log_odds(weights, features, bias)}, {scaled_dot} * {_GROW} * {_GROW} + {bias})"


def sigmoid(z: str) -> str:
    """Convert log odds ``z`` to a probability."""
    return f"(1 / (1 + exp(-({z}))))"


def log_loss(z: str, label: str) -> str:
    """Compute ``ln(1 + exp(z)) - label * z`` in a form that is numerically stable when the sigmoid saturates."""
    return f"(greatest(if({label} = 1, -({z}), {z}), 0D) + log1p(exp(-abs({z}))))"


def predict_label(probability: str, threshold: str) -> str:
    """Return 1 (buy) if the probability is strictly above the threshold, otherwise 0 (sell)."""
    return f"int({probability} > {threshold})"
