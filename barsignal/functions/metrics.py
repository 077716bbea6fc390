"""Confusion matrix counts and classification metrics."""

from barsignal.functions.numeric import ratio_or_zero

#: Precision, recall and F1 for the buy class, computed from columns ``tp``, ``fp`` and ``fn``.
BUY_METRICS = {
    "buy_precision": ratio_or_zero("tp", "tp + fp"),
    "buy_recall": ratio_or_zero("tp", "tp + fn"),
    "buy_f1": ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
}

#: The (prediction, label) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def confusion_conditions(
    prediction: str = "prediction", label: str = "buy_label"
) -> dict[str, str]:
    """Return a row predicate for each confusion matrix cell."""
    return {
        cell: f"({prediction} = {predicted} AND {label} = {actual})"
        for cell, (predicted, actual) in CONFUSION_CELLS.items()
    }


def confusion_count_exprs(
    prediction: str = "prediction", label: str = "buy_label", weight: str = "1"
) -> dict[str, str]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``, weighting each row by ``weight``."""
    return {
        cell: f"coalesce(sum(if({condition}, {weight}, 0)), 0)"
        for cell, condition in confusion_conditions(prediction, label).items()
    }
