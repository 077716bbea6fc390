"""Row-level expressions for technical indicators."""


def positive_part(change: str) -> str:
    """Return the change if positive, otherwise 0. Nulls propagate."""
    return f"if({change} <= 0, 0D, {change})"


def negative_part(change: str) -> str:
    """Return the signed change if negative, otherwise 0. Nulls propagate."""
    return f"if({change} >= 0, 0D, {change})"


def relative_strength_index(gains: str, losses: str) -> str:
    """Compute the RSI from the total or mean magnitude of the gains and losses in a window frame.

    The RSI is undefined for a frame with no losses, so the result is null rather than 100.
    """
    return f"(100 - 100 / (1 + try_divide({gains}, {losses})))"


def direction(forward_return: str) -> str:
    """Label a positive return as 1 (buy) and a zero or negative return as 0 (sell). Nulls propagate."""
    return f"int({forward_return} > 0)"
