"""Arithmetic expressions that return null instead of raising errors."""


def is_finite(value: str) -> str:
    """Return true for a finite number and false for null, NaN or +/-infinity."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"coalesce(abs({value}) < double('inf'), false)"


def finite_or_null(value: str) -> str:
    """Replace NaN and +/-infinity with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def difference(current: str, previous: str) -> str:
    """Compute ``current - previous`` as a double. Integer subtraction is exact unless it overflows."""
    return f"coalesce(double(try_subtract({current}, {previous})), double({current}) - double({previous}))"


def relative_change(current: str, previous: str) -> str:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is zero."""
    return f"try_divide({difference(current, previous)}, {previous})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the denominator is zero."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
