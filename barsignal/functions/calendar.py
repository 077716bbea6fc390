"""Calendar expressions for market-local timestamps, independent of the session time zone."""


def day_of(timestamp: str) -> str:
    """Return the calendar day as a date."""
    return f"date({timestamp})"


def month_of(timestamp: str) -> str:
    """Return the first day of the calendar month."""
    return f"trunc({day_of(timestamp)}, 'month')"


def month_index(timestamp: str) -> str:
    """Return an integer month index that is consecutive across years."""
    return f"(12 * {year_of(timestamp)} + month({day_of(timestamp)}) - 1)"


def year_of(timestamp: str) -> str:
    """Return the calendar year as an integer."""
    return f"year({day_of(timestamp)})"
