"""Helpers for quoting SQL identifiers and literals and applying SQL expressions to DataFrames."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | float) -> str:
    """Format a value as a string, bigint or double literal that Spark parses losslessly."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, int):
        return f"{value}L"
    return f"double('{float(value)!r}')"


def all_not_null(names: Iterable[str]) -> str:
    """Return a predicate that is true when all the named columns are non-null."""
    return "(" + " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) + ")"


def columns(names: Iterable[str]) -> list[Column]:
    """Return a ``Column`` for each name, escaping any special characters."""
    return [F.expr(quoted(name)) for name in names]


def with_columns(
    df: DataFrame, exprs: Mapping[str, str], drop: Collection[str] = ()
) -> DataFrame:
    """Add or replace one column per expression and remove the columns listed in ``drop``."""
    if not exprs and not drop:
        return df
    if not drop and exprs.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *_alias_exprs(exprs))
    retained_cols = {name: quoted(name) for name in df.columns if name not in drop}
    return df.selectExpr(
        *(retained_cols | dict(zip(exprs, _alias_exprs(exprs), strict=True))).values()
    )


def project(df: DataFrame, /, *names: str, **exprs: str) -> DataFrame:
    """Select the named columns, followed by one column per expression."""
    return df.selectExpr(*map(quoted, names), *_alias_exprs(exprs))


def aggregate_by(
    df: DataFrame, group_cols: Sequence[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``group_cols`` and compute one aggregate per expression."""
    return df.groupBy(*columns(group_cols)).agg(*map(F.expr, _alias_exprs(exprs)))


def _alias_exprs(exprs: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
