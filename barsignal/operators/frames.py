"""Rolling sums and counts whose cost is nearly independent of the window frame length.

Spark recomputes a sliding frame for every row, so a 200-row frame costs 200 additions. Here only
short frames are summed directly. Longer frames are split into tiles that reuse partial sums from
earlier rows: 200 rows are four sums of 50, and 50 rows are five sums of 10. Unlike differencing
cumulative sums, this never subtracts, so an outlier causes no rounding error after it leaves the frame,
and a frame of zeros sums to exactly zero. Counts are exact integers, so they do use cumulative totals.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from barsignal.functions.sql import with_columns, quoted

_MAX_UNTILED_FRAME_ROWS = 16
_MIN_TILE_ROWS = 10
_TILE_GROWTH_FACTOR = 5


def add_rolling_totals(
    df: DataFrame,
    window: str,
    lengths: Iterable[int],
    sums: Mapping[str, str],
    counts: Mapping[str, str],
) -> DataFrame:
    """Add rolling sums and counts for each trailing frame length; see ``total_column`` for the column names.

    ``sums`` maps names to expressions to sum, with nulls treated as 0, and ``counts`` maps names to
    predicates to count. Frames are shorter at the start of a partition. Temporary columns are added too.
    """
    lengths = set(lengths)
    if min(lengths) < 1:
        raise ValueError(f"a frame needs at least one row, not {min(lengths)}")

    # One Spark window pass per layer. Each layer depends only on earlier layers.
    first_layer, *later_layers = _build_sum_layers(sums, lengths, window)
    last_layer = later_layers.pop() if later_layers else {}
    for name, condition in counts.items():
        running_count = quoted(f"_{name}_so_far")
        first_layer[f"_{name}_so_far"] = (
            f"count_if({condition}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        )
        last_layer |= {
            _total_name(
                name, n
            ): f"{running_count} - lag({running_count}, {n}, 0L) OVER ({window})"
            for n in sorted(lengths)
        }

    input_layer = {
        _total_name(name, 0): f"coalesce(double({expr}), 0D)"
        for name, expr in sums.items()
    }
    for layer in (input_layer, first_layer, *later_layers, last_layer):
        df = with_columns(df, layer)
    return df


def total_column(name: str, length: int) -> str:
    """Return the quoted column name of a rolling sum or count for the given frame length."""
    return quoted(_total_name(name, length))


def _total_name(name: str, length: int) -> str:
    """Return the unquoted column name of a total. Length 0 denotes the per-row input value."""
    return f"_{name}_{length}"


def _build_sum_layers(
    names: Collection[str], lengths: set[int], window: str
) -> list[dict[str, str]]:
    if max(lengths) <= _MAX_UNTILED_FRAME_ROWS:
        return [
            {
                _total_name(name, n): _window_sum_expr(name, n, window)
                for name in names
                for n in sorted(lengths)
            }
        ]

    tile_size = _MIN_TILE_ROWS
    while tile_size * _TILE_GROWTH_FACTOR < max(lengths):
        tile_size *= _TILE_GROWTH_FACTOR
    tiled_lengths = {n for n in lengths if n > max(tile_size, _MAX_UNTILED_FRAME_ROWS)}
    remainders = {n % tile_size for n in tiled_lengths} - {0}
    layer = {
        _total_name(name, n): _tiled_sum_expr(name, n, tile_size, window)
        for name in names
        for n in sorted(tiled_lengths)
    }
    return [
        *_build_sum_layers(
            names, (lengths - tiled_lengths) | remainders | {tile_size}, window
        ),
        layer,
    ]


def _window_sum_expr(name: str, length: int, window: str) -> str:
    return f"sum({total_column(name, 0)}) OVER ({window} ROWS {length - 1} PRECEDING)"


def _tiled_sum_expr(name: str, length: int, tile_size: int, window: str) -> str:
    lagged_sums = [
        f"lag({total_column(name, min(tile_size, length - offset))}, {offset}, 0D) OVER ({window})"
        for offset in range(tile_size, length, tile_size)
    ]
    return " + ".join([total_column(name, tile_size), *lagged_sums])
