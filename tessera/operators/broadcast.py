"""Broadcasting only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension is joined with a shuffle instead of being broadcast.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged so
    that the join falls back to a shuffle (sort-merge or shuffled hash) join. The check
    runs one counting job over the (small) side; the big side is never counted."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_with_strategy(left: DataFrame, right: DataFrame, on, how: str = "left", strategy: str = "auto",
                       max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Joins with a chosen physical strategy: ``broadcast`` ships ``right`` to every task
    when its size check passes, ``merge`` asks for a sort-merge join (both sides shuffled
    and sorted on the keys), ``auto`` leaves the choice to the optimizer and adaptive
    execution."""
    if strategy == "broadcast":
        right = bounded_broadcast(right, max_rows)
    elif strategy == "merge":
        right = right.hint("merge")
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    return left.join(right, on, how)
