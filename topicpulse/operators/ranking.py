"""Top-k per group and checked broadcasts.

Ranking uses ``row_number`` over a window with a total order (ties broken by name and
id), filtered first by a literal k. Spark then plans a ``WindowGroupLimit`` on both sides
of the shuffle, so each task keeps only k rows per group before anything moves, and a
hot group never sorts its full membership in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: list[str], order: list[Column], k_max: int, k: Column | None = None,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each ``by`` group; ``k`` may vary per row up to ``k_max``."""
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k_max))
    if k is not None:
        ranked = ranked.where(F.col(rank) <= k)
    return ranked


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_values(df: DataFrame, column: str, max_rows: int) -> list | None:
    """The values of one column if there are at most ``max_rows`` of them, else None."""
    rows = df.select(column).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return [r[0] for r in rows]
