"""Sliding windows by panes: count once per slide-sized pane, then combine pane totals.

A 15-minute window sliding by 10 s puts every row in 90 windows. Rows are counted into
10 s panes first; window sums are then derived from pane totals, never from rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicpulse.operators.ranking import top_k

WINDOW_SECONDS = 15 * 60
SLIDE_SECONDS = 10
# Spans by which panes grow into windows; each is a multiple of the one before.
SPAN_SECONDS = (50, 150, 450, WINDOW_SECONDS)


def pane_start(ts: Column, slide_seconds: int = SLIDE_SECONDS) -> Column:
    """Start of the slide-sized pane holding ``ts`` (epoch-aligned)."""
    return F.window(ts, f"{slide_seconds} seconds").start


def panes_to_windows(panes: DataFrame, pane_col: str = "pane", window_seconds: int = WINDOW_SECONDS,
                     slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Replace ``pane`` by ``window_start``, one row per window containing the pane."""
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a whole number of slides")
    n = window_seconds // slide_seconds
    other = [c for c in panes.columns if c != pane_col]
    offsets = F.sequence(F.lit(0), F.lit(n - 1))
    return panes.select(
        F.explode(F.transform(offsets, lambda j: F.timestamp_seconds(
            F.unix_seconds(F.col(pane_col)) - j * slide_seconds))).alias("window_start"), *other)


def sliding_top_k(panes: DataFrame, by: list[str], order: list[Column], k_max: int, k: Column | None = None) -> DataFrame:
    """The rows ranked 1..k of each (window_start, ``by``) over every sliding window that holds a row.

    The first rows of a window are among those of the shorter spans that make it up. So panes are joined
    into spans, and these into longer ones, each cut to its first rows before it is copied again: a
    row is copied a few times at a step, not once for each of the 90 windows that hold it.
    """
    tops, start, seconds = panes, "pane", SLIDE_SECONDS
    for span in SPAN_SECONDS:
        spans = panes_to_windows(tops.drop("rank"), start, span, seconds)
        tops, start, seconds = top_k(spans, ["window_start", *by], order, k_max, k), "window_start", span
    return tops


def sliding_sums(panes: DataFrame, keys: list[str], value: str, window_seconds: int = WINDOW_SECONDS,
                 slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Sum of ``value`` per (window_start, keys) over every sliding window with a non-zero sum.

    Each pane total becomes two events: +value at the first window start that holds the
    pane and -value just past the last one. A running sum of events per key, in time order,
    is the window sum, constant between consecutive events; each interval with a positive
    sum is expanded into its window starts. The data is shuffled once, by key; a key's
    events are bounded by the number of panes in the time range, however large the data.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a whole number of slides")
    lead_in = window_seconds - slide_seconds
    p = F.unix_seconds(F.col("pane"))
    events = panes.select(*keys, (p - lead_in).alias("t"), F.col(value).alias("d")).unionByName(
        panes.select(*keys, (p + slide_seconds).alias("t"), (-F.col(value)).alias("d")))
    w = Window.partitionBy(*keys).orderBy("t")
    stepped = events.select(*keys, "t",
                            F.sum("d").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("total"),
                            F.lead("t").over(w).alias("next_t"))
    spans = stepped.where((F.col("total") > 0) & (F.col("next_t") > F.col("t")))
    return spans.select(F.explode(F.sequence("t", F.col("next_t") - slide_seconds, F.lit(slide_seconds))).alias("s"),
                        *keys, F.col("total").alias(value)) \
        .select(F.timestamp_seconds("s").alias("window_start"), *keys, value)


def as_of_range(ts: Column, as_of: str, window_seconds: int = WINDOW_SECONDS) -> Column:
    """``ts`` in [as_of - window, as_of), with ``as_of`` an ISO-8601 instant."""
    end = F.lit(as_of).cast("timestamp")
    return (ts >= end - F.expr(f"INTERVAL {window_seconds} SECONDS")) & (ts < end)
