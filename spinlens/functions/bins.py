"""Ordered, right-closed bins: a value v lands in (lo, hi] of the first edge pair that holds it.

Values outside all edges, and NULLs, get no bin. Each bin carries its position
so reports sort in bin order rather than by label text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self):
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("need one more edge than labels")
        if list(self.edges) != sorted(self.edges):
            raise ValueError("edges must ascend")

    def _chain(self, col: str | Column, values) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        expr = None
        for lo, hi, value in zip(self.edges[:-1], self.edges[1:], values):
            cond = (c > F.lit(lo)) & (c <= F.lit(hi))
            expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
        return expr

    def label(self, col: str | Column) -> Column:
        """The bin label of col, or NULL."""
        return self._chain(col, self.labels)

    def order(self, col: str | Column) -> Column:
        """The 0-based bin position of col, or NULL."""
        return self._chain(col, range(len(self.labels))).cast("int")

    def order_of_label(self, label_col: str | Column) -> Column:
        """The 0-based position of a label already assigned."""
        c = F.col(label_col) if isinstance(label_col, str) else label_col
        expr = None
        for i, lab in enumerate(self.labels):
            expr = F.when(c == F.lit(lab), F.lit(i)) if expr is None else expr.when(c == F.lit(lab), F.lit(i))
        return expr.cast("int")


# Lifetime play days per player (天 means "days").
PLAY_DAY_BINS = Bins((0, 1, 3, 7, 14, 9999), ("1天", "2-3天", "4-7天", "8-14天", "15天+"))

# Spins, lifetime or on one day.
SPIN_BINS = Bins((0, 100, 500, 2000, 10000, 99999999),
                 ("1-100", "101-500", "501-2000", "2001-10000", "10000+"))

# The study grid uses lower top edges for play days and spins.
STUDY_PLAY_DAY_BINS = Bins((0, 1, 3, 7, 14, 999), PLAY_DAY_BINS.labels)
STUDY_SPIN_BINS = Bins((0, 100, 500, 2000, 10000, 9999999), SPIN_BINS.labels)

# Return to player on one day, as a ratio of won over bet.
RTP_BINS = Bins((-0.001, 0.5, 0.8, 0.9, 0.95, 1.0, 1.1, 1.25, 9999),
                ("<50%", "50-80%", "80-90%", "90-95%", "95-100%", "100-110%", "110-125%", ">125%"))

# Days a returning player had been away.
GAP_BINS = Bins((6, 13, 20, 30, 60, 9999), ("7-13天", "14-20天", "21-30天", "31-60天", "60天+"))
