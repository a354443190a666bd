"""Exact percentiles as aggregate expressions.

``percentile`` is a partial aggregate: each task keeps a map from distinct
value to its count and the maps are merged per group, so repeated values are
held once and the computation fits in the same aggregation as the other
measures, with no second pass over the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(col: str | Column, fraction: float) -> Column:
    """The interpolated percentile: position (n - 1) * fraction of the sorted non-NULL values.

    The median of an even count is therefore the mean of the two middle values.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.lit(float(fraction)))


def exact_percentiles(col: str | Column, fractions) -> Column:
    """Several interpolated percentiles of one column, as an array in the given order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.array(*[F.lit(float(q)) for q in fractions]))


def median(col: str | Column) -> Column:
    return exact_percentile(col, 0.5)


def value_above_share(df: DataFrame, value: str, share: float, bins: int = 1000) -> float | None:
    """The value at 0-based rank floor(n * share) of the sorted non-NULL values; None without any.

    The values are counted in equal ranges, then those of the range that holds
    the rank in narrower ones, until a single value is left. So the result is
    exact, though only counts of about `bins` ranges are ever collected.
    """
    v = F.col(value)
    n, low, high = df.agg(F.count(v), F.min(v), F.max(v)).first()
    rank = min(int(n * share), n - 1)
    while n and low < high:
        within = F.floor((v - low) / (high - low) * bins)
        counted = df.where(v.between(low, high)).groupBy(within).agg(F.count(v), F.min(v), F.max(v)).collect()
        for _, count, low, high in sorted(counted):
            if rank < count:
                break
            rank -= count
    return low


def bracketed_quantiles(df: DataFrame, keys: Sequence[str], value: str, fractions: Mapping[str, float],
                        accuracy: int = 10000, margin: float = 0.0005,
                        extra: Sequence[Column] = ()) -> DataFrame:
    """Exact interpolated quantiles per group without holding a whole group in one task.

    1. One aggregation finds n and, from a quantile sketch with rank error at
       most n / accuracy, a value bracket [lo, hi] around each target rank.
       Further per-group aggregates over df (``extra``) are computed in the
       same pass and returned alongside.
    2. The rows are joined to their group's brackets (one row per group, so the
       planner broadcasts it when small and adaptive execution splits a skewed
       group otherwise). In one grouped pass, values below a bracket collapse to
       a single count and values inside are counted per distinct value: about
       2 * margin * n at most, however large the group, and far fewer when
       values repeat.
    3. A running count over each bracket finds the values at the two ranks
       around position (n - 1) * q, which are interpolated.

    Groups too small for the margin to cover the sketch's error (fewer than
    10 / (margin - 1 / accuracy) values) are bracketed whole, which is equally
    bounded. Returns one row per group with a column per fraction; NULL values
    are skipped by the quantiles.
    """
    if 1.0 / accuracy >= margin:
        raise ValueError("margin must exceed the sketch's rank error 1 / accuracy")
    small = int(10 / (margin - 1.0 / accuracy))
    names = list(fractions)
    qs = [float(fractions[n]) for n in names]
    keys = list(keys)
    v = F.col(value).cast("double")
    probes = [p for q in qs for p in (max(q - margin, 0.0), min(q + margin, 1.0))]
    stats = df.groupBy(*keys).agg(
        F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
        F.percentile_approx(v, probes, accuracy).alias("_br"), *extra)
    # A small group is ranked whole, once for all fractions (bracket index -1).
    whole = F.col("_n") < F.lit(small)
    brackets = F.array(*[F.struct(
        F.lit(i).alias("i"),
        (F.col("_min") if q - margin <= 0.0 else F.col("_br")[2 * i]).alias("lo"),
        (F.col("_max") if q + margin >= 1.0 else F.col("_br")[2 * i + 1]).alias("hi"))
        for i, q in enumerate(qs)])
    bounds = stats.where(F.col("_n") > 0).select(*keys, "_n", whole.alias("_whole"), brackets.alias("_b"))
    rows = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    # Per bracket: below it -> (inside=False, NULL value); inside -> (True, value); above -> dropped.
    per_bracket = F.transform("_b", lambda b: F.struct(
        b["i"].alias("i"), (F.col("_v") >= b["lo"]).alias("inside"),
        F.when(F.col("_v") >= b["lo"], F.col("_v")).alias("v"), (F.col("_v") > b["hi"]).alias("above")))
    shared = F.array(F.struct(F.lit(-1).alias("i"), F.lit(True).alias("inside"), F.col("_v").alias("v"),
                              F.lit(False).alias("above")))
    tagged = (rows.join(bounds, keys, "inner")
              .select(*keys, "_n", F.explode(F.when(F.col("_whole"), shared).otherwise(per_bracket))
                      .alias("_mark"))
              .where(~F.col("_mark.above")))
    counted = (tagged.groupBy(*keys, "_n", F.col("_mark.i").alias("_i"),
                              F.col("_mark.inside").alias("_in"), F.col("_mark.v").alias("_val"))
               .agg(F.count(F.lit(1)).alias("_c")))
    w = (Window.partitionBy(*keys, "_i").orderBy("_in", "_val")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counted.withColumn("_end", F.sum("_c").over(w)).where(F.col("_in"))
    aggs = []
    for i, (name, q) in enumerate(zip(names, qs)):
        pos = (F.col("_n") - 1).cast("double") * F.lit(q)
        mine = (F.col("_i") == i) | (F.col("_i") == -1)
        # The value at 0-based rank r is the first distinct value whose running count passes r.
        a = F.min(F.when(mine & (F.col("_end") > F.floor(pos)), F.col("_val")))
        z = F.min(F.when(mine & (F.col("_end") > F.ceil(pos)), F.col("_val")))
        frac = F.first(pos - F.floor(pos))
        aggs.append((a + frac * (z - a)).alias(name))
    quantiles = ranked.groupBy(*keys).agg(*aggs)
    extra_names = [c for c in stats.columns if c not in (*keys, "_n", "_min", "_max", "_br")]
    return stats.select(*keys, *extra_names).join(quantiles, keys, "left")
