"""Player segments: lifetime play days crossed with lifetime spins, and distributions.

All inputs are per-player totals, so every aggregate here reduces one row per
player to a handful of cells per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlens.functions import (PLAY_DAY_BINS, SPIN_BINS, STUDY_PLAY_DAY_BINS, STUDY_SPIN_BINS,
                                Bins, bracketed_quantiles, pct, ratio, round_half_up)

MEASURES = ("play_days", "total_spins", "total_bet")
PERCENTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p95": 0.95,
               "p99": 0.99}
TOTAL = "Total"


def _cells(totals: DataFrame, day_bins: Bins, spin_bins: Bins) -> DataFrame:
    """Players and bets per pair of bins; a value outside all bins has a NULL bin.

    Everything else is computed from these few rows per game.
    """
    return (totals.groupBy("game_id", day_bins.label("play_days").alias("day_seg"), spin_bins.label("total_spins").alias("spin_seg"))
            .agg(F.count(F.lit(1)).alias("player_count"), F.sum("total_bet").alias("total_bet")))


def segment_cross(totals: DataFrame, day_bins: Bins = PLAY_DAY_BINS,
                  spin_bins: Bins = SPIN_BINS) -> DataFrame:
    """Observed cells of play-day bin by spin bin: players, bet and their shares of the game."""
    game = Window.partitionBy("game_id")
    cells = (_cells(totals, day_bins, spin_bins)
             .withColumn("_players", F.sum("player_count").over(game)).withColumn("_bet", F.sum("total_bet").over(game)))
    return (cells.where(F.col("day_seg").isNotNull() & F.col("spin_seg").isNotNull())
            .select("game_id", "day_seg", "spin_seg", "player_count",
                    pct("player_count", "_players", 2).alias("player_pct"),
                    "total_bet",
                    pct("total_bet", "_bet", 2).alias("bet_pct"),
                    round_half_up(ratio("total_bet", "player_count"), 0).alias("avg_bet_per_player")))


def segment_margins(totals: DataFrame, day_bins: Bins = STUDY_PLAY_DAY_BINS,
                    spin_bins: Bins = STUDY_SPIN_BINS) -> DataFrame:
    """The full grid with row, column and grand totals, zero-filled, 36 rows per game.

    Players without both bins are left out of cells and totals but stay in the
    denominators of the shares.
    """
    # A game has at most one cell for each pair of bins, so its cells fit in one array.
    games = (_cells(totals, day_bins, spin_bins).groupBy("game_id")
             .agg(F.sum("player_count").alias("_players"), F.sum("total_bet").alias("_bet"),
                  F.collect_list(F.when(F.col("day_seg").isNotNull() & F.col("spin_seg").isNotNull(),
                                        F.struct("day_seg", "spin_seg", "player_count", "total_bet"))).alias("_cells")))
    grid = F.array(*[F.struct(F.lit(d).alias("day_seg"), F.lit(s).alias("spin_seg"))
                     for d in (*day_bins.labels, TOTAL) for s in (*spin_bins.labels, TOTAL)])
    frame = games.withColumn("g", F.explode(grid)).select("game_id", "_players", "_bet", "_cells", "g.day_seg", "g.spin_seg")
    own = F.filter("_cells", lambda c: F.col("day_seg").isin(TOTAL, c["day_seg"]) & F.col("spin_seg").isin(TOTAL, c["spin_seg"]))
    count = F.aggregate(own, F.lit(0).cast("bigint"), lambda n, c: n + c["player_count"])
    bet = F.aggregate(own, F.lit(0.0), lambda x, c: x + F.coalesce(c["total_bet"], F.lit(0.0)))
    is_cell = (F.col("day_seg") != TOTAL) & (F.col("spin_seg") != TOTAL)
    return (frame.withColumn("player_count", count).withColumn("total_bet", bet)
            .select("game_id", "day_seg", "spin_seg", "player_count", "total_bet",
                    pct("player_count", "_players", 2).alias("player_pct"), pct("total_bet", "_bet", 2).alias("bet_pct"),
                    F.when(is_cell & (F.col("player_count") > 0), round_half_up(ratio("total_bet", "player_count"), 0))
                    .alias("avg_bet_per_player")))


def key_segments(margins: DataFrame, min_bet_pct: float = 1.0,
                 day_bins: Bins = STUDY_PLAY_DAY_BINS, spin_bins: Bins = STUDY_SPIN_BINS) -> DataFrame:
    """Non-total cells whose rounded bet share is above min_bet_pct, in bin order."""
    cells = margins.where((F.col("day_seg") != TOTAL) & (F.col("spin_seg") != TOTAL)
                          & (F.col("bet_pct") > F.lit(float(min_bet_pct))))
    return (cells.orderBy("game_id", day_bins.order_of_label("day_seg"),
                          spin_bins.order_of_label("spin_seg"))
            .select("game_id", "day_seg", "spin_seg", "player_count", "player_pct", "bet_pct"))


def _measures_long(totals: DataFrame) -> DataFrame:
    """(game_id, measure, value) for the three lifetime measures."""
    return totals.select(
        "game_id",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                            for m in MEASURES])).alias("m")
    ).select("game_id", "m.measure", "m.value")


def spin_distribution(totals: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact percentiles per game and measure."""
    long = _measures_long(totals)
    keys = ["game_id", "measure"]
    stats = bracketed_quantiles(long, keys, "value", PERCENTILES, extra=[
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count(F.lit(1)).alias("players"),
        F.sum(F.when(F.col("measure") == "total_bet", F.col("value"))).alias("_bet")])
    # players and the game's total bet are per game: every measure has one row per player.
    w = Window.partitionBy("game_id")
    return (stats.select(*keys, "n", "mean", "stddev", "min", "max", *PERCENTILES,
                    "players", F.max("_bet").over(w).alias("game_total_bet")))


def approx_spin_percentiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per game and measure; rank error at most n / accuracy."""
    long = _measures_long(totals)
    qs = list(PERCENTILES.values())
    agg = (long.groupBy("game_id", "measure")
           .agg(F.count("value").alias("n"),
                F.percentile_approx("value", qs, accuracy).alias("_p")))
    return agg.select("game_id", "measure", "n",
                      *[F.col("_p")[i].alias(name) for i, name in enumerate(PERCENTILES)])


def value_counts(columns: list[tuple[str, DataFrame, str, int | None]]) -> DataFrame:
    """Row counts per value of several columns, per game; the first N values in ascending order.

    columns: (measure name, frame, column, N or None for all). NULL is one value
    placed after all others.
    """
    parts = []
    for measure, df, col, limit in columns:
        counts = (df.groupBy("game_id", F.col(col).cast("bigint").alias("value"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("measure", F.lit(measure)))
        if limit is not None:
            w = Window.partitionBy("game_id").orderBy(F.col("value").asc_nulls_last())
            counts = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit)
        parts.append(counts.select("game_id", "measure", "value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
