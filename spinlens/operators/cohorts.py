"""Cohort retention: the activity-cohort matrix and day-1 retention views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlens.functions import count_where, median, pct, ratio
from spinlens.operators.prepare import day_sequence, is_first_day, returned_next_day


def _day(value) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def cohort_matrix(cohort_rows: DataFrame, max_day: int = 30) -> DataFrame:
    """Distinct players per (game, cohort day, day index), over the day-0 count.

    cohort_size is the cell's own count. Cohort days without day-0 rows, empty
    cells and indexes above max_day have no row. The day-0 sizes are an
    aggregate with one row per cohort day, joined back by key.
    """
    if max_day < 0:
        raise ValueError("max_day must be at least 0")
    cells = (cohort_rows.where(F.col("day_index").between(0, max_day))
             .groupBy("game_id", "cohort_day", "day_index")
             .agg(F.countDistinct("player_id").alias("cohort_size")))
    day0 = cells.where(F.col("day_index") == 0).select(
        "game_id", "cohort_day", F.col("cohort_size").alias("_day0"))
    return (cells.join(day0, ["game_id", "cohort_day"], "inner")
            .select("game_id", "cohort_day", F.col("day_index").cast("int").alias("day_index"),
                    "cohort_size", ratio("cohort_size", "_day0").alias("retention_rate")))


def cohort_day1(cohort_rows: DataFrame, start, end) -> DataFrame:
    """Day-1 retention of each activity cohort with a day-0 row, cohort days in [start, end]."""
    rows = cohort_rows.where(F.col("cohort_day").between(_day(start), _day(end))
                             & F.col("day_index").isin(0, 1))
    cells = (rows.groupBy("game_id", "cohort_day")
             .agg(F.countDistinct(F.when(F.col("day_index") == 0, F.col("player_id"))).alias("cohort_size"),
                  F.countDistinct(F.when(F.col("day_index") == 1, F.col("player_id"))).alias("returned_day1")))
    return (cells.where(F.col("cohort_size") > 0)
            .select("game_id", "cohort_day", "cohort_size", "returned_day1",
                    pct("returned_day1", "cohort_size", 1).alias("day1_pct")))


def new_player_day1(days: DataFrame, start, end) -> DataFrame:
    """Day-1 retention of players by the day they were first seen in the wide extract.

    The first date is found over all history, before the range filter. Not
    censored: a first date on the game's last date counts as not returned.
    """
    seq = day_sequence(days)
    firsts = seq.where(F.col("prev_date").isNull()
                       & F.col("play_date").between(_day(start), _day(end)))
    return (firsts.groupBy("game_id", F.col("play_date").alias("first_date"))
            .agg(F.count(F.lit(1)).alias("new_players"),
                 count_where(returned_next_day()).alias("returned_day1"))
            .withColumn("day1_pct", pct("returned_day1", "new_players", 1)))


def day1_spread(records: DataFrame) -> DataFrame:
    """Pooled new-player day-1 rate per game and the spread of its rounded daily rates."""
    new = records.where(F.col("player_type") == "new")
    daily = (new.groupBy("game_id", "play_date")
             .agg(F.count(F.lit(1)).alias("_n"), count_where(F.col("label") == 1).alias("_r"))
             .withColumn("_rate", pct("_r", "_n", 1)))
    pooled = daily.groupBy("game_id").agg(
        F.sum("_n").alias("new_players"), F.sum("_r").alias("_ret"),
        F.count(F.lit(1)).alias("days"),
        F.min("_rate").alias("min_daily_pct"), F.max("_rate").alias("max_daily_pct"),
        median("_rate").alias("median_daily_pct"))
    return (pooled
            .select("game_id", F.col("new_players").cast("bigint").alias("new_players"),
                    pct("_ret", "new_players", 1).alias("pooled_day1_pct"),
                    "days", "min_daily_pct", "max_daily_pct", "median_daily_pct"))


def active_day1(wide_days: DataFrame, cohort_days: DataFrame) -> DataFrame:
    """Next-day retention of all players active on each day, per source, in one pass.

    Not censored: on a game's last date returned is 0.
    """
    def per_day(days: DataFrame, source: str) -> DataFrame:
        seq = day_sequence(days.select("game_id", "player_id", "play_date"))
        return (seq.groupBy("game_id", "play_date")
                .agg(F.count(F.lit(1)).alias("active_players"),
                     count_where(returned_next_day()).alias("returned"))
                .select(F.lit(source).alias("source"), "game_id", "play_date",
                        "active_players", "returned",
                        pct("returned", "active_players", 1).alias("day1_pct")))
    return per_day(wide_days, "wide").unionByName(per_day(cohort_days, "cohort"))


def retention_breakdown(days: DataFrame) -> DataFrame:
    """Each day's players split into first-day players and the rest, with next-day retention."""
    seq = day_sequence(days).withColumn("_first", is_first_day())
    agg = (seq.groupBy("game_id", "play_date")
           .agg(F.count(F.lit(1)).alias("active_players"),
                count_where(F.col("_first")).alias("first_day_players"),
                count_where(F.col("_first") & returned_next_day()).alias("first_day_returned"),
                count_where(~F.col("_first") & returned_next_day()).alias("other_returned")))
    return agg.select(
        "game_id", "play_date", "active_players", "first_day_players",
        pct("first_day_players", "active_players", 1).alias("first_day_share_pct"),
        "first_day_returned",
        pct("first_day_returned", "first_day_players", 1).alias("first_day_ret_pct"),
        (F.col("active_players") - F.col("first_day_players")).alias("other_players"),
        "other_returned",
        pct("other_returned", F.col("active_players") - F.col("first_day_players"), 1)
        .alias("other_ret_pct"))


def matrix_reconcile(rebuilt: DataFrame, delivered: DataFrame) -> DataFrame:
    """Rebuilt and delivered cohort cells side by side, keeping cells of either side."""
    r = rebuilt.select("game_id", "cohort_day", "day_index",
                       F.col("cohort_size").alias("rebuilt_size"),
                       F.col("retention_rate").alias("rebuilt_rate"))
    d = delivered.select("game_id", "cohort_day", "day_index",
                         F.col("cohort_size").alias("delivered_size"),
                         F.col("retention_rate").alias("delivered_rate"))
    return (r.join(d, ["game_id", "cohort_day", "day_index"], "full")
            .withColumn("size_diff", F.col("delivered_size") - F.col("rebuilt_size")))


def weekly_cohort_retention(days: DataFrame, offsets=(7, 30)) -> DataFrame:
    """Retention of players by the week (Monday) they were first seen, at fixed day offsets.

    For each offset k a player counts as returned when active exactly k days
    after the first day; players whose day k lies after the game's last date
    cannot be observed and are left out of that offset's base. A one-day range
    window over the player's days finds the return, so no self-join is needed.
    """
    w = Window.partitionBy("game_id", "player_id").orderBy(F.unix_date("play_date"))
    base = days.select("game_id", "player_id", "play_date", *[
        (F.count(F.lit(1)).over(w.rangeBetween(k, k)) > 0).alias(f"_back{k}") for k in offsets])
    seq = day_sequence(base)
    last = F.broadcast(days.groupBy("game_id").agg(F.max("play_date").alias("_last")))
    firsts = seq.where(F.col("prev_date").isNull()).join(last, "game_id")
    aggs = [F.count(F.lit(1)).alias("new_players")]
    for k in offsets:
        seen = F.date_add("play_date", k) <= F.col("_last")
        aggs += [count_where(seen).alias(f"d{k}_observable"),
                 count_where(seen & F.col(f"_back{k}")).alias(f"d{k}_returned")]
    out = firsts.groupBy("game_id", F.date_trunc("week", "play_date").cast("date").alias("first_week")).agg(*aggs)
    cols = ["game_id", "first_week", "new_players"]
    for k in offsets:
        cols += [f"d{k}_observable", f"d{k}_returned",
                 pct(f"d{k}_returned", f"d{k}_observable", 1).alias(f"d{k}_pct")]
    return out.select(*cols)
