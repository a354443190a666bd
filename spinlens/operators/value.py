"""What players are worth: value over time since they joined, and how much hangs on the biggest ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlens.functions import pct, ratio

#: Bets are put in classes of a constant ratio, so many for each factor of e.
_CLASSES = 4096


def player_value_curve(normal_rows: DataFrame, most_days: int = 30) -> DataFrame:
    """Cumulative bets and house winnings of each weekly intake by days since first seen.

    An intake has a row for every day that all its players could have reached
    by the game's last date. Play is summed per intake and day first and the
    gaps are filled in that small table, never per player.
    """
    win = F.col("total_bet") * (1 - F.col("rtp"))
    days = normal_rows.groupBy("game_id", "player_id", "play_date").agg(
        F.sum("total_bet").alias("bet"), F.sum(win).alias("win"))
    first = F.min("play_date").over(Window.partitionBy("game_id", "player_id"))
    offset = F.datediff("play_date", "first_date")
    week = F.to_date(F.date_trunc("week", "first_date"))
    played = (days.withColumn("first_date", first)
              .groupBy("game_id", week.alias("first_week"), offset.alias("day_offset"))
              .agg(F.count("*").alias("n"), F.coalesce(F.sum("bet"), F.lit(0.0)).alias("bet"),
                   F.coalesce(F.sum("win"), F.lit(0.0)).alias("win"), F.max("play_date").alias("last_date")))
    # One map of sparse days per intake; at most one entry per day of the extract.
    intakes = (played.groupBy("game_id", "first_week")
               .agg(F.sum(F.when(F.col("day_offset") == 0, F.col("n"))).alias("players"), F.max("last_date").alias("last_date"),
                    F.map_from_entries(F.collect_list(F.struct("day_offset", F.struct("bet", "win")))).alias("by_day"))
               .withColumn("last_date", F.max("last_date").over(Window.partitionBy("game_id"))))
    reached = F.least(F.lit(most_days), F.datediff("last_date", "first_week") - 6)
    rows = (intakes.where(reached >= 0).withColumn("day_offset", F.explode(F.sequence(F.lit(0), reached)))
            .withColumn("day", F.try_element_at("by_day", F.col("day_offset"))))
    so_far = Window.partitionBy("game_id", "first_week").orderBy("day_offset").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("total_bet", F.sum(F.coalesce("day.bet", F.lit(0.0))).over(so_far))
            .withColumn("house_win", F.sum(F.coalesce("day.win", F.lit(0.0))).over(so_far))
            .select("game_id", "first_week", "day_offset", "players", "total_bet", "house_win",
                    ratio("total_bet", "players").alias("bet_per_player"), ratio("house_win", "players").alias("win_per_player")))


def _bet_class(bet: Column) -> Column:
    """A whole number that never falls as the bet rises."""
    return F.floor(F.signum(bet) * F.log1p(F.abs(bet)) * _CLASSES).cast("bigint")


def bet_concentration(totals: DataFrame, tops: Sequence[int] = (1, 5, 10, 20, 50)) -> DataFrame:
    """The share of a game's bets that comes from its biggest players.

    Players are counted by classes of bets. Running sums over the classes, from
    the highest, give all classes that belong to a top share as a whole; only
    players in the one class that a share ends in are ranked, by distinct bets.
    No game's players are ever sorted in one task.
    """
    bets = totals.select("game_id", F.coalesce("total_bet", F.lit(0.0)).alias("bet"))
    # Equal bets are one row from here on, so a crowd of players without bets is no burden.
    values = bets.groupBy("game_id", "bet").agg(F.count("*").alias("n")).withColumn("class", _bet_class(F.col("bet")))
    falling = Window.partitionBy("game_id").orderBy(F.desc("class")).rowsBetween(Window.unboundedPreceding, -1)
    game = Window.partitionBy("game_id")
    classes = (values.groupBy("game_id", "class").agg(F.sum("n").alias("n"), F.sum(F.col("bet") * F.col("n")).alias("sum"))
               .withColumn("above", F.coalesce(F.sum("n").over(falling), F.lit(0)))
               .withColumn("sum_above", F.coalesce(F.sum("sum").over(falling), F.lit(0.0)))
               .withColumn("all_players", F.sum("n").over(game)).withColumn("all_bets", F.sum("sum").over(game)))
    wanted = F.ceil(F.col("all_players") * F.col("top_pct") / 100)
    ends = (classes.withColumn("top_pct", F.explode(F.array(*map(F.lit, tops)))).withColumn("players", wanted)
            .where("above < players and players <= above + n").drop("n", "sum"))
    order = Window.partitionBy("game_id", "top_pct").orderBy(F.desc("bet")).rowsBetween(Window.unboundedPreceding, -1)
    # `ends` has one row per game and share.
    taken = F.least(F.col("n"), F.col("players") - F.col("above") - F.col("before"))
    return (values.join(F.broadcast(ends), ["game_id", "class"])
            .withColumn("before", F.coalesce(F.sum("n").over(order), F.lit(0))).withColumn("taken", taken).where("taken > 0")
            .groupBy("game_id", "top_pct", "players", "sum_above", "all_bets")
            .agg(F.sum(F.col("bet") * F.col("taken")).alias("sum"), F.min("bet").alias("min_bet"))
            .withColumn("total_bet", F.col("sum_above") + F.col("sum"))
            .select("game_id", "top_pct", "players", "total_bet", "min_bet", pct("total_bet", "all_bets").alias("bet_pct")))
