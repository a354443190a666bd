"""Watching the daily figures: revisions after late loads, and days that break from those before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlens.functions import ratio

BASELINE_DAYS, BASELINE_LEAST = 14, 7
MEASURES = ("players", "total_bet", "avg_rtp")


def daily_figure_revisions(normal_rows: DataFrame) -> DataFrame:
    """What each day's players, spins and bets stood at after every load.

    A player counts from the first load that has a row of theirs for the day,
    so the running count of distinct players is a running sum and no load is
    counted again. Raw rows are rolled up per player and load first; the
    windows over that hold one player's loads of one day, and one day's loads.
    """
    loads = (normal_rows.groupBy("game_id", "play_date", "player_id", F.to_date("loaded_at").alias("load_date"))
             .agg(F.count("*").alias("rows"), F.sum("spins").alias("spins"), F.sum("total_bet").alias("total_bet")))
    first_load = F.min("load_date").over(Window.partitionBy("game_id", "play_date", "player_id"))
    per_load = (loads.withColumn("is_first", (F.col("load_date") == first_load).cast("int"))
                .groupBy("game_id", "play_date", "load_date")
                .agg(F.sum("rows").alias("new_rows"), F.sum("is_first").alias("players"),
                     F.sum("spins").alias("spins"), F.sum("total_bet").alias("total_bet")))
    by_load = Window.partitionBy("game_id", "play_date").orderBy("load_date")
    so_far = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_load.select(
        "game_id", "play_date", "load_date", "new_rows",
        *(F.sum(c).over(so_far).alias(c) for c in ("players", "spins", "total_bet")),
        F.lead("load_date").over(by_load).isNull().cast("int").alias("is_latest"))


def expected_dates(game_sources: DataFrame) -> DataFrame:
    """Every date that the enabled wide extracts should cover: game_id, date."""
    return (game_sources.where((F.col("source_kind") == "wide") & F.col("enabled"))
            .groupBy("game_id").agg(F.min("period_start").alias("start"), F.max("period_end").alias("end"))
            .where("start <= end").select("game_id", F.explode(F.sequence("start", "end")).alias("date")))


def daily_health_check(days: DataFrame, game_sources: DataFrame) -> DataFrame:
    """Each game's daily players, bets and mean RTP beside the two weeks before, with a status.

    Dates come from the catalog, so a day without any row is there as
    'missing'. 'alert' marks a value more than three standard deviations from
    the baseline, which needs seven days with values ('no_baseline' otherwise).
    Once player-days are summed up, a row is one game, date and measure.
    """
    figures = days.groupBy("game_id", F.col("play_date").alias("date")).agg(
        F.count("*").cast("double").alias("players"), F.sum("total_bet").alias("total_bet"), F.avg("rtp").alias("avg_rtp"))
    rows = (expected_dates(game_sources).join(figures, ["game_id", "date"], "left")
            .select("game_id", "date", F.explode(F.array(*(
                F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES))).alias("m"))
            .select("game_id", "date", "m.measure", "m.value"))
    before = (Window.partitionBy("game_id", "measure").orderBy(F.datediff("date", F.lit("1970-01-01")))
              .rangeBetween(-BASELINE_DAYS, -1))
    enough = F.count("value").over(before) >= BASELINE_LEAST
    return (rows.withColumn("baseline_mean", F.when(enough, F.avg("value").over(before)))
            .withColumn("baseline_sd", F.when(enough, F.stddev_samp("value").over(before)))
            .withColumn("status", F.when(F.col("value").isNull(), "missing")
                        .when(F.col("baseline_mean").isNull(), "no_baseline")
                        .when(F.abs(F.col("value") - F.col("baseline_mean")) > 3 * F.col("baseline_sd"), "alert")
                        .otherwise("ok")))


def payout_rate_check(normal_rows: DataFrame) -> DataFrame:
    """Each game's weekly payout rate with its margin of error, against the game's other weeks.

    The margin treats players as the independent units, since one player's
    rounds aren't. Players' weekly totals are joined with the week's rate, a
    table of one row per game and week, and deviations are summed from there.
    """
    players = (normal_rows.where("total_bet > 0 and rtp is not null")
               .groupBy("game_id", F.to_date(F.date_trunc("week", "play_date")).alias("week"), "player_id")
               .agg(F.sum("total_bet").alias("bet"), F.sum(F.col("total_bet") * F.col("rtp")).alias("won")))
    weeks = players.groupBy("game_id", "week").agg(
        F.count("*").alias("players"), F.sum("bet").alias("total_bet"), F.sum("won").alias("total_won"))
    deviation = F.col("won") - F.col("total_won") / F.col("total_bet") * F.col("bet")
    spread = (players.join(F.broadcast(weeks), ["game_id", "week"])
              .groupBy("game_id", "week", "players", "total_bet", "total_won").agg(F.sum(deviation * deviation).alias("squares")))
    n, game = F.col("players"), Window.partitionBy("game_id").orderBy("week")
    others = [game.rowsBetween(Window.unboundedPreceding, -1), game.rowsBetween(1, Window.unboundedFollowing)]

    def elsewhere(column: str) -> Column:
        return sum(F.coalesce(F.sum(column).over(w), F.lit(0.0)) for w in others)

    rate, margin, other = F.col("payout_rate"), F.col("margin"), F.col("other_rate")
    return (spread.withColumn("payout_rate", ratio("total_won", "total_bet"))
            .withColumn("margin", F.when(n > 1, 1.96 * F.sqrt(n / (n - 1) * F.col("squares")) / F.col("total_bet")))
            .withColumn("other_rate", F.try_divide(elsewhere("total_won"), elsewhere("total_bet")))
            .withColumn("status", F.when(margin.isNull() | other.isNull(), "unknown").when(rate + margin < other, "low")
                        .when(rate - margin > other, "high").otherwise("ok"))
            .select("game_id", "week", "players", "total_bet", "payout_rate", "margin", "other_rate", "status"))
