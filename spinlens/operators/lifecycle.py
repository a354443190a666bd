"""Players' time with a game: how long they stay, how weeks follow each other, and where they go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlens.functions import count_where, pct
from spinlens.operators.churn import churn_cutoffs, churn_flags

KEY = ["game_id", "player_id"]
ANY = "any"


def churn_destinations(cohort_daily: DataFrame, normal_rows: DataFrame) -> DataFrame:
    """How many players lost by one game were later active in another, per pair of games and for 'any'.

    Whether someone was active elsewhere after leaving depends only on their
    last date there, so each game's rows are first reduced to one per player; a
    player with very many rows then joins like any other.
    """
    last_dates = (cohort_daily.select(*KEY, "play_date").unionByName(normal_rows.select(*KEY, "play_date"))
                  .groupBy("player_id", F.col("game_id").alias("to_game")).agg(F.max("play_date").alias("active_until")))
    left = (churn_flags(cohort_daily).where("is_churned = 1")
            .select("player_id", F.col("game_id").alias("from_game"), "last_date"))
    moved = (left.join(last_dates, "player_id")
             .groupBy("player_id", "from_game")
             .agg(F.collect_list(F.when((F.col("to_game") != F.col("from_game")) & (F.col("active_until") > F.col("last_date")),
                                        F.col("to_game"))).alias("games")))
    flow = (moved.withColumn("to_game", F.explode(F.concat("games", F.array(F.lit(ANY)))))
            .groupBy("from_game", "to_game")
            .agg(F.count("*").alias("n"), count_where(F.size("games") > 0).alias("moved_players")))
    churned = F.max(F.when(F.col("to_game") == ANY, F.col("n"))).over(Window.partitionBy("from_game"))
    return (flow.withColumn("churned_players", churned)
            .select("from_game", "to_game", "churned_players", "moved_players", pct("moved_players", "churned_players").alias("moved_pct")))


def player_survival(cohort_daily: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long players stay with a game.

    Players who had not left by the churn cutoff are censored there: they count
    as at risk up to that day and never as departed. Players are counted by
    days first, so the windows hold one row per game and day.
    """
    players = cohort_daily.groupBy(*KEY).agg(F.min("play_date").alias("first_date"), F.max("play_date").alias("last_date"))
    left = F.col("last_date") < F.col("churn_cutoff")
    times = (players.join(F.broadcast(churn_cutoffs(cohort_daily)), "game_id").where("first_date < churn_cutoff")
             .groupBy("game_id", F.datediff(F.when(left, F.col("last_date")).otherwise(F.col("churn_cutoff")), "first_date").alias("day"))
             .agg(count_where(left).alias("departed"), count_where(~left).alias("censored")))
    every_day = times.groupBy("game_id").agg(F.max("day").alias("longest")).select(
        "game_id", F.explode(F.sequence(F.lit(0), "longest")).alias("day"))
    by_day = Window.partitionBy("game_id").orderBy("day")
    from_here = by_day.rowsBetween(0, Window.unboundedFollowing)
    return (every_day.join(times, ["game_id", "day"], "left").fillna(0, ["departed", "censored"])
            .withColumn("at_risk", F.sum(F.col("departed") + F.col("censored")).over(from_here))
            .withColumn("survival", F.product(1 - F.col("departed") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
            .select("game_id", "day", "at_risk", "departed", "censored", "survival"))


def weekly_player_flow(daily_rows: DataFrame) -> DataFrame:
    """Each week's players split into new, kept and returned ones, beside those lost since the week before.

    A player's week looks only at the same player's weeks before and after it.
    Whoever isn't back the week after is sent there as lost.
    """
    week = F.to_date(F.date_trunc("week", "date"))
    weeks = daily_rows.groupBy(*KEY, week.alias("week")).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    own = Window.partitionBy(*KEY).orderBy("week")
    before, after = F.datediff("week", F.lag("week").over(own)), F.datediff(F.lead("week").over(own), "week")
    state = F.when(before.isNull(), "new_players").when(before == 7, "kept").otherwise("returned")
    events = (weeks.withColumn("state", state).withColumn("leaves", F.coalesce(after != 7, F.lit(True)))
              .withColumn("event", F.explode(F.array(
                  F.struct(F.col("week"), F.col("state").alias("what")),
                  F.when(F.col("leaves"), F.struct(F.date_add("week", 7).alias("week"), F.lit("lost").alias("what"))))))
              .where("event is not null"))
    names = ("new_players", "kept", "returned", "lost")
    counts = events.groupBy("game_id", F.col("event.week").alias("week")).agg(
        *(count_where(F.col("event.what") == name).alias(name) for name in names),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    spans = counts.groupBy("game_id").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    monday = F.to_date(F.date_trunc("week", "first_date"))
    calendar = spans.withColumn("week", F.explode(F.sequence(monday, F.col("last_date"), F.expr("interval 7 days"))))
    days = F.datediff(F.least(F.date_add("week", 6), "last_date"), F.greatest("week", "first_date")) + 1
    return (calendar.join(counts.select("game_id", "week", *names), ["game_id", "week"], "left").fillna(0, list(names))
            .select("game_id", "week", days.alias("week_days"), (F.col("new_players") + F.col("kept") + F.col("returned")).alias("active"), *names))
