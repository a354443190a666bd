"""Preparation: player-day rollups, first days, next-day labels and cohort rows.

The day-level window functions partition by (game_id, player_id) and order by
date, so one partition holds one player's days in one game: at most one row
per day of the extract, whatever the volume of raw rows. Raw rows are rolled
up with a partial (map-side) aggregation first, so a player with a huge number
of raw rows, like a house test account, never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["game_id", "player_id"]


def player_days(normal_rows: DataFrame) -> DataFrame:
    """One row per game, player and day: summed spins and bet, mean RTP over set values."""
    return (normal_rows.groupBy("game_id", "player_id", "play_date")
            .agg(F.sum("spins").alias("spins"),
                 F.sum("total_bet").alias("total_bet"),
                 F.avg("rtp").alias("rtp")))


def player_domain_days(normal_rows: DataFrame) -> DataFrame:
    """One row per game, player, day and domain, with sums and non-NULL counts of the measures.

    Both the daily cells (per domain) and the player-day rows (over domains)
    can be derived from it exactly, so one scan and one shuffle of the raw
    rows serve both.
    """
    return (normal_rows.groupBy("game_id", "player_id", "play_date", "domain")
            .agg(F.sum("spins").alias("spins"), F.sum("total_bet").alias("total_bet"),
                 F.sum("rtp").alias("rtp_sum"), F.count("rtp").alias("rtp_n"),
                 F.sum("avg_bet").alias("avg_bet_sum"), F.count("avg_bet").alias("avg_bet_n")))


def player_days_from_domains(domain_days: DataFrame) -> DataFrame:
    """player_days from the per-domain rollup: sums over domains, RTP mean over all set values."""
    return (domain_days.groupBy("game_id", "player_id", "play_date")
            .agg(F.sum("spins").alias("spins"), F.sum("total_bet").alias("total_bet"),
                 F.try_divide(F.sum("rtp_sum"), F.sum("rtp_n").cast("double")).alias("rtp")))


def player_totals(days: DataFrame) -> DataFrame:
    """Lifetime totals per game and player from player_days rows.

    Summing the per-day sums equals summing the raw rows, and each player-day
    row is one distinct play day.
    """
    return (days.groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("play_days"),
                 F.sum("spins").alias("total_spins"),
                 F.sum("total_bet").alias("total_bet")))


def last_dates(df: DataFrame, date_col: str = "play_date", name: str = "last_date") -> DataFrame:
    """Latest date per game: one row per game."""
    return df.groupBy("game_id").agg(F.max(date_col).alias(name))


def with_last_date(df: DataFrame, per_game: DataFrame) -> DataFrame:
    """Attach a per-game value; the lookup has one row per game, so it is broadcast."""
    return df.join(F.broadcast(per_game), "game_id", "left")


def day_sequence(days: DataFrame) -> DataFrame:
    """Each player-day with the player's previous, next and first date in the game.

    Needs one row per (game_id, player_id, play_date); lag, lead and the running
    minimum share one window, so Spark sorts each partition once.
    """
    w = Window.partitionBy(*KEY).orderBy("play_date")
    return days.select(
        "*",
        F.lag("play_date").over(w).alias("prev_date"),
        F.lead("play_date").over(w).alias("next_date"),
        F.min("play_date").over(w).alias("first_date"),
    )


def _gap(prev: Column) -> Column:
    return F.datediff(F.col("play_date"), prev).cast("int")


def is_first_day(window_days: int = 7) -> Column:
    """No activity in the window_days - 1 days before: no previous date or a gap of window_days+."""
    return F.col("prev_date").isNull() | (_gap(F.col("prev_date")) >= F.lit(window_days))


def returned_next_day() -> Column:
    return F.col("next_date") == F.date_add(F.col("play_date"), 1)


def next_day_label(censor: bool) -> Column:
    """1 when active the next day; NULL on the game's last date when censoring; else 0."""
    label = F.when(returned_next_day(), F.lit(1))
    if censor:
        label = label.when(F.col("play_date") == F.col("last_date"), F.lit(None))
    return label.otherwise(F.lit(0)).cast("int")


def first_days(days: DataFrame, window_days: int = 7) -> DataFrame:
    """Player-days with no activity by the player in the six days before.

    A player's earliest row in a game is always a first day.
    """
    seq = day_sequence(days)
    return (seq.where(is_first_day(window_days))
            .select("game_id", "player_id", "play_date", "spins", "rtp", "prev_date",
                    _gap(F.col("prev_date")).alias("gap_days")))


def next_day_labels(days: DataFrame, censor: bool = True) -> DataFrame:
    """Every player-day with whether the player came back the next day."""
    seq = with_last_date(day_sequence(days), last_dates(days))
    return seq.select("game_id", "player_id", "play_date",
                      next_day_label(censor).alias("returned_next_day"))


def player_type_days(days: DataFrame) -> DataFrame:
    """Each player-day as the player's first day in the extract ('new') or a returning day."""
    seq = day_sequence(days)
    return seq.select(
        "game_id", "player_id", "play_date", "first_date",
        F.when(F.col("prev_date").isNull(), F.lit("new")).otherwise(F.lit("returning")).alias("player_type"),
        _gap(F.col("prev_date")).alias("gap_days"))


def fdr_records(days: DataFrame, censor: bool = True, window_days: int = 7) -> DataFrame:
    """First days of the wide extract with spins, RTP, bet, next-day label, player type and gap."""
    seq = with_last_date(day_sequence(days), last_dates(days))
    return (seq.where(is_first_day(window_days))
            .select("game_id", "player_id", "play_date", "spins", "rtp", "total_bet",
                    next_day_label(censor).alias("label"),
                    F.when(F.col("prev_date").isNull(), F.lit("new"))
                     .otherwise(F.lit("returning")).alias("player_type"),
                    _gap(F.col("prev_date")).alias("gap_days")))


def next_day_flags(login_days: DataFrame) -> DataFrame:
    """For each distinct login day, whether the player logs in again the next calendar day.

    The window runs over distinct days, so a partition holds at most one row
    per day of the extract, however many raw rows a player has.
    """
    w = Window.partitionBy(*KEY).orderBy("play_date")
    return login_days.select("game_id", "player_id", "play_date",
                             F.coalesce(F.lead("play_date").over(w) == F.date_add("play_date", 1),
                                        F.lit(False)).alias("has_next"))


def fdr_records_flagged(cohort_daily: DataFrame, cohort_days: DataFrame) -> DataFrame:
    """Rows flagged as first days by the upstream seven-day login count, labelled by next-day return.

    The next-day check looks at every login day of the game, whatever its login
    count. The flags come from the distinct login days and are joined to the
    flagged rows by key, so repeated rows are separate records and cannot
    multiply one, and a player with very many rows is split by the join rather
    than held in one window partition. The game's last date is censored.
    """
    flagged = (cohort_daily.where(F.col("login_count_d7") == 1)
               .join(next_day_flags(cohort_days), ["game_id", "player_id", "play_date"], "left"))
    flagged = with_last_date(flagged, last_dates(cohort_daily))
    label = (F.when(F.col("play_date") == F.col("last_date"), F.lit(None))
             .when(F.col("has_next"), F.lit(1)).otherwise(F.lit(0)).cast("int"))
    return flagged.select("game_id", "player_id", "play_date", "domain", "spins", "rtp", "avg_bet",
                          "stay", label.alias("label"))


def login_counts(cohort_daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Login days in the trailing window (today included) beside the upstream count.

    The window is a range over day numbers, so missing days count as absent.
    """
    days = (cohort_daily.groupBy("game_id", "player_id", "play_date")
            .agg(F.max("login_count_d7").alias("upstream_login_count")))
    w = (Window.partitionBy(*KEY).orderBy(F.unix_date("play_date"))
         .rangeBetween(-(window_days - 1), 0))
    return days.select(
        "game_id", "player_id", "play_date",
        F.count(F.lit(1)).over(w).cast("int").alias("login_count"),
        "upstream_login_count",
    ).withColumn(
        "matches",
        F.when(F.col("login_count") == F.col("upstream_login_count"), F.lit(1)).otherwise(F.lit(0)))


def cohort_members(login_days: DataFrame, max_day: int = 30, anchor: str = "active") -> DataFrame:
    """Activity cohorts: every login day anchors a cohort with the offsets of later login days.

    With anchor='first_seen' only each player's first login day anchors a
    cohort (sign-up cohorts). A bounded range window collects the login days
    within max_day after each anchor, so each anchor emits at most max_day + 1
    rows and no pair outside the range is ever formed.
    """
    if anchor not in ("active", "first_seen"):
        raise ValueError("anchor must be 'active' or 'first_seen'")
    w = (Window.partitionBy(*KEY).orderBy(F.unix_date("play_date"))
         .rangeBetween(0, max_day))
    first = F.min("play_date").over(Window.partitionBy(*KEY).orderBy("play_date"))
    later = login_days.select("game_id", "player_id", "play_date",
                              F.collect_list("play_date").over(w).alias("_later"),
                              (F.col("play_date") == first).alias("_is_first"))
    if anchor == "first_seen":
        later = later.where(F.col("_is_first"))
    return later.select(
        "game_id", "player_id", F.col("play_date").alias("cohort_day"),
        F.explode("_later").alias("_d"),
    ).select("game_id", "player_id", "cohort_day",
             F.datediff("_d", "cohort_day").cast("int").alias("day_index"))

