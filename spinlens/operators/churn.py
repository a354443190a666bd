"""Churn: who stopped playing, and how their last days looked.

The churn cutoff of a game is its latest play date minus idle_days. A player
whose last date is strictly before the cutoff has churned. The per-game
cutoff is a one-row-per-game lookup, broadcast to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlens.functions import bracketed_quantiles, count_where, pct, ratio, round_half_up

KEY = ["game_id", "player_id"]
POPULATIONS = ("pre_cutoff", "churned", "active")

# Exit classes on the win ratio of the last day: (id, label, lower bound, upper bound),
# left-closed. The labels read "lost everything", "heavy loss", "small loss" and
# "left with a win".
EXIT_TYPES = (
    ("busted", "輸光 (WinRatio < 0.1)", None, 0.1),
    ("heavy_loss", "重損 (0.1 ~ 0.5)", 0.1, 0.5),
    ("light_loss", "小輸 (0.5 ~ 1.0)", 0.5, 1.0),
    ("profit", "贏錢離場 (≥ 1.0)", 1.0, None),
)


def churn_cutoffs(cohort_daily: DataFrame, idle_days: int = 7) -> DataFrame:
    """Per game: the latest play date and the churn cutoff."""
    return (cohort_daily.groupBy("game_id").agg(F.max("play_date").alias("max_date"))
            .withColumn("churn_cutoff", F.date_sub("max_date", idle_days)))


def _with_cutoff(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return df.join(F.broadcast(cutoffs.select("game_id", "churn_cutoff")), "game_id", "inner")


def churn_flags(cohort_daily: DataFrame, idle_days: int = 7) -> DataFrame:
    """Per player: last active date, distinct active days and the churn flag."""
    per_player = (cohort_daily.groupBy(*KEY)
                  .agg(F.max("play_date").alias("last_date"),
                       F.countDistinct("play_date").alias("total_days")))
    return (_with_cutoff(per_player, churn_cutoffs(cohort_daily, idle_days))
            .select(*KEY, "last_date", "total_days",
                    F.when(F.col("last_date") < F.col("churn_cutoff"), F.lit(1))
                    .otherwise(F.lit(0)).cast("int").alias("is_churned")))


def churn_overview(cohort_daily: DataFrame, idle_days: int = 7) -> DataFrame:
    """Per game: total, churned and active players, churn rate and cutoff."""
    per_player = cohort_daily.groupBy(*KEY).agg(F.max("play_date").alias("last_date"))
    cut = churn_cutoffs(cohort_daily, idle_days)
    return (_with_cutoff(per_player, cut)
            .groupBy("game_id", "churn_cutoff")
            .agg(F.count(F.lit(1)).alias("total_players"),
                 count_where(F.col("last_date") < F.col("churn_cutoff")).alias("churned_players"),
                 count_where(F.col("last_date") >= F.col("churn_cutoff")).alias("active_players"))
            .select("game_id", "total_players", "churned_players", "active_players",
                    ratio("churned_players", "total_players").alias("churn_rate"),
                    "churn_cutoff"))


def _player_last_dates(rows: DataFrame) -> DataFrame:
    """Per player: the latest date overall and the latest date before the cutoff (rows carry it)."""
    return rows.groupBy(*KEY).agg(
        F.max("play_date").alias("_last"),
        F.max(F.when(F.col("play_date") < F.col("churn_cutoff"), F.col("play_date"))).alias("_last_pre"))


def last_day_rows(cohort_daily: DataFrame, idle_days: int = 7,
                  populations=POPULATIONS) -> DataFrame:
    """As-of lookup of each player's rows on their last active day, for three populations.

    'pre_cutoff': rows on each player's latest date before the cutoff.
    'churned': the same rows for players whose last date is before the cutoff.
    'active': rows on the latest date of players active on or after the cutoff.
    Ties on the date keep every row. The per-player dates are an aggregation
    (combined map-side) joined back to the rows by player, so a player with
    very many rows is split by the join instead of held in one task.
    """
    rows = _with_cutoff(cohort_daily, churn_cutoffs(cohort_daily, idle_days))
    rows = rows.join(_player_last_dates(rows), KEY, "inner")
    on_pre = F.col("play_date") == F.col("_last_pre")
    conds = {
        "pre_cutoff": on_pre,
        "churned": on_pre & (F.col("_last") < F.col("churn_cutoff")),
        "active": (F.col("_last") >= F.col("churn_cutoff")) & (F.col("play_date") == F.col("_last")),
    }
    tagged = rows.select(
        "*", F.explode(F.array(*[F.when(conds[p], F.lit(p)) for p in populations])).alias("population"))
    return (tagged.where(F.col("population").isNotNull())
            .select("population", "game_id", "player_id", "play_date", "spins", "avg_bet", "rtp",
                    "win_ratio", "entry_balance", "exit_balance", "free_games", "bonus_games"))


def churn_exit_type(cohort_daily: DataFrame, idle_days: int = 7,
                    population: str = "pre_cutoff") -> DataFrame:
    """Last-day rows in four win-ratio classes: count and share. Always four rows per game.

    A NULL win ratio is in no class but in the denominator.
    """
    rows = last_day_rows(cohort_daily, idle_days, (population,))
    wr = F.col("win_ratio")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name, _label, lo, hi in EXIT_TYPES:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (wr >= F.lit(lo))
        if hi is not None:
            cond = cond & (wr < F.lit(hi))
        aggs.append(count_where(cond).alias(name))
    counts = rows.groupBy("game_id").agg(*aggs)
    games = churn_cutoffs(cohort_daily, idle_days).select("game_id")
    per_game = games.join(counts, "game_id", "left")
    classes = F.array(*[F.struct(F.lit(name).alias("exit_type"), F.lit(label).alias("label"),
                                 F.lit(i).alias("_order"),
                                 F.coalesce(F.col(name), F.lit(0)).alias("player_count"))
                        for i, (name, label, _lo, _hi) in enumerate(EXIT_TYPES)])
    return (per_game.select("game_id", F.coalesce("_n", F.lit(0)).alias("_n"),
                            F.explode(classes).alias("c"))
            .select("game_id", "c.exit_type", "c.label",
                    F.col("c.player_count").cast("bigint").alias("player_count"),
                    pct("c.player_count", "_n", 2).alias("pct")))


def churn_last_days(cohort_daily: DataFrame, n: int = 3, idle_days: int = 7,
                    population: str = "pre_cutoff") -> DataFrame:
    """For each of a player's last n active days: rows, mean win ratio, mean exit balance
    and share losing.

    population 'pre_cutoff' ranks every player's rows before the cutoff;
    'churned' only those of churned players; 'active' all rows of players
    active on or after the cutoff. A day's rank is 1 + the player's rows on
    later days, so rows of one date share a rank and repeated rows push later
    ranks down. Rows are first summed per player and day (combined map-side),
    and the rank runs over those day rows only.
    """
    if population not in POPULATIONS:
        raise ValueError(f"population must be one of {POPULATIONS}")
    rows = _with_cutoff(cohort_daily, churn_cutoffs(cohort_daily, idle_days))
    wr = F.col("win_ratio")
    days = rows.groupBy(*KEY, "play_date", "churn_cutoff").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(wr).alias("_wr_sum"), F.count(wr).alias("_wr_n"),
        F.sum("exit_balance").alias("_eb_sum"), F.count("exit_balance").alias("_eb_n"),
        count_where(wr < 1).alias("_losing"))
    player = Window.partitionBy(*KEY)
    days = days.withColumn("_last", F.max("play_date").over(player))
    if population == "pre_cutoff":
        days = days.where(F.col("play_date") < F.col("churn_cutoff"))
    elif population == "churned":
        days = days.where(F.col("_last") < F.col("churn_cutoff"))
    else:
        days = days.where(F.col("_last") >= F.col("churn_cutoff"))
    later = (Window.partitionBy(*KEY).orderBy(F.col("play_date").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranked = days.withColumn("day_rank", (F.coalesce(F.sum("_rows").over(later), F.lit(0)) + 1).cast("int"))
    return (ranked.where(F.col("day_rank") <= n)
            .groupBy("game_id", "day_rank")
            .agg(F.sum("_rows").alias("n_players"),
                 F.try_divide(F.sum("_wr_sum"), F.sum("_wr_n").cast("double")).alias("_wr"),
                 F.try_divide(F.sum("_eb_sum"), F.sum("_eb_n").cast("double")).alias("_eb"),
                 F.sum("_losing").alias("_losing"))
            .select("game_id", "day_rank", F.col("n_players").cast("bigint").alias("n_players"),
                    round_half_up("_wr", 4).alias("avg_win_ratio"),
                    round_half_up("_eb", 2).alias("avg_exit_balance"),
                    pct("_losing", "n_players", 2).alias("pct_losing")))


def _medians(rows: DataFrame, keys: list[str], columns: dict[str, str]) -> DataFrame:
    """Exact medians of several columns per group, one output column each."""
    long = rows.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_measure"), F.col(col).cast("double").alias("_value"))
        for name, col in columns.items()])).alias("_x")).select(*keys, "_x._measure", "_x._value")
    meds = bracketed_quantiles(long, [*keys, "_measure"], "_value", {"_med": 0.5})
    return meds.groupBy(*keys).agg(*[F.max(F.when(F.col("_measure") == name, F.col("_med"))).alias(name)
                                     for name in columns])



def exit_balance_profile(last_rows: DataFrame) -> DataFrame:
    """Per game and population: mean and median balances and shares leaving with (almost) nothing."""
    keys = ["game_id", "population"]
    ex = F.col("exit_balance")
    base = (last_rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("entry_balance").alias("mean_entry"),
                 F.avg("exit_balance").alias("mean_exit"),
                 count_where(ex == 0).alias("_z"), count_where(ex < 1).alias("_b1"),
                 count_where(ex < 10).alias("_b10")))
    meds = _medians(last_rows, keys, {"median_entry": "entry_balance", "median_exit": "exit_balance"})
    return (base.join(meds, keys, "left")
            .select(*keys, "n", "mean_entry", "median_entry", "mean_exit", "median_exit",
                    pct("_z", "n").alias("pct_exit_zero"),
                    pct("_b1", "n").alias("pct_exit_below_1"),
                    pct("_b10", "n").alias("pct_exit_below_10")))


def active_profile(last_rows: DataFrame) -> DataFrame:
    """Active players on their last day: median balances and win ratio, share in profit."""
    rows = last_rows.where(F.col("population") == "active")
    base = (rows.groupBy("game_id")
            .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("win_ratio") >= 1).alias("_p")))
    meds = _medians(rows, ["game_id"], {"median_entry": "entry_balance", "median_exit": "exit_balance",
                                        "median_win_ratio": "win_ratio"})
    return (base.join(meds, "game_id", "left")
            .select("game_id", "n", "median_entry", "median_exit", "median_win_ratio",
                    pct("_p", "n").alias("pct_profit")))
