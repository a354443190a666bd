"""Daily activity marts: active players and betting per day, game and domain.

A game takes its daily cells from the wide extract when it has any Normal
row there; otherwise, if it has an enabled cohort extract, from the cohort
rows. The choice is per game, never per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlens.sources.extracts import Extracts, except_games, only_games

CELL = ["date", "game_id", "domain"]


def wide_games_with_rows(normal_rows: DataFrame) -> DataFrame:
    """Games with at least one Normal row (one row per game), from those rows or a rollup of them."""
    return normal_rows.select("game_id").distinct()


def daily_rows(ex: Extracts) -> DataFrame:
    """Rows feeding the daily cells, with the per-game source choice applied.

    Columns: date, game_id, domain, player_id, rtp, total_bet, avg_bet, spins, from_wide.
    From the cohort extract the bet is spins * avg_bet.
    """
    wide = ex.normal_rows.select(
        F.col("play_date").alias("date"), "game_id", "domain", "player_id", "rtp",
        "total_bet", "avg_bet", "spins", F.lit(True).alias("from_wide"))
    return wide.unionByName(fallback_rows(ex, wide_games_with_rows(ex.normal_rows)))


def daily_cells(rows: DataFrame) -> DataFrame:
    """One row per (date, game_id, domain): distinct players and the betting measures.

    One aggregation computes both marts. The exact distinct count is planned
    as a two-step aggregation keyed first by (cell, player), so a cell with
    very many rows is spread over many tasks.
    """
    return (rows.groupBy(*CELL)
            .agg(F.countDistinct("player_id").alias("player_count"),
                 F.avg("rtp").alias("avg_rtp"),
                 F.sum("total_bet").alias("total_bet"),
                 F.avg("avg_bet").alias("avg_bet"),
                 F.sum("spins").alias("total_spins"),
                 F.max("from_wide").alias("from_wide")))


def cells_from_domain_days(domain_days: DataFrame) -> DataFrame:
    """Wide daily cells from the per-domain player rollup.

    Each rollup row is one player in one cell, so the player count is a plain
    count and needs no distinct aggregation; means are sums over counts of
    set values, which equals the mean over the raw rows.
    """
    return (domain_days.groupBy(F.col("play_date").alias("date"), "game_id", "domain")
            .agg(F.count(F.lit(1)).alias("player_count"),
                 F.try_divide(F.sum("rtp_sum"), F.sum("rtp_n").cast("double")).alias("avg_rtp"),
                 F.sum("total_bet").alias("total_bet"),
                 F.try_divide(F.sum("avg_bet_sum"), F.sum("avg_bet_n").cast("double")).alias("avg_bet"),
                 F.sum("spins").alias("total_spins"),
                 F.lit(True).alias("from_wide")))


def fallback_rows(ex: Extracts, wide: DataFrame) -> DataFrame:
    """Cohort rows of games that aren't among those with a Normal row, shaped like the daily rows."""
    return except_games(ex.cohort_daily, wide).select(
        F.col("play_date").alias("date"), "game_id", "domain", "player_id", "rtp",
        (F.col("spins") * F.col("avg_bet")).alias("total_bet"), "avg_bet", "spins",
        F.lit(False).alias("from_wide"))


def routed_cells(ex: Extracts, domain_days: DataFrame) -> DataFrame:
    """All daily cells: wide games from the rollup, the other games from the cohort rows."""
    return cells_from_domain_days(domain_days).unionByName(daily_cells(fallback_rows(ex, wide_games_with_rows(domain_days))))


def dau_daily(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL, "player_count")


def rtp_daily(cells: DataFrame) -> DataFrame:
    return cells.select(*CELL, "avg_rtp", "total_bet", "avg_bet", "total_spins")


def approx_dau(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per cell with HyperLogLog++ at relative error rsd.

    Repeated rows hash to the same register, so they never raise the estimate.
    """
    return (rows.groupBy(*CELL)
            .agg(F.greatest(F.approx_count_distinct("player_id", rsd), F.lit(1))
                 .cast("bigint").alias("player_count")))


def domains(cells: DataFrame, cohort_daily: DataFrame) -> DataFrame:
    """Every (game_id, domain) with data: wide-sourced daily cells plus all cohort rows.

    Insert-if-missing merging of the two contributions is a distinct union.
    """
    wide = cells.where(F.col("from_wide")).select("game_id", "domain")
    cohort = cohort_daily.select("game_id", "domain")
    return wide.unionByName(cohort).distinct()


def game_catalog(cells: DataFrame, matrix: DataFrame, fdr_overview: DataFrame) -> DataFrame:
    """One row per game with daily cells, cohort cells or a first-day overview.

    Dates come from wide-sourced daily cells and from cohort days of the
    matrix; fallback cells and first-day records add flags but no dates.
    """
    wide = cells.groupBy("game_id").agg(
        F.min(F.when(F.col("from_wide"), F.col("date"))).alias("date_from"),
        F.max(F.when(F.col("from_wide"), F.col("date"))).alias("date_to"),
        F.max(F.col("from_wide").cast("int")).alias("has_wide"),
        F.lit(0).alias("has_cohort"), F.lit(0).alias("has_fdr"))
    cohort = matrix.groupBy("game_id").agg(
        F.min("cohort_day").alias("date_from"), F.max("cohort_day").alias("date_to"),
        F.lit(0).alias("has_wide"), F.lit(1).alias("has_cohort"), F.lit(0).alias("has_fdr"))
    fdr = fdr_overview.select(
        "game_id", F.lit(None).cast("date").alias("date_from"),
        F.lit(None).cast("date").alias("date_to"),
        F.lit(0).alias("has_wide"), F.lit(0).alias("has_cohort"), F.lit(1).alias("has_fdr"))
    return (wide.unionByName(cohort).unionByName(fdr)
            .groupBy("game_id")
            .agg(F.min("date_from").alias("date_from"), F.max("date_to").alias("date_to"),
                 F.max("has_wide").cast("int").alias("has_wide"),
                 F.max("has_cohort").cast("int").alias("has_cohort"),
                 F.max("has_fdr").cast("int").alias("has_fdr")))


def game_catalog_direct(ex: Extracts) -> DataFrame:
    """The game catalog from three per-game aggregates, without building the marts.

    - Wide games: the range of Normal play dates. A game with a single date
      has only censored first-day records, so no first-day overview.
    - Cohort matrix: cohort days holding day-0 rows (every such day has a
      day-0 cell, and a day without one has no cells).
    - Cohort first-day records exist when a flagged row (login count 1) lies
      before the game's last play date; rows on the last date are censored.
    Games with cohort rows but no Normal row have fallback daily cells.
    """
    wide = ex.normal_rows.groupBy("game_id").agg(
        F.min("play_date").alias("_w0"), F.max("play_date").alias("_w1"))
    daily = ex.cohort_daily.groupBy("game_id").agg(
        F.max("play_date").alias("_last"),
        F.min(F.when(F.col("login_count_d7") == 1, F.col("play_date"))).alias("_flag0"))
    day0 = (ex.cohort_rows.where(F.col("day_index") == 0)
            .groupBy("game_id").agg(F.min("cohort_day").alias("_c0"), F.max("cohort_day").alias("_c1")))
    cohort_games = ex.cohort_games.withColumn("_cg", F.lit(True))
    j = (wide.join(daily, "game_id", "full").join(day0, "game_id", "full")
         .join(F.broadcast(cohort_games), "game_id", "left"))
    has_fdr = (F.when(F.col("_cg").isNotNull(), F.coalesce(F.col("_flag0") < F.col("_last"), F.lit(False)))
               .otherwise(F.coalesce(F.col("_w0") < F.col("_w1"), F.lit(False))))
    return j.select(
        "game_id",
        F.least("_w0", "_c0").alias("date_from"), F.greatest("_w1", "_c1").alias("date_to"),
        F.col("_w0").isNotNull().cast("int").alias("has_wide"),
        F.col("_c0").isNotNull().cast("int").alias("has_cohort"),
        has_fdr.cast("int").alias("has_fdr"))


def wide_daily_cells(ex: Extracts, normal_rows: DataFrame | None = None) -> DataFrame:
    """Daily cells of games with an enabled wide extract, from their Normal rows only."""
    rows = ex.normal_rows if normal_rows is None else normal_rows
    rows = only_games(rows, ex.wide_games).select(
        F.col("play_date").alias("date"), "game_id", "domain", "player_id", "rtp",
        "total_bet", "avg_bet", "spins", F.lit(True).alias("from_wide"))
    return daily_cells(rows).drop("from_wide")


def domain_migration(rows: DataFrame) -> DataFrame:
    """Players seen in two or more domains of a game, and the days on which they entered another one.

    Takes the rows behind the daily cells. Domains are compared in upper case
    and without outer spaces; rows without one are left out. A switch is a date
    on which a player is in a domain that they were not in on their previous
    active date.
    """
    domain = F.upper(F.trim("domain"))
    player = ["game_id", "player_id"]
    days = (rows.select(*player, "date", domain.alias("domain")).where("domain <> '' and player_id is not null")
            .groupBy(*player, "date").agg(F.array_sort(F.collect_set("domain")).alias("now")))
    before = F.lag("now").over(Window.partitionBy(*player).orderBy("date"))
    steps = days.withColumn("before", before).withColumn("entered", F.array_except("now", "before"))
    switch = F.when(F.size("entered") > 0, F.struct("date", F.col("before").alias("from_domains"), F.col("entered").alias("to_domains")))
    return (steps.groupBy(*player)
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("now")))).alias("domains"),
                 F.array_sort(F.collect_list(switch)).alias("switches"))
            .where(F.size("domains") > 1))
