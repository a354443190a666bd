"""Dashboard queries over the marts.

Each takes mart DataFrames (read from the published marts, where a filter on
game_id prunes to one partition) and returns a small ordered result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.functions import PLAY_DAY_BINS, SPIN_BINS
from spinlens.operators.churn import EXIT_TYPES

ALL = "ALL"


def _date(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def list_games(games: DataFrame) -> DataFrame:
    return games.orderBy("game_id")


def list_domains(domains: DataFrame, game_id: str) -> DataFrame:
    return (domains.where(F.col("game_id") == game_id).select("domain")
            .orderBy(F.col("domain").asc_nulls_first()))


def _filtered(mart: DataFrame, game_id: str, domain: str | None, date_from, date_to) -> DataFrame:
    if not game_id:
        raise ValueError("game_id is required")
    rows = mart.where(F.col("game_id") == game_id)
    if domain is not None and domain != ALL:
        rows = rows.where(F.col("domain") == domain)
    if date_from is not None:
        rows = rows.where(F.col("date") >= F.lit(_date(date_from)))
    if date_to is not None:
        rows = rows.where(F.col("date") <= F.lit(_date(date_to)))
    return rows


def dau_series(dau: DataFrame, game_id: str, domain: str | None = None,
               date_from=None, date_to=None, total: bool = False) -> DataFrame:
    """Active players per date and domain (one row per domain, not a total).

    With total=True the domains are summed per date; a player active in two
    domains then counts twice, as the per-domain counts are added.
    """
    rows = _filtered(dau, game_id, domain, date_from, date_to)
    if total:
        return (rows.groupBy("date").agg(F.sum("player_count").cast("bigint").alias("player_count"))
                .orderBy("date"))
    return (rows.groupBy("date", "domain").agg(F.sum("player_count").cast("bigint").alias("player_count"))
            .orderBy("date", F.col("domain").asc_nulls_first()))


def rtp_series(rtp: DataFrame, game_id: str, domain: str | None = None,
               date_from=None, date_to=None) -> DataFrame:
    """Per date: unweighted means of the domain means, sums of bet and spins."""
    return (_filtered(rtp, game_id, domain, date_from, date_to)
            .groupBy("date")
            .agg(F.avg("avg_rtp").alias("avg_rtp"), F.sum("total_bet").alias("total_bet"),
                 F.avg("avg_bet").alias("avg_bet"), F.sum("total_spins").alias("total_spins"))
            .orderBy("date"))


def segment_report(segments: DataFrame, game_id: str) -> DataFrame:
    """The segment grid of one game in bin order."""
    return (segments.where(F.col("game_id") == game_id)
            .orderBy(PLAY_DAY_BINS.order_of_label("day_seg"), SPIN_BINS.order_of_label("spin_seg"))
            .select("day_seg", "spin_seg", "player_count", "player_pct", "total_bet", "bet_pct",
                    "avg_bet_per_player"))


def churn_report(overview: DataFrame, exit_types: DataFrame, last_days: DataFrame,
                 game_id: str) -> DataFrame:
    """One nested row: the churn overview, exit types by share, and the last-days trend.

    The game's mart rows (one overview, four exit types, up to three days) are
    unioned and folded by one global aggregation, which always yields exactly
    one row: an unknown game gives a NULL overview and two empty lists.
    """
    ov_t = "struct<total_players:bigint,churned_players:bigint,active_players:bigint,churn_rate:double,churn_cutoff:date>"
    ex_t = "struct<_k1:double,_k2:int,exit_type:string,label:string,player_count:bigint,pct:double>"
    ld_t = "struct<day_rank:int,n_players:bigint,avg_win_ratio:double,avg_exit_balance:double,pct_losing:double>"
    class_order = F.when(F.col("exit_type") == EXIT_TYPES[0][0], 0)
    for i, (name, *_rest) in enumerate(EXIT_TYPES[1:], start=1):
        class_order = class_order.when(F.col("exit_type") == name, i)
    none = F.lit(None)
    ov = overview.where(F.col("game_id") == game_id).select(
        F.struct("total_players", "churned_players", "active_players", "churn_rate", "churn_cutoff")
        .cast(ov_t).alias("_ov"), none.cast(ex_t).alias("_ex"), none.cast(ld_t).alias("_ld"))
    ex = exit_types.where(F.col("game_id") == game_id).select(
        none.cast(ov_t).alias("_ov"),
        F.struct((-F.col("pct")).alias("_k1"), class_order.alias("_k2"), "exit_type", "label",
                 "player_count", "pct").cast(ex_t).alias("_ex"),
        none.cast(ld_t).alias("_ld"))
    ld = last_days.where(F.col("game_id") == game_id).select(
        none.cast(ov_t).alias("_ov"), none.cast(ex_t).alias("_ex"),
        F.struct("day_rank", "n_players", "avg_win_ratio", "avg_exit_balance", "pct_losing")
        .cast(ld_t).alias("_ld"))
    folded = ov.unionByName(ex).unionByName(ld).agg(
        F.max("_ov").alias("overview"),
        F.sort_array(F.collect_list("_ex")).alias("_exits"),
        F.sort_array(F.collect_list("_ld")).alias("last_days"))
    exits = F.transform("_exits", lambda e: F.struct(
        e["exit_type"].alias("exit_type"), e["label"].alias("label"),
        e["player_count"].alias("player_count"), e["pct"].alias("pct")))
    return folded.select("overview", exits.alias("exit_types"), "last_days")


def first_day_report(overview: DataFrame, segments: DataFrame, game_id: str) -> DataFrame:
    """One nested row: first-day retention of a game, then per spin bin and per RTP bin in bin order.

    An unknown game gives a NULL overview and two empty lists.
    """
    mine = F.col("game_id") == game_id
    total = overview.where(mine).select(F.struct(*(c for c in overview.columns if c != "game_id")).alias("overview"))
    bins = segments.where(mine).select(F.struct(
        "seg_type", "seg_order", "seg_label", "retained", "not_retained", "retention_pct", "avg_rtp_ret", "avg_rtp_not").alias("_bin"))
    folded = total.unionByName(bins, allowMissingColumns=True).agg(
        F.max("overview").alias("overview"), F.sort_array(F.collect_list("_bin")).alias("_bins"))

    def of(kind: str, *dropped: str):
        return F.transform(F.filter("_bins", lambda b: b["seg_type"] == kind), lambda b: b.dropFields("seg_type", "seg_order", *dropped))

    return folded.select("overview", of("spin").alias("spin_segments"),
                         of("rtp", "avg_rtp_ret", "avg_rtp_not").alias("rtp_segments"))


def cohort_report(matrix: DataFrame, game_id: str, max_day: int = 30) -> DataFrame:
    """The matrix of one game up to max_day, by cohort day and day index."""
    if isinstance(max_day, bool) or not isinstance(max_day, int) or not 1 <= max_day <= 69:
        raise ValueError("max_day must be an integer from 1 to 69")
    return (matrix.where((F.col("game_id") == game_id) & (F.col("day_index") <= max_day))
            .select("cohort_day", "day_index", "cohort_size", "retention_rate")
            .orderBy("cohort_day", "day_index"))
