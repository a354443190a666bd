"""Runnable jobs: one function per query, each taking (spark, source_dir).

source_dir holds the delivered extracts (mode_stats, player_daily,
cohort_base, retention_ref, game_sources), each as a Parquet file or folder.
Every job reads them with their declared schemas and returns a DataFrame;
jobs that publish tables also write them under a fresh folder in the
session's checkpoint root, or under out_dir when given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spinlens.operators import (activity, churn, cohorts, first_day, lifecycle, luck, monitoring, paths, prepare, quality, reports,
                                segments, value)
from spinlens.plans import active_players, churn_model, incremental, ingest, marts as mart_plans, model, studies
from spinlens import schemas
from spinlens.session import work_dir
from spinlens.sources.extracts import Extracts
from spinlens.sources.sinks import stored

# Dashboard and study parameters used when a job is run without arguments.
DASHBOARD_GAME = "320001"
SEGMENT_GAME = "310012"
SERIES_FROM, SERIES_TO = "2026-03-20", "2026-04-30"
DAY1_START, DAY1_END = "2026-03-16", "2026-04-30"
UPSERT_SPLIT = "2026-04-15 00:00:00"
MODEL_SPLIT = "2026-04-15"
CHURN_TRAINING_DAY, CHURN_SCORED_DAY = "2026-04-20", "2026-05-02"


def _marts(spark: SparkSession, source_dir: str) -> mart_plans.Marts:
    return mart_plans.Marts(Extracts(spark, source_dir))


def _both_games(ex: Extracts) -> DataFrame:
    return ex.wide_games.join(ex.cohort_games, "game_id", "inner")


# ---- marts -------------------------------------------------------------------

def games_mart(spark, source_dir):
    return activity.game_catalog_direct(Extracts(spark, source_dir)).to(schemas.MARTS["games"])


def domains_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("domains")


def dau_daily_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("dau_daily")


def rtp_daily_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("rtp_daily")


def cohort_matrix_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("cohort_matrix")


def churn_overview_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("churn_overview")


def churn_exit_type_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("churn_exit_type")


def churn_last_days_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("churn_last_days")


def segment_cross_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("segment_cross")


def fdr_overview_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("fdr_overview")


def fdr_segments_mart(spark, source_dir):
    return _marts(spark, source_dir).mart("fdr_segments")


def refresh_marts(spark, source_dir, out_dir=None):
    out = out_dir or work_dir(spark, "marts")
    return mart_plans.refresh(Extracts(spark, source_dir), out)


def export_marts(spark, source_dir, group="all", fmt="csv", out_dir=None, marts_dir=None):
    out = out_dir or work_dir(spark, "export")
    return mart_plans.export(Extracts(spark, source_dir), out, group, fmt, marts_dir)


# ---- dashboard ---------------------------------------------------------------

# With marts_dir, the folder that refresh_marts wrote, reports read the published marts.

def _report_mart(spark, source_dir, name, marts_dir):
    if marts_dir:
        return mart_plans.published(spark, marts_dir, name)
    return games_mart(spark, source_dir) if name == "games" else _marts(spark, source_dir).mart(name)


def list_games(spark, source_dir, marts_dir=None):
    return reports.list_games(_report_mart(spark, source_dir, "games", marts_dir))


def list_domains(spark, source_dir, game_id=DASHBOARD_GAME, marts_dir=None):
    return reports.list_domains(_report_mart(spark, source_dir, "domains", marts_dir), game_id)


def dau_series(spark, source_dir, game_id=DASHBOARD_GAME, domain=None,
               date_from=SERIES_FROM, date_to=SERIES_TO, marts_dir=None):
    return reports.dau_series(_report_mart(spark, source_dir, "dau_daily", marts_dir), game_id, domain, date_from, date_to)


def rtp_series(spark, source_dir, game_id=DASHBOARD_GAME, domain=None,
               date_from=SERIES_FROM, date_to=SERIES_TO, marts_dir=None):
    return reports.rtp_series(_report_mart(spark, source_dir, "rtp_daily", marts_dir), game_id, domain, date_from, date_to)


def segment_report(spark, source_dir, game_id=SEGMENT_GAME, marts_dir=None):
    return reports.segment_report(_report_mart(spark, source_dir, "segment_cross", marts_dir), game_id)


def churn_report(spark, source_dir, game_id=DASHBOARD_GAME, marts_dir=None):
    names = ("churn_overview", "churn_exit_type", "churn_last_days")
    return reports.churn_report(*(_report_mart(spark, source_dir, n, marts_dir) for n in names), game_id)


def first_day_report(spark, source_dir, game_id=DASHBOARD_GAME, marts_dir=None):
    names = ("fdr_overview", "fdr_segments")
    return reports.first_day_report(*(_report_mart(spark, source_dir, n, marts_dir) for n in names), game_id)


def cohort_report(spark, source_dir, game_id=DASHBOARD_GAME, max_day=30, marts_dir=None):
    return reports.cohort_report(_report_mart(spark, source_dir, "cohort_matrix", marts_dir), game_id, max_day)


def domain_migration(spark, source_dir):
    return activity.domain_migration(activity.daily_rows(Extracts(spark, source_dir)))


# ---- preparation -------------------------------------------------------------

def player_days(spark, source_dir):
    return _marts(spark, source_dir).player_days


def player_totals(spark, source_dir):
    return _marts(spark, source_dir).player_totals


def first_days(spark, source_dir):
    return prepare.first_days(_marts(spark, source_dir).player_days)


def next_day_labels(spark, source_dir, censor=True):
    return prepare.next_day_labels(_marts(spark, source_dir).player_days, censor)


def player_type_days(spark, source_dir):
    return prepare.player_type_days(_marts(spark, source_dir).player_days)


def login_count_recompute(spark, source_dir):
    return prepare.login_counts(Extracts(spark, source_dir).cohort_daily)


def cohort_members(spark, source_dir, max_day=30):
    return prepare.cohort_members(Extracts(spark, source_dir).cohort_days, max_day)


def fdr_records(spark, source_dir, censor=True):
    return prepare.fdr_records(_marts(spark, source_dir).player_days, censor)


def fdr_records_flagged(spark, source_dir):
    return _marts(spark, source_dir).flagged


# ---- first-day retention -----------------------------------------------------

def fdr_coverage(spark, source_dir):
    m = _marts(spark, source_dir)
    return first_day.fdr_coverage({"flagged": m.flagged, "gaps": m.gap_records})


def fdr_group_summary(spark, source_dir):
    m = _marts(spark, source_dir)
    records = first_day.outcome_records(prepare.fdr_records(m.player_days, censor=False), m.flagged)
    return first_day.fdr_group_summary(stored(records, "first-day-records"))


def fdr_spin_shares(spark, source_dir):
    return first_day.fdr_spin_shares(fdr_records(spark, source_dir, censor=False))


def fdr_rtp_shares(spark, source_dir):
    return first_day.fdr_rtp_shares(fdr_records(spark, source_dir, censor=False))


def fdr_by_player_type(spark, source_dir):
    return first_day.fdr_by_player_type(fdr_records(spark, source_dir, censor=False))


def fdr_by_gap(spark, source_dir):
    return first_day.fdr_by_gap(fdr_records(spark, source_dir, censor=False))


def daily_fdr_trend(spark, source_dir):
    return first_day.daily_fdr_trend(_marts(spark, source_dir).records)


def first_day_luck_effect(spark, source_dir):
    return luck.first_day_luck_effect(_marts(spark, source_dir).records)


def stay_accuracy(spark, source_dir):
    return first_day.stay_accuracy(_marts(spark, source_dir).flagged)


# ---- cohorts and day-1 retention ---------------------------------------------

def cohort_day1(spark, source_dir, start=DAY1_START, end=DAY1_END):
    return cohorts.cohort_day1(Extracts(spark, source_dir).cohort_rows, start, end)


def new_player_day1(spark, source_dir, start=DAY1_START, end=DAY1_END):
    return cohorts.new_player_day1(_marts(spark, source_dir).player_days, start, end)


def day1_spread(spark, source_dir):
    return cohorts.day1_spread(fdr_records(spark, source_dir, censor=False))


def active_day1(spark, source_dir):
    m = _marts(spark, source_dir)
    return cohorts.active_day1(m.player_days, m.ex.cohort_days)


def weekly_cohort_retention(spark, source_dir):
    return cohorts.weekly_cohort_retention(_marts(spark, source_dir).player_days)


def retention_breakdown(spark, source_dir):
    return cohorts.retention_breakdown(_marts(spark, source_dir).player_days)


def cohort_matrix_rebuilt(spark, source_dir, max_day=30):
    ex = Extracts(spark, source_dir)
    rebuilt = cohorts.cohort_matrix(prepare.cohort_members(ex.cohort_days, max_day), max_day)
    return cohorts.matrix_reconcile(rebuilt, cohorts.cohort_matrix(ex.cohort_rows, max_day))


# ---- segments ----------------------------------------------------------------

def segment_margins(spark, source_dir):
    return segments.segment_margins(player_totals(spark, source_dir))


def key_segments(spark, source_dir, min_bet_pct=1.0):
    return segments.key_segments(segment_margins(spark, source_dir), min_bet_pct)


def spin_distribution(spark, source_dir):
    return segments.spin_distribution(stored(player_totals(spark, source_dir), "player-totals"))


def approx_spin_percentiles(spark, source_dir):
    return segments.approx_spin_percentiles(player_totals(spark, source_dir))


def value_counts(spark, source_dir):
    m = _marts(spark, source_dir)
    ex = m.ex
    return segments.value_counts([
        ("play_days", m.player_totals, "play_days", 15),
        ("login_count_d7", ex.cohort_daily, "login_count_d7", 20),
        ("stay", ex.cohort_daily, "stay", None),
        ("day_index", ex.cohort_rows, "day_index", 30),
    ])


def approx_dau(spark, source_dir):
    return activity.approx_dau(activity.daily_rows(Extracts(spark, source_dir)))


# ---- churn -------------------------------------------------------------------

def churn_flags(spark, source_dir):
    return churn.churn_flags(Extracts(spark, source_dir).cohort_daily)


def last_day_rows(spark, source_dir):
    return churn.last_day_rows(Extracts(spark, source_dir).cohort_daily)


def exit_balance_profile(spark, source_dir):
    return churn.exit_balance_profile(stored(last_day_rows(spark, source_dir), "last-days"))


def active_profile(spark, source_dir):
    rows = churn.last_day_rows(Extracts(spark, source_dir).cohort_daily, populations=("active",))
    return churn.active_profile(stored(rows, "last-days"))


# ---- data quality and reconciliation -----------------------------------------

def table_profile(spark, source_dir):
    ex = Extracts(spark, source_dir)
    names = ("mode_stats", "player_daily", "cohort_base", "retention_ref", "game_sources")
    return quality.table_profile({n: ex.table(n) for n in names})


def login_stay_crosstab(spark, source_dir, max_logins=3):
    return quality.login_stay_crosstab(Extracts(spark, source_dir).cohort_daily, max_logins)


def stay_spot_check(spark, source_dir, n=5):
    ex = Extracts(spark, source_dir)
    return quality.stay_spot_check(ex.cohort_daily, n)


def retention_nonnull_preview(spark, source_dir, n=10):
    return quality.retention_nonnull_preview(Extracts(spark, source_dir).retention_ref, n)


def sparse_players(spark, source_dir, lo=2, hi=5, n=5):
    return quality.sparse_players(Extracts(spark, source_dir).cohort_rows, lo, hi, n)


def player_history(spark, source_dir):
    ex = Extracts(spark, source_dir)
    return quality.player_history(ex.cohort_base, quality.sparse_players(ex.cohort_rows))


def load_quality_report(spark, source_dir):
    ex = Extracts(spark, source_dir)
    return quality.load_quality_report(ex.mode_stats, ex.player_daily)


def source_period_check(spark, source_dir):
    ex = Extracts(spark, source_dir)
    return quality.source_period_check(ex.game_sources, ex.mode_stats, ex.player_daily, ex.cohort_base)


def day0_vs_dau(spark, source_dir):
    ex = Extracts(spark, source_dir)
    return quality.day0_vs_dau(ex.cohort_rows, ex.cohort_daily)


def source_dau_compare(spark, source_dir):
    m = _marts(spark, source_dir)
    return quality.source_dau_compare(m.player_days, m.ex.cohort_daily, _both_games(m.ex))


def source_retention_compare(spark, source_dir, start=DAY1_START, end=DAY1_END):
    m = _marts(spark, source_dir)
    return quality.source_retention_compare(
        cohorts.new_player_day1(m.player_days, start, end),
        cohorts.cohort_day1(m.ex.cohort_rows, start, end), _both_games(m.ex))


def retention_overall_means(spark, source_dir):
    return quality.retention_overall_means(cohort_day1(spark, source_dir), source_retention_compare(spark, source_dir))


def retention_flag_accuracy(spark, source_dir):
    m = _marts(spark, source_dir)
    return quality.retention_flag_accuracy(m.ex.retention_ref, m.player_days, m.ex.wide_games)


# ---- ingestion ---------------------------------------------------------------

def ingest_mode_stats(spark, source_dir, out_dir=None):
    return ingest.ingest_mode_stats(Extracts(spark, source_dir), out_dir or work_dir(spark, "ingest"))


def ingest_player_daily(spark, source_dir, out_dir=None):
    return ingest.ingest_player_daily(Extracts(spark, source_dir), out_dir or work_dir(spark, "ingest"))


def ingest_cohort_base(spark, source_dir, out_dir=None):
    return ingest.ingest_cohort_base(Extracts(spark, source_dir), out_dir or work_dir(spark, "ingest"))


# ---- studies -----------------------------------------------------------------

def first_day_csv_export(spark, source_dir, out_dir=None):
    return studies.first_day_csv_export(_marts(spark, source_dir).player_days,
                                        out_dir or work_dir(spark, "first-day"))


def first_day_json_summary(spark, source_dir, out_dir=None):
    out = out_dir or work_dir(spark, "first-day")
    return studies.first_day_json_summary(_marts(spark, source_dir).player_days, out)


def fdr_varx_json_report(spark, source_dir, out_dir=None):
    return studies.flagged_json_report(_marts(spark, source_dir).flagged,
                                       out_dir or work_dir(spark, "first-day-report"))


# ---- incremental jobs and models ---------------------------------------------

def upsert_daily_marts(spark, source_dir, split=UPSERT_SPLIT, out_dir=None):
    return incremental.upsert_daily_marts(Extracts(spark, source_dir), split,
                                          out_dir or work_dir(spark, "daily-cells"))


def first_day_rollforward(spark, source_dir, out_dir=None):
    return incremental.first_day_rollforward(_marts(spark, source_dir).player_days,
                                             out_dir or work_dir(spark, "rollforward"))


def first_day_return_model(spark, source_dir, split=MODEL_SPLIT, out_dir=None):
    records = prepare.fdr_records(_marts(spark, source_dir).player_days, censor=True)
    return model.first_day_return_model(records, split, out_dir or work_dir(spark, "return-model"))


# ---- monitoring --------------------------------------------------------------

def daily_figure_revisions(spark, source_dir):
    return monitoring.daily_figure_revisions(Extracts(spark, source_dir).normal_rows)


def daily_health_check(spark, source_dir):
    m = _marts(spark, source_dir)
    return monitoring.daily_health_check(m.player_days, m.ex.game_sources)


def payout_rate_check(spark, source_dir):
    return monitoring.payout_rate_check(Extracts(spark, source_dir).normal_rows)


# ---- players' time and value -------------------------------------------------

def churn_destinations(spark, source_dir):
    ex = Extracts(spark, source_dir)
    return lifecycle.churn_destinations(ex.cohort_daily, ex.normal_rows)


def player_survival(spark, source_dir):
    return lifecycle.player_survival(Extracts(spark, source_dir).cohort_daily)


def weekly_player_flow(spark, source_dir):
    return lifecycle.weekly_player_flow(activity.daily_rows(Extracts(spark, source_dir)))


def player_value_curve(spark, source_dir):
    return value.player_value_curve(Extracts(spark, source_dir).normal_rows)


def bet_concentration(spark, source_dir):
    return value.bet_concentration(player_totals(spark, source_dir))


def play_sequences(spark, source_dir):
    return paths.play_sequences(activity.daily_rows(Extracts(spark, source_dir)))


def active_players_any_period(spark, source_dir, out_dir=None):
    path = f"{out_dir or work_dir(spark, 'active-players')}/daily_players"
    active_players.store_daily_players(activity.daily_rows(Extracts(spark, source_dir)), path)
    return active_players.active_players(active_players.stored_daily_players(spark, path))


def churn_risk_model(spark, source_dir, last_training_day=CHURN_TRAINING_DAY, scored_day=CHURN_SCORED_DAY, out_dir=None):
    return churn_model.churn_risk_model(Extracts(spark, source_dir).cohort_daily, last_training_day, scored_day,
                                        out_dir or work_dir(spark, "churn-model"))
