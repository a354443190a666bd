"""Every query with a SQL statement of its result must match it, on two data sets."""

from __future__ import annotations

import pytest

from compare import compare
from conftest import data_root
from spinlens import jobs
from spinlens.operators import (activity_sql, churn_sql, cohorts_sql, first_day_sql, lifecycle_sql, monitoring_sql,
                                prepare_sql, quality_sql, reports_sql, segments_sql, value_sql)
from spinlens.plans import incremental_sql, ingest_sql, marts_sql

# (job, statement, ordered)
CASES = {
    "games_mart": (jobs.games_mart, activity_sql.GAMES_MART, False),
    "domains_mart": (jobs.domains_mart, activity_sql.DOMAINS_MART, False),
    "dau_daily_mart": (jobs.dau_daily_mart, activity_sql.DAU_DAILY_MART, False),
    "rtp_daily_mart": (jobs.rtp_daily_mart, activity_sql.RTP_DAILY_MART, False),
    "cohort_matrix_mart": (jobs.cohort_matrix_mart, cohorts_sql.COHORT_MATRIX_MART, False),
    "churn_overview_mart": (jobs.churn_overview_mart, churn_sql.CHURN_OVERVIEW_MART, False),
    "churn_exit_type_mart": (jobs.churn_exit_type_mart, churn_sql.CHURN_EXIT_TYPE_MART, False),
    "churn_last_days_mart": (jobs.churn_last_days_mart, churn_sql.CHURN_LAST_DAYS_MART, False),
    "segment_cross_mart": (jobs.segment_cross_mart, segments_sql.SEGMENT_CROSS_MART, False),
    "fdr_overview_mart": (jobs.fdr_overview_mart, first_day_sql.FDR_OVERVIEW_MART, False),
    "fdr_segments_mart": (jobs.fdr_segments_mart, first_day_sql.FDR_SEGMENTS_MART, False),
    "list_games": (jobs.list_games, reports_sql.LIST_GAMES, True),
    "list_domains": (jobs.list_domains, reports_sql.LIST_DOMAINS, True),
    "dau_series": (jobs.dau_series, reports_sql.DAU_SERIES, True),
    "rtp_series": (jobs.rtp_series, reports_sql.RTP_SERIES, True),
    "segment_report": (jobs.segment_report, reports_sql.SEGMENT_REPORT, False),
    "cohort_report": (jobs.cohort_report, reports_sql.COHORT_REPORT, True),
    "player_days": (jobs.player_days, prepare_sql.PLAYER_DAYS, False),
    "player_totals": (jobs.player_totals, prepare_sql.PLAYER_TOTALS, False),
    "first_days": (jobs.first_days, prepare_sql.FIRST_DAYS, False),
    "next_day_labels": (jobs.next_day_labels, prepare_sql.NEXT_DAY_LABELS, False),
    "player_type_days": (jobs.player_type_days, prepare_sql.PLAYER_TYPE_DAYS, False),
    "fdr_records": (jobs.fdr_records, prepare_sql.FDR_RECORDS, False),
    "fdr_records_flagged": (jobs.fdr_records_flagged, prepare_sql.FDR_RECORDS_FLAGGED, False),
    "login_count_recompute": (jobs.login_count_recompute, prepare_sql.LOGIN_COUNT_RECOMPUTE, False),
    "cohort_members": (jobs.cohort_members, prepare_sql.COHORT_MEMBERS, False),
    "fdr_coverage": (jobs.fdr_coverage, first_day_sql.FDR_COVERAGE, False),
    "first_day_luck_effect": (jobs.first_day_luck_effect, first_day_sql.FIRST_DAY_LUCK_EFFECT, False),
    "fdr_group_summary": (jobs.fdr_group_summary, first_day_sql.FDR_GROUP_SUMMARY, False),
    "fdr_spin_shares": (jobs.fdr_spin_shares, first_day_sql.FDR_SPIN_SHARES, False),
    "fdr_rtp_shares": (jobs.fdr_rtp_shares, first_day_sql.FDR_RTP_SHARES, False),
    "fdr_by_player_type": (jobs.fdr_by_player_type, first_day_sql.FDR_BY_PLAYER_TYPE, False),
    "fdr_by_gap": (jobs.fdr_by_gap, first_day_sql.FDR_BY_GAP, False),
    "daily_fdr_trend": (jobs.daily_fdr_trend, first_day_sql.DAILY_FDR_TREND, False),
    "stay_accuracy": (jobs.stay_accuracy, first_day_sql.STAY_ACCURACY, False),
    "first_day_csv_export": (jobs.first_day_csv_export, first_day_sql.FIRST_DAY_CSV_EXPORT, False),
    "first_day_json_summary": (jobs.first_day_json_summary, first_day_sql.FIRST_DAY_JSON_SUMMARY, False),
    "cohort_day1": (jobs.cohort_day1, cohorts_sql.COHORT_DAY1, False),
    "new_player_day1": (jobs.new_player_day1, cohorts_sql.NEW_PLAYER_DAY1, False),
    "day1_spread": (jobs.day1_spread, cohorts_sql.DAY1_SPREAD, False),
    "active_day1": (jobs.active_day1, cohorts_sql.ACTIVE_DAY1, False),
    "retention_breakdown": (jobs.retention_breakdown, cohorts_sql.RETENTION_BREAKDOWN, False),
    "cohort_matrix_rebuilt": (jobs.cohort_matrix_rebuilt, cohorts_sql.COHORT_MATRIX_REBUILT, False),
    "segment_margins": (jobs.segment_margins, segments_sql.SEGMENT_MARGINS, False),
    "key_segments": (jobs.key_segments, segments_sql.KEY_SEGMENTS, False),
    "spin_distribution": (jobs.spin_distribution, segments_sql.SPIN_DISTRIBUTION, False),
    "value_counts": (jobs.value_counts, segments_sql.VALUE_COUNTS, False),
    "churn_flags": (jobs.churn_flags, churn_sql.CHURN_FLAGS, False),
    "last_day_rows": (jobs.last_day_rows, churn_sql.LAST_DAY_ROWS, False),
    "exit_balance_profile": (jobs.exit_balance_profile, churn_sql.EXIT_BALANCE_PROFILE, False),
    "active_profile": (jobs.active_profile, churn_sql.ACTIVE_PROFILE, False),
    "login_stay_crosstab": (jobs.login_stay_crosstab, quality_sql.LOGIN_STAY_CROSSTAB, False),
    "stay_spot_check": (jobs.stay_spot_check, quality_sql.STAY_SPOT_CHECK, False),
    "retention_nonnull_preview": (jobs.retention_nonnull_preview, quality_sql.RETENTION_NONNULL_PREVIEW, False),
    "sparse_players": (jobs.sparse_players, quality_sql.SPARSE_PLAYERS, False),
    "player_history": (jobs.player_history, quality_sql.PLAYER_HISTORY, True),
    "load_quality_report": (jobs.load_quality_report, quality_sql.LOAD_QUALITY_REPORT, False),
    "source_period_check": (jobs.source_period_check, quality_sql.SOURCE_PERIOD_CHECK, False),
    "day0_vs_dau": (jobs.day0_vs_dau, quality_sql.DAY0_VS_DAU, False),
    "source_dau_compare": (jobs.source_dau_compare, quality_sql.SOURCE_DAU_COMPARE, False),
    "source_retention_compare": (jobs.source_retention_compare, quality_sql.SOURCE_RETENTION_COMPARE, False),
    "retention_overall_means": (jobs.retention_overall_means, quality_sql.RETENTION_OVERALL_MEANS, False),
    "retention_flag_accuracy": (jobs.retention_flag_accuracy, quality_sql.RETENTION_FLAG_ACCURACY, False),
    "weekly_cohort_retention": (jobs.weekly_cohort_retention, cohorts_sql.WEEKLY_COHORT_RETENTION, False),
    "ingest_mode_stats": (jobs.ingest_mode_stats, ingest_sql.INGEST_MODE_STATS, False),
    "ingest_player_daily": (jobs.ingest_player_daily, ingest_sql.INGEST_PLAYER_DAILY, False),
    "ingest_cohort_base": (jobs.ingest_cohort_base, ingest_sql.INGEST_COHORT_BASE, False),
    "upsert_daily_marts": (jobs.upsert_daily_marts, incremental_sql.UPSERT_DAILY_MARTS, False),
    "first_day_rollforward": (jobs.first_day_rollforward, incremental_sql.FIRST_DAY_ROLLFORWARD, False),
    "refresh_marts": (jobs.refresh_marts, marts_sql.REFRESH_MARTS, False),
    "export_marts": (jobs.export_marts, marts_sql.EXPORT_MARTS, False),
    "daily_figure_revisions": (jobs.daily_figure_revisions, monitoring_sql.DAILY_FIGURE_REVISIONS, False),
    "daily_health_check": (jobs.daily_health_check, monitoring_sql.DAILY_HEALTH_CHECK, False),
    "payout_rate_check": (jobs.payout_rate_check, monitoring_sql.PAYOUT_RATE_CHECK, False),
    "churn_destinations": (jobs.churn_destinations, lifecycle_sql.CHURN_DESTINATIONS, False),
    "player_survival": (jobs.player_survival, lifecycle_sql.PLAYER_SURVIVAL, False),
    "weekly_player_flow": (jobs.weekly_player_flow, lifecycle_sql.WEEKLY_PLAYER_FLOW, False),
    "player_value_curve": (jobs.player_value_curve, value_sql.PLAYER_VALUE_CURVE, False),
    "bet_concentration": (jobs.bet_concentration, value_sql.BET_CONCENTRATION, False),
}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, data):
    source = data_root() / data
    if not source.exists():
        pytest.skip(f"{source} is missing")
    job, sql, ordered = CASES[name]
    problems = compare(job(spark, str(source)), sql, str(source), ordered)
    assert not problems, "\n".join(problems)
