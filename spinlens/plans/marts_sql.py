"""DuckDB statements of the row counts the refresh and export jobs report."""

from spinlens.operators import activity_sql, churn_sql, cohorts_sql, first_day_sql, segments_sql

_MARTS = {
    "games": activity_sql.GAMES_MART,
    "domains": activity_sql.DOMAINS_MART,
    "dau_daily": activity_sql.DAU_DAILY_MART,
    "rtp_daily": activity_sql.RTP_DAILY_MART,
    "cohort_matrix": cohorts_sql.COHORT_MATRIX_MART,
    "churn_overview": churn_sql.CHURN_OVERVIEW_MART,
    "churn_exit_type": churn_sql.CHURN_EXIT_TYPE_MART,
    "churn_last_days": churn_sql.CHURN_LAST_DAYS_MART,
    "segment_cross": segments_sql.SEGMENT_CROSS_MART,
    "fdr_overview": first_day_sql.FDR_OVERVIEW_MART,
    "fdr_segments": first_day_sql.FDR_SEGMENTS_MART,
}

MART_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, COUNT(*)::BIGINT AS row_count FROM ({sql})" for name, sql in _MARTS.items())

# Every mart, as refresh_marts and export_marts (group 'all') report them.
REFRESH_MARTS = MART_ROW_COUNTS
EXPORT_MARTS = MART_ROW_COUNTS
