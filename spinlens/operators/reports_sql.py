"""DuckDB statements of the dashboard queries' results (see base_sql and the mart statements)."""

from spinlens.operators import activity_sql, cohorts_sql, segments_sql

LIST_GAMES = activity_sql.GAMES_MART.replace(
    "FROM parts GROUP BY game_id", "FROM parts GROUP BY game_id ORDER BY game_id")

LIST_DOMAINS = f"""
SELECT domain FROM ({activity_sql.DOMAINS_MART}) WHERE game_id = '320001' ORDER BY domain NULLS FIRST"""

DAU_SERIES = f"""
SELECT date, domain, SUM(player_count)::BIGINT AS player_count FROM ({activity_sql.DAU_DAILY_MART})
WHERE game_id = '320001' AND date BETWEEN DATE '2026-03-20' AND DATE '2026-04-30'
GROUP BY date, domain ORDER BY date, domain NULLS FIRST"""

RTP_SERIES = f"""
SELECT date, AVG(avg_rtp) AS avg_rtp, SUM(total_bet) AS total_bet, AVG(avg_bet) AS avg_bet,
       SUM(total_spins)::BIGINT AS total_spins FROM ({activity_sql.RTP_DAILY_MART})
WHERE game_id = '320001' AND date BETWEEN DATE '2026-03-20' AND DATE '2026-04-30'
GROUP BY date ORDER BY date"""

SEGMENT_REPORT = f"""
SELECT day_seg, spin_seg, player_count, player_pct, total_bet, bet_pct, avg_bet_per_player
FROM ({segments_sql.SEGMENT_CROSS_MART}) WHERE game_id = '310012'"""

COHORT_REPORT = f"""
SELECT cohort_day, day_index, cohort_size, retention_rate FROM ({cohorts_sql.COHORT_MATRIX_MART})
WHERE game_id = '320001' AND day_index <= 30 ORDER BY cohort_day, day_index"""
