"""DuckDB statements of the ingestion jobs' published rows (see operators.base_sql)."""

from spinlens.operators.base_sql import ctes, nn

INGEST_MODE_STATS = ctes("wide_games") + f"""
SELECT game_id, player_id, CAST(stat_time AS DATE) AS play_date, stat_time, domain, mode, spins,
       {nn('total_bet')} AS total_bet, {nn('avg_bet')} AS avg_bet, {nn('rtp')} AS rtp, loaded_at
FROM mode_stats
WHERE game_id IN (SELECT game_id FROM wide_games)
  AND NOT COALESCE(spins < 0, FALSE) AND NOT COALESCE(total_bet < 0, FALSE)"""

# The newest delivery per key: latest load, then most spins, then the smallest domain in byte order;
# further ties go to the larger remaining values.
INGEST_PLAYER_DAILY = ctes("cdaily") + """
SELECT game_id, player_id, play_date, domain, spins, avg_bet, rtp, win_ratio, entry_balance, exit_balance,
       free_games, bonus_games, login_count_d7, stay, loaded_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY game_id, player_id, play_date
          ORDER BY loaded_at DESC, spins DESC NULLS LAST, domain ASC NULLS LAST, avg_bet DESC NULLS LAST,
                   rtp DESC NULLS LAST, win_ratio DESC NULLS LAST, entry_balance DESC NULLS LAST,
                   exit_balance DESC NULLS LAST, free_games DESC NULLS LAST, bonus_games DESC NULLS LAST,
                   login_count_d7 DESC NULLS LAST, stay DESC NULLS LAST) AS rn
      FROM cdaily)
WHERE rn = 1"""

INGEST_COHORT_BASE = ctes("cohort_games") + """
SELECT DISTINCT game_id, player_id, cohort_day, day_index FROM cohort_base
WHERE game_id IN (SELECT game_id FROM cohort_games) AND day_index >= 0"""
