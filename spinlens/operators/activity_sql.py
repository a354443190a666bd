"""DuckDB statements of the daily activity marts' results (see base_sql)."""

from spinlens.operators.base_sql import ctes

DAU_DAILY_MART = ctes("cells") + "SELECT date, game_id, domain, player_count FROM cells"

RTP_DAILY_MART = ctes("cells") + """
SELECT date, game_id, domain, avg_rtp, total_bet, avg_bet, total_spins FROM cells"""

DOMAINS_MART = ctes("cells", "cdaily") + """
SELECT game_id, domain FROM cells WHERE from_wide
UNION
SELECT game_id, domain FROM cdaily"""

GAMES_MART = ctes("cells", "matrix", "mart_records") + """,
parts AS (
    SELECT game_id, date AS d_from, date AS d_to, 1 AS w, 0 AS c, 0 AS f FROM cells WHERE from_wide
    UNION ALL SELECT game_id, NULL, NULL, 0, 0, 0 FROM cells
    UNION ALL SELECT game_id, cohort_day, cohort_day, 0, 1, 0 FROM matrix
    UNION ALL SELECT DISTINCT game_id, NULL, NULL, 0, 0, 1 FROM mart_records)
SELECT game_id, MIN(d_from) AS date_from, MAX(d_to) AS date_to, MAX(w) AS has_wide,
       MAX(c) AS has_cohort, MAX(f) AS has_fdr
FROM parts GROUP BY game_id"""
