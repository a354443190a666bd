"""DuckDB statements of the cohort and day-1 retention queries' results (see base_sql)."""

from spinlens.operators.base_sql import ctes, pct

COHORT_MATRIX_MART = ctes("matrix") + "SELECT * FROM matrix"

COHORT_DAY1 = ctes("crows") + f""",
c AS (SELECT game_id, cohort_day,
             COUNT(DISTINCT CASE WHEN day_index = 0 THEN player_id END) AS cohort_size,
             COUNT(DISTINCT CASE WHEN day_index = 1 THEN player_id END) AS returned_day1
      FROM crows WHERE cohort_day BETWEEN DATE '2026-03-16' AND DATE '2026-04-30' GROUP BY ALL)
SELECT game_id, cohort_day, cohort_size, returned_day1, {pct('returned_day1', 'cohort_size', 1)} AS day1_pct
FROM c WHERE cohort_size > 0"""

NEW_PLAYER_DAY1 = ctes("pdays") + f""",
f AS (SELECT game_id, player_id, MIN(play_date) AS first_date FROM pdays GROUP BY ALL),
g AS (SELECT f.game_id, f.first_date, COUNT(*) AS new_players,
             COUNT(n.player_id) AS returned_day1
      FROM f LEFT JOIN pdays n ON n.game_id = f.game_id AND n.player_id = f.player_id
       AND n.play_date = f.first_date + 1
      WHERE f.first_date BETWEEN DATE '2026-03-16' AND DATE '2026-04-30' GROUP BY ALL)
SELECT *, {pct('returned_day1', 'new_players', 1)} AS day1_pct FROM g"""

DAY1_SPREAD = ctes("records_u") + f""",
d AS (SELECT game_id, play_date, COUNT(*) AS n, COUNT(*) FILTER (WHERE label = 1) AS r
      FROM records_u WHERE player_type = 'new' GROUP BY ALL),
dr AS (SELECT *, {pct('r', 'n', 1)} AS rate FROM d)
SELECT game_id, SUM(n)::BIGINT AS new_players, {pct('SUM(r)', 'SUM(n)', 1)} AS pooled_day1_pct,
       COUNT(*) AS days, MIN(rate) AS min_daily_pct, MAX(rate) AS max_daily_pct,
       quantile_cont(rate, 0.5) AS median_daily_pct
FROM dr GROUP BY game_id"""

ACTIVE_DAY1 = ctes("pdays", "cdays") + f""",
days AS (SELECT 'wide' AS source, game_id, player_id, play_date FROM pdays
         UNION ALL SELECT 'cohort', game_id, player_id, play_date FROM cdays),
g AS (SELECT a.source, a.game_id, a.play_date, COUNT(*) AS active_players, COUNT(b.player_id) AS returned
      FROM days a LEFT JOIN days b ON a.source = b.source AND a.game_id = b.game_id
       AND a.player_id = b.player_id AND b.play_date = a.play_date + 1
      GROUP BY ALL)
SELECT *, {pct('returned', 'active_players', 1)} AS day1_pct FROM g"""

RETENTION_BREAKDOWN = ctes("firsts", "has_next") + f""",
t AS (SELECT h.game_id, h.play_date, h.back,
             EXISTS (SELECT 1 FROM firsts f WHERE f.game_id = h.game_id AND f.player_id = h.player_id
                     AND f.play_date = h.play_date) AS is_first
      FROM has_next h),
g AS (SELECT game_id, play_date, COUNT(*) AS active_players,
             COUNT(*) FILTER (WHERE is_first) AS first_day_players,
             COUNT(*) FILTER (WHERE is_first AND back) AS first_day_returned,
             COUNT(*) FILTER (WHERE NOT is_first) AS other_players,
             COUNT(*) FILTER (WHERE NOT is_first AND back) AS other_returned
      FROM t GROUP BY ALL)
SELECT game_id, play_date, active_players, first_day_players,
       {pct('first_day_players', 'active_players', 1)} AS first_day_share_pct, first_day_returned,
       {pct('first_day_returned', 'first_day_players', 1)} AS first_day_ret_pct,
       other_players, other_returned, {pct('other_returned', 'other_players', 1)} AS other_ret_pct
FROM g"""

COHORT_MATRIX_REBUILT = ctes("matrix", "cdays") + """,
members AS (
    SELECT a.game_id, a.player_id, a.play_date AS cohort_day, b.play_date - a.play_date AS day_index
    FROM cdays a JOIN cdays b ON a.game_id = b.game_id AND a.player_id = b.player_id
     AND b.play_date BETWEEN a.play_date AND a.play_date + 30),
rebuilt AS (
    SELECT c.game_id, c.cohort_day, c.day_index, c.n AS rebuilt_size, c.n / z.n AS rebuilt_rate
    FROM (SELECT game_id, cohort_day, day_index, COUNT(DISTINCT player_id) AS n FROM members GROUP BY ALL) c
    JOIN (SELECT game_id, cohort_day, COUNT(DISTINCT player_id)::DOUBLE AS n FROM members
          WHERE day_index = 0 GROUP BY ALL) z USING (game_id, cohort_day))
SELECT COALESCE(r.game_id, m.game_id) AS game_id, COALESCE(r.cohort_day, m.cohort_day) AS cohort_day,
       CAST(COALESCE(r.day_index, m.day_index) AS INTEGER) AS day_index, r.rebuilt_size, r.rebuilt_rate,
       m.cohort_size AS delivered_size, m.retention_rate AS delivered_rate,
       m.cohort_size - r.rebuilt_size AS size_diff
FROM rebuilt r FULL JOIN matrix m
  ON r.game_id = m.game_id AND r.cohort_day = m.cohort_day AND r.day_index = m.day_index"""

WEEKLY_COHORT_RETENTION = ctes("pdays", "game_last") + f""",
f AS (SELECT game_id, player_id, MIN(play_date) AS first_date FROM pdays GROUP BY ALL),
t AS (SELECT f.game_id, CAST(date_trunc('week', f.first_date) AS DATE) AS first_week,
             f.first_date + 7 <= g.last_date AS s7, f.first_date + 30 <= g.last_date AS s30,
             EXISTS (SELECT 1 FROM pdays p WHERE p.game_id = f.game_id AND p.player_id = f.player_id
                     AND p.play_date = f.first_date + 7) AS b7,
             EXISTS (SELECT 1 FROM pdays p WHERE p.game_id = f.game_id AND p.player_id = f.player_id
                     AND p.play_date = f.first_date + 30) AS b30
      FROM f JOIN game_last g USING (game_id)),
a AS (SELECT game_id, first_week, COUNT(*) AS new_players,
             COUNT(*) FILTER (WHERE s7) AS d7_observable, COUNT(*) FILTER (WHERE s7 AND b7) AS d7_returned,
             COUNT(*) FILTER (WHERE s30) AS d30_observable, COUNT(*) FILTER (WHERE s30 AND b30) AS d30_returned
      FROM t GROUP BY ALL)
SELECT game_id, first_week, new_players, d7_observable, d7_returned, {pct('d7_returned', 'd7_observable', 1)} AS d7_pct,
       d30_observable, d30_returned, {pct('d30_returned', 'd30_observable', 1)} AS d30_pct
FROM a"""
