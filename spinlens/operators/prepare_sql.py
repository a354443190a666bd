"""DuckDB statements of the preparation queries' results (see base_sql)."""

from spinlens.operators.base_sql import ctes

PLAYER_DAYS = ctes("pdays") + "SELECT * FROM pdays"

PLAYER_TOTALS = ctes("totals") + "SELECT * FROM totals"

FIRST_DAYS = ctes("firsts") + """
SELECT game_id, player_id, play_date, spins, rtp, prev_date, gap_days FROM firsts"""

NEXT_DAY_LABELS = ctes("has_next", "game_last") + """
SELECT h.game_id, h.player_id, h.play_date,
       CAST(CASE WHEN h.back THEN 1 WHEN h.play_date = g.last_date THEN NULL ELSE 0 END AS INTEGER)
           AS returned_next_day
FROM has_next h JOIN game_last g USING (game_id)"""

PLAYER_TYPE_DAYS = ctes("pdays", "prev") + """,
firsts_seen AS (SELECT game_id, player_id, MIN(play_date) AS first_date FROM pdays GROUP BY ALL)
SELECT p.game_id, p.player_id, p.play_date, f.first_date,
       CASE WHEN p.play_date = f.first_date THEN 'new' ELSE 'returning' END AS player_type,
       CAST(p.play_date - p.prev_date AS INTEGER) AS gap_days
FROM prev p JOIN firsts_seen f USING (game_id, player_id)"""

FDR_RECORDS = ctes("records_c") + "SELECT * FROM records_c"

FDR_RECORDS_FLAGGED = ctes("flagged") + "SELECT * FROM flagged"

LOGIN_COUNT_RECOMPUTE = ctes("cdaily", "cdays") + """,
up AS (SELECT game_id, player_id, play_date, MAX(login_count_d7) AS upstream_login_count
       FROM cdaily GROUP BY ALL),
counted AS (
    SELECT a.game_id, a.player_id, a.play_date, CAST(COUNT(*) AS INTEGER) AS login_count
    FROM cdays a JOIN cdays b ON a.game_id = b.game_id AND a.player_id = b.player_id
     AND b.play_date BETWEEN a.play_date - 6 AND a.play_date
    GROUP BY ALL)
SELECT c.game_id, c.player_id, c.play_date, c.login_count, u.upstream_login_count,
       CASE WHEN c.login_count = u.upstream_login_count THEN 1 ELSE 0 END AS matches
FROM counted c JOIN up u USING (game_id, player_id, play_date)"""

COHORT_MEMBERS = ctes("cdays") + """
SELECT a.game_id, a.player_id, a.play_date AS cohort_day, CAST(b.play_date - a.play_date AS INTEGER) AS day_index
FROM cdays a JOIN cdays b ON a.game_id = b.game_id AND a.player_id = b.player_id
 AND b.play_date BETWEEN a.play_date AND a.play_date + 30"""
