"""What the queries on players' time with a game return, as DuckDB SQL over the extracts."""

from spinlens.operators.base_sql import ctes, pct

CHURN_DESTINATIONS = ctes("cdaily", "pdays", "cutoffs") + f""", activity AS (
    SELECT game_id, player_id, play_date FROM cdaily UNION SELECT game_id, player_id, play_date FROM pdays),
churned AS (
    SELECT game_id, player_id, MAX(play_date) AS last_date FROM cdaily JOIN cutoffs USING (game_id)
    GROUP BY game_id, player_id, churn_cutoff HAVING MAX(play_date) < churn_cutoff),
moves AS (
    SELECT DISTINCT c.game_id AS from_game, a.game_id AS to_game, c.player_id FROM churned c JOIN activity a
    ON a.player_id = c.player_id AND a.game_id <> c.game_id AND a.play_date > c.last_date),
sizes AS (SELECT game_id AS from_game, COUNT(*) AS churned_players FROM churned GROUP BY game_id),
flow AS (
    SELECT from_game, to_game, COUNT(*) AS moved_players FROM moves GROUP BY ALL
    UNION ALL
    SELECT s.from_game, 'any', COUNT(DISTINCT m.player_id) FROM sizes s LEFT JOIN moves m USING (from_game) GROUP BY ALL)
SELECT from_game, to_game, churned_players, moved_players, {pct('moved_players', 'churned_players')} AS moved_pct
FROM flow JOIN sizes USING (from_game)"""

PLAYER_SURVIVAL = ctes("cdaily", "cutoffs") + """, times AS (
    SELECT game_id, player_id, MAX(play_date) < churn_cutoff AS gone,
           CASE WHEN MAX(play_date) < churn_cutoff THEN MAX(play_date) ELSE churn_cutoff END - MIN(play_date) AS time
    FROM cdaily JOIN cutoffs USING (game_id) GROUP BY game_id, player_id, churn_cutoff HAVING MIN(play_date) < churn_cutoff),
days AS (SELECT game_id, CAST(UNNEST(range(MAX(time) + 1)) AS INTEGER) AS day FROM times GROUP BY game_id),
counts AS (
    SELECT d.game_id, d.day, COUNT(*) AS at_risk, COUNT(*) FILTER (gone AND time = d.day) AS departed, COUNT(*) FILTER (NOT gone AND time = d.day) AS censored
    FROM days d JOIN times t ON t.game_id = d.game_id AND t.time >= d.day GROUP BY ALL)
SELECT c.*, (SELECT PRODUCT(1 - e.departed / e.at_risk) FROM counts e WHERE e.game_id = c.game_id AND e.day <= c.day) AS survival
FROM counts c"""

WEEKLY_PLAYER_FLOW = ctes("daily_rows") + """, active AS (SELECT DISTINCT game_id, player_id, CAST(date_trunc('week', date) AS DATE) AS week FROM daily_rows),
spans AS (SELECT game_id, MIN(date) AS a, MAX(date) AS b FROM daily_rows GROUP BY game_id),
weeks AS (SELECT game_id, a, b, CAST(UNNEST(generate_series(date_trunc('week', a), b, INTERVAL 7 DAY)) AS DATE) AS week FROM spans),
known AS (
    SELECT p.*, EXISTS (SELECT 1 FROM active q WHERE q.game_id = p.game_id AND q.player_id = p.player_id AND q.week = p.week - 7) AS was,
           EXISTS (SELECT 1 FROM active q WHERE q.game_id = p.game_id AND q.player_id = p.player_id AND q.week = p.week + 7) AS stays,
           EXISTS (SELECT 1 FROM active q WHERE q.game_id = p.game_id AND q.player_id = p.player_id AND q.week < p.week) AS old
    FROM active p)
SELECT w.game_id, w.week, CAST(LEAST(w.week + 6, w.b) - GREATEST(w.week, w.a) + 1 AS INTEGER) AS week_days,
       COUNT(k.player_id) AS active, COUNT(*) FILTER (NOT k.old) AS new_players, COUNT(*) FILTER (k.was) AS kept,
       COUNT(*) FILTER (k.old AND NOT k.was) AS returned,
       (SELECT COUNT(*) FROM known l WHERE l.game_id = w.game_id AND l.week = w.week - 7 AND NOT l.stays) AS lost
FROM weeks w LEFT JOIN known k ON k.game_id = w.game_id AND k.week = w.week
GROUP BY w.game_id, w.week, w.a, w.b"""
