"""What the queries on players' value return, as DuckDB SQL over the extracts."""

from spinlens.operators.base_sql import ctes, pct

PLAYER_VALUE_CURVE = ctes("normal") + """, firsts AS (
    SELECT game_id, player_id, MIN(play_date) AS first_date, CAST(date_trunc('week', MIN(play_date)) AS DATE) AS first_week
    FROM normal GROUP BY ALL),
intakes AS (SELECT game_id, first_week, COUNT(*) AS players FROM firsts GROUP BY ALL),
last_dates AS (SELECT game_id, MAX(play_date) AS last_date FROM normal GROUP BY ALL),
grid AS (
    SELECT i.*, CAST(d.day AS INTEGER) AS day_offset
    FROM intakes i JOIN last_dates l USING (game_id) JOIN range(31) d(day) ON i.first_week + 6 + CAST(d.day AS INTEGER) <= l.last_date),
sums AS (
    SELECT g.game_id, g.first_week, g.day_offset, g.players,
           COALESCE(SUM(r.total_bet), 0) AS total_bet, COALESCE(SUM(r.total_bet * (1 - r.rtp)), 0) AS house_win
    FROM grid g JOIN firsts f USING (game_id, first_week)
    JOIN normal r ON r.game_id = f.game_id AND r.player_id = f.player_id AND r.play_date <= f.first_date + g.day_offset
    GROUP BY ALL)
SELECT *, total_bet / players AS bet_per_player, house_win / players AS win_per_player FROM sums"""

BET_CONCENTRATION = ctes("totals") + f""", ranked AS (
    SELECT game_id, COALESCE(total_bet, 0) AS bet, ROW_NUMBER() OVER (PARTITION BY game_id ORDER BY COALESCE(total_bet, 0) DESC) AS place,
           COUNT(*) OVER (PARTITION BY game_id) AS n, SUM(COALESCE(total_bet, 0)) OVER (PARTITION BY game_id) AS all_bets
    FROM totals)
SELECT game_id, top_pct, COUNT(*) AS players, SUM(bet) AS total_bet, MIN(bet) AS min_bet, {pct('SUM(bet)', 'MAX(all_bets)')} AS bet_pct
FROM ranked JOIN (VALUES (1), (5), (10), (20), (50)) t(top_pct) ON place <= (n * top_pct + 99) // 100
GROUP BY game_id, top_pct"""
