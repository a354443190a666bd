"""DuckDB statements of the churn queries' results (see base_sql)."""

from spinlens.operators.base_sql import ctes, half_up, pct

_LAST = ctes("cdaily", "cutoffs") + """,
last_all AS (SELECT game_id, player_id, MAX(play_date) AS last_date FROM cdaily GROUP BY ALL),
last_pre AS (SELECT d.game_id, d.player_id, MAX(d.play_date) AS last_date
             FROM cdaily d JOIN cutoffs c USING (game_id) WHERE d.play_date < c.churn_cutoff GROUP BY ALL),
pre_rows AS (SELECT d.* FROM cdaily d JOIN last_pre l
             ON d.game_id = l.game_id AND d.player_id = l.player_id AND d.play_date = l.last_date),
ldr AS (
    SELECT 'pre_cutoff' AS population, * FROM pre_rows
    UNION ALL
    SELECT 'churned', p.* FROM pre_rows p JOIN last_all a USING (game_id, player_id)
    JOIN cutoffs c USING (game_id) WHERE a.last_date < c.churn_cutoff
    UNION ALL
    SELECT 'active', d.* FROM cdaily d JOIN last_all a
      ON d.game_id = a.game_id AND d.player_id = a.player_id AND d.play_date = a.last_date
    JOIN cutoffs c ON c.game_id = d.game_id WHERE a.last_date >= c.churn_cutoff)
"""

CHURN_OVERVIEW_MART = ctes("cdaily", "cutoffs") + """,
last_all AS (SELECT game_id, player_id, MAX(play_date) AS last_date FROM cdaily GROUP BY ALL)
SELECT l.game_id, COUNT(*) AS total_players,
       COUNT(*) FILTER (WHERE l.last_date < c.churn_cutoff) AS churned_players,
       COUNT(*) FILTER (WHERE l.last_date >= c.churn_cutoff) AS active_players,
       (COUNT(*) FILTER (WHERE l.last_date < c.churn_cutoff))::DOUBLE / COUNT(*) AS churn_rate,
       c.churn_cutoff
FROM last_all l JOIN cutoffs c USING (game_id) GROUP BY l.game_id, c.churn_cutoff"""

CHURN_FLAGS = ctes("cdaily", "cutoffs") + """
SELECT d.game_id, d.player_id, MAX(d.play_date) AS last_date, COUNT(DISTINCT d.play_date) AS total_days,
       CAST(CASE WHEN MAX(d.play_date) < MAX(c.churn_cutoff) THEN 1 ELSE 0 END AS INTEGER) AS is_churned
FROM cdaily d JOIN cutoffs c USING (game_id) GROUP BY d.game_id, d.player_id"""

LAST_DAY_ROWS = _LAST + """
SELECT population, game_id, player_id, play_date, spins, avg_bet, rtp, win_ratio, entry_balance,
       exit_balance, free_games, bonus_games FROM ldr"""

CHURN_EXIT_TYPE_MART = _LAST + f""",
n AS (SELECT c.game_id, COUNT(p.game_id) AS n,
             COUNT(*) FILTER (WHERE p.win_ratio < 0.1) AS busted,
             COUNT(*) FILTER (WHERE p.win_ratio >= 0.1 AND p.win_ratio < 0.5) AS heavy_loss,
             COUNT(*) FILTER (WHERE p.win_ratio >= 0.5 AND p.win_ratio < 1.0) AS light_loss,
             COUNT(*) FILTER (WHERE p.win_ratio >= 1.0) AS profit
      FROM cutoffs c LEFT JOIN pre_rows p USING (game_id) GROUP BY c.game_id),
u AS (
    SELECT game_id, 'busted' AS exit_type, '輸光 (WinRatio < 0.1)' AS label, busted AS player_count, n FROM n
    UNION ALL SELECT game_id, 'heavy_loss', '重損 (0.1 ~ 0.5)', heavy_loss, n FROM n
    UNION ALL SELECT game_id, 'light_loss', '小輸 (0.5 ~ 1.0)', light_loss, n FROM n
    UNION ALL SELECT game_id, 'profit', '贏錢離場 (≥ 1.0)', profit, n FROM n)
SELECT game_id, exit_type, label, player_count, {pct('player_count', 'n', 2)} AS pct FROM u"""

CHURN_LAST_DAYS_MART = ctes("cdaily", "cutoffs") + f""",
pre AS (SELECT d.* FROM cdaily d JOIN cutoffs c USING (game_id) WHERE d.play_date < c.churn_cutoff),
ranked AS (
    SELECT a.*, (SELECT COUNT(*) FROM pre b WHERE b.game_id = a.game_id AND b.player_id = a.player_id
                 AND b.play_date > a.play_date) + 1 AS day_rank
    FROM pre a)
SELECT game_id, CAST(day_rank AS INTEGER) AS day_rank, COUNT(*) AS n_players,
       {half_up('AVG(win_ratio)', 4)} AS avg_win_ratio, {half_up('AVG(exit_balance)', 2)} AS avg_exit_balance,
       {pct('COUNT(*) FILTER (WHERE win_ratio < 1)', 'COUNT(*)', 2)} AS pct_losing
FROM ranked WHERE day_rank <= 3 GROUP BY game_id, day_rank"""

EXIT_BALANCE_PROFILE = _LAST + f"""
SELECT game_id, population, COUNT(*) AS n, AVG(entry_balance) AS mean_entry,
       quantile_cont(entry_balance, 0.5) AS median_entry, AVG(exit_balance) AS mean_exit,
       quantile_cont(exit_balance, 0.5) AS median_exit,
       {pct('COUNT(*) FILTER (WHERE exit_balance = 0)', 'COUNT(*)')} AS pct_exit_zero,
       {pct('COUNT(*) FILTER (WHERE exit_balance < 1)', 'COUNT(*)')} AS pct_exit_below_1,
       {pct('COUNT(*) FILTER (WHERE exit_balance < 10)', 'COUNT(*)')} AS pct_exit_below_10
FROM ldr GROUP BY game_id, population"""

ACTIVE_PROFILE = _LAST + f"""
SELECT game_id, COUNT(*) AS n, quantile_cont(entry_balance, 0.5) AS median_entry,
       quantile_cont(exit_balance, 0.5) AS median_exit, quantile_cont(win_ratio, 0.5) AS median_win_ratio,
       {pct('COUNT(*) FILTER (WHERE win_ratio >= 1)', 'COUNT(*)')} AS pct_profit
FROM ldr WHERE population = 'active' GROUP BY game_id"""
