"""DuckDB statements of the data-quality and reconciliation queries' results (see base_sql)."""

from spinlens.operators import cohorts_sql
from spinlens.operators.base_sql import ctes, half_up, pct

LOGIN_STAY_CROSSTAB = ctes("cdaily") + f""",
g AS (SELECT game_id, login_count_d7, stay, COUNT(*) AS n FROM cdaily WHERE login_count_d7 <= 3 GROUP BY ALL)
SELECT *, {pct('n', 'SUM(n) OVER (PARTITION BY game_id)', 1)} AS pct FROM g"""

STAY_SPOT_CHECK = ctes("cdaily", "cdays") + """,
r AS (SELECT DISTINCT game_id, player_id, play_date, stay FROM cdaily
      WHERE login_count_d7 = 1 AND stay IN (0, 1)),
p AS (SELECT *, row_number() OVER (PARTITION BY game_id, stay ORDER BY player_id, play_date) AS rn FROM r)
SELECT p.game_id, p.stay, p.player_id, p.play_date,
       CASE WHEN EXISTS (SELECT 1 FROM cdays d WHERE d.game_id = p.game_id AND d.player_id = p.player_id
                         AND d.play_date = p.play_date + 1) THEN p.play_date + 1 END AS next_date
FROM p WHERE rn <= 5"""

RETENTION_NONNULL_PREVIEW = """
SELECT game_id, player_id, reg_date, domain, d1, d7 FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY reg_date, player_id, domain NULLS FIRST,
                                 d1 NULLS FIRST, d7 NULLS FIRST) AS rn
    FROM retention_ref WHERE d1 IS NOT NULL OR d7 IS NOT NULL)
WHERE rn <= 10"""

SPARSE_PLAYERS = ctes("crows") + """,
c AS (SELECT game_id, player_id, COUNT(*) AS n_rows FROM crows GROUP BY ALL HAVING COUNT(*) BETWEEN 2 AND 5)
SELECT game_id, player_id, n_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY player_id) AS rn FROM c) WHERE rn <= 5"""

PLAYER_HISTORY = SPARSE_PLAYERS.replace(
    "SELECT game_id, player_id, n_rows FROM (",
    "SELECT b.* FROM cohort_base b JOIN (SELECT game_id, player_id FROM (") + """)
USING (game_id, player_id) ORDER BY game_id, player_id, cohort_day, day_index"""

LOAD_QUALITY_REPORT = """
WITH ms AS (SELECT *, CAST(stat_time AS DATE) AS day FROM mode_stats),
ms_d AS (SELECT DISTINCT * FROM ms),
ms_k AS (SELECT game_id, COUNT(*) FILTER (WHERE v >= 2) AS conflicting_keys FROM (
             SELECT game_id, player_id, day, domain, mode, COUNT(*) AS v FROM ms_d GROUP BY ALL) GROUP BY ALL),
ms_s AS (SELECT game_id, COUNT(*) AS rows,
                COUNT(*) FILTER (WHERE loaded_at >= CAST(day + 3 AS TIMESTAMP)) AS late_rows,
                COUNT(*) FILTER (WHERE isnan(rtp)) AS nan_rtp, COUNT(*) FILTER (WHERE rtp IS NULL) AS null_rtp
         FROM ms GROUP BY ALL),
pd_d AS (SELECT DISTINCT * FROM player_daily),
pd_k AS (SELECT game_id, COUNT(*) FILTER (WHERE v >= 2) AS conflicting_keys FROM (
             SELECT game_id, player_id, play_date, COUNT(*) AS v FROM pd_d GROUP BY ALL) GROUP BY ALL),
pd_s AS (SELECT game_id, COUNT(*) AS rows,
                COUNT(*) FILTER (WHERE loaded_at >= CAST(play_date + 3 AS TIMESTAMP)) AS late_rows,
                COUNT(*) FILTER (WHERE isnan(rtp)) AS nan_rtp, COUNT(*) FILTER (WHERE rtp IS NULL) AS null_rtp
         FROM player_daily GROUP BY ALL)
SELECT 'mode_stats' AS table_name, s.game_id, s.rows,
       s.rows - (SELECT COUNT(*) FROM ms_d WHERE ms_d.game_id = s.game_id) AS extra_copies,
       k.conflicting_keys, s.late_rows, s.nan_rtp, s.null_rtp
FROM ms_s s JOIN ms_k k USING (game_id)
UNION ALL
SELECT 'player_daily', s.game_id, s.rows,
       s.rows - (SELECT COUNT(*) FROM pd_d WHERE pd_d.game_id = s.game_id),
       k.conflicting_keys, s.late_rows, s.nan_rtp, s.null_rtp
FROM pd_s s JOIN pd_k k USING (game_id)"""

SOURCE_PERIOD_CHECK = """
WITH data AS (
    SELECT game_id, 'wide' AS source_kind, CAST(stat_time AS DATE) AS d FROM mode_stats
    UNION ALL SELECT game_id, 'cohort', play_date FROM player_daily
    UNION ALL SELECT game_id, 'cohort', cohort_day FROM cohort_base),
src AS (SELECT DISTINCT game_id, source_kind, enabled, period_start, period_end FROM game_sources)
SELECT s.game_id, s.source_kind, s.enabled, s.period_start, s.period_end, MIN(d.d) AS data_from,
       MAX(d.d) AS data_to, COUNT(*) FILTER (WHERE d.d < s.period_start OR d.d > s.period_end) AS rows_outside
FROM src s LEFT JOIN data d USING (game_id, source_kind)
GROUP BY s.game_id, s.source_kind, s.enabled, s.period_start, s.period_end"""

DAY0_VS_DAU = ctes("crows", "cdaily") + """,
z AS (SELECT game_id, cohort_day AS date, COUNT(*) AS day0_rows FROM crows WHERE day_index = 0 GROUP BY ALL),
a AS (SELECT game_id, play_date AS date, COUNT(DISTINCT player_id) AS active_players FROM cdaily GROUP BY ALL)
SELECT COALESCE(z.game_id, a.game_id) AS game_id, COALESCE(z.date, a.date) AS date, z.day0_rows,
       a.active_players, z.day0_rows - a.active_players AS diff
FROM z FULL JOIN a ON z.game_id = a.game_id AND z.date = a.date"""

SOURCE_DAU_COMPARE = ctes("pdays", "cdaily", "wide_games", "cohort_games") + f""",
both_games AS (SELECT game_id FROM wide_games INTERSECT SELECT game_id FROM cohort_games),
w AS (SELECT game_id, play_date AS date, COUNT(DISTINCT player_id) AS wide_dau FROM pdays
      WHERE game_id IN (SELECT game_id FROM both_games) GROUP BY ALL),
c AS (SELECT game_id, play_date AS date, COUNT(DISTINCT player_id) AS cohort_dau FROM cdaily
      WHERE game_id IN (SELECT game_id FROM both_games) GROUP BY ALL)
SELECT COALESCE(w.game_id, c.game_id) AS game_id, COALESCE(w.date, c.date) AS date, w.wide_dau, c.cohort_dau,
       c.cohort_dau::DOUBLE / NULLIF(w.wide_dau, 0) AS ratio, c.cohort_dau - w.wide_dau AS diff,
       {pct('c.cohort_dau - w.wide_dau', 'c.cohort_dau')} AS diff_pct
FROM w FULL JOIN c ON w.game_id = c.game_id AND w.date = c.date"""

SOURCE_RETENTION_COMPARE = ctes("pdays", "crows", "wide_games", "cohort_games") + f""",
both_games AS (SELECT game_id FROM wide_games INTERSECT SELECT game_id FROM cohort_games),
f AS (SELECT game_id, player_id, MIN(play_date) AS first_date FROM pdays GROUP BY ALL),
np AS (SELECT f.game_id, f.first_date AS date, COUNT(*) AS n, COUNT(x.player_id) AS r
       FROM f LEFT JOIN pdays x ON x.game_id = f.game_id AND x.player_id = f.player_id
        AND x.play_date = f.first_date + 1
       WHERE f.first_date BETWEEN DATE '2026-03-16' AND DATE '2026-04-30'
         AND f.game_id IN (SELECT game_id FROM both_games) GROUP BY ALL),
cd AS (SELECT game_id, cohort_day AS date,
              COUNT(DISTINCT CASE WHEN day_index = 0 THEN player_id END) AS n,
              COUNT(DISTINCT CASE WHEN day_index = 1 THEN player_id END) AS r
       FROM crows WHERE cohort_day BETWEEN DATE '2026-03-16' AND DATE '2026-04-30'
         AND game_id IN (SELECT game_id FROM both_games) GROUP BY ALL HAVING n > 0)
SELECT COALESCE(np.game_id, cd.game_id) AS game_id, COALESCE(np.date, cd.date) AS date,
       COALESCE(np.n, 0) AS wide_new_players, COALESCE({pct('np.r', 'np.n', 1)}, 0.0) AS wide_day1_pct,
       COALESCE(cd.n, 0) AS cohort_size, COALESCE({pct('cd.r', 'cd.n', 1)}, 0.0) AS cohort_day1_pct,
       {half_up('COALESCE(cd.n, 0)::DOUBLE / NULLIF(COALESCE(np.n, 0), 0)', 2)} AS size_ratio
FROM np FULL JOIN cd ON np.game_id = cd.game_id AND np.date = cd.date"""

RETENTION_FLAG_ACCURACY = ctes("pdays", "wide_games", "game_last") + f""",
r AS (SELECT * FROM retention_ref WHERE game_id IN (SELECT game_id FROM wide_games)),
o AS (
    SELECT r.game_id, r.d1, r.d7,
           CASE WHEN r.reg_date + 1 > g.last_date THEN NULL
                WHEN EXISTS (SELECT 1 FROM pdays p WHERE p.game_id = r.game_id AND p.player_id = r.player_id
                             AND p.play_date = r.reg_date + 1) THEN 1 ELSE 0 END AS o1,
           CASE WHEN r.reg_date + 7 > g.last_date THEN NULL
                WHEN EXISTS (SELECT 1 FROM pdays p WHERE p.game_id = r.game_id AND p.player_id = r.player_id
                             AND p.play_date = r.reg_date + 7) THEN 1 ELSE 0 END AS o7
    FROM r LEFT JOIN game_last g USING (game_id)),
c AS (SELECT game_id, 'd1' AS flag, d1 AS upstream, CAST(o1 AS INTEGER) AS observed, COUNT(*) AS n FROM o GROUP BY ALL
      UNION ALL
      SELECT game_id, 'd7', d7, CAST(o7 AS INTEGER), COUNT(*) FROM o GROUP BY ALL)
SELECT *, {pct('n', 'SUM(n) OVER (PARTITION BY game_id, flag, upstream)', 1)} AS pct FROM c"""

RETENTION_OVERALL_MEANS = f"""
SELECT game_id, cohort_total, cohort_mean_pct, mean_size_ratio, compared_wide_pct, compared_cohort_pct
FROM (SELECT game_id, SUM(cohort_size)::BIGINT AS cohort_total, AVG(day1_pct) AS cohort_mean_pct
      FROM ({cohorts_sql.COHORT_DAY1}) GROUP BY game_id)
FULL JOIN (SELECT game_id, AVG(size_ratio) AS mean_size_ratio, AVG(wide_day1_pct) AS compared_wide_pct,
                  AVG(cohort_day1_pct) AS compared_cohort_pct
           FROM ({SOURCE_RETENTION_COMPARE}) GROUP BY game_id) USING (game_id)"""
