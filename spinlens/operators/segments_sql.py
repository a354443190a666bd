"""DuckDB statements of the segment queries' results (see base_sql)."""

from spinlens.operators.base_sql import bins_case, ctes, half_up, pct

_DAYS = ((0, 1, 3, 7, 14, 9999), ("1天", "2-3天", "4-7天", "8-14天", "15天+"))
_SPINS = ((0, 100, 500, 2000, 10000, 99999999), ("1-100", "101-500", "501-2000", "2001-10000", "10000+"))
_STUDY_DAYS = ((0, 1, 3, 7, 14, 999), _DAYS[1])
_STUDY_SPINS = ((0, 100, 500, 2000, 10000, 9999999), _SPINS[1])

SEGMENT_CROSS_MART = ctes("totals") + f""",
g AS (SELECT game_id, COUNT(*) AS players, SUM(total_bet) AS bet FROM totals GROUP BY ALL),
b AS (SELECT game_id, total_bet, {bins_case('play_days', *_DAYS)} AS day_seg,
             {bins_case('total_spins', *_SPINS)} AS spin_seg FROM totals),
c AS (SELECT game_id, day_seg, spin_seg, COUNT(*) AS player_count, SUM(total_bet) AS total_bet
      FROM b WHERE day_seg IS NOT NULL AND spin_seg IS NOT NULL GROUP BY ALL)
SELECT c.game_id, day_seg, spin_seg, player_count, {pct('player_count', 'players', 2)} AS player_pct,
       total_bet, {pct('total_bet', 'bet', 2)} AS bet_pct,
       {half_up('total_bet / player_count', 0)} AS avg_bet_per_player
FROM c JOIN g USING (game_id)"""

SEGMENT_MARGINS = ctes("totals") + f""",
g AS (SELECT game_id, COUNT(*) AS players, SUM(total_bet) AS bet FROM totals GROUP BY ALL),
b AS (SELECT game_id, total_bet, {bins_case('play_days', *_STUDY_DAYS)} AS day_seg,
             {bins_case('total_spins', *_STUDY_SPINS)} AS spin_seg FROM totals),
bb AS (SELECT * FROM b WHERE day_seg IS NOT NULL AND spin_seg IS NOT NULL),
ds AS (SELECT unnest(['1天', '2-3天', '4-7天', '8-14天', '15天+', 'Total']) AS day_seg),
ss AS (SELECT unnest(['1-100', '101-500', '501-2000', '2001-10000', '10000+', 'Total']) AS spin_seg),
grid AS (SELECT g.game_id, g.players, g.bet, ds.day_seg, ss.spin_seg FROM g, ds, ss),
v AS (SELECT gr.game_id, gr.day_seg, gr.spin_seg, gr.players, gr.bet,
             (SELECT COUNT(*) FROM bb WHERE bb.game_id = gr.game_id
                AND (gr.day_seg = 'Total' OR bb.day_seg = gr.day_seg)
                AND (gr.spin_seg = 'Total' OR bb.spin_seg = gr.spin_seg)) AS player_count,
             COALESCE((SELECT SUM(total_bet) FROM bb WHERE bb.game_id = gr.game_id
                AND (gr.day_seg = 'Total' OR bb.day_seg = gr.day_seg)
                AND (gr.spin_seg = 'Total' OR bb.spin_seg = gr.spin_seg)), 0.0) AS total_bet
      FROM grid gr)
SELECT game_id, day_seg, spin_seg, player_count, total_bet, {pct('player_count', 'players', 2)} AS player_pct,
       {pct('total_bet', 'bet', 2)} AS bet_pct,
       CASE WHEN day_seg <> 'Total' AND spin_seg <> 'Total' AND player_count > 0
            THEN {half_up('total_bet / player_count', 0)} END AS avg_bet_per_player
FROM v"""

KEY_SEGMENTS = SEGMENT_MARGINS.replace("\nSELECT game_id, day_seg, spin_seg, player_count, total_bet,",
                                       ",\nm AS (SELECT game_id, day_seg, spin_seg, player_count, total_bet,"
                                       ) + """)
SELECT game_id, day_seg, spin_seg, player_count, player_pct, bet_pct FROM m
WHERE day_seg <> 'Total' AND spin_seg <> 'Total' AND bet_pct > 1"""

SPIN_DISTRIBUTION = ctes("totals") + """,
long AS (SELECT game_id, 'play_days' AS measure, play_days::DOUBLE AS value FROM totals
         UNION ALL SELECT game_id, 'total_spins', total_spins::DOUBLE FROM totals
         UNION ALL SELECT game_id, 'total_bet', total_bet FROM totals),
g AS (SELECT game_id, COUNT(*) AS players, SUM(total_bet) AS game_total_bet FROM totals GROUP BY ALL),
s AS (SELECT game_id, measure, COUNT(value) AS n, AVG(value) AS mean, stddev_samp(value) AS stddev,
             MIN(value) AS min, MAX(value) AS max,
             quantile_cont(value, 0.10) AS p10, quantile_cont(value, 0.25) AS p25,
             quantile_cont(value, 0.50) AS p50, quantile_cont(value, 0.75) AS p75,
             quantile_cont(value, 0.90) AS p90, quantile_cont(value, 0.95) AS p95,
             quantile_cont(value, 0.99) AS p99
      FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT s.*, g.players, g.game_total_bet FROM s JOIN g USING (game_id)"""

VALUE_COUNTS = ctes("totals", "cdaily", "crows") + """,
c AS (SELECT game_id, 'play_days' AS measure, play_days::BIGINT AS value, COUNT(*) AS n, 15 AS lim
      FROM totals GROUP BY ALL
      UNION ALL SELECT game_id, 'login_count_d7', login_count_d7, COUNT(*), 20 FROM cdaily GROUP BY ALL
      UNION ALL SELECT game_id, 'stay', stay, COUNT(*), NULL FROM cdaily GROUP BY ALL
      UNION ALL SELECT game_id, 'day_index', day_index, COUNT(*), 30 FROM crows GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id, measure ORDER BY value ASC NULLS LAST) AS rn FROM c)
SELECT game_id, measure, value, n FROM r WHERE lim IS NULL OR rn <= lim"""
