"""What the monitoring queries return, as DuckDB SQL over the extracts."""

from spinlens.operators.base_sql import ctes

DAILY_FIGURE_REVISIONS = ctes("normal") + """, loads AS (
    SELECT game_id, play_date, CAST(loaded_at AS DATE) AS load_date, COUNT(*) AS new_rows FROM normal GROUP BY ALL)
SELECT l.game_id, l.play_date, l.load_date, l.new_rows, COUNT(DISTINCT r.player_id) AS players,
       SUM(r.spins) AS spins, SUM(r.total_bet) AS total_bet,
       CAST(l.load_date = (SELECT MAX(m.load_date) FROM loads m WHERE m.game_id = l.game_id AND m.play_date = l.play_date) AS INTEGER) AS is_latest
FROM loads l JOIN normal r ON r.game_id = l.game_id AND r.play_date = l.play_date AND CAST(r.loaded_at AS DATE) <= l.load_date
GROUP BY l.game_id, l.play_date, l.load_date, l.new_rows"""

DAILY_HEALTH_CHECK = ctes("pdays") + """, calendar AS (
    SELECT DISTINCT game_id, CAST(UNNEST(generate_series(period_start, period_end, INTERVAL 1 DAY)) AS DATE) AS date
    FROM game_sources WHERE source_kind = 'wide' AND enabled),
figures AS (
    SELECT c.game_id, c.date, m.measure,
           CASE m.measure WHEN 'players' THEN NULLIF(COUNT(p.player_id), 0)::DOUBLE
                          WHEN 'total_bet' THEN SUM(p.total_bet) ELSE AVG(p.rtp) END AS value
    FROM calendar c CROSS JOIN (VALUES ('players'), ('total_bet'), ('avg_rtp')) m(measure)
    LEFT JOIN pdays p ON p.game_id = c.game_id AND p.play_date = c.date
    GROUP BY c.game_id, c.date, m.measure),
baselines AS (
    SELECT f.game_id, f.date, f.measure, f.value,
           CASE WHEN COUNT(b.value) >= 7 THEN AVG(b.value) END AS baseline_mean,
           CASE WHEN COUNT(b.value) >= 7 THEN STDDEV_SAMP(b.value) END AS baseline_sd
    FROM figures f LEFT JOIN figures b ON b.game_id = f.game_id AND b.measure = f.measure AND b.date BETWEEN f.date - 14 AND f.date - 1
    GROUP BY f.game_id, f.date, f.measure, f.value)
SELECT *, CASE WHEN value IS NULL THEN 'missing' WHEN baseline_mean IS NULL THEN 'no_baseline'
               WHEN ABS(value - baseline_mean) > 3 * baseline_sd THEN 'alert' ELSE 'ok' END AS status
FROM baselines"""

PAYOUT_RATE_CHECK = ctes("normal") + """, players AS (
    SELECT game_id, CAST(date_trunc('week', play_date) AS DATE) AS week, player_id, SUM(total_bet) AS bet, SUM(total_bet * rtp) AS won
    FROM normal WHERE total_bet > 0 AND rtp IS NOT NULL GROUP BY ALL),
weeks AS (SELECT game_id, week, COUNT(*) AS players, SUM(bet) AS total_bet, SUM(won) AS won, SUM(won) / SUM(bet) AS payout_rate FROM players GROUP BY ALL),
rated AS (
    SELECT w.game_id, w.week, w.players, w.total_bet, w.payout_rate,
           CASE WHEN w.players > 1 THEN 1.96 * SQRT(w.players / (w.players - 1) * (
               SELECT SUM((p.won - w.payout_rate * p.bet) ** 2) FROM players p WHERE p.game_id = w.game_id AND p.week = w.week)) / w.total_bet END AS margin,
           (SELECT SUM(o.won) / SUM(o.total_bet) FROM weeks o WHERE o.game_id = w.game_id AND o.week <> w.week) AS other_rate
    FROM weeks w)
SELECT *, CASE WHEN margin IS NULL OR other_rate IS NULL THEN 'unknown' WHEN payout_rate + margin < other_rate THEN 'low'
               WHEN payout_rate - margin > other_rate THEN 'high' ELSE 'ok' END AS status
FROM rated"""
