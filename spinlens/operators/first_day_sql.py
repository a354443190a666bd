"""DuckDB statements of the first-day retention queries' results (see base_sql)."""

from spinlens.operators.base_sql import bins_case, ctes, half_up, pct

_SPINS = ((0, 100, 500, 2000, 10000, 99999999), ("1-100", "101-500", "501-2000", "2001-10000", "10000+"))
_RTP = ((-0.001, 0.5, 0.8, 0.9, 0.95, 1.0, 1.1, 1.25, 9999),
        ("<50%", "50-80%", "80-90%", "90-95%", "95-100%", "100-110%", "110-125%", ">125%"))
_GAP = ((6, 13, 20, 30, 60, 9999), ("7-13天", "14-20天", "21-30天", "31-60天", "60天+"))
_OUTCOME = "CASE WHEN label = 1 THEN 'retained' ELSE 'not_retained' END"

FDR_OVERVIEW_MART = ctes("mart_records") + f"""
SELECT game_id, COUNT(*) AS total_records, COUNT(*) FILTER (WHERE label = 1) AS retained,
       COUNT(*) FILTER (WHERE label = 0) AS not_retained,
       {pct('COUNT(*) FILTER (WHERE label = 1)', 'COUNT(*)', 2)} AS retention_pct,
       {half_up('AVG(spins) FILTER (WHERE label = 1)', 2)} AS avg_spin_ret,
       {half_up('AVG(spins) FILTER (WHERE label = 0)', 2)} AS avg_spin_not,
       {half_up('quantile_cont(spins, 0.5) FILTER (WHERE label = 1)', 2)} AS med_spin_ret,
       {half_up('quantile_cont(spins, 0.5) FILTER (WHERE label = 0)', 2)} AS med_spin_not,
       {half_up('AVG(rtp) FILTER (WHERE label = 1)', 4)} AS avg_rtp_ret,
       {half_up('AVG(rtp) FILTER (WHERE label = 0)', 4)} AS avg_rtp_not
FROM mart_records GROUP BY game_id"""

FDR_SEGMENTS_MART = ctes("mart_records") + f""",
b AS (SELECT game_id, label, rtp, 'spin' AS seg_type, {bins_case('spins', *_SPINS)} AS seg_label,
             {bins_case('spins', *_SPINS, order=True)} AS seg_order FROM mart_records
      UNION ALL
      SELECT game_id, label, rtp, 'rtp', {bins_case('rtp', *_RTP)}, {bins_case('rtp', *_RTP, order=True)}
      FROM mart_records)
SELECT game_id, seg_type, seg_label, CAST(seg_order AS INTEGER) AS seg_order,
       COUNT(*) FILTER (WHERE label = 1) AS retained, COUNT(*) FILTER (WHERE label = 0) AS not_retained,
       {pct('COUNT(*) FILTER (WHERE label = 1)', 'COUNT(*)', 2)} AS retention_pct,
       CASE WHEN seg_type = 'spin' THEN {half_up('AVG(rtp) FILTER (WHERE label = 1)', 4)} END AS avg_rtp_ret,
       CASE WHEN seg_type = 'spin' THEN {half_up('AVG(rtp) FILTER (WHERE label = 0)', 4)} END AS avg_rtp_not
FROM b WHERE seg_label IS NOT NULL GROUP BY game_id, seg_type, seg_label, seg_order"""

FDR_COVERAGE = ctes("flagged", "records_c") + f""",
u AS (SELECT 'flagged' AS record_source, game_id, label FROM flagged
      UNION ALL SELECT 'gaps', game_id, label FROM records_c),
g AS (SELECT record_source, game_id, COUNT(*) AS total_records, COUNT(label) AS computable,
             COUNT(*) FILTER (WHERE label IS NULL) AS censored, COUNT(*) FILTER (WHERE label = 1) AS returned,
             COUNT(*) FILTER (WHERE label = 0) AS not_returned FROM u GROUP BY ALL)
SELECT *, {pct('returned', 'computable', 1)} AS returned_pct,
       {pct('not_returned', 'computable', 1)} AS not_returned_pct FROM g"""

FDR_GROUP_SUMMARY = ctes("flagged", "records_u") + f""",
u AS (SELECT 'gaps' AS record_source, game_id, player_id, label, spins, rtp, total_bet, NULL::DOUBLE AS avg_bet
      FROM records_u
      UNION ALL SELECT 'flagged', game_id, player_id, label, spins, rtp, NULL, avg_bet
      FROM flagged WHERE label IS NOT NULL)
SELECT record_source, game_id, {_OUTCOME} AS outcome, COUNT(*) AS records, COUNT(DISTINCT player_id) AS players,
       {half_up('AVG(spins)', 4)} AS avg_spins, {half_up('quantile_cont(spins, 0.5)', 4)} AS med_spins,
       {half_up('AVG(rtp)', 4)} AS avg_rtp, {half_up('quantile_cont(rtp, 0.5)', 4)} AS med_rtp,
       {half_up('SUM(total_bet)', 4)} AS total_bet, {half_up('AVG(avg_bet)', 4)} AS avg_bet
FROM u GROUP BY record_source, game_id, outcome"""

FDR_SPIN_SHARES = ctes("records_u") + f""",
c AS (SELECT game_id, {bins_case('spins', *_SPINS)} AS spin_seg, {_OUTCOME} AS "group", COUNT(*) AS count,
             AVG(rtp) AS avg_rtp
      FROM records_u WHERE {bins_case('spins', *_SPINS)} IS NOT NULL GROUP BY ALL)
SELECT game_id, spin_seg, "group", count, avg_rtp,
       {pct('count', 'SUM(count) OVER (PARTITION BY game_id, spin_seg)', 1)} AS pct_within_seg,
       {pct('count', 'SUM(count) OVER (PARTITION BY game_id, "group")', 1)} AS pct_within_group
FROM c"""

FDR_RTP_SHARES = ctes("records_u") + f""",
c AS (SELECT game_id, {bins_case('rtp', *_RTP)} AS rtp_seg, {_OUTCOME} AS "group", COUNT(*) AS count
      FROM records_u WHERE {bins_case('rtp', *_RTP)} IS NOT NULL GROUP BY ALL)
SELECT game_id, rtp_seg, "group", count,
       {pct('count', 'SUM(count) OVER (PARTITION BY game_id, "group")', 1)} AS pct
FROM c"""

FIRST_DAY_CSV_EXPORT = FDR_SPIN_SHARES

FIRST_DAY_JSON_SUMMARY = ctes("records_u") + f""",
s AS (SELECT game_id, 'spin' AS seg_type, {bins_case('spins', *_SPINS, order=True)} AS seg_order,
             {bins_case('spins', *_SPINS)} AS seg, label, rtp FROM records_u
      UNION ALL
      SELECT game_id, 'rtp', {bins_case('rtp', *_RTP, order=True)}, {bins_case('rtp', *_RTP)}, label, rtp
      FROM records_u)
SELECT game_id, seg_type, CAST(seg_order AS INTEGER) AS seg_order, seg,
       COUNT(*) FILTER (WHERE label = 1) AS retained, COUNT(*) FILTER (WHERE label = 0) AS not_retained,
       COUNT(*) AS total, {pct('COUNT(*) FILTER (WHERE label = 1)', 'COUNT(*)', 1)} AS retention_pct,
       CASE WHEN seg_type = 'spin' THEN {half_up('AVG(rtp) FILTER (WHERE label = 1)', 4)} END AS avg_rtp_ret,
       CASE WHEN seg_type = 'spin' THEN {half_up('AVG(rtp) FILTER (WHERE label = 0)', 4)} END AS avg_rtp_not
FROM s WHERE seg IS NOT NULL GROUP BY game_id, seg_type, seg_order, seg"""

FDR_BY_PLAYER_TYPE = ctes("records_u") + f""",
g AS (SELECT game_id, player_type, COUNT(*) AS records, COUNT(*) FILTER (WHERE label = 1) AS retained
      FROM records_u GROUP BY ALL)
SELECT game_id, player_type, records,
       {pct('records', 'SUM(records) OVER (PARTITION BY game_id)', 1)} AS share_pct, retained,
       {pct('retained', 'records', 2)} AS retention_pct FROM g"""

FDR_BY_GAP = ctes("records_u") + f""",
g AS (SELECT game_id, {bins_case('gap_days', *_GAP)} AS gap_seg,
             CAST({bins_case('gap_days', *_GAP, order=True)} AS INTEGER) AS seg_order,
             COUNT(*) AS records, COUNT(*) FILTER (WHERE label = 1) AS retained
      FROM records_u WHERE player_type = 'returning' GROUP BY ALL)
SELECT *, {pct('retained', 'records', 2)} AS retention_pct FROM g WHERE gap_seg IS NOT NULL"""

DAILY_FDR_TREND = ctes("mart_records") + f""",
g AS (SELECT game_id, play_date, COUNT(*) AS records, COUNT(*) FILTER (WHERE label = 1) AS retained
      FROM mart_records GROUP BY ALL)
SELECT *, {pct('retained', 'records', 2)} AS retention_pct FROM g"""

STAY_ACCURACY = ctes("flagged") + f""",
g AS (SELECT game_id, stay, label, COUNT(*) AS n FROM flagged WHERE label IS NOT NULL GROUP BY ALL)
SELECT *, {pct('n', 'SUM(n) OVER (PARTITION BY game_id, stay)', 1)} AS pct FROM g"""

FIRST_DAY_LUCK_EFFECT = ctes("mart_records") + f""", r AS (
    SELECT game_id, play_date, {bins_case('spins', *_SPINS)} AS bin, rtp > 1 AS lucky, label
    FROM mart_records WHERE rtp IS NOT NULL AND {bins_case('spins', *_SPINS)} IS NOT NULL),
t AS (SELECT *, bin AS spin_seg FROM r UNION ALL SELECT *, 'all' FROM r),
-- Each lucky record beside the return rate of the unlucky ones it can be compared with.
unlucky AS (SELECT game_id, play_date, bin, AVG(label) AS back FROM r WHERE NOT lucky GROUP BY ALL),
pairs AS (SELECT t.game_id, t.spin_seg, COUNT(*) AS compared, 100 * AVG(t.label - u.back) AS matched_effect
          FROM t JOIN unlucky u USING (game_id, play_date, bin) WHERE t.lucky GROUP BY ALL)
SELECT t.game_id, t.spin_seg, COUNT(*) FILTER (WHERE lucky) AS lucky, COUNT(*) FILTER (WHERE NOT lucky) AS unlucky,
       COALESCE(ANY_VALUE(p.compared), 0) AS compared,
       100 * (AVG(label) FILTER (WHERE lucky) - AVG(label) FILTER (WHERE NOT lucky)) AS raw_effect,
       ANY_VALUE(p.matched_effect) AS matched_effect
FROM t LEFT JOIN pairs p USING (game_id, spin_seg) GROUP BY t.game_id, t.spin_seg"""
