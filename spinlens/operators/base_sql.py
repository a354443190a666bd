"""Common table expressions for the DuckDB statements that state each query's result.

The statements run over the extracts registered as views under their own
names (mode_stats, player_daily, cohort_base, retention_ref, game_sources).
They are written independently of the Spark plans: where Spark uses a window,
these use joins or EXISTS, so the two agree only if both are right.
"""

from __future__ import annotations


def nn(col: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def half_up(expr: str, digits: int) -> str:
    """Round half up in doubles, as the library does."""
    scale = f"{10 ** digits}.0"
    return f"(floor(({expr}) * {scale} + 0.5) / {scale})"


def pct(num: str, den: str, digits: int | None = None) -> str:
    value = f"(100.0::DOUBLE * ({num}) / NULLIF(({den})::DOUBLE, 0))"
    return value if digits is None else half_up(value, digits)


def bins_case(col: str, edges, labels, order: bool = False) -> str:
    """Right-closed bins as a CASE expression (label, or 0-based position)."""
    whens = " ".join(
        f"WHEN {col} > {lo} AND {col} <= {hi} THEN {i if order else repr(lab)}"
        for i, (lo, hi, lab) in enumerate(zip(edges[:-1], edges[1:], labels)))
    return f"(CASE {whens} END)"


# name -> (dependencies, body)
_CTES: dict[str, tuple[tuple[str, ...], str]] = {
    "wide_games": ((), "SELECT DISTINCT game_id FROM game_sources WHERE source_kind = 'wide' AND enabled"),
    "cohort_games": ((), "SELECT DISTINCT game_id FROM game_sources WHERE source_kind = 'cohort' AND enabled"),
    "normal": (("wide_games",), f"""
        SELECT game_id, player_id, CAST(stat_time AS DATE) AS play_date, domain, spins,
               {nn('total_bet')} AS total_bet, {nn('avg_bet')} AS avg_bet, {nn('rtp')} AS rtp, loaded_at
        FROM mode_stats
        WHERE mode = 'Normal' AND game_id IN (SELECT game_id FROM wide_games)"""),
    "pdays": (("normal",), """
        SELECT game_id, player_id, play_date, SUM(spins) AS spins, SUM(total_bet) AS total_bet,
               AVG(rtp) AS rtp
        FROM normal GROUP BY game_id, player_id, play_date"""),
    "totals": (("normal",), """
        SELECT game_id, player_id, COUNT(DISTINCT play_date) AS play_days, SUM(spins) AS total_spins,
               SUM(total_bet) AS total_bet
        FROM normal GROUP BY game_id, player_id"""),
    "cdaily": (("cohort_games",), f"""
        SELECT game_id, player_id, play_date, domain, spins, {nn('avg_bet')} AS avg_bet, {nn('rtp')} AS rtp,
               {nn('win_ratio')} AS win_ratio, {nn('entry_balance')} AS entry_balance,
               {nn('exit_balance')} AS exit_balance, free_games, bonus_games, login_count_d7, stay,
               loaded_at
        FROM player_daily WHERE game_id IN (SELECT game_id FROM cohort_games)"""),
    "cdays": (("cdaily",), "SELECT DISTINCT game_id, player_id, play_date FROM cdaily"),
    "crows": (("cohort_games",),
              "SELECT * FROM cohort_base WHERE game_id IN (SELECT game_id FROM cohort_games)"),
    # The previous date of each player-day, by a join rather than a window.
    "prev": (("pdays",), """
        SELECT a.game_id, a.player_id, a.play_date, MAX(b.play_date) AS prev_date
        FROM pdays a LEFT JOIN pdays b
          ON a.game_id = b.game_id AND a.player_id = b.player_id AND b.play_date < a.play_date
        GROUP BY a.game_id, a.player_id, a.play_date"""),
    # First days: no player-day in the six days before.
    "firsts": (("pdays", "prev"), """
        SELECT d.*, p.prev_date, CAST(d.play_date - p.prev_date AS INTEGER) AS gap_days
        FROM pdays d JOIN prev p USING (game_id, player_id, play_date)
        WHERE NOT EXISTS (SELECT 1 FROM pdays e WHERE e.game_id = d.game_id AND e.player_id = d.player_id
                          AND e.play_date BETWEEN d.play_date - 6 AND d.play_date - 1)"""),
    "game_last": (("pdays",), "SELECT game_id, MAX(play_date) AS last_date FROM pdays GROUP BY game_id"),
    "has_next": (("pdays",), """
        SELECT a.game_id, a.player_id, a.play_date,
               EXISTS (SELECT 1 FROM pdays n WHERE n.game_id = a.game_id AND n.player_id = a.player_id
                       AND n.play_date = a.play_date + 1) AS back
        FROM pdays a"""),
    "records_c": (("firsts", "game_last", "has_next"), """
        SELECT f.game_id, f.player_id, f.play_date, f.spins, f.rtp, f.total_bet,
               CAST(CASE WHEN h.back THEN 1 WHEN f.play_date = g.last_date THEN NULL ELSE 0 END AS INTEGER)
                   AS label,
               CASE WHEN f.prev_date IS NULL THEN 'new' ELSE 'returning' END AS player_type, f.gap_days
        FROM firsts f JOIN game_last g USING (game_id) JOIN has_next h USING (game_id, player_id, play_date)"""),
    "records_u": (("firsts", "has_next"), """
        SELECT f.game_id, f.player_id, f.play_date, f.spins, f.rtp, f.total_bet,
               CAST(CASE WHEN h.back THEN 1 ELSE 0 END AS INTEGER) AS label,
               CASE WHEN f.prev_date IS NULL THEN 'new' ELSE 'returning' END AS player_type, f.gap_days
        FROM firsts f JOIN has_next h USING (game_id, player_id, play_date)"""),
    "cohort_last": (("cdaily",), "SELECT game_id, MAX(play_date) AS last_date FROM cdaily GROUP BY game_id"),
    "flagged": (("cdaily", "cdays", "cohort_last"), """
        SELECT r.game_id, r.player_id, r.play_date, r.domain, r.spins, r.rtp, r.avg_bet, r.stay,
               CAST(CASE WHEN r.play_date = l.last_date THEN NULL
                         WHEN EXISTS (SELECT 1 FROM cdays n WHERE n.game_id = r.game_id
                                      AND n.player_id = r.player_id AND n.play_date = r.play_date + 1)
                         THEN 1 ELSE 0 END AS INTEGER) AS label
        FROM cdaily r JOIN cohort_last l USING (game_id)
        WHERE r.login_count_d7 = 1"""),
    # Records behind the first-day marts: flagged rows for cohort games, censored gaps otherwise.
    "mart_records": (("flagged", "records_c", "cohort_games"), """
        SELECT game_id, player_id, play_date, spins, rtp, label FROM flagged WHERE label IS NOT NULL
        UNION ALL
        SELECT game_id, player_id, play_date, spins, rtp, label FROM records_c
        WHERE label IS NOT NULL AND game_id NOT IN (SELECT game_id FROM cohort_games)"""),
    # Daily cells with per-game routing: wide Normal rows, else the cohort rows.
    "daily_rows": (("normal", "cdaily"), """
        SELECT play_date AS date, game_id, domain, player_id, rtp, total_bet, avg_bet, spins,
               TRUE AS from_wide FROM normal
        UNION ALL
        SELECT play_date, game_id, domain, player_id, rtp, spins * avg_bet, avg_bet, spins, FALSE
        FROM cdaily WHERE game_id NOT IN (SELECT DISTINCT game_id FROM normal)"""),
    "cells": (("daily_rows",), """
        SELECT date, game_id, domain, COUNT(DISTINCT player_id) AS player_count, AVG(rtp) AS avg_rtp,
               SUM(total_bet) AS total_bet, AVG(avg_bet) AS avg_bet, SUM(spins) AS total_spins,
               bool_or(from_wide) AS from_wide
        FROM daily_rows GROUP BY date, game_id, domain"""),
    "matrix": (("crows",), """
        SELECT c.game_id, c.cohort_day, c.day_index, c.n AS cohort_size, c.n / z.n AS retention_rate
        FROM (SELECT game_id, cohort_day, day_index, COUNT(DISTINCT player_id) AS n FROM crows
              WHERE day_index BETWEEN 0 AND 30 GROUP BY ALL) c
        JOIN (SELECT game_id, cohort_day, COUNT(DISTINCT player_id)::DOUBLE AS n FROM crows
              WHERE day_index = 0 GROUP BY ALL) z USING (game_id, cohort_day)"""),
    "cutoffs": (("cdaily",), """
        SELECT game_id, MAX(play_date) AS max_date, MAX(play_date) - 7 AS churn_cutoff
        FROM cdaily GROUP BY game_id"""),
}


def ctes(*names: str) -> str:
    """A WITH clause holding the named CTEs and everything they depend on, in order."""
    done: list[str] = []

    def add(name: str) -> None:
        if name in done:
            return
        for dep in _CTES[name][0]:
            add(dep)
        done.append(name)

    for n in names:
        add(n)
    return "WITH " + ",\n".join(f"{n} AS ({_CTES[n][1]})" for n in done) + "\n"
