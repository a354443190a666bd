"""Small hand-built extracts with known answers.

All rows here are made up for the tests: one game and one domain in January
2026, last date the 20th, so the churn cutoff is the 13th.
"""

from __future__ import annotations

import datetime as dt

from spinlens import schemas

GAME = "900001"
DOMAIN = "KBX"

# player, day of January, spins, rtp, win_ratio
EDGE = [
    (1, 1, 100, 0.5, 1.5),
    (1, 2, 50, 0.75, 0.1),
    (2, 1, 101, 0.0, 0.75),
    (2, 7, 10, 1.0, 1.0),
    (2, 14, 500, 1.25, 0.5),
    (3, 13, 0, 1.0, 1.0),
    (4, 12, 2001, 1.5, 0.05),
    (5, 20, 20, 0.25, 0.25),
    (6, 19, 300, 1.0, 2.0),
    (6, 20, 40, 0.5, 0.5),
]


def day(d: int) -> dt.date:
    return dt.date(2026, 1, d)


def mode_stats_rows(rows=EDGE, game=GAME, mode="Normal"):
    out = []
    for player, d, spins, rtp, _wr in rows:
        ts = dt.datetime(2026, 1, d)
        out.append((game, player, ts, DOMAIN, mode, spins, float(spins), 1.0 if spins else None, rtp,
                    ts + dt.timedelta(days=1)))
    return out


def player_daily_rows(rows=EDGE, game=GAME):
    out = []
    for player, d, spins, rtp, wr in rows:
        out.append((game, player, day(d), DOMAIN, spins, 1.0, rtp, wr, 100.0, 100.0 * wr, 0, 0, None,
                    None, dt.datetime(2026, 1, d) + dt.timedelta(days=1)))
    return out


def game_sources_rows(game=GAME, wide=True, cohort=True):
    out = []
    if wide:
        out.append((game, "wide", "made-up", day(1), day(20), True, None))
    if cohort:
        out.append((game, "cohort", "made-up", day(1), day(20), True, None))
    return out


def frames(spark, ms=None, pd=None, gs=None, cb=None):
    """DataFrames of the extracts, each under its declared schema."""
    ms = mode_stats_rows() if ms is None else ms
    pd = player_daily_rows() if pd is None else pd
    gs = game_sources_rows() if gs is None else gs
    cb = [] if cb is None else cb
    return {
        "mode_stats": spark.createDataFrame(ms, schemas.MODE_STATS),
        "player_daily": spark.createDataFrame(pd, schemas.PLAYER_DAILY),
        "game_sources": spark.createDataFrame(gs, schemas.GAME_SOURCES),
        "cohort_base": spark.createDataFrame(cb, schemas.COHORT_BASE),
        "retention_ref": spark.createDataFrame([], schemas.RETENTION_REF),
    }


def write_extracts(spark, folder: str, **kwargs) -> str:
    """Write the extracts as Parquet files in folder, as a delivery would look."""
    for name, df in frames(spark, **kwargs).items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
