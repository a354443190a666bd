"""Players' time and value on the ten-row extract and other made-up rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import GAME, day, frames, game_sources_rows
from spinlens.operators import lifecycle, monitoring, value


def days(spark, rows, game=GAME):
    """Made-up activity: (player, day of January)."""
    return spark.createDataFrame([(game, p, day(d)) for p, d in rows], "game_id string, player_id bigint, play_date date")


def bets(spark, rows):
    """Made-up play: (player, day of January, bet, rtp, days until loaded)."""
    return spark.createDataFrame([(GAME, p, day(d), 1, bet, rtp, dt.datetime(2026, 1, d) + dt.timedelta(days=late)) for p, d, bet, rtp, late in rows],
                                 "game_id string, player_id bigint, play_date date, spins bigint, total_bet double, rtp double, loaded_at timestamp_ntz")


def test_censored_players_leave_the_risk_set_without_counting_as_lost(spark):
    curve = {r.day: tuple(r)[2:] for r in lifecycle.player_survival(frames(spark)["player_daily"]).collect()}
    # Player 4 leaves at once and 1 after a day; 2 still plays at the cutoff, on day 12; the others began too late.
    assert curve[0] == (3, 1, 0, pytest.approx(2 / 3)) and curve[1] == (2, 1, 0, pytest.approx(1 / 3))
    assert curve[2] == curve[11] == (1, 0, 0, pytest.approx(1 / 3)) and curve[12] == (1, 0, 1, pytest.approx(1 / 3)) and len(curve) == 13


def test_moves_need_activity_after_the_last_day(spark):
    here = days(spark, [(1, 1), (2, 1), (3, 1), (3, 1), (4, 20)])
    there = days(spark, [(1, 1), (2, 2), (3, 9), (5, 3)], "other").unionByName(days(spark, [(3, 2)], "third"))
    found = {tuple(r)[1:4] for r in lifecycle.churn_destinations(here, there).collect()}
    assert found == {("any", 3, 2), ("other", 3, 2), ("third", 3, 1)}


def test_weeks_add_up(spark):
    rows = days(spark, [(1, 1), (1, 6), (2, 2), (2, 20), (3, 20), (3, 19)]).withColumnRenamed("play_date", "date")
    flow = {r.week.day: tuple(r)[2:] for r in lifecycle.weekly_player_flow(rows).collect()}
    # 1 January 2026 is a Thursday. Columns: days, active, new, kept, returned, lost.
    assert flow == {29: (4, 2, 2, 0, 0, 0), 5: (7, 1, 0, 1, 0, 1), 12: (7, 0, 0, 0, 0, 1), 19: (2, 2, 1, 0, 1, 0)}


def test_late_loads_revise_a_day(spark):
    rows = bets(spark, [(1, 1, 5.0, 1.0, 1), (1, 1, None, 1.0, 3), (2, 1, 2.0, 1.0, 3), (2, 1, 2.0, 1.0, 9)])
    found = sorted(tuple(r)[2:] for r in monitoring.daily_figure_revisions(rows).collect())
    assert found == [(day(2), 1, 1, 1, 5.0, 0), (day(4), 2, 2, 3, 7.0, 0), (day(10), 1, 2, 4, 9.0, 1)]


def test_missing_and_unusual_days_are_flagged(spark):
    played = [(p, d) for d in range(1, 20) if d != 12 for p in range(40 if d == 15 else 10 + d % 2)]
    figures = days(spark, played).selectExpr("*", "1.0D as total_bet", "cast(null as double) as rtp")
    found = monitoring.daily_health_check(figures, frames(spark, gs=game_sources_rows())["game_sources"]).collect()
    status = {(r.measure, r.date.day): r.status for r in found}
    assert len(found) == 60 and {status["avg_rtp", d] for d in range(1, 21)} == {"missing"}
    assert [status["players", d] for d in (7, 8, 12, 14, 15, 20)] == ["no_baseline", "ok", "missing", "ok", "alert", "missing"]


def test_value_curves_have_every_day(spark):
    curve = value.player_value_curve(bets(spark, [(1, 1, 10.0, 0.5, 1), (1, 4, 10.0, None, 1), (2, 2, 6.0, 1.5, 1), (2, 9, 1.0, 0.0, 1)])).collect()
    # The intake of the week from 29 December can be followed for five days after its last possible first day.
    assert [tuple(r)[2:6] for r in sorted(curve, key=lambda r: r.day_offset)] == [
        (0, 2, 16.0, 2.0), (1, 2, 16.0, 2.0), (2, 2, 16.0, 2.0), (3, 2, 26.0, 2.0), (4, 2, 26.0, 2.0), (5, 2, 26.0, 2.0)]


def test_top_shares_with_equal_bets(spark):
    totals = spark.createDataFrame([(GAME, bet) for bet in [100.0, 50.0, 50.0, 50.0, *[1.0] * 10, *[None] * 6]], "game_id string, total_bet double")
    found = {r.top_pct: tuple(r)[2:5] for r in value.bet_concentration(totals).collect()}
    assert found == {1: (1, 100.0, 100.0), 5: (1, 100.0, 100.0), 10: (2, 150.0, 50.0), 20: (4, 250.0, 50.0), 50: (10, 256.0, 1.0)}
    nothing = value.bet_concentration(totals.where("total_bet is null")).collect()
    assert {(r.total_bet, r.bet_pct) for r in nothing} == {(0.0, None)} and len(nothing) == 5


def test_payout_rate_margin(spark):
    rows = bets(spark, [(1, 1, 10.0, 0.5, 1), (2, 1, 10.0, 1.5, 1), (1, 8, 4.0, 1.0, 1)])
    found = {r.week.day: tuple(r)[2:] for r in monitoring.payout_rate_check(rows).collect()}
    # Players are 5 below and 5 above the rate: the squares add up to 50.
    assert found == {29: (2, 20.0, 1.0, pytest.approx(1.96 * 10 / 20), 1.0, "ok"), 5: (1, 4.0, 1.0, None, 1.0, "unknown")}
