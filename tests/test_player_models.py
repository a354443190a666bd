"""Paths, estimates and predictions about players: full enumeration, exact counts and the outcome later on."""

from __future__ import annotations

import collections
import itertools
import os

import pytest
from pyspark.sql import functions as F

from fixtures import day
from spinlens import jobs
from spinlens.operators import activity
from spinlens.operators.paths import play_sequences
from spinlens.plans import active_players
from spinlens.session import work_dir
from spinlens.sources.extracts import Extracts


def enumerated_paths(visits: list[tuple], least_players: int, least_share: float) -> dict:
    """All paths of every player, by plain enumeration; visits are (player, place, date)."""
    first: dict = collections.defaultdict(dict)
    for player, place, date in visits:
        first[player][place] = min(date, first[player].get(place, date))
    followers: collections.Counter = collections.Counter()
    for places in first.values():
        for length in range(1, len(places) + 1):
            for path in itertools.permutations(places, length):
                if all(places[a] < places[b] for a, b in zip(path, path[1:])):
                    followers[path] += 1
    several = sum(len(p) > 1 for p in first.values())
    return {p: (n, pytest.approx(100 * n / followers[p[:-1]])) for p, n in followers.items()
            if len(p) > 1 and n >= max(least_players, least_share * several)}


def test_paths_are_those_of_a_full_enumeration(spark):
    # Made-up visits: player 4 takes up two places on one day, 5 has one place, blank domains don't count.
    visits = [(1, "a", 1), (1, "b", 2), (1, "c", 3), (2, "a", 1), (2, "c", 2), (2, "b", 9), (3, "a", 4), (3, " B ", 5), (3, "a", 9),
              (4, "a", 1), (4, "b", 1), (4, "c", 2), (5, "a", 1), (1, None, 1), (2, " ", 2)]
    rows = spark.createDataFrame([("g", d, p, day(n)) for p, d, n in [*visits, visits[0]]], "game_id string, domain string, player_id bigint, date date")
    found = {tuple(r.path): (r.players, r.next_pct) for r in play_sequences(rows).collect()}
    assert found == enumerated_paths([(p, f"g/{d.strip().upper()}", n) for p, d, n in visits if d and d.strip()], 2, 0.001)
    assert ("g/A", "g/B") in found and play_sequences(rows.limit(0)).count() == 0


def test_paths_of_delivered_rows(spark, sf0001):
    rows = activity.daily_rows(Extracts(spark, sf0001)).where("player_id <> 900000017")
    place = F.concat_ws("/", "game_id", F.upper(F.trim("domain")))
    visits = [tuple(r) for r in rows.where(F.trim("domain") != "").select("player_id", place, "date").distinct().collect()]
    assert {tuple(r.path): (r.players, r.next_pct) for r in play_sequences(rows).collect()} == enumerated_paths(visits, 2, 0.001)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_estimated_active_players_are_close_for_every_period(spark, data):
    source = os.path.join(os.environ["TEST_DATA_DIR"], data) if "TEST_DATA_DIR" in os.environ else ""
    if not os.path.isdir(source):
        pytest.skip("no such data set")
    played = collections.defaultdict(lambda: collections.defaultdict(set))
    for game, date, player in activity.daily_rows(Extracts(spark, source)).select("game_id", "date", "player_id").distinct().collect():
        played[game][date.toordinal()].add(player)
    found = jobs.active_players_any_period(spark, source).collect()
    assert len(found) == sum(3 * (max(days) - min(days) + 1) for days in played.values())
    for r in found:
        exact = len(set().union(*(played[r.game_id].get(r.date.toordinal() - k, set()) for k in range(r.days))))
        assert abs(r.player_count - exact) <= max(2, 0.05 * exact) and (exact > 0 or r.player_count == 0)


def test_summaries_answer_any_range(spark):
    rows = spark.createDataFrame([("g", day(d), p) for p, d in [(1, 1), (1, 3), (2, 3), (2, 3), (3, 9)]], "game_id string, date date, player_id bigint")
    path = f"{work_dir(spark, 'active-players-test')}/daily"
    active_players.store_daily_players(rows, path)
    summaries = active_players.stored_daily_players(spark, path)
    assert [r.player_count for r in active_players.players_between(summaries, "2026-01-01", "2026-01-08").collect()] == [2]
    counts = {(r.date.day, r.days): r.player_count for r in active_players.active_players(summaries).collect()}
    assert len(counts) == 27 and [counts[k] for k in ((3, 1), (3, 7), (5, 1), (9, 7), (9, 30))] == [2, 2, 0, 3, 3]


def test_churn_risk_ranks_players_and_is_calibrated(spark, sf001):
    out = work_dir(spark, "churn-model-test")
    scored = jobs.churn_risk_model(spark, sf001, out_dir=out).toPandas()
    rank, churned = scored.p_churn.rank(), scored.churned == 1
    area = (rank[churned].sum() - churned.sum() * (churned.sum() + 1) / 2) / (churned.sum() * (~churned).sum())
    assert len(scored) >= 1000 and area >= 0.62 and abs(scored.p_churn.mean() - churned.mean()) <= 0.05
    assert os.path.isdir(f"{out}/churn_model")
    # Where the extract ends on 10 May, the outcome is that of the churn flags.
    ex = Extracts(spark, sf001)
    ends = {r[0] for r in ex.cohort_daily.groupBy("game_id").agg(F.max("play_date").alias("m")).where("m = '2026-05-10'").collect()}
    flags = {(r.game_id, r.player_id): r.is_churned for r in jobs.churn_flags(spark, sf001).collect()}
    assert ends and all(flags[r.game_id, r.player_id] == r.churned for r in scored.itertuples() if r.game_id in ends)
