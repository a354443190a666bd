"""Streaming jobs over small landing folders written by the tests (all rows made up)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fixtures import DOMAIN, GAME, game_sources_rows
from spinlens import schemas
from spinlens.session import work_dir
from spinlens.streaming import changelog, churn_events, daily_activity, first_days, late_rows, upserts


def _land(spark, landing: str, batch: int, rows, schema) -> None:
    """Write one delivered file into the landing folder, newer than the ones before it."""
    path = f"{landing}/load={batch:03d}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (1_700_000_000 + batch, 1_700_000_000 + batch))


def _ms(player, day, spins=10, loaded_day=None, mode="Normal"):
    ts = dt.datetime(2026, 1, day)
    loaded = dt.datetime(2026, 1, loaded_day if loaded_day else day + 1)
    return (GAME, player, ts, DOMAIN, mode, spins, float(spins), 1.0, 0.9, loaded)


def test_late_row_withdraws_a_first_day(spark):
    work = work_dir(spark, "stream-test")
    landing, out = f"{work}/landing", f"{work}/out"
    sources = spark.createDataFrame(game_sources_rows(), schemas.GAME_SOURCES)
    _land(spark, landing, 1, [_ms(1, 10)], schemas.MODE_STATS)
    first = first_days.first_day_stream(spark, landing, sources, out).collect()
    assert [(r.play_date.day, r.gap_days) for r in first] == [(10, None)]
    # Day 5 arrives late: it becomes the first day, and day 10 (five days later) no longer is.
    _land(spark, landing, 2, [_ms(1, 5, loaded_day=12)], schemas.MODE_STATS)
    second = first_days.first_day_stream(spark, landing, sources, out).collect()
    assert [(r.play_date.day, r.gap_days) for r in second] == [(5, None)]
    # Day 20 is 10 days after day 10: a new first day with its gap.
    _land(spark, landing, 3, [_ms(1, 20), _ms(1, 20, spins=5)], schemas.MODE_STATS)
    third = sorted((r.play_date.day, r.gap_days, r.spins) for r in
                   first_days.first_day_stream(spark, landing, sources, out).collect())
    assert third == [(5, None, 10), (20, 10, 15)]


def test_daily_cells_update_with_late_rows(spark):
    work = work_dir(spark, "stream-test")
    landing, out = f"{work}/landing", f"{work}/out"
    sources = spark.createDataFrame(game_sources_rows(), schemas.GAME_SOURCES)
    _land(spark, landing, 1, [_ms(1, 3), _ms(2, 3), _ms(2, 3)], schemas.MODE_STATS)
    _land(spark, landing, 2, [_ms(3, 3, loaded_day=9), _ms(1, 4, mode="BonusGame")], schemas.MODE_STATS)
    cells = {r.date.day: r for r in daily_activity.daily_activity_stream(spark, landing, sources, out).collect()}
    assert set(cells) == {3}
    assert cells[3].player_count == 3 and cells[3].total_spins == 40


def test_late_rows_are_set_aside(spark):
    work = work_dir(spark, "stream-test")
    landing, out = f"{work}/landing", f"{work}/out"
    sources = spark.createDataFrame(game_sources_rows(), schemas.GAME_SOURCES)
    # Day 3 ends at midnight on the 4th; loads from midnight on the 7th on are late.
    _land(spark, landing, 1, [_ms(1, 3), _ms(2, 3, loaded_day=6)], schemas.MODE_STATS)
    _land(spark, landing, 2, [_ms(3, 3, loaded_day=7), _ms(4, 2, loaded_day=9)], schemas.MODE_STATS)
    got = {r.date.day: (r.player_count, r.late_rows)
           for r in late_rows.late_rows_watermark(spark, landing, sources, out).collect()}
    assert got == {3: (2, 1), 2: (0, 1)}
    side = spark.read.parquet(f"{out}/late_rows")
    assert side.count() == 2 and "stat_time" in side.columns


def test_upserts_keep_the_newest_delivery(spark):
    work = work_dir(spark, "stream-test")
    landing, out = f"{work}/landing", f"{work}/out"
    sources = spark.createDataFrame(game_sources_rows(), schemas.GAME_SOURCES)

    def pd(spins, loaded_day, domain=DOMAIN, game=GAME):
        return (game, 1, dt.date(2026, 1, 3), domain, spins, 1.0, 0.9, 1.0, 10.0, 10.0, 0, 0, 1, 1,
                dt.datetime(2026, 1, loaded_day))

    _land(spark, landing, 1, [pd(5, 4), pd(7, 4, domain="AAA")], schemas.PLAYER_DAILY)
    _land(spark, landing, 2, [pd(3, 6), pd(9, 5), pd(1, 2, game="NOPE")], schemas.PLAYER_DAILY)
    rows = upserts.player_daily_stream_upsert(spark, landing, sources, out).collect()
    assert [(r.spins, r.loaded_at.day) for r in rows] == [(3, 6)]
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


@pytest.mark.parametrize("job", [daily_activity.daily_activity_stream, first_days.first_day_stream])
def test_streams_without_a_matching_row_are_empty(spark, job):
    work = work_dir(spark, "stream-test")
    sources = spark.createDataFrame(game_sources_rows(), schemas.GAME_SOURCES)
    _land(spark, f"{work}/landing", 1, [_ms(1, 3, mode="FreeGame")], schemas.MODE_STATS)
    assert job(spark, f"{work}/landing", sources, f"{work}/out").count() == 0


def test_cells_with_only_late_rows_have_no_players(spark):
    work = work_dir(spark, "stream-test")
    sources = spark.createDataFrame(game_sources_rows(), schemas.GAME_SOURCES)
    _land(spark, f"{work}/landing", 1, [_ms(1, 3, loaded_day=9), _ms(2, 3, loaded_day=9)], schemas.MODE_STATS)
    found = late_rows.late_rows_watermark(spark, f"{work}/landing", sources, f"{work}/out").collect()
    assert [(r.date.day, r.player_count, r.late_rows) for r in found] == [(3, 0, 2)]


def test_upserts_without_a_matching_row_are_empty(spark):
    work = work_dir(spark, "stream-test")
    none = spark.createDataFrame([], schemas.GAME_SOURCES)
    row = (GAME, 1, dt.date(2026, 1, 3), DOMAIN, 5, 1.0, 0.9, 1.0, 10.0, 10.0, 0, 0, 1, 1, dt.datetime(2026, 1, 4))
    _land(spark, f"{work}/landing", 1, [row], schemas.PLAYER_DAILY)
    assert upserts.player_daily_stream_upsert(spark, f"{work}/landing", none, f"{work}/out").count() == 0


def _pd(player, day, game=GAME):
    loaded = dt.datetime(2026, 1, day) + dt.timedelta(days=1)
    return (game, player, dt.date(2026, 1, day), DOMAIN, 1, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 0, None, None, loaded)


def test_churn_is_reported_when_due_and_withdrawn_by_late_rows(spark):
    work = work_dir(spark, "stream-test")
    landing, out = f"{work}/landing", f"{work}/out"
    sources = spark.createDataFrame(game_sources_rows(), schemas.GAME_SOURCES)
    other = spark.createDataFrame([_pd(9, 30, "unknown")], schemas.PLAYER_DAILY)

    def after(batch, rows):
        _land(spark, landing, batch, rows, schemas.PLAYER_DAILY)
        found = churn_events.churn_events_stream(spark, landing, sources, out).collect()
        return sorted((r.player_id, r.last_date.day, r.churned_on.day, r.return_date and r.return_date.day) for r in found)

    assert after(1, other.collect()) == []
    assert after(2, [_pd(1, 1), _pd(1, 1), _pd(2, 8)]) == []
    # The game reaches the 9th through another player, who makes the break of the first one due.
    assert after(3, [_pd(2, 9)]) == [(1, 1, 9, None)]
    assert after(4, [_pd(1, 12), _pd(2, 17)]) == [(1, 1, 9, 12)]
    assert after(5, [_pd(1, 5)]) == []
    assert after(6, [_pd(2, 20)]) == [(1, 12, 20, None)]


def test_merged_batches_leave_the_current_rows_as_they_are(spark):
    root, schema = f"{work_dir(spark, 'changelog-test')}/log", schemas.schema_of("k BIGINT, v BIGINT")
    sink, held = changelog.keyed_sink(root, schema, ["k"], every=3), {}
    for batch in [0, 1, 2, 2, 3, 4, 5, 5, 6]:
        rows = {k: [(k, 10 * batch + n) for n in range(1 + batch % 2)] for k in (batch % 4, None)}
        held |= rows
        sink(spark.createDataFrame([r for own in rows.values() for r in own], schema), batch)
        found = changelog.latest(spark, root, schema, ["k"])
        assert sorted(map(str, found.collect())) == sorted(str(r) for r in spark.createDataFrame(sum(held.values(), []), schema).collect())
    # Only the newest merged rows and the batch after them are read.
    assert {f.split("batch_id=")[1][:12] for f in found.inputFiles()} == {f"{5:012d}", f"{6:012d}"}
