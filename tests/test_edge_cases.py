"""Known answers on a ten-row extract, and one case per tricky rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import DOMAIN, GAME, day, mode_stats_rows, player_daily_rows, write_extracts
from spinlens import jobs
from spinlens.functions import RTP_BINS, SPIN_BINS
from spinlens.operators import activity, cohorts, first_day, prepare


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    return write_extracts(spark, str(tmp_path_factory.mktemp("edge")))


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_first_day_coverage(spark, edge_dir):
    cov = rows_by(jobs.fdr_coverage(spark, edge_dir), "record_source")
    gaps = cov[("gaps",)]
    assert (gaps.total_records, gaps.computable, gaps.censored, gaps.returned) == (7, 6, 1, 2)


def test_first_day_overview_on_gap_records(spark, edge_dir):
    records = prepare.fdr_records(jobs.player_days(spark, edge_dir), censor=True)
    ov = first_day.fdr_overview(records.where(F.col("label").isNotNull())).first()
    assert (ov.total_records, ov.retained, ov.not_retained, ov.retention_pct) == (6, 2, 4, 33.33)
    assert (ov.avg_spin_ret, ov.avg_spin_not) == (200.0, 650.5)
    assert (ov.med_spin_ret, ov.med_spin_not) == (200.0, 300.5)
    assert (ov.avg_rtp_ret, ov.avg_rtp_not) == (0.75, 0.9375)
    uncensored = prepare.fdr_records(jobs.player_days(spark, edge_dir), censor=False)
    ov2 = first_day.fdr_overview(uncensored).first()
    assert ov2.retention_pct == 28.57 and ov2.retained == 2


def test_first_day_segments(spark, edge_dir):
    records = prepare.fdr_records(jobs.player_days(spark, edge_dir)).where(F.col("label").isNotNull())
    segs = rows_by(first_day.fdr_segments(records), "seg_type", "seg_label")
    spin = {k[1]: (r.retained, r.not_retained) for k, r in segs.items() if k[0] == "spin"}
    assert spin == {"1-100": (1, 0), "101-500": (1, 2), "2001-10000": (0, 1)}
    rtp = {k[1]: (r.retained, r.not_retained) for k, r in segs.items() if k[0] == "rtp"}
    assert rtp == {"<50%": (1, 1), "95-100%": (1, 1), "110-125%": (0, 1), ">125%": (0, 1)}
    assert all(r.avg_rtp_ret is None and r.avg_rtp_not is None for k, r in segs.items() if k[0] == "rtp")
    assert segs[("spin", "101-500")].seg_order == SPIN_BINS.labels.index("101-500")
    assert segs[("rtp", ">125%")].seg_order == RTP_BINS.labels.index(">125%")


def test_churn_overview(spark, edge_dir):
    ov = jobs.churn_overview_mart(spark, edge_dir).first()
    assert (ov.total_players, ov.churned_players, ov.active_players) == (6, 2, 4)
    assert ov.churn_cutoff == day(13)
    flags = rows_by(jobs.churn_flags(spark, edge_dir), "player_id")
    assert {p for (p,), r in flags.items() if r.is_churned} == {1, 4}


def test_exit_types_by_population(spark, edge_dir):
    ex = rows_by(jobs.churn_exit_type_mart(spark, edge_dir), "exit_type")
    assert [ex[(k,)].player_count for k in ("busted", "heavy_loss", "light_loss", "profit")] == [1, 1, 0, 1]
    assert ex[("light_loss",)].pct == 0.0
    rows = jobs.last_day_rows(spark, edge_dir)
    churned = rows.where(F.col("population") == "churned")
    assert sorted(r.player_id for r in churned.collect()) == [1, 4]
    active = rows.where(F.col("population") == "active")
    assert sorted(r.player_id for r in active.collect()) == [2, 3, 5, 6]


def test_last_days(spark, edge_dir):
    ld = rows_by(jobs.churn_last_days_mart(spark, edge_dir), "day_rank")
    assert (ld[(1,)].n_players, ld[(1,)].avg_win_ratio, ld[(1,)].pct_losing) == (3, 0.3833, 66.67)
    assert (ld[(2,)].n_players, ld[(2,)].avg_win_ratio, ld[(2,)].pct_losing) == (2, 1.125, 50.0)


def test_cohort_of_first_day(spark, edge_dir):
    members = prepare.cohort_members(jobs.player_days(spark, edge_dir).select("game_id", "player_id", "play_date"))
    cells = rows_by(cohorts.cohort_matrix(members).where(F.col("cohort_day") == day(1)), "day_index")
    assert {k[0]: r.cohort_size for k, r in cells.items()} == {0: 2, 1: 1, 6: 1, 13: 1}
    assert cells[(0,)].retention_rate == 1.0


def test_gap_of_six_is_not_a_first_day_and_gap_of_seven_is(spark, edge_dir):
    fd = rows_by(jobs.first_days(spark, edge_dir).where(F.col("player_id") == 2), "play_date")
    assert set(fd) == {(day(1),), (day(14),)}
    assert fd[(day(14),)].gap_days == 7 and fd[(day(14),)].prev_date == day(7)


def test_repeated_rows_and_two_domains(spark, tmp_path):
    """Repeated rows count in sums but not as players; two domains on one day are one player-day."""
    base = mode_stats_rows([(1, 1, 10, 1.0, 1.0)])
    other = [(g, p, ts, "OKB", m, s, b, a, r, lt) for g, p, ts, _d, m, s, b, a, r, lt in base]
    folder = write_extracts(spark, str(tmp_path), ms=base + base + other)
    cells = rows_by(jobs.dau_daily_mart(spark, folder), "domain")
    assert cells[(DOMAIN,)].player_count == 1 and cells[("OKB",)].player_count == 1
    days = jobs.player_days(spark, folder).collect()
    assert len(days) == 1 and days[0].spins == 30


def test_nan_and_null_measures(spark, tmp_path):
    """NaN counts as NULL: means skip it, and a NaN win ratio is in no exit class."""
    ms = mode_stats_rows([(1, 1, 10, float("nan"), 1.0), (2, 1, 10, 0.5, 1.0)])
    pd = player_daily_rows([(1, 1, 10, 0.5, float("nan")), (2, 1, 10, 0.5, 0.05), (2, 20, 5, 0.5, 1.0)])
    folder = write_extracts(spark, str(tmp_path), ms=ms, pd=pd)
    rtp = jobs.rtp_daily_mart(spark, folder).first()
    assert rtp.avg_rtp == 0.5
    ex = rows_by(jobs.churn_exit_type_mart(spark, folder), "exit_type")
    assert sum(r.player_count for r in ex.values()) == 1
    assert ex[("busted",)].pct == 50.0


def test_empty_input_gives_no_rows_and_no_error(spark, tmp_path):
    folder = write_extracts(spark, str(tmp_path), ms=[], pd=[])
    assert jobs.fdr_overview_mart(spark, folder).count() == 0
    assert jobs.churn_overview_mart(spark, folder).count() == 0
    assert jobs.dau_daily_mart(spark, folder).count() == 0


def test_censoring_uses_each_games_own_last_date(spark, tmp_path):
    """Two games with different last dates; each is censored on its own last date."""
    a = mode_stats_rows([(1, 10, 5, 1.0, 1.0)], game="A")
    b = mode_stats_rows([(1, 10, 5, 1.0, 1.0), (2, 20, 5, 1.0, 1.0)], game="B")
    gs = [("A", "wide", "made-up", day(1), day(20), True, None),
          ("B", "wide", "made-up", day(1), day(20), True, None)]
    folder = write_extracts(spark, str(tmp_path), ms=a + b, pd=[], gs=gs)
    labels = rows_by(jobs.next_day_labels(spark, folder), "game_id", "player_id")
    assert labels[("A", 1)].returned_next_day is None
    assert labels[("B", 1)].returned_next_day == 0
    assert labels[("B", 2)].returned_next_day is None


def test_non_normal_day_and_disabled_source(spark, tmp_path):
    """A day with only bonus rows is not a play day; a disabled extract is never read."""
    ms = mode_stats_rows([(1, 1, 5, 1.0, 1.0)]) + mode_stats_rows([(1, 2, 5, 1.0, 1.0)], mode="BonusGame")
    ms += mode_stats_rows([(7, 1, 5, 1.0, 1.0)], game="OFF")
    gs = [(GAME, "wide", "made-up", day(1), day(20), True, None),
          ("OFF", "wide", "made-up", day(1), day(20), False, None)]
    folder = write_extracts(spark, str(tmp_path), ms=ms, pd=[], gs=gs)
    days = jobs.player_days(spark, folder).collect()
    assert [(r.game_id, r.play_date) for r in days] == [(GAME, day(1))]


def test_cohort_without_day_zero_has_no_row(spark, tmp_path):
    cb = [(GAME, 1, day(1), 0), (GAME, 1, day(1), 1), (GAME, 2, day(2), 1), (GAME, 1, day(1), 1)]
    folder = write_extracts(spark, str(tmp_path), cb=cb)
    cells = rows_by(jobs.cohort_matrix_mart(spark, folder), "cohort_day", "day_index")
    assert set(cells) == {(day(1), 0), (day(1), 1)}
    assert cells[(day(1), 1)].cohort_size == 1


def test_long_gaps_land_in_their_bins(spark, tmp_path):
    rows = [(1, 1, 5, 1.0, 1.0)]
    ms = mode_stats_rows(rows)
    ms += [(GAME, 1, dt.datetime(2026, 2, 1), DOMAIN, "Normal", 5, 5.0, 1.0, 1.0, dt.datetime(2026, 2, 2)),
           (GAME, 1, dt.datetime(2026, 4, 3), DOMAIN, "Normal", 5, 5.0, 1.0, 1.0, dt.datetime(2026, 4, 4))]
    folder = write_extracts(spark, str(tmp_path), ms=ms, pd=[])
    gaps = rows_by(jobs.fdr_by_gap(spark, folder), "gap_seg")
    assert set(gaps) == {("31-60天",), ("60天+",)}


def test_cohort_report_validates_max_day(spark, edge_dir):
    for bad in (0, 70, 2.5, True):
        with pytest.raises(ValueError):
            jobs.cohort_report(spark, edge_dir, game_id=GAME, max_day=bad)
    assert jobs.cohort_report(spark, edge_dir, game_id=GAME, max_day=69).count() >= 0


def test_churn_report_for_unknown_game(spark, edge_dir):
    row = jobs.churn_report(spark, edge_dir, game_id="no-such-game").first()
    assert row.overview is None and row.exit_types == [] and row.last_days == []
    known = jobs.churn_report(spark, edge_dir, game_id=GAME).first()
    assert known.overview.total_players == 6
    pcts = [e.pct for e in known.exit_types]
    assert pcts == sorted(pcts, reverse=True)
    assert [d.day_rank for d in known.last_days] == sorted(d.day_rank for d in known.last_days)


def test_options_on_the_edge_extract(spark, edge_dir):
    days = jobs.player_days(spark, edge_dir).select("game_id", "player_id", "play_date")
    signup = prepare.cohort_members(days, anchor="first_seen")
    assert signup.where(F.col("day_index") == 0).count() == 6
    assert prepare.cohort_members(days).where(F.col("day_index") == 0).count() == days.count()
    from spinlens.operators import churn, reports
    from spinlens.sources.extracts import Extracts
    cohort = Extracts(spark, edge_dir).cohort_daily
    churned = {r.day_rank: r.n_players for r in churn.churn_last_days(cohort, population="churned").collect()}
    assert churned == {1: 2, 2: 1}
    active = {r.day_rank: r.n_players for r in churn.churn_last_days(cohort, population="active").collect()}
    assert active[1] == 4
    total = reports.dau_series(jobs.dau_daily_mart(spark, edge_dir), GAME, total=True).collect()
    assert [r.player_count for r in total][:2] == [2, 1]


def test_merges_treat_null_keys_as_keys(spark):
    from spinlens.sources.sinks import insert_missing, upsert_rows
    old = spark.createDataFrame([("a", None, 1), ("a", "x", 2)], "g string, d string, v int")
    new = spark.createDataFrame([("a", None, 9), ("b", None, 3)], "g string, d string, v int")
    up = sorted(upsert_rows(old, new, ["g", "d"]).collect(), key=lambda r: (r.g, r.d or "", r.v))
    assert [(r.g, r.d, r.v) for r in up] == [("a", None, 9), ("a", "x", 2), ("b", None, 3)]
    ins = sorted(insert_missing(old, new, ["g", "d"]).collect(), key=lambda r: (r.g, r.d or "", r.v))
    assert [(r.g, r.d, r.v) for r in ins] == [("a", None, 1), ("a", "x", 2), ("b", None, 3)]


def test_extract_folders_without_suffix(spark, tmp_path):
    """A delivery may hold each extract as a folder named after it, partitioned by game."""
    from fixtures import frames
    for name, df in frames(spark).items():
        df.write.partitionBy("game_id").parquet(f"{tmp_path}/{name}")
    folder = str(tmp_path)
    assert jobs.churn_overview_mart(spark, folder).first().total_players == 6
    assert jobs.player_days(spark, folder).count() == 10


def test_first_day_report_for_known_and_unknown_games(spark, sf0001):
    row = jobs.first_day_report(spark, sf0001, game_id="no-such-game").first()
    assert row.overview is None and row.spin_segments == [] and row.rtp_segments == []
    known = jobs.first_day_report(spark, sf0001).first()
    bins = jobs.fdr_segments_mart(spark, sf0001).where(F.col("game_id") == jobs.DASHBOARD_GAME).orderBy("seg_order").collect()
    assert known.overview.total_records > 0
    assert [b.seg_label for b in known.spin_segments] == [b.seg_label for b in bins if b.seg_type == "spin"]
    assert [b.retained for b in known.rtp_segments] == [b.retained for b in bins if b.seg_type == "rtp"]


def test_domain_migration_follows_players_between_domains(spark):
    rows = spark.createDataFrame(
        [("g", 1, "2026-01-01", "a "), ("g", 1, "2026-01-01", "A"), ("g", 1, "2026-01-03", "b"), ("g", 1, "2026-01-03", "a"),
         ("g", 1, "2026-01-04", "a"), ("g", 1, "2026-01-05", None), ("g", 2, "2026-01-01", "a"), ("g", 2, "2026-01-02", " A"),
         ("g", 3, "2026-01-01", "c"), ("g", 3, "2026-01-01", "a"), ("g", 3, "2026-01-02", " ")],
        "game_id string, player_id long, date string, domain string")
    found = {r.player_id: (r.domains, [tuple(s) for s in r.switches]) for r in activity.domain_migration(rows).collect()}
    assert found == {1: (["A", "B"], [("2026-01-03", ["A"], ["B"])]), 3: (["A", "C"], [])}
