"""Laws the metrics obey on real-sized data, whatever the values."""

from __future__ import annotations

from pyspark.sql import functions as F

from spinlens import jobs


def test_churned_plus_active_is_total_and_flags_agree(spark, sf001):
    ov = {r.game_id: r for r in jobs.churn_overview_mart(spark, sf001).collect()}
    flags = jobs.churn_flags(spark, sf001).groupBy("game_id").agg(
        F.sum("is_churned").alias("c"), F.count(F.lit(1)).alias("n")).collect()
    for f in flags:
        o = ov[f.game_id]
        assert o.churned_players + o.active_players == o.total_players
        assert (f.c, f.n) == (o.churned_players, o.total_players)


def test_censoring_never_changes_the_retained_count(spark, sf001):
    on = jobs.fdr_records(spark, sf001, censor=True).groupBy("game_id").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("r"), F.count(F.lit(1)).alias("n")).collect()
    off = {r.game_id: r for r in jobs.fdr_records(spark, sf001, censor=False).groupBy("game_id").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("r"), F.count(F.lit(1)).alias("n")).collect()}
    for r in on:
        assert (r.r, r.n) == (off[r.game_id].r, off[r.game_id].n)


def test_day_zero_rate_is_one(spark, sf001):
    m = jobs.cohort_matrix_mart(spark, sf001)
    assert m.where((F.col("day_index") == 0) & (F.col("retention_rate") != 1.0)).count() == 0


def test_bins_never_exceed_the_overview(spark, sf001):
    ov = {r.game_id: r for r in jobs.fdr_overview_mart(spark, sf001).collect()}
    segs = (jobs.fdr_segments_mart(spark, sf001)
            .groupBy("game_id", "seg_type").agg(F.sum("retained").alias("r"), F.sum("not_retained").alias("n"))
            .collect())
    for s in segs:
        assert s.r <= ov[s.game_id].retained and s.n <= ov[s.game_id].not_retained


def test_exit_classes_never_exceed_the_last_day_rows(spark, sf001):
    exits = jobs.churn_exit_type_mart(spark, sf001).groupBy("game_id").agg(F.sum("player_count").alias("c"))
    rank1 = jobs.churn_last_days_mart(spark, sf001).where(F.col("day_rank") == 1)
    rows = {r.game_id: r.n_players for r in rank1.collect()}
    for r in exits.collect():
        assert r.c <= rows[r.game_id]


def test_segment_bets_never_exceed_daily_bets(spark, sf001):
    seg = {r.game_id: r.b for r in jobs.segment_cross_mart(spark, sf001).groupBy("game_id")
           .agg(F.sum("total_bet").alias("b")).collect()}
    daily = {r.game_id: r.b for r in jobs.rtp_daily_mart(spark, sf001).groupBy("game_id")
             .agg(F.sum("total_bet").alias("b")).collect()}
    for game, bet in seg.items():
        assert bet <= daily[game] * (1 + 1e-9)


def test_first_days_have_gaps_of_seven_or_more(spark, sf001):
    fd = jobs.first_days(spark, sf001)
    assert fd.where(F.col("gap_days") < 7).count() == 0
    assert fd.where(F.col("prev_date").isNull() != F.col("gap_days").isNull()).count() == 0


def test_login_count_is_one_exactly_on_first_days(spark, sf001):
    from spinlens.operators.prepare import day_sequence, is_first_day
    from spinlens.sources.extracts import Extracts
    lc = jobs.login_count_recompute(spark, sf001)
    assert lc.where((F.col("login_count") < 1) | (F.col("login_count") > 7)).count() == 0
    firsts = (day_sequence(Extracts(spark, sf001).cohort_days).where(is_first_day())
              .select("game_id", "player_id", "play_date"))
    ones = lc.where(F.col("login_count") == 1).select("game_id", "player_id", "play_date")
    assert firsts.exceptAll(ones).count() == 0 and ones.exceptAll(firsts).count() == 0
