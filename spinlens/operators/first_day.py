"""First-day retention: do players come back the day after a first day?

A record is one first day of one player, so a player can count several
times. Records come from the wide extract (first days found from gaps) or
from the cohort extract (rows the upstream flags with a login count of 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlens.functions import (GAP_BINS, RTP_BINS, SPIN_BINS, Bins, bracketed_quantiles, count_where,
                                median, pct, round_half_up)
from spinlens.operators.prepare import fdr_records
from spinlens.sources.extracts import except_games


def outcome() -> F.Column:
    """'retained' for label 1, 'not_retained' for label 0."""
    return F.when(F.col("label") == 1, F.lit("retained")).when(F.col("label") == 0, F.lit("not_retained"))


def mart_records(flagged: DataFrame, wide_days: DataFrame, cohort_games: DataFrame) -> DataFrame:
    """Records behind the first-day marts, labelled ones only.

    Games with an enabled cohort extract use the flagged rows; other games use
    the censored gap records of the wide extract. The wide player-days are
    restricted to those other games before the records are derived, so no
    window work is spent on games whose records would be dropped.
    """
    cols = ["game_id", "player_id", "play_date", "spins", "rtp", "label"]
    wide = fdr_records(except_games(wide_days, cohort_games), censor=True).select(*cols)
    return flagged.select(*cols).unionByName(wide).where(F.col("label").isNotNull())


def fdr_overview(records: DataFrame) -> DataFrame:
    """Per game: counts, retention and spins and RTP compared between outcomes."""
    lab = F.col("label")
    base = (records.groupBy("game_id")
            .agg(F.count(F.lit(1)).alias("total_records"),
                 count_where(lab == 1).alias("retained"), count_where(lab == 0).alias("not_retained"),
                 F.avg(F.when(lab == 1, F.col("spins"))).alias("_as1"),
                 F.avg(F.when(lab == 0, F.col("spins"))).alias("_as0"),
                 F.avg(F.when(lab == 1, F.col("rtp"))).alias("_ar1"),
                 F.avg(F.when(lab == 0, F.col("rtp"))).alias("_ar0"),
                 median(F.when(lab == 1, F.col("spins"))).alias("_m1"),
                 median(F.when(lab == 0, F.col("spins"))).alias("_m0")))
    return (base
            .select("game_id", "total_records", "retained", "not_retained",
                    pct("retained", "total_records", 2).alias("retention_pct"),
                    round_half_up("_as1", 2).alias("avg_spin_ret"),
                    round_half_up("_as0", 2).alias("avg_spin_not"),
                    round_half_up("_m1", 2).alias("med_spin_ret"),
                    round_half_up("_m0", 2).alias("med_spin_not"),
                    round_half_up("_ar1", 4).alias("avg_rtp_ret"),
                    round_half_up("_ar0", 4).alias("avg_rtp_not")))


def fdr_segments(records: DataFrame, spin_bins: Bins = SPIN_BINS, rtp_bins: Bins = RTP_BINS) -> DataFrame:
    """Retention per spin bin (with RTP by outcome) and per RTP bin; records without a bin drop out.

    Each record is tagged with both of its bins and one aggregation counts
    them, so the records are computed and scanned once for both lists.
    """
    lab = F.col("label")
    tags = F.array(
        F.struct(F.lit("spin").alias("seg_type"), spin_bins.label("spins").alias("seg_label"),
                 spin_bins.order("spins").alias("seg_order")),
        F.struct(F.lit("rtp").alias("seg_type"), rtp_bins.label("rtp").alias("seg_label"),
                 rtp_bins.order("rtp").alias("seg_order")))
    tagged = (records.select("game_id", "label", "rtp", F.explode(tags).alias("t"))
              .select("game_id", "label", "rtp", "t.*").where(F.col("seg_label").isNotNull()))
    agg = (tagged.groupBy("game_id", "seg_type", "seg_label", "seg_order")
           .agg(count_where(lab == 1).alias("retained"), count_where(lab == 0).alias("not_retained"),
                F.avg(F.when(lab == 1, F.col("rtp"))).alias("_r1"),
                F.avg(F.when(lab == 0, F.col("rtp"))).alias("_r0")))
    is_spin = F.col("seg_type") == "spin"
    return agg.select(
        "game_id", "seg_type", "seg_label", "seg_order", "retained", "not_retained",
        pct("retained", F.col("retained") + F.col("not_retained"), 2).alias("retention_pct"),
        F.when(is_spin, round_half_up("_r1", 4)).alias("avg_rtp_ret"),
        F.when(is_spin, round_half_up("_r0", 4)).alias("avg_rtp_not"))


def fdr_coverage(sources: dict[str, DataFrame]) -> DataFrame:
    """Per record source and game: all, computable, censored, returned and not-returned records."""
    parts = []
    lab = F.col("label")
    for name, records in sources.items():
        parts.append(records.groupBy("game_id").agg(
            F.count(F.lit(1)).alias("total_records"), F.count("label").alias("computable"),
            count_where(lab.isNull()).alias("censored"),
            count_where(lab == 1).alias("returned"), count_where(lab == 0).alias("not_returned"))
            .withColumn("record_source", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("record_source", "game_id", "total_records", "computable", "censored",
                      "returned", "not_returned",
                      pct("returned", "computable", 1).alias("returned_pct"),
                      pct("not_returned", "computable", 1).alias("not_returned_pct"))


def outcome_records(gaps: DataFrame, flagged: DataFrame) -> DataFrame:
    """Labelled first-day records of both sources, tagged with their source and outcome."""
    return (gaps.select(F.lit("gaps").alias("record_source"), "game_id", "player_id", "label",
                        "spins", "rtp", "total_bet", F.lit(None).cast("double").alias("avg_bet"))
            .unionByName(flagged.where(F.col("label").isNotNull()).select(
                F.lit("flagged").alias("record_source"), "game_id", "player_id", "label", "spins",
                "rtp", F.lit(None).cast("double").alias("total_bet"), "avg_bet"))
            .where(F.col("label").isNotNull())
            .withColumn("outcome", outcome()))


def fdr_group_summary(rows: DataFrame) -> DataFrame:
    """Per record source, game and outcome: counts, players, spins, RTP and bets (4 dp), from outcome_records()."""
    keys = ["record_source", "game_id", "outcome"]
    base = (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("player_id").alias("players"),
                 F.avg("spins").alias("_as"), F.avg("rtp").alias("_ar"),
                 F.sum("total_bet").alias("_tb"), F.avg("avg_bet").alias("_ab"),
                 median("spins").alias("_ms")))
    # RTP is continuous, so its median is bracketed rather than held whole per group.
    med_rtp = bracketed_quantiles(rows, keys, "rtp", {"_mr": 0.5})
    return (base.join(med_rtp, keys, "left")
            .select(*keys, "records", "players",
                    round_half_up("_as", 4).alias("avg_spins"), round_half_up("_ms", 4).alias("med_spins"),
                    round_half_up("_ar", 4).alias("avg_rtp"), round_half_up("_mr", 4).alias("med_rtp"),
                    round_half_up("_tb", 4).alias("total_bet"), round_half_up("_ab", 4).alias("avg_bet")))


def fdr_spin_shares(records: DataFrame, bins: Bins = SPIN_BINS) -> DataFrame:
    """Spin bin by outcome: count, mean RTP, share within the bin and within the outcome."""
    binned = (records.where(F.col("label").isNotNull())
              .select("game_id", outcome().alias("group"), "rtp", bins.label("spins").alias("spin_seg"))
              .where(F.col("spin_seg").isNotNull()))
    cells = binned.groupBy("game_id", "spin_seg", "group").agg(
        F.count(F.lit(1)).alias("count"), F.avg("rtp").alias("avg_rtp"))
    by_seg = Window.partitionBy("game_id", "spin_seg")
    by_group = Window.partitionBy("game_id", "group")
    return cells.select("game_id", "spin_seg", "group", "count", "avg_rtp",
                        pct("count", F.sum("count").over(by_seg), 1).alias("pct_within_seg"),
                        pct("count", F.sum("count").over(by_group), 1).alias("pct_within_group"))


def fdr_rtp_shares(records: DataFrame, bins: Bins = RTP_BINS) -> DataFrame:
    """RTP bin by outcome: count and share within the outcome."""
    binned = (records.where(F.col("label").isNotNull())
              .select("game_id", outcome().alias("group"), bins.label("rtp").alias("rtp_seg"))
              .where(F.col("rtp_seg").isNotNull()))
    cells = binned.groupBy("game_id", "rtp_seg", "group").agg(F.count(F.lit(1)).alias("count"))
    by_group = Window.partitionBy("game_id", "group")
    return cells.select("game_id", "rtp_seg", "group", "count",
                        pct("count", F.sum("count").over(by_group), 1).alias("pct"))


def retention_pivot(spin_shares: DataFrame, rtp_shares: DataFrame) -> DataFrame:
    """Per-bin retention rows from saved share tables; a missing outcome counts as 0."""
    def pivot(df: DataFrame, seg_col: str, seg_type: str, bins: Bins, with_rtp: bool) -> DataFrame:
        g = F.col("group")
        agg = df.groupBy("game_id", F.col(seg_col).alias("seg")).agg(
            F.coalesce(F.sum(F.when(g == "retained", F.col("count"))), F.lit(0)).alias("retained"),
            F.coalesce(F.sum(F.when(g == "not_retained", F.col("count"))), F.lit(0)).alias("not_retained"),
            F.max(F.when(g == "retained", F.col("avg_rtp") if with_rtp else F.lit(None))).alias("_r1"),
            F.max(F.when(g == "not_retained", F.col("avg_rtp") if with_rtp else F.lit(None))).alias("_r0"))
        total = F.col("retained") + F.col("not_retained")
        return agg.select(
            "game_id", F.lit(seg_type).alias("seg_type"), bins.order_of_label("seg").alias("seg_order"),
            "seg", F.col("retained").cast("bigint").alias("retained"),
            F.col("not_retained").cast("bigint").alias("not_retained"),
            total.cast("bigint").alias("total"), pct("retained", total, 1).alias("retention_pct"),
            round_half_up(F.col("_r1").cast("double"), 4).alias("avg_rtp_ret"),
            round_half_up(F.col("_r0").cast("double"), 4).alias("avg_rtp_not"))
    return (pivot(spin_shares, "spin_seg", "spin", SPIN_BINS, True)
            .unionByName(pivot(rtp_shares, "rtp_seg", "rtp", RTP_BINS, False)))


def fdr_by_player_type(records: DataFrame) -> DataFrame:
    """New against returning players: count, share of the game, retained and rate."""
    agg = records.groupBy("game_id", "player_type").agg(
        F.count(F.lit(1)).alias("records"), count_where(F.col("label") == 1).alias("retained"))
    w = Window.partitionBy("game_id")
    return agg.select("game_id", "player_type", "records",
                      pct("records", F.sum("records").over(w), 1).alias("share_pct"),
                      "retained", pct("retained", "records", 2).alias("retention_pct"))


def fdr_by_gap(records: DataFrame, bins: Bins = GAP_BINS) -> DataFrame:
    """Returning players by days away: count, retained and rate per gap bin."""
    rows = records.where(F.col("player_type") == "returning").select(
        "game_id", "label", bins.label("gap_days").alias("gap_seg"),
        bins.order("gap_days").alias("seg_order"))
    return (rows.where(F.col("gap_seg").isNotNull())
            .groupBy("game_id", "gap_seg", "seg_order")
            .agg(F.count(F.lit(1)).alias("records"), count_where(F.col("label") == 1).alias("retained"))
            .withColumn("retention_pct", pct("retained", "records", 2)))


def daily_fdr_trend(records: DataFrame) -> DataFrame:
    """Labelled records, retained and rate per game and first-day date."""
    return (records.where(F.col("label").isNotNull())
            .groupBy("game_id", "play_date")
            .agg(F.count(F.lit(1)).alias("records"), count_where(F.col("label") == 1).alias("retained"))
            .withColumn("retention_pct", pct("retained", "records", 2)))


def stay_accuracy(flagged: DataFrame) -> DataFrame:
    """Upstream stay flag against the observed next-day return, as shares within each flag value."""
    cells = (flagged.where(F.col("label").isNotNull())
             .groupBy("game_id", "stay", "label").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("game_id", "stay")
    return cells.select("game_id", "stay", "label", "n",
                        pct("n", F.sum("n").over(w), 1).alias("pct"))
