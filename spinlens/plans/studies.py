"""Study jobs: first-day shares saved as CSV, and JSON documents per game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spinlens import schemas
from spinlens.operators import first_day, prepare
from spinlens.sources.sinks import read_back, write_table

SPIN_SHARES = schemas.schema_of(
    "game_id STRING, spin_seg STRING, group STRING, count BIGINT, avg_rtp DOUBLE, "
    "pct_within_seg DOUBLE, pct_within_group DOUBLE")
RTP_SHARES = schemas.schema_of("game_id STRING, rtp_seg STRING, group STRING, count BIGINT, pct DOUBLE")


def first_day_csv_export(player_days: DataFrame, out_dir: str) -> DataFrame:
    """Uncensored wide-source first days by spin bin and by RTP bin, saved as two CSV files.

    A first day on the game's last date counts as not retained. Returns the
    spin file as read back with its declared schema.
    """
    records = prepare.fdr_records(player_days, censor=False)
    spin_path, rtp_path = f"{out_dir.rstrip('/')}/first_day_spin", f"{out_dir.rstrip('/')}/first_day_rtp"
    write_table(first_day.fdr_spin_shares(records), spin_path, "csv")
    write_table(first_day.fdr_rtp_shares(records), rtp_path, "csv")
    return read_back(player_days.sparkSession, spin_path, "csv", SPIN_SHARES)


def load_saved_shares(player_days: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two saved share files, recomputed first when they are absent."""
    spark = player_days.sparkSession
    spin_path, rtp_path = f"{out_dir.rstrip('/')}/first_day_spin", f"{out_dir.rstrip('/')}/first_day_rtp"
    try:
        spin = read_back(spark, spin_path, "csv", SPIN_SHARES)
        rtp = read_back(spark, rtp_path, "csv", RTP_SHARES)
        return spin, rtp
    except AnalysisException:
        first_day_csv_export(player_days, out_dir)
        return (read_back(spark, spin_path, "csv", SPIN_SHARES),
                read_back(spark, rtp_path, "csv", RTP_SHARES))


def _sorted_items(df: DataFrame, seg_type: str, name: str) -> DataFrame:
    item = F.struct("seg_order", "seg", "retained", "not_retained", "total", "retention_pct",
                    "avg_rtp_ret", "avg_rtp_not")
    return (df.where(F.col("seg_type") == seg_type).groupBy("game_id")
            .agg(F.sort_array(F.collect_list(item)).alias(name)))


def first_day_json_summary(player_days: DataFrame, out_dir: str) -> DataFrame:
    """Per-bin retention rows from the saved shares, and one JSON document per game.

    Each document holds spin_retention and rtp_retention lists in bin order;
    NULL fields are kept in the JSON.
    """
    spin, rtp = load_saved_shares(player_days, out_dir)
    rows = first_day.retention_pivot(spin, rtp)
    docs = (_sorted_items(rows, "spin", "spin_retention")
            .join(_sorted_items(rows, "rtp", "rtp_retention"), "game_id", "full"))
    write_table(docs, f"{out_dir.rstrip('/')}/first_day_summary", "json")
    return rows


def flagged_json_report(flagged: DataFrame, out_dir: str) -> DataFrame:
    """First-day retention from the upstream first-day flag, one nested document per game.

    The overview and the spin and RTP segment lists are those of the first-day
    marts, computed over the flagged records of the cohort extract.
    """
    records = flagged.where(F.col("label").isNotNull())
    overview = first_day.fdr_overview(records)
    segs = first_day.fdr_segments(records)
    item = F.struct("seg_order", "seg_label", "retained", "not_retained", "retention_pct",
                    "avg_rtp_ret", "avg_rtp_not")
    lists = (segs.groupBy("game_id")
             .agg(F.sort_array(F.collect_list(F.when(F.col("seg_type") == "spin", item)))
                  .alias("spin_segments"),
                  F.sort_array(F.collect_list(F.when(F.col("seg_type") == "rtp", item)))
                  .alias("rtp_segments")))
    ov_cols = [c for c in overview.columns if c != "game_id"]
    docs = (overview.select("game_id", F.struct(*ov_cols).alias("overview"))
            .join(lists, "game_id", "left"))
    write_table(docs, f"{out_dir.rstrip('/')}/first_day_flagged_report", "json")
    return docs
