"""Daily active players from the wide stream with a lateness limit.

A row is late when it is loaded at or after midnight of its date + 4 days,
more than three days after its day ended. Late rows are set aside, with all
their columns, in a side table and counted per cell; they never change a
cell's player count. On-time players are counted exactly per cell across
micro-batches (see ``distinct``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.streaming.changelog import run_available
from spinlens.streaming.distinct import distinct_count_sink, distinct_counts
from spinlens.streaming.sources import landing_stream, normal_stream_rows

CELL = ["date", "game_id", "domain"]
LATE_DAYS = 4
CELL_SCHEMA = schemas.schema_of("date DATE, game_id STRING, domain STRING")
LATE = schemas.schema_of(
    "game_id STRING, player_id BIGINT, date DATE, stat_time TIMESTAMP_NTZ, domain STRING, mode STRING, "
    "spins BIGINT, total_bet DOUBLE, avg_bet DOUBLE, rtp DOUBLE, loaded_at TIMESTAMP_NTZ")


def is_late(limit_days: int = LATE_DAYS):
    return F.col("loaded_at") >= F.date_add("date", limit_days).cast("timestamp_ntz")


def start(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
          max_files_per_trigger: int | None = 1, limit_days: int = LATE_DAYS) -> list:
    root = out_dir.rstrip("/")
    rows = normal_stream_rows(landing_stream(spark, landing_dir, "mode_stats", max_files_per_trigger),
                              game_sources)
    late = rows.where(is_late(limit_days))
    # The rule compares a row's own load time with its day, so a row dated far ahead can't
    # make later rows late, as a watermark over the whole stream would.
    on_time = rows.where(~is_late(limit_days))
    q_late = (late.writeStream.format("parquet").option("path", f"{root}/late_rows")
              .option("checkpointLocation", f"{root}/_checkpoints/late_rows")
              .trigger(availableNow=True).start())
    q_counts = (on_time.writeStream
                .foreachBatch(distinct_count_sink(spark, f"{root}/players", CELL, "player_id"))
                .option("checkpointLocation", f"{root}/_checkpoints/counts")
                .trigger(availableNow=True).start())
    return [q_late, q_counts]


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per cell: distinct on-time players (0 when only late rows) and the number of late rows."""
    root = out_dir.rstrip("/")
    counts = distinct_counts(spark, f"{root}/players", CELL_SCHEMA, "player_count")
    late = (spark.read.schema(LATE).parquet(f"{root}/late_rows")
            .groupBy(*CELL).agg(F.count(F.lit(1)).alias("late_rows")))
    cond = (counts["date"] == late["date"]) & (counts["game_id"] == late["game_id"]) & \
        counts["domain"].eqNullSafe(late["domain"])
    j = counts.join(late, cond, "full")
    return j.select(F.coalesce(counts["date"], late["date"]).alias("date"),
                    F.coalesce(counts["game_id"], late["game_id"]).alias("game_id"),
                    F.when(counts["date"].isNotNull(), counts["domain"]).otherwise(late["domain"]).alias("domain"),
                    F.coalesce("player_count", F.lit(0)).cast("bigint").alias("player_count"),
                    F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"))


def late_rows_watermark(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    run_available(start(spark, landing_dir, game_sources, out_dir, max_files_per_trigger))
    return current_counts(spark, out_dir)
