"""First days detected while wide rows land, revised when late rows fill a gap.

The state is the table of player-day sums, kept as versioned Parquet folders:
each micro-batch folds its rows into the previous version and writes the
next. First days are then recomputed only for the players the batch touched,
from their whole history, and emitted as that player's complete current set.
A late row that fills a gap therefore withdraws a first day reported before:
the player's newer set no longer holds it. The current answer is each
player's latest emitted set.

A replayed batch reads the version before it and rewrites the same folders,
so restarts neither lose nor double count rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.functions import ratio
from spinlens.operators.prepare import first_days as find_first_days
from spinlens.sources.sinks import committed_children
from spinlens.streaming.changelog import BATCH_COL, batch_path, keyed_sink, latest, run_available
from spinlens.streaming.sources import landing_stream, normal_stream_rows

PLAYER = ["game_id", "player_id"]
KEYS = [*PLAYER, "play_date"]
DAYS = schemas.schema_of(
    "game_id STRING, player_id BIGINT, play_date DATE, spins BIGINT, total_bet DOUBLE, "
    "rtp_sum DOUBLE, rtp_n BIGINT")
FIRST_DAYS = schemas.schema_of(
    "game_id STRING, player_id BIGINT, play_date DATE, spins BIGINT, rtp DOUBLE, prev_date DATE, "
    "gap_days INT")


def _fold(days: DataFrame) -> DataFrame:
    return days.groupBy(*KEYS).agg(F.sum("spins").alias("spins"), F.sum("total_bet").alias("total_bet"),
                                   F.sum("rtp_sum").alias("rtp_sum"), F.sum("rtp_n").alias("rtp_n"))


def _batch_days(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("game_id", "player_id", F.col("date").alias("play_date"))
            .agg(F.sum("spins").alias("spins"), F.sum("total_bet").alias("total_bet"),
                 F.sum("rtp").alias("rtp_sum"), F.count("rtp").alias("rtp_n")))


def fold_batch(spark: SparkSession, root: str, window_days: int = 7):
    """The foreachBatch step: fold rows into the day state, re-derive touched players' first days."""
    state_root = f"{root}/state"

    def step(batch: DataFrame, batch_id: int) -> DataFrame | None:
        new_days = _batch_days(batch)
        if new_days.isEmpty():
            return None
        prior = [v for v in committed_children(spark, state_root, f"{BATCH_COL}=")
                 if int(v.split("=")[1]) < batch_id]
        days = new_days
        if prior:
            days = spark.read.schema(DAYS).parquet(f"{state_root}/{prior[-1]}").unionByName(new_days)
        path = batch_path(state_root, batch_id)
        _fold(days).write.mode("overwrite").parquet(path)
        state = spark.read.schema(DAYS).parquet(path)
        touched = new_days.select("game_id", "player_id").distinct()
        mine = state.join(touched, ["game_id", "player_id"], "left_semi").select(
            *KEYS, "spins", "total_bet", ratio("rtp_sum", "rtp_n").alias("rtp"))
        return find_first_days(mine, window_days)
    return step


def start(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
          max_files_per_trigger: int | None = 1, window_days: int = 7):
    root = out_dir.rstrip("/")
    rows = normal_stream_rows(landing_stream(spark, landing_dir, "mode_stats", max_files_per_trigger),
                              game_sources)
    step = fold_batch(spark, root, window_days)
    emit = keyed_sink(f"{root}/emits", FIRST_DAYS, PLAYER)

    def process(batch: DataFrame, batch_id: int) -> None:
        firsts = step(batch, batch_id)
        if firsts is not None:
            emit(firsts, batch_id)

    return [rows.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{root}/_checkpoints/first_days")
            .trigger(availableNow=True).start()]


def current_first_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each player's most recently emitted set of first days."""
    return latest(spark, f"{out_dir.rstrip('/')}/emits", FIRST_DAYS, PLAYER)


def first_day_stream(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
                     max_files_per_trigger: int | None = 1) -> DataFrame:
    run_available(start(spark, landing_dir, game_sources, out_dir, max_files_per_trigger))
    return current_first_days(spark, out_dir)
