"""The per-player daily extract applied as a stream of upserts into a keyed table.

Each (game_id, player_id, play_date) keeps the newest delivery under the same
rule as batch ingestion: one maximum over a struct of the ordering columns,
held in the state store. Rows of games without an enabled cohort extract go
to a quarantine. Each micro-batch's changed keys are written to a changelog;
the table is the latest emission of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.plans.ingest import DELIVERY_ORDER, descending_text
from spinlens.sources.extracts import COHORT, clean_doubles, enabled_games
from spinlens.streaming.changelog import keyed_sink, latest, run_available
from spinlens.streaming.sources import landing_stream

KEYS = ["game_id", "player_id", "play_date"]


def start(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
          max_files_per_trigger: int | None = 1) -> list:
    root = out_dir.rstrip("/")
    stream = landing_stream(spark, landing_dir, "player_daily", max_files_per_trigger)
    games = F.broadcast(enabled_games(game_sources, COHORT).withColumn("_known", F.lit(True)))
    tagged = stream.join(games, "game_id", "left")
    rejected = (tagged.where(F.col("_known").isNull()).drop("_known")
                .withColumn("reason", F.lit("unknown_source")))
    valid = clean_doubles(tagged.where(F.col("_known")).drop("_known"))
    cols = [c for c in schemas.PLAYER_DAILY.names if c not in KEYS]
    winners = (valid.withColumn("_domain_desc", descending_text("domain"))
               .groupBy(*KEYS).agg(F.max(F.struct(*[F.col(c) for c in DELIVERY_ORDER])).alias("_best"))
               .select(*KEYS, *[F.col(f"_best.{c}").alias(c) for c in cols]))
    q_rejected = (rejected.writeStream.format("parquet").option("path", f"{root}/quarantine")
                  .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
                  .trigger(availableNow=True).start())
    q_table = (winners.writeStream.outputMode("update")
               .foreachBatch(keyed_sink(f"{root}/table", schemas.PLAYER_DAILY, KEYS))
               .option("checkpointLocation", f"{root}/_checkpoints/table")
               .trigger(availableNow=True).start())
    return [q_rejected, q_table]


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest(spark, f"{out_dir.rstrip('/')}/table", schemas.PLAYER_DAILY, KEYS)


def player_daily_stream_upsert(spark: SparkSession, landing_dir: str, game_sources: DataFrame,
                               out_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    run_available(start(spark, landing_dir, game_sources, out_dir, max_files_per_trigger))
    return current_table(spark, out_dir)
