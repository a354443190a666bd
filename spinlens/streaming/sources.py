"""Streams of delivered extract files.

Extract files land in a folder as the upstream delivers them. The file source
picks them up oldest first, a bounded number per micro-batch, and records in
its checkpoint which files it has taken, so a restarted query neither skips
nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.functions import day_of, nan_to_null
from spinlens.sources.extracts import WIDE, enabled_games


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB so it can outgrow executor memory.

    A query restarted from a checkpoint keeps the provider recorded there.
    """
    current = spark.conf.get(STATE_STORE, None)
    if not current or "HDFSBackedStateStoreProvider" in current:
        spark.conf.set(STATE_STORE, ROCKSDB)


def landing_stream(spark: SparkSession, landing_dir: str, table: str,
                   max_files_per_trigger: int | None = 1) -> DataFrame:
    use_disk_backed_state(spark)
    # Files may land in any order; by default those much older than the newest are skipped.
    reader = spark.readStream.schema(schemas.SOURCES[table]).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def normal_stream_rows(stream: DataFrame, game_sources: DataFrame) -> DataFrame:
    """Normal-mode rows of games with an enabled wide extract, dated by stat_time.

    The catalog is a static, per-game table joined to the stream by broadcast.
    """
    rows = stream.where(F.col("mode") == "Normal").join(
        F.broadcast(enabled_games(game_sources, WIDE)), "game_id", "left_semi")
    return rows.select(
        "game_id", "player_id", day_of("stat_time").alias("date"), "stat_time", "domain", "mode",
        "spins", nan_to_null("total_bet").alias("total_bet"), nan_to_null("avg_bet").alias("avg_bet"),
        nan_to_null("rtp").alias("rtp"), "loaded_at")
