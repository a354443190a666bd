"""Players reported as churned while daily rows land, and taken back when late rows disprove it.

The state store holds each player's active dates, one per day played whatever
the number of rows. From these every batch derives the touched players' whole
set of breaks and writes it; a player's newest set replaces the earlier ones,
so a late row that fills a break withdraws it. A break that hasn't ended
becomes due when its game's latest date moves on, without a row of that player:
it is compared with that date when the report is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.sources.extracts import COHORT, enabled_games, only_games
from spinlens.streaming.changelog import keyed_sink, latest, run_available
from spinlens.streaming.sources import landing_stream

PLAYER = ["game_id", "player_id"]
BREAKS = schemas.schema_of("game_id STRING, player_id BIGINT, last_date DATE, return_date DATE")


def breaks(active: DataFrame, idle_days: int = 7) -> DataFrame:
    """Every break of more than idle_days between a player's `dates`, and the open one after the last date."""
    dates = F.array_sort("dates")
    steps = F.transform(dates, lambda day, k: F.struct(day.alias("last_date"), F.get(dates, k + 1).alias("return_date")))
    long = F.filter(steps, lambda s: s["return_date"].isNull() | (F.datediff(s["return_date"], s["last_date"]) > idle_days + 1))
    return active.select(*PLAYER, F.inline(long))


def start(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
          max_files_per_trigger: int | None = 1, idle_days: int = 7) -> list:
    root = out_dir.rstrip("/")
    rows = only_games(landing_stream(spark, landing_dir, "player_daily", max_files_per_trigger), enabled_games(game_sources, COHORT))
    active = rows.groupBy(*PLAYER).agg(F.collect_set("play_date").alias("dates"))
    emit = keyed_sink(f"{root}/breaks", BREAKS, PLAYER)
    return [active.writeStream.outputMode("update")
            .foreachBatch(lambda batch, batch_id: emit(breaks(batch, idle_days), batch_id))
            .option("checkpointLocation", f"{root}/_checkpoints/breaks")
            .trigger(availableNow=True).start()]


def current_churn(spark: SparkSession, out_dir: str, idle_days: int = 7) -> DataFrame:
    """Breaks that have lasted more than idle_days by each game's latest date, with the day they became churn."""
    found = latest(spark, f"{out_dir.rstrip('/')}/breaks", BREAKS, PLAYER)
    # Every player has an open break from their latest date on, so these hold the game's latest date.
    today = found.groupBy("game_id").agg(F.max("last_date").alias("today"))
    return (found.join(F.broadcast(today), "game_id")
            .withColumn("churned_on", F.date_add("last_date", idle_days + 1)).where("churned_on <= today")
            .select(*PLAYER, "last_date", "churned_on", "return_date"))


def churn_events_stream(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
                        max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process every file that has landed, then return the churn known by now."""
    run_available(start(spark, landing_dir, game_sources, out_dir, max_files_per_trigger))
    return current_churn(spark, out_dir)
