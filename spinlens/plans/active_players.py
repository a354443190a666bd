"""Active players of any period, from one small stored summary per game and day.

A summary is a HyperLogLog sketch of the day's players. Sketches of several
days merge into that of the whole period, in which a player counts once, so
weekly and monthly figures never read the extracts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: 2^14 registers: a relative standard error below 1 % at 16 KB a day and game.
PRECISION = 14
SUMMARIES = "game_id STRING, date DATE, players BINARY"


def store_daily_players(daily_rows: DataFrame, path: str) -> None:
    """Write one summary per game and day; repeated rows and several domains of a player change nothing."""
    (daily_rows.groupBy("game_id", "date").agg(F.hll_sketch_agg("player_id", F.lit(PRECISION)).alias("players"))
     .write.mode("overwrite").parquet(path))


def stored_daily_players(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def players_between(summaries: DataFrame, start: str, end: str) -> DataFrame:
    """Estimated distinct players per game from start to end, both included: game_id, player_count."""
    return (summaries.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).groupBy("game_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("player_count")))


def active_players(summaries: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated distinct players in the periods that end on each date of a game, dates without rows included.

    The windows hold one summary per day of a game.
    """
    dates = (summaries.groupBy("game_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
             .select("game_id", F.explode(F.sequence("first", "last")).alias("date")))
    ending = Window.partitionBy("game_id").orderBy(F.datediff("date", F.lit("1970-01-01")))
    counts = [F.when(F.count("players").over(w) > 0, F.hll_sketch_estimate(F.hll_union_agg("players").over(w))).otherwise(0)
              for w in (ending.rangeBetween(1 - days, 0) for days in periods)]
    return (dates.join(summaries, ["game_id", "date"], "left")
            .select("game_id", "date", F.array(*(
                F.struct(F.lit(days).alias("days"), n.alias("player_count")) for days, n in zip(periods, counts))).alias("found"))
            .select("game_id", "date", F.inline("found")))
