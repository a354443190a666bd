"""The usual paths of players through games and domains."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.functions import pct


def first_visits(daily_rows: DataFrame) -> DataFrame:
    """The date on which each player took up each place (game and domain): player_id, place, date."""
    domain = F.upper(F.trim("domain"))
    return (daily_rows.where(domain != "").groupBy("player_id", F.concat_ws("/", "game_id", domain).alias("place"))
            .agg(F.min("date").alias("date")))


def play_sequences(daily_rows: DataFrame, least_players: int = 2, least_share: float = 0.001) -> DataFrame:
    """Paths that enough players follow, and how often their last step follows the ones before: path, players, next_pct.

    A player follows a path if they took up its places on ever later dates,
    whatever came in between. Frequent paths are grown step by step (PrefixSpan)
    from the players with several places. Each player is one short row there,
    with a place named once, however much they played.
    """
    visits = first_visits(daily_rows)
    routes = (visits.groupBy("player_id", "date").agg(F.sort_array(F.collect_list("place")).alias("places"))
              .groupBy("player_id").agg(F.sort_array(F.collect_list(F.struct("date", "places"))).alias("days"))
              .select(F.col("days.places").alias("sequence")).where(F.size(F.flatten("sequence")) > 1)).persist()
    several = routes.count()
    longest = routes.agg(F.max(F.size("sequence"))).first()[0] or 1
    least = max(least_players, math.ceil(least_share * several))
    # Half a player below the limit, so that rounding of the share can't raise it.
    span = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(several, 1)), maxPatternLength=longest, sequenceCol="sequence")
    found = span.findFrequentSequentialPatterns(routes).where(F.col("freq") >= least)
    paths = (found.where(F.forall("sequence", lambda step: F.size(step) == 1))
             .select(F.flatten("sequence").alias("path"), F.col("freq").alias("players")).where(F.size("path") > 1))
    starts = visits.groupBy(F.array("place").alias("start")).agg(F.count("*").alias("before"))
    before = starts.unionByName(paths.select(F.col("path").alias("start"), F.col("players").alias("before")))
    return (paths.withColumn("start", F.slice("path", 1, F.size("path") - 1)).join(before, "start")
            .select("path", "players", pct("players", "before").alias("next_pct")))
