"""Whether luck brings players back: lucky first days against unlucky ones of equal play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.functions import SPIN_BINS, Bins, ratio


def first_day_luck_effect(records: DataFrame, bins: Bins = SPIN_BINS) -> DataFrame:
    """How many more percent of the players return who won on their first day than of those who lost.

    raw_effect compares all of them. matched_effect compares players of the
    same game, date and spin bin only, and weighs these groups by their
    winners, so busy days and heavy players can't pass for luck. Rows are per
    game and spin bin, and 'all' for the bins together.
    """
    won, back = F.col("rtp") > 1, F.col("label") == 1
    count = lambda condition: F.count(F.when(condition, 1))
    groups = (records.where(F.col("label").isNotNull() & F.col("rtp").isNotNull())
              .groupBy("game_id", "play_date", bins.label("spins").alias("bin")).agg(
                  count(won).alias("lucky"), count(~won).alias("unlucky"),
                  count(won & back).alias("lucky_back"), count(~won & back).alias("unlucky_back"))
              .where("bin is not null"))
    effect = 100 * (ratio("lucky_back", "lucky") - ratio("unlucky_back", "unlucky"))
    # The effect is NULL in a group without winners or without losers.
    matched = groups.withColumn("effect", effect).withColumn("matched", F.when(F.col("effect").isNotNull(), F.col("lucky")))
    sums = (matched.withColumn("spin_seg", F.explode(F.array("bin", F.lit("all")))).groupBy("game_id", "spin_seg").agg(
        *(F.sum(c).alias(c) for c in ("lucky", "unlucky", "lucky_back", "unlucky_back")),
        F.coalesce(F.sum("matched"), F.lit(0)).alias("compared"), F.sum(F.col("effect") * F.col("matched")).alias("weighted")))
    return sums.select("game_id", "spin_seg", "lucky", "unlucky", "compared", effect.alias("raw_effect"),
                       ratio("weighted", "compared").alias("matched_effect"))
