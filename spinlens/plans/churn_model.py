"""A model of which active players are about to churn.

Snapshots of the player table are taken on several past days. A snapshot has
every player active in its last week, features from rows up to that day, and
whether the player stayed away in the days after. Boosted trees learn from the
snapshots whose outcome was known in time and score a later one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.functions import count_where

ACTIVE_DAYS, IDLE_DAYS, MEMORY = 7, 8, 28
FEATURES = ["idle", "days_3", "days_7", "days_14", "days_28", "tenure", "log_spins_7", "log_spins_28", "mean_rtp", "last_win_ratio", "log_balance"]


def snapshots(cohort_daily: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Players active in the week before each snapshot day, with features known then and what came after.

    Rows are first reduced to one per player and day. Each of these is sent to
    the snapshots that it can matter to, and one aggregation gives features and
    outcome: features take only rows up to the snapshot day, `churned` only
    later ones.
    """
    played = cohort_daily.groupBy("game_id", "player_id", "play_date").agg(
        F.sum("spins").alias("spins"), F.avg("rtp").alias("rtp"), F.avg("win_ratio").alias("win_ratio"), F.max("exit_balance").alias("balance"))
    age = F.datediff("snapshot", "play_date")
    rows = (played.withColumn("snapshot", F.explode(F.array(*(F.lit(d) for d in days)))).withColumn("age", age)
            .where(F.col("age") >= -IDLE_DAYS))

    def past(value, within: int = MEMORY):
        return F.when(F.col("age").between(0, within - 1), value)

    def log_sum(column: str, within: int):
        return F.log1p(F.greatest(F.coalesce(F.sum(past(F.col(column), within)), F.lit(0)), F.lit(0)).cast("double"))

    latest = F.when(F.col("age") >= 0, F.col("play_date"))
    return (rows.groupBy("snapshot", "game_id", "player_id")
            .agg(F.min(F.when(F.col("age") >= 0, F.col("age"))).cast("double").alias("idle"),
                 *(count_where(F.col("age").between(0, n - 1)).cast("double").alias(f"days_{n}") for n in (3, 7, 14, 28)),
                 F.max("age").cast("double").alias("tenure"),
                 log_sum("spins", 7).alias("log_spins_7"), log_sum("spins", 28).alias("log_spins_28"),
                 F.coalesce(F.avg(past(F.col("rtp"))), F.lit(-1.0)).alias("mean_rtp"),
                 F.coalesce(F.max_by("win_ratio", latest), F.lit(-1.0)).alias("last_win_ratio"),
                 F.log1p(F.greatest(F.coalesce(F.max_by("balance", latest), F.lit(0.0)), F.lit(0.0))).alias("log_balance"),
                 (count_where(F.col("age") < 0) == 0).cast("int").alias("churned"))
            .where(F.col("idle") < ACTIVE_DAYS))


def churn_risk_model(cohort_daily: DataFrame, last_training_day: str, scored_day: str, out_dir: str, training_snapshots: int = 4) -> DataFrame:
    """Train on weekly snapshots up to last_training_day, save the model, and score the players of scored_day.

    Returns game_id, player_id, p_churn and churned. Without anybody to learn
    from there is no model and p_churn is empty.
    """
    last, scored = dt.date.fromisoformat(last_training_day), dt.date.fromisoformat(scored_day)
    past = [last - dt.timedelta(days=7 * k) for k in range(training_snapshots)]
    path = f"{out_dir.rstrip('/')}/snapshots"
    snapshots(cohort_daily, [*past, scored]).write.mode("overwrite").partitionBy("snapshot").parquet(path)
    # Read back, so that no pass of the fitting computes the features again.
    panel = cohort_daily.sparkSession.read.parquet(path)
    train = panel.where(F.col("snapshot") <= F.lit(last))
    wanted = panel.where(F.col("snapshot") == F.lit(scored))
    if train.isEmpty():
        return wanted.select("game_id", "player_id", F.lit(None).cast("double").alias("p_churn"), "churned")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="churned", maxIter=20, maxDepth=3, stepSize=0.2, subsamplingRate=0.8, seed=7),
    ]).fit(train)
    model.write().overwrite().save(f"{out_dir.rstrip('/')}/churn_model")
    return model.transform(wanted).select("game_id", "player_id", vector_to_array("probability")[1].alias("p_churn"), "churned")
