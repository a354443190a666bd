"""A model of next-day return after a first day, trained on earlier first days.

Features use only the record's own first-day columns, so nothing dated after
the record leaks in. Training and scoring run as Spark ML stages on the
executors; the fitted pipeline is saved next to its predictions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["log_spins", "rtp_capped", "rtp_missing", "log_bet", "is_new", "log_gap", "gap_missing"]


def first_day_features(records: DataFrame) -> DataFrame:
    """Numeric features from a first-day record's own columns."""
    return records.select(
        "*",
        F.log1p(F.greatest(F.coalesce(F.col("spins").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_spins"),
        F.least(F.coalesce("rtp", F.lit(0.0)), F.lit(5.0)).alias("rtp_capped"),
        F.col("rtp").isNull().cast("double").alias("rtp_missing"),
        F.log1p(F.greatest(F.coalesce("total_bet", F.lit(0.0)), F.lit(0.0))).alias("log_bet"),
        (F.col("player_type") == "new").cast("double").alias("is_new"),
        F.log1p(F.coalesce(F.col("gap_days").cast("double"), F.lit(0.0))).alias("log_gap"),
        F.col("gap_days").isNull().cast("double").alias("gap_missing"),
    )


def return_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="game_id", outputCol="game_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="game_idx", outputCol="game_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=[*FEATURES, "game_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_d", regParam=0.001, maxIter=100),
    ])


def first_day_return_model(records: DataFrame, split, out_dir: str) -> DataFrame:
    """Train on labelled first days before split, save the model, score the rest."""
    split_day = dt.date.fromisoformat(split) if isinstance(split, str) else split
    labelled = first_day_features(records.where(F.col("label").isNotNull())).withColumn(
        "label_d", F.col("label").cast("double"))
    train = labelled.where(F.col("play_date") < F.lit(split_day))
    test = labelled.where(F.col("play_date") >= F.lit(split_day))
    fitted = return_pipeline().fit(train)
    fitted.write().overwrite().save(f"{out_dir.rstrip('/')}/return_model")
    scored = fitted.transform(test)
    return scored.select("game_id", "player_id", "play_date",
                         vector_to_array("probability")[1].alias("p_return"), "label")
