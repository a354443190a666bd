"""Reading the source extracts and routing each game to the extracts it may use.

Every extract is read with its declared schema. The source catalog
(``game_sources``) says which extract of which game is enabled; rows of a
disabled or unknown extract never reach a metric.

The catalog has one row per game and extract kind, so joins against it are
broadcast: its size is bounded by the number of games, not by the data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.functions import day_of, nan_to_null
from spinlens.sources.sinks import path_exists

WIDE = "wide"
COHORT = "cohort"


def extract_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Where an extract lives: '<name>.parquet' (file or folder), else a folder '<name>'."""
    base = f"{source_dir.rstrip('/')}/{name}"
    if path_exists(spark, f"{base}.parquet") or not path_exists(spark, base):
        return f"{base}.parquet"
    return base


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One extract, as a file or a folder of Parquet files, under its declared schema."""
    schema = schemas.SOURCES[name]
    return spark.read.schema(schema).parquet(extract_path(spark, source_dir, name))


def clean_doubles(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column."""
    cols = [nan_to_null(f.name).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def enabled_games(game_sources: DataFrame, kind: str) -> DataFrame:
    """Distinct game ids with an enabled extract of this kind (small: one row per game)."""
    return (game_sources.where((F.col("source_kind") == kind) & F.col("enabled"))
            .select("game_id").distinct())


def only_games(df: DataFrame, games: DataFrame) -> DataFrame:
    """Rows of df whose game is in games, a per-game list bounded by the catalog size."""
    return df.join(F.broadcast(games), "game_id", "left_semi")


def except_games(df: DataFrame, games: DataFrame) -> DataFrame:
    """Rows of df whose game is not in games."""
    return df.join(F.broadcast(games), "game_id", "left_anti")


class Extracts:
    """The five extracts of one delivery folder and the routed views the metrics start from.

    Views are built once per instance, so queries composed from the same
    instance share identical subplans and Spark can reuse their exchanges.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, name)

    def using(self, **views: DataFrame) -> Extracts:
        """The same extracts with some views, such as cohort_daily, taken from the given frames."""
        other = Extracts(self.spark, self.source_dir)
        vars(other).update(views)
        return other

    @cached_property
    def mode_stats(self) -> DataFrame:
        return self.table("mode_stats")

    @cached_property
    def player_daily(self) -> DataFrame:
        return self.table("player_daily")

    @cached_property
    def cohort_base(self) -> DataFrame:
        return self.table("cohort_base")

    @cached_property
    def retention_ref(self) -> DataFrame:
        return self.table("retention_ref")

    @cached_property
    def game_sources(self) -> DataFrame:
        return self.table("game_sources")

    @cached_property
    def wide_games(self) -> DataFrame:
        return enabled_games(self.game_sources, WIDE)

    @cached_property
    def cohort_games(self) -> DataFrame:
        return enabled_games(self.game_sources, COHORT)

    @cached_property
    def normal_rows(self) -> DataFrame:
        """Normal-mode rows of games with an enabled wide extract, with their play date.

        Mode is compared exactly ('normal' or 'Normal ' are other modes). The
        filter and the column list reach the Parquet scan.
        """
        rows = self.mode_stats.where(F.col("mode") == "Normal")
        rows = only_games(rows, self.wide_games)
        return rows.select(
            "game_id", "player_id", day_of("stat_time").alias("play_date"), "domain",
            "spins", nan_to_null("total_bet").alias("total_bet"),
            nan_to_null("avg_bet").alias("avg_bet"), nan_to_null("rtp").alias("rtp"), "loaded_at")

    @cached_property
    def cohort_daily(self) -> DataFrame:
        """player_daily rows of games with an enabled cohort extract, NaN as NULL."""
        return clean_doubles(only_games(self.player_daily, self.cohort_games))

    @cached_property
    def cohort_rows(self) -> DataFrame:
        """cohort_base rows of games with an enabled cohort extract."""
        return only_games(self.cohort_base, self.cohort_games)

    @cached_property
    def cohort_days(self) -> DataFrame:
        """Distinct login days (game_id, player_id, play_date) of the cohort extract."""
        return self.cohort_daily.select("game_id", "player_id", "play_date").distinct()
