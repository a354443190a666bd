"""Ingestion: validate delivered extracts, quarantine bad rows, publish typed copies.

Each job reads an extract with its declared schema, tags every row with the
reason it is rejected (or none), writes the valid rows as Parquet partitioned
by game_id and the rejected rows, with their reason, to a quarantine folder.
Both folders are replaced on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.functions import day_of
from spinlens.sources.extracts import COHORT, WIDE, Extracts, clean_doubles, enabled_games
from spinlens.sources.sinks import read_back, write_table

MODE_STATS_OUT = schemas.schema_of(
    "game_id STRING, player_id BIGINT, play_date DATE, stat_time TIMESTAMP_NTZ, domain STRING, "
    "mode STRING, spins BIGINT, total_bet DOUBLE, avg_bet DOUBLE, rtp DOUBLE, loaded_at TIMESTAMP_NTZ")


def _known(df: DataFrame, games: DataFrame) -> DataFrame:
    """Flag rows whose game is in the (per-game, broadcast) list of enabled extracts."""
    return df.join(F.broadcast(games.withColumn("_known", F.lit(True))), "game_id", "left")


def _publish(ex: Extracts, tagged: DataFrame, valid: DataFrame, schema, out_dir: str,
             name: str) -> DataFrame:
    """Write valid rows partitioned by game and rejected rows, as delivered, with their reason."""
    rejected = tagged.where(F.col("reason").isNotNull()).drop("_known")
    path = f"{out_dir.rstrip('/')}/{name}"
    write_table(valid, path, "parquet", partition_by="game_id")
    write_table(rejected, f"{out_dir.rstrip('/')}/{name}_quarantine", "parquet")
    return read_back(ex.spark, path, "parquet", schema)


def classify_mode_stats(ex: Extracts) -> DataFrame:
    rows = _known(ex.mode_stats, enabled_games(ex.game_sources, WIDE))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_source"))
              .when((F.col("spins") < 0) | (F.col("total_bet") < 0), F.lit("negative_measure")))
    return rows.withColumn("reason", reason)


def ingest_mode_stats(ex: Extracts, out_dir: str) -> DataFrame:
    """Valid rows keep their multiplicity; play_date is the calendar date of stat_time."""
    tagged = classify_mode_stats(ex)
    valid = (clean_doubles(tagged.where(F.col("reason").isNull()))
             .withColumn("play_date", day_of("stat_time")).select(*MODE_STATS_OUT.names))
    return _publish(ex, tagged, valid, MODE_STATS_OUT, out_dir, "mode_stats")


def descending_text(col: str) -> F.Column:
    """A key that orders text in reverse binary order (NULL lowest).

    Each UTF-8 byte's hex digits are complemented and a terminator above any
    hex digit is appended, so a prefix sorts after its extensions.
    """
    flipped = F.translate(F.hex(F.col(col)), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(flipped, F.lit("Z"))


DELIVERY_ORDER = ("loaded_at", "spins", "_domain_desc", "avg_bet", "rtp", "win_ratio", "entry_balance",
                  "exit_balance", "free_games", "bonus_games", "login_count_d7", "stay", "domain")


def newest_delivery(rows: DataFrame, keys=("game_id", "player_id", "play_date")) -> DataFrame:
    """The newest delivery of each key: latest loaded_at, then most spins, then smallest domain.

    One maximum over a struct of the ordering columns picks the winner, so the
    choice does not depend on row order, identical copies collapse to one row,
    and the aggregation combines partially before its shuffle. Remaining
    columns break any further tie. Streaming upserts use the same expression.
    """
    ranked = rows.withColumn("_domain_desc", descending_text("domain"))
    best = F.max(F.struct(*[F.col(c) for c in DELIVERY_ORDER])).alias("_best")
    cols = [c for c in rows.columns if c not in keys]
    return ranked.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def ingest_player_daily(ex: Extracts, out_dir: str) -> DataFrame:
    """One row per (game, player, day): the newest delivery wins."""
    tagged = _known(ex.player_daily, enabled_games(ex.game_sources, COHORT))
    tagged = tagged.withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown_source")))
    valid = newest_delivery(clean_doubles(tagged.where(F.col("reason").isNull()))
                           .select(*schemas.PLAYER_DAILY.names))
    return _publish(ex, tagged, valid, schemas.PLAYER_DAILY, out_dir, "player_daily")


def ingest_cohort_base(ex: Extracts, out_dir: str) -> DataFrame:
    """Distinct valid cohort rows; cohorts missing day 0 are kept as delivered."""
    tagged = _known(ex.cohort_base, enabled_games(ex.game_sources, COHORT))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_source"))
              .when(F.col("day_index") < 0, F.lit("negative_index")))
    tagged = tagged.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(*schemas.COHORT_BASE.names).distinct()
    return _publish(ex, tagged, valid, schemas.COHORT_BASE, out_dir, "cohort_base")
