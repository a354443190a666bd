"""Incremental jobs: daily cells refreshed from late loads, first days rolled forward by date.

Both keep their state as written Parquet folders. A run reads only committed
folders and writes new ones, so a run stopped at any point can be restarted
and gives the same result; reading state back from files also cuts lineage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.operators import activity
from spinlens.session import work_dir
from spinlens.sources.extracts import Extracts
from spinlens.sources.sinks import committed_children, read_back, upsert_rows, write_table

log = logging.getLogger(__name__)

CELLS = schemas.schema_of(
    "date DATE, game_id STRING, domain STRING, player_count BIGINT, avg_rtp DOUBLE, "
    "total_bet DOUBLE, avg_bet DOUBLE, total_spins BIGINT")
CELL_KEYS = ["date", "game_id", "domain"]

FIRST_DAYS = schemas.schema_of(
    "game_id STRING, player_id BIGINT, play_date DATE, spins BIGINT, rtp DOUBLE, "
    "prev_date DATE, gap_days INT")
STATE = schemas.schema_of("game_id STRING, player_id BIGINT, last_date DATE")
PLAYER_DAYS = schemas.schema_of(
    "game_id STRING, player_id BIGINT, play_date DATE, spins BIGINT, total_bet DOUBLE, rtp DOUBLE")


def _cell_match(left: DataFrame, right: DataFrame, left_date: str = "date"):
    """Join condition on the cell key; NULL domains match each other."""
    return ((left[left_date] == right["date"]) & (left["game_id"] == right["game_id"])
            & left["domain"].eqNullSafe(right["domain"]))


def cells_of(ex: Extracts, rows: DataFrame) -> DataFrame:
    return activity.wide_daily_cells(ex, rows).select(*CELLS.names)


def upsert_daily_marts(ex: Extracts, split, out_dir: str) -> DataFrame:
    """Daily cells of the newest earlier run, refreshed from loads at or after split.

    Without an earlier run in out_dir, one is built from loads before split. The refresh recomputes every (date, game, domain) cell a new row
    touches, from all rows of that cell, and replaces just those cells
    (insert-or-replace); untouched cells stay as written by the first run.
    """
    spark = ex.spark
    t = F.lit(dt.datetime.fromisoformat(split) if isinstance(split, str) else split).cast("timestamp_ntz")
    rows = ex.normal_rows
    root = out_dir.rstrip("/")
    done = [int(n.removeprefix("run")) for n in committed_children(spark, root, "run")]
    if not done:
        write_table(cells_of(ex, rows.where(F.col("loaded_at") < t)), f"{root}/run1", "parquet")
    newest = max(done, default=1)
    second_path = f"{root}/run{newest + 1}"
    old = read_back(spark, f"{root}/run{newest}", "parquet", CELLS)
    touched = (rows.where(F.col("loaded_at") >= t)
               .select(F.col("play_date").alias("date"), "game_id", "domain").distinct())
    recomputed = cells_of(ex, rows.join(touched, _cell_match(rows, touched, "play_date"), "left_semi"))
    write_table(upsert_rows(old, recomputed, CELL_KEYS), second_path, "parquet")
    return read_back(spark, second_path, "parquet", CELLS)


def _step_dir(root: str, day: dt.date) -> str:
    return f"{root}/step={day.isoformat()}"


def first_day_rollforward(player_days: DataFrame, out_dir: str, window_days: int = 7,
                          until=None) -> DataFrame:
    """First days computed one date at a time from a carried-forward last-seen date per player.

    Each date's output and per-player state are written, and a call goes on
    after the last date for which both are committed, whether an earlier call
    was stopped or player_days has new dates since. Rows that arrive late for a
    date already done need a new out_dir. The player-days still to do are
    written once, partitioned by date, so each step reads one date. With until,
    steps stop after that date.
    """
    spark = player_days.sparkSession
    root = out_dir.rstrip("/")
    state_root, out_root = f"{root}/state", f"{root}/first_days"
    done = set(committed_children(spark, state_root, "step=")) & set(committed_children(spark, out_root, "step="))
    state, to_do = spark.createDataFrame([], STATE), player_days.select(*PLAYER_DAYS.names)
    if done:
        state = read_back(spark, f"{state_root}/{max(done)}", "parquet", STATE)
        to_do = to_do.where(F.col("play_date") > F.lit(max(done).removeprefix("step=")).cast("date"))
    if until is not None:
        to_do = to_do.where(F.col("play_date") <= F.lit(until).cast("date"))
    days_path = f"{work_dir(spark, 'player-days')}/table"
    to_do.write.partitionBy("play_date").parquet(days_path)
    days = read_back(spark, days_path, "parquet", PLAYER_DAYS)
    # The schedule: one step per distinct date, bounded by the extract's date span.
    dates = sorted(r[0] for r in days.select("play_date").distinct().collect())
    for day in dates:
        state_path, step_out = _step_dir(state_root, day), _step_dir(out_root, day)
        today = days.where(F.col("play_date") == F.lit(day))
        joined = today.join(state, ["game_id", "player_id"], "left")
        gap = F.datediff(F.col("play_date"), F.col("last_date")).cast("int")
        first = joined.where(F.col("last_date").isNull() | (gap >= window_days)).select(
            "game_id", "player_id", "play_date", "spins", "rtp",
            F.col("last_date").alias("prev_date"), gap.alias("gap_days"))
        write_table(first, step_out, "parquet")
        seen = today.select("game_id", "player_id", F.col("play_date").alias("last_date"))
        new_state = state.join(seen.select("game_id", "player_id"), ["game_id", "player_id"],
                               "left_anti").unionByName(seen)
        write_table(new_state, state_path, "parquet")
        state = read_back(spark, state_path, "parquet", STATE)
        log.info("rolled forward %s", day)
    if not dates and not done:
        return spark.createDataFrame([], FIRST_DAYS)
    return (spark.read.schema(FIRST_DAYS).option("basePath", out_root).parquet(out_root)
            .select(*FIRST_DAYS.names))
