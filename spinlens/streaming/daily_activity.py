"""Daily active players and betting cells kept current while wide-extract files land.

Each micro-batch writes its own sums and non-NULL counts of the measures per
cell, and the increase of the exact distinct player counts (see ``distinct``).
The current cells are the sums over all batches that wrote both, so a reader
never sees players of one state beside bets of another. Both are combined
map-side, so a player with a very large share of the rows is never gathered in
one task. Late rows update old cells; a restart continues where the last
committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.functions import ratio
from spinlens.sources.sinks import committed_children
from spinlens.streaming.changelog import BATCH_COL, changelog_sink, read_changelog, run_available
from spinlens.streaming.distinct import distinct_count_sink, distinct_counts
from spinlens.streaming.sources import landing_stream, normal_stream_rows

CELL = ["date", "game_id", "domain"]
SUMS = schemas.schema_of(
    "date DATE, game_id STRING, domain STRING, rtp_sum DOUBLE, rtp_n BIGINT, total_bet DOUBLE, "
    "avg_bet_sum DOUBLE, avg_bet_n BIGINT, total_spins BIGINT")
CELL_SCHEMA = schemas.schema_of("date DATE, game_id STRING, domain STRING")
CELLS = schemas.schema_of(
    "date DATE, game_id STRING, domain STRING, player_count BIGINT, avg_rtp DOUBLE, "
    "total_bet DOUBLE, avg_bet DOUBLE, total_spins BIGINT")


def cell_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CELL).agg(
        F.sum("rtp").alias("rtp_sum"), F.count("rtp").alias("rtp_n"),
        F.sum("total_bet").alias("total_bet"),
        F.sum("avg_bet").alias("avg_bet_sum"), F.count("avg_bet").alias("avg_bet_n"),
        F.sum("spins").alias("total_spins"))


def start(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
          max_files_per_trigger: int | None = 1) -> list:
    """Start the query with an available-now trigger; returns it in a list."""
    root = out_dir.rstrip("/")
    rows = normal_stream_rows(landing_stream(spark, landing_dir, "mode_stats", max_files_per_trigger),
                              game_sources)
    count_players = distinct_count_sink(spark, f"{root}/players", CELL, "player_id")
    add_sums = changelog_sink(f"{root}/sums", lambda batch, _: cell_sums(batch))

    def process(batch: DataFrame, batch_id: int) -> None:
        # The sums come last: a batch counts once they are written.
        count_players(batch, batch_id)
        add_sums(batch, batch_id)

    return [rows.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{root}/_checkpoints/cells")
            .trigger(availableNow=True).start()]


def current_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The value of every cell after the last batch that was written whole."""
    root = out_dir.rstrip("/")
    batches = committed_children(spark, f"{root}/sums", f"{BATCH_COL}=")
    until = int(batches[-1].split("=")[1]) if batches else -1
    sums = (read_changelog(spark, f"{root}/sums", SUMS).where(F.col(BATCH_COL) <= until)
            .groupBy(*CELL).agg(*(F.sum(c).alias(c) for c in SUMS.names[len(CELL):])))
    players = distinct_counts(spark, f"{root}/players", CELL_SCHEMA, "player_count", until)
    cond = [sums[c].eqNullSafe(players[c]) for c in CELL]
    j = sums.join(players, cond[0] & cond[1] & cond[2], "inner")
    return j.select(sums["date"], sums["game_id"], sums["domain"], "player_count",
                    ratio("rtp_sum", "rtp_n").alias("avg_rtp"), "total_bet",
                    ratio("avg_bet_sum", "avg_bet_n").alias("avg_bet"), "total_spins")


def daily_activity_stream(spark: SparkSession, landing_dir: str, game_sources: DataFrame, out_dir: str,
                          max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process every file that has landed, then return the current cells."""
    run_available(start(spark, landing_dir, game_sources, out_dir, max_files_per_trigger))
    return current_cells(spark, out_dir)
