"""The eleven dashboard marts, built for every game in one set of plans.

Shared inputs (player-day rollups, routed cohort rows, first-day records) are
built once per ``Marts`` instance, so marts computed together reuse them.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlens import schemas
from spinlens.operators import activity, churn, cohorts, first_day, prepare, segments
from spinlens.sources.extracts import Extracts
from spinlens.session import checkpoint_root
from spinlens.sources.sinks import read_back, stored_meanwhile, write_table

log = logging.getLogger(__name__)

MART_NAMES = tuple(schemas.MARTS)

EXPORT_GROUPS = {
    "all": MART_NAMES,
    "churn": ("churn_overview", "churn_exit_type", "churn_last_days"),
    "fdr": ("fdr_overview", "fdr_segments"),
    "games_fdr": ("games", "fdr_overview", "fdr_segments"),
    "segment": ("segment_cross",),
}


class Marts:
    """Lazily built marts and the intermediate frames they share."""

    def __init__(self, ex: Extracts, max_day: int = 30, idle_days: int = 7,
                 domain_days: DataFrame | None = None):
        self.ex = ex
        self.max_day = max_day
        self.idle_days = idle_days
        self._domain_days = domain_days

    @cached_property
    def domain_days(self) -> DataFrame:
        if self._domain_days is not None:
            return self._domain_days
        return prepare.player_domain_days(self.ex.normal_rows)

    @cached_property
    def player_days(self) -> DataFrame:
        if self._domain_days is not None:
            return prepare.player_days_from_domains(self._domain_days)
        return prepare.player_days(self.ex.normal_rows)

    @cached_property
    def player_totals(self) -> DataFrame:
        return prepare.player_totals(self.player_days)

    @cached_property
    def cells(self) -> DataFrame:
        return activity.routed_cells(self.ex, self.domain_days)

    @cached_property
    def gap_records(self) -> DataFrame:
        return prepare.fdr_records(self.player_days, censor=True)

    @cached_property
    def flagged(self) -> DataFrame:
        return prepare.fdr_records_flagged(self.ex.cohort_daily, self.ex.cohort_days)

    @cached_property
    def records(self) -> DataFrame:
        return first_day.mart_records(self.flagged, self.player_days, self.ex.cohort_games)

    def dau_daily(self) -> DataFrame:
        return activity.dau_daily(self.cells)

    def rtp_daily(self) -> DataFrame:
        return activity.rtp_daily(self.cells)

    def domains(self) -> DataFrame:
        return activity.domains(self.cells, self.ex.cohort_daily)

    def cohort_matrix(self) -> DataFrame:
        return cohorts.cohort_matrix(self.ex.cohort_rows, self.max_day)

    def churn_overview(self) -> DataFrame:
        return churn.churn_overview(self.ex.cohort_daily, self.idle_days)

    def churn_exit_type(self) -> DataFrame:
        return churn.churn_exit_type(self.ex.cohort_daily, self.idle_days)

    def churn_last_days(self) -> DataFrame:
        return churn.churn_last_days(self.ex.cohort_daily, 3, self.idle_days)

    def segment_cross(self) -> DataFrame:
        return segments.segment_cross(self.player_totals)

    def fdr_overview(self) -> DataFrame:
        return first_day.fdr_overview(self.records)

    def fdr_segments(self) -> DataFrame:
        return first_day.fdr_segments(self.records)

    def games(self) -> DataFrame:
        return activity.game_catalog(self.cells, self.cohort_matrix(), self.fdr_overview())

    def mart(self, name: str) -> DataFrame:
        """One mart under its fixed schema (column order and types)."""
        return getattr(self, name)().to(schemas.MARTS[name])


def published(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """One mart as refresh() wrote it; a filter on game_id reads only that game's files."""
    return read_back(spark, f"{marts_dir.rstrip('/')}/{name}", "parquet", schemas.MARTS[name])


#: What the marts use of the per-player daily rows.
_COHORT_COLUMNS = ("game_id", "player_id", "play_date", "domain", "spins", "avg_bet", "rtp", "win_ratio", "entry_balance",
                   "exit_balance", "free_games", "bonus_games", "login_count_d7", "stay")


def refresh(ex: Extracts, out_dir: str, parallel: int = 4) -> DataFrame:
    """Rebuild all eleven marts, replacing what was under out_dir, and report row counts.

    Each extract is read once. The wide one is rolled up to one row per player,
    day and domain, from which daily cells, player-days and the choice of
    source per game derive; of the two cohort extracts, the routed rows are
    kept with the columns that marts use. These three tables lie in the shared
    checkpoint folder as Parquet until the marts are written. Marts that do not
    depend on each other are written by concurrent Spark jobs; the catalog
    mart is built last, from the written marts. Each mart is Parquet
    partitioned by game_id; marts are small by construction (bounded by games
    x days x domains or bins).
    """
    root = out_dir.rstrip("/")

    def written(name: str) -> DataFrame:
        return published(ex.spark, root, name)

    def publish(name: str, df: DataFrame) -> tuple[str, int]:
        write_table(df, f"{root}/{name}", "parquet", partition_by="game_id")
        # One pass over the written mart counts its rows and its distinct keys.
        n, keys = written(name).agg(F.count(F.lit(1)), F.count_distinct(F.struct(*schemas.MART_KEYS[name]))).first()
        if n != keys:
            raise ValueError(f"mart {name} has {n - keys} rows repeating a key {schemas.MART_KEYS[name]}")
        log.info("mart %s: %d rows", name, n)
        return name, n

    with (ThreadPoolExecutor(max_workers=parallel) as pool, ExitStack() as kept):
        tables = {"wide-rollup": prepare.player_domain_days(ex.normal_rows),
                  "cohort-daily": ex.cohort_daily.select(*_COHORT_COLUMNS), "cohort-rows": ex.cohort_rows}
        checkpoint_root(ex.spark)
        domain_days, cohort_daily, cohort_rows = pool.map(
            lambda name: kept.enter_context(stored_meanwhile(tables[name], name)), tables)
        marts = Marts(ex.using(cohort_daily=cohort_daily, cohort_rows=cohort_rows), domain_days=domain_days)
        counts = dict(pool.map(lambda n: publish(n, marts.mart(n)), [n for n in MART_NAMES if n != "games"]))
        wide = activity.wide_games_with_rows(domain_days).select("game_id", F.lit(True).alias("_wide"))
        cells = (written("dau_daily").join(F.broadcast(wide), "game_id", "left")
                 .select("date", "game_id", F.coalesce("_wide", F.lit(False)).alias("from_wide")))
        games = activity.game_catalog(cells, written("cohort_matrix"), written("fdr_overview"))
        counts.update([publish("games", games.to(schemas.MARTS["games"]))])
    return ex.spark.createDataFrame([(n, counts[n]) for n in MART_NAMES], "mart STRING, row_count BIGINT")


def export(ex: Extracts, out_dir: str, group: str = "all", fmt: str = "parquet",
           marts_dir: str | None = None) -> DataFrame:
    """Publish a group of marts in a format, one folder per mart, replacing earlier contents.

    Marts are taken from marts_dir, where refresh() published them, or else
    built from the extracts. Marts outside the group are not touched. Each folder is read back with the
    mart's schema and its rows counted.
    """
    if group not in EXPORT_GROUPS:
        raise ValueError(f"unknown group {group!r}; expected one of {sorted(EXPORT_GROUPS)}")
    if fmt not in ("parquet", "json", "csv"):
        raise ValueError("format must be parquet, json or csv")
    marts = Marts(ex)
    counts = []
    for name in EXPORT_GROUPS[group]:
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(published(ex.spark, marts_dir, name) if marts_dir else marts.mart(name), path, fmt)
        n = read_back(ex.spark, path, fmt, schemas.MARTS[name]).count()
        counts.append((name, n))
    return ex.spark.createDataFrame(counts, "mart STRING, row_count BIGINT")

