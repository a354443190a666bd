"""Declared schemas of the source extracts and of the published marts.

Extracts are always read with these schemas, never with an inferred one, so a
changed upstream file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
}


def schema_of(spec: str) -> T.StructType:
    """A flat schema from "name TYPE, ..." text; usable before any session exists."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


MODE_STATS = schema_of(
    "game_id STRING, player_id BIGINT, stat_time TIMESTAMP_NTZ, domain STRING, mode STRING, "
    "spins BIGINT, total_bet DOUBLE, avg_bet DOUBLE, rtp DOUBLE, loaded_at TIMESTAMP_NTZ"
)

PLAYER_DAILY = schema_of(
    "game_id STRING, player_id BIGINT, play_date DATE, domain STRING, spins BIGINT, "
    "avg_bet DOUBLE, rtp DOUBLE, win_ratio DOUBLE, entry_balance DOUBLE, exit_balance DOUBLE, "
    "free_games BIGINT, bonus_games BIGINT, login_count_d7 INT, stay INT, loaded_at TIMESTAMP_NTZ"
)

COHORT_BASE = schema_of("game_id STRING, player_id BIGINT, cohort_day DATE, day_index INT")

RETENTION_REF = schema_of(
    "game_id STRING, player_id BIGINT, reg_date DATE, domain STRING, d1 INT, d7 INT"
)

GAME_SOURCES = schema_of(
    "game_id STRING, source_kind STRING, location STRING, period_start DATE, "
    "period_end DATE, enabled BOOLEAN, note STRING"
)

SOURCES = {
    "mode_stats": MODE_STATS,
    "player_daily": PLAYER_DAILY,
    "cohort_base": COHORT_BASE,
    "retention_ref": RETENTION_REF,
    "game_sources": GAME_SOURCES,
}

# The eleven dashboard marts, in the order the refresh job reports them.
MARTS = {
    "games": schema_of(
        "game_id STRING, date_from DATE, date_to DATE, has_wide INT, has_cohort INT, has_fdr INT"),
    "domains": schema_of("game_id STRING, domain STRING"),
    "dau_daily": schema_of("date DATE, game_id STRING, domain STRING, player_count BIGINT"),
    "rtp_daily": schema_of(
        "date DATE, game_id STRING, domain STRING, avg_rtp DOUBLE, total_bet DOUBLE, "
        "avg_bet DOUBLE, total_spins BIGINT"),
    "cohort_matrix": schema_of(
        "game_id STRING, cohort_day DATE, day_index INT, cohort_size BIGINT, retention_rate DOUBLE"),
    "churn_overview": schema_of(
        "game_id STRING, total_players BIGINT, churned_players BIGINT, active_players BIGINT, "
        "churn_rate DOUBLE, churn_cutoff DATE"),
    "churn_exit_type": schema_of(
        "game_id STRING, exit_type STRING, label STRING, player_count BIGINT, pct DOUBLE"),
    "churn_last_days": schema_of(
        "game_id STRING, day_rank INT, n_players BIGINT, avg_win_ratio DOUBLE, "
        "avg_exit_balance DOUBLE, pct_losing DOUBLE"),
    "segment_cross": schema_of(
        "game_id STRING, day_seg STRING, spin_seg STRING, player_count BIGINT, player_pct DOUBLE, "
        "total_bet DOUBLE, bet_pct DOUBLE, avg_bet_per_player DOUBLE"),
    "fdr_overview": schema_of(
        "game_id STRING, total_records BIGINT, retained BIGINT, not_retained BIGINT, "
        "retention_pct DOUBLE, avg_spin_ret DOUBLE, avg_spin_not DOUBLE, med_spin_ret DOUBLE, "
        "med_spin_not DOUBLE, avg_rtp_ret DOUBLE, avg_rtp_not DOUBLE"),
    "fdr_segments": schema_of(
        "game_id STRING, seg_type STRING, seg_label STRING, seg_order INT, retained BIGINT, "
        "not_retained BIGINT, retention_pct DOUBLE, avg_rtp_ret DOUBLE, avg_rtp_not DOUBLE"),
}

MART_KEYS = {
    "games": ["game_id"],
    "domains": ["game_id", "domain"],
    "dau_daily": ["date", "game_id", "domain"],
    "rtp_daily": ["date", "game_id", "domain"],
    "cohort_matrix": ["game_id", "cohort_day", "day_index"],
    "churn_overview": ["game_id"],
    "churn_exit_type": ["game_id", "exit_type"],
    "churn_last_days": ["game_id", "day_rank"],
    "segment_cross": ["game_id", "day_seg", "spin_seg"],
    "fdr_overview": ["game_id"],
    "fdr_segments": ["game_id", "seg_type", "seg_label"],
}
