"""Exact quantiles, bins and rounding helpers."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlens.functions import (PLAY_DAY_BINS, RTP_BINS, bracketed_quantiles, exact_percentiles,
                                round_half_up, value_above_share)

FRACTIONS = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}


def _groups():
    rng = random.Random(7)
    # Made-up values: heavy ties, a constant group, tiny groups and one large enough for the sketch.
    data = {
        "ties": [rng.choice([0.0, 0.0, 1.0, 2.5, rng.random()]) for _ in range(30000)],
        "gauss": [rng.gauss(10, 3) for _ in range(30000)],
        "const": [4.0] * 500,
        "one": [3.0],
        "two": [1.0, 2.0],
        "nulls": [None, 5.0, None, 1.0, 9.0],
    }
    return [(g, v) for g, vals in data.items() for v in vals]


def test_value_above_share_is_exact(spark):
    df = spark.createDataFrame(_groups(), "g string, v double")
    for g in ("ties", "gauss", "const", "one", "two", "nulls"):
        vals = sorted(v for gg, v in _groups() if gg == g and v is not None)
        for share in (0.0, 0.005, 0.7, 1.0):
            expected = vals[min(int(len(vals) * share), len(vals) - 1)]
            assert value_above_share(df.where(F.col("g") == g), "v", share, bins=20) == expected, (g, share)
    assert value_above_share(df.where("false"), "v", 0.5) is None


def test_bracketed_quantiles_match_numpy(spark):
    rows = _groups()
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in bracketed_quantiles(df, ["g"], "v", FRACTIONS).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for name, q in FRACTIONS.items():
            assert got[g][name] == pytest.approx(float(np.quantile(vals, q)), abs=1e-9), (g, name)


def test_percentile_aggregate_matches_numpy(spark):
    rows = [(g, v) for g, v in _groups() if g != "gauss"]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.p for r in df.groupBy("g").agg(exact_percentiles("v", FRACTIONS.values()).alias("p")).collect()}
    for g, p in got.items():
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert p == pytest.approx([float(np.quantile(vals, q)) for q in FRACTIONS.values()])


def test_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (1.5,), (0.5,), (-0.001,), (None,), (10000.0,)], "x double")
    out = df.select("x", PLAY_DAY_BINS.label("x").alias("d"), RTP_BINS.label("x").alias("r"),
                    RTP_BINS.order("x").alias("o")).collect()
    got = {r.x: (r.d, r.r, r.o) for r in out}
    assert got[0.0] == (None, "<50%", 0)
    assert got[1.0] == ("1天", "95-100%", 4)
    assert got[0.5] == ("1天", "<50%", 0)
    assert got[-0.001] == (None, None, None)
    assert got[None] == (None, None, None)
    assert got[10000.0] == (None, None, None)


def test_round_half_up(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (33.335,), (None,), (3.0e18,), (-1.5e300,)], "x double")
    got = [r.y for r in df.select(round_half_up(F.col("x"), 4).alias("y")).collect()]
    assert got[3] is None and got[4] == 3.0e18 and got[5] == -1.5e300
    two = [r.y for r in df.select(round_half_up(F.col("x"), 2).alias("y")).collect()]
    assert two[:2] == [0.13, 2.68]
