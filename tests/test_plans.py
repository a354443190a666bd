"""Plan shape of every read-only query: nothing that stops scaling out."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spinlens import jobs

WRITING = {"refresh_marts", "export_marts", "ingest_mode_stats", "ingest_player_daily", "ingest_cohort_base",
           "first_day_csv_export", "first_day_json_summary", "fdr_varx_json_report", "upsert_daily_marts",
           "first_day_rollforward", "first_day_return_model", "active_players_any_period", "churn_risk_model"}
READ_ONLY = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                   if f.__module__ == "spinlens.jobs" and not n.startswith("_") and n not in WRITING)


# A window without partition keys pulls every row into one task: its input is an exchange to a single partition.
GLOBAL_WINDOW = re.compile(r"\bWindow(?:GroupLimit)? [^\n]*\n(?:[^\n]*- (?:\*\(\d+\) )?(?:Sort|Project|Filter|WindowGroupLimit) [^\n]*\n)*[^\n]*Exchange SinglePartition")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_windows_are_recognised(spark):
    rows = spark.range(9).withColumn("k", F.col("id") % 2)
    assert GLOBAL_WINDOW.search(_plan(rows.withColumn("n", F.row_number().over(Window.orderBy("id")))))
    assert not GLOBAL_WINDOW.search(_plan(rows.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("id")))))


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_cartesian_product_udf_or_global_window(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not GLOBAL_WINDOW.search(plan), plan
