"""Jobs that write: marts, exports, ingestion, study files, incremental runs and the model."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from compare import diff_rows
from spinlens import jobs, schemas
from spinlens.operators import activity, prepare
from spinlens.plans import incremental, marts as mart_plans
from spinlens.session import work_dir
from spinlens.sources.sinks import read_back
from spinlens.sources.extracts import Extracts


def test_refresh_writes_every_mart_and_is_repeatable(spark, sf0001):
    out = work_dir(spark, "refresh-test")
    first = {r.mart: r.row_count for r in jobs.refresh_marts(spark, sf0001, out_dir=out).collect()}
    assert set(first) == set(schemas.MARTS)
    def read(name):
        return read_back(spark, f"{out}/{name}", "parquet", schemas.MARTS[name])

    snapshot = {n: read(n).collect() for n in schemas.MARTS}
    second = {r.mart: r.row_count for r in jobs.refresh_marts(spark, sf0001, out_dir=out).collect()}
    assert first == second
    for name in schemas.MARTS:
        again = read(name).collect()
        assert not diff_rows(snapshot[name], again), name
        expected = getattr(jobs, f"{name}_mart")(spark, sf0001)
        cols = expected.columns
        assert not diff_rows(expected.collect(),
                             read(name).select(*cols).collect()), name


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_export_round_trip(spark, sf0001, fmt):
    out = work_dir(spark, "export-test")
    counts = {r.mart: r.row_count for r in jobs.export_marts(spark, sf0001, group="churn", fmt=fmt,
                                                             out_dir=out).collect()}
    assert set(counts) == {"churn_overview", "churn_exit_type", "churn_last_days"}
    assert sorted(os.listdir(out)) == sorted(counts)
    for name, n in counts.items():
        back = read_back(spark, f"{out}/{name}", fmt, schemas.MARTS[name])
        assert back.count() == n
        assert not diff_rows(getattr(jobs, f"{name}_mart")(spark, sf0001).collect(), back.collect())


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_export_all_marts_keeps_values_on_odd_data(spark, fmt):
    from conftest import data_root
    odd = str(data_root() / "odd")
    out = work_dir(spark, "export-test")
    counts = {r.mart: r.row_count for r in jobs.export_marts(spark, odd, group="all", fmt=fmt,
                                                             out_dir=out).collect()}
    assert set(counts) == set(schemas.MARTS)
    for name in ("domains", "dau_daily", "segment_cross", "churn_exit_type"):
        back = read_back(spark, f"{out}/{name}", fmt, schemas.MARTS[name]).collect()
        assert not diff_rows(getattr(jobs, f"{name}_mart")(spark, odd).collect(), back), name


def test_export_rejects_unknown_group(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.export_marts(spark, sf0001, group="nope")


def test_ingest_mode_stats_keeps_every_row(spark, sf001):
    out = work_dir(spark, "ingest-test")
    valid = jobs.ingest_mode_stats(spark, sf001, out_dir=out)
    quarantined = spark.read.parquet(f"{out}/mode_stats_quarantine")
    raw = Extracts(spark, sf001).mode_stats
    assert valid.count() + quarantined.count() == raw.count()
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {
        "unknown_source", "negative_measure"}
    assert valid.where(F.isnan("rtp")).count() == 0
    assert valid.where(F.col("play_date") != F.to_date("stat_time")).count() == 0


def test_ingest_player_daily_is_one_row_per_key_and_idempotent(spark, sf001, tmp_path):
    out = work_dir(spark, "ingest-test")
    merged = jobs.ingest_player_daily(spark, sf001, out_dir=out)
    keys = ["game_id", "player_id", "play_date"]
    assert merged.count() == merged.select(*keys).distinct().count()
    latest = (Extracts(spark, sf001).cohort_daily.groupBy(*keys).agg(F.max("loaded_at").alias("m")))
    assert merged.join(latest, keys).where(F.col("loaded_at") != F.col("m")).count() == 0
    # Ingesting the result again changes nothing.
    folder = str(tmp_path)
    for name in ("mode_stats", "cohort_base", "retention_ref", "game_sources"):
        Extracts(spark, sf001).table(name).write.parquet(f"{folder}/{name}.parquet")
    merged.write.parquet(f"{folder}/player_daily.parquet")
    again = jobs.ingest_player_daily(spark, folder, out_dir=work_dir(spark, "ingest-test"))
    assert not diff_rows(merged.collect(), again.collect())


def test_ingest_cohort_base(spark, sf001):
    out = work_dir(spark, "ingest-test")
    valid = jobs.ingest_cohort_base(spark, sf001, out_dir=out)
    assert valid.count() == valid.distinct().count()
    assert valid.where(F.col("day_index") < 0).count() == 0


def test_first_day_files(spark, sf001):
    out = work_dir(spark, "first-day-test")
    spin = jobs.first_day_csv_export(spark, sf001, out_dir=out)
    assert not diff_rows(spin.collect(), jobs.fdr_spin_shares(spark, sf001).collect())
    rows = jobs.first_day_json_summary(spark, sf001, out_dir=out)
    docs = spark.read.json(f"{out}/first_day_summary")
    assert docs.count() == rows.select("game_id").distinct().count()
    doc = docs.first()
    orders = [s.seg_order for s in doc.spin_retention]
    assert orders == sorted(orders)
    with open(next(p for p in (os.path.join(f"{out}/first_day_summary", f)
                               for f in os.listdir(f"{out}/first_day_summary")) if p.endswith(".json"))) as fh:
        assert '"avg_rtp_ret":null' in fh.read()


def test_json_summary_recomputes_missing_files(spark, sf0001):
    out = work_dir(spark, "first-day-test")
    rows = jobs.first_day_json_summary(spark, sf0001, out_dir=out)
    assert rows.count() > 0 and os.path.isdir(f"{out}/first_day_spin")


def test_upsert_daily_marts_equals_full_build(spark, sf001):
    merged = jobs.upsert_daily_marts(spark, sf001, out_dir=work_dir(spark, "upsert-test"))
    full = activity.wide_daily_cells(Extracts(spark, sf001))
    assert not diff_rows(merged.collect(), full.select(*merged.columns).collect())


def test_rollforward_equals_first_days_and_resumes(spark, sf001):
    out = work_dir(spark, "rollforward-test")
    days = mart_plans.Marts(Extracts(spark, sf001)).player_days
    partial = incremental.first_day_rollforward(days, out, until="2026-04-01")
    assert partial.agg(F.max("play_date")).first()[0] <= __import__("datetime").date(2026, 4, 1)
    resumed = incremental.first_day_rollforward(days, out)
    assert not diff_rows(resumed.collect(), jobs.first_days(spark, sf001).collect())


def test_rollforward_takes_up_new_days(spark, sf0001):
    out = work_dir(spark, "rollforward-test")
    days = mart_plans.Marts(Extracts(spark, sf0001)).player_days.where("play_date < '2026-03-25'")
    for last in ("2026-03-15", "2026-03-20", "2026-03-24"):
        found = incremental.first_day_rollforward(days.where(F.col("play_date") <= last), out)
    assert not diff_rows(found.collect(), prepare.first_days(days).select(*found.columns).collect())


def test_reports_read_published_marts(spark, sf0001):
    marts = work_dir(spark, "published-test")
    jobs.refresh_marts(spark, sf0001, out_dir=marts)
    for report in (jobs.list_games, jobs.dau_series, jobs.segment_report, jobs.cohort_report):
        assert not diff_rows(report(spark, sf0001, marts_dir=marts).collect(), report(spark, sf0001).collect())
    first_day = jobs.first_day_report(spark, sf0001, marts_dir=marts).first()
    assert first_day.overview.total_records == jobs.first_day_report(spark, sf0001).first().overview.total_records


def test_return_model_quality(spark, sf001):
    scored = jobs.first_day_return_model(spark, sf001, out_dir=work_dir(spark, "model-test"))
    scored = scored.withColumn("label_d", F.col("label").cast("double"))
    assert scored.where(F.col("play_date") < "2026-04-15").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="label_d").evaluate(scored)
    mean_p, rate = scored.agg(F.avg("p_return"), F.avg("label_d")).first()
    assert auc >= 0.62
    assert abs(mean_p - rate) <= 0.05


def test_approx_dau_error_bound(spark, sf001):
    approx = jobs.approx_dau(spark, sf001).withColumnRenamed("player_count", "approx")
    exact = jobs.dau_daily_mart(spark, sf001)
    j = exact.join(approx, [exact.date == approx.date, exact.game_id == approx.game_id,
                            exact.domain.eqNullSafe(approx.domain)], "full")
    assert j.where(F.col("approx").isNull() | F.col("player_count").isNull()).count() == 0
    bad = j.where(F.abs(F.col("approx") - F.col("player_count"))
                  > F.greatest(F.lit(2.0), F.col("player_count") * 0.05))
    assert bad.count() == 0


def test_approx_percentiles_rank_error(spark, sf001):
    approx = jobs.approx_spin_percentiles(spark, sf001).collect()
    from spinlens.operators.segments import MEASURES, PERCENTILES
    totals = jobs.player_totals(spark, sf001)
    values = {}
    for r in totals.collect():
        for m in MEASURES:
            if r[m] is not None:
                values.setdefault((r.game_id, m), []).append(float(r[m]))
    for row in approx:
        vals = sorted(values[(row.game_id, row.measure)])
        n = len(vals)
        assert row.n == n
        for name, q in PERCENTILES.items():
            v = row[name]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target, slack = q * n, max(0.01 * n, 1)
            assert lo - slack <= target <= hi + slack, (row.game_id, row.measure, name)
