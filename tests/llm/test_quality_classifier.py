"""The factorisation machine against its definition over all pairs, and on documents it hasn't seen."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlens.llm.quality_classifier import FactorisationMachine, fit, score_quality


def test_odds_are_the_sum_over_all_pairs():
    rng = np.random.default_rng(2)
    table, x = rng.normal(size=(5, 9)), rng.normal(size=(4, 9)) * (rng.random((4, 9)) < 0.6)
    row, column = np.nonzero(x)
    expected = [sum(table[0, i] * v[i] for i in range(9)) + sum(table[1:, i] @ table[1:, j] * v[i] * v[j] for i in range(9) for j in range(i)) for v in x]
    assert FactorisationMachine(table).sums(row, column, x[row, column], 4)[0] == pytest.approx(expected)


def test_pairs_are_learned_that_no_single_feature_shows():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2, (600, 2))
    label = (x[:, 0] == x[:, 1]).astype(int)
    features = np.concatenate([x, 1 - x], axis=1)
    row, column = np.nonzero(features)
    model = fit(row, column, np.ones(len(row)), label, 4)
    assert ((model.chance(row, column, np.ones(len(row)), 600) > 0.5) == label).all()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    prose = "the of and to in that it with as for was on are by new old".split()
    rows = []
    for k in range(400):
        words = [rng.choice(prose) + rng.choice(["", "", "ing", "er"]) for _ in range(rng.randint(30, 90))]
        rows.append((k, " | ".join(words) if k % 4 == 0 else " ".join(words) + ".", 5.0 if k % 7 else None, "x"))
    # Odd rows: no text, an empty one, no id, a repeated row, a very long text.
    rows += [(500, None, None, "x"), (501, "", 0.0, None), (None, "the old one", 1.0, "x"), rows[1], (502, "word " * 100_000, 1.0, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_chars double, number0 string")


def test_unseen_documents_are_told_apart(spark, docs):
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)] + [(None, 1), (7, None)], "doc_id bigint, quality int")
    scored = score_quality(docs, labels, usable=F.col("doc_id") < 250)
    assert scored.columns == [*docs.columns, "quality_score"]
    rows = scored.collect()
    assert len(rows) == 405 and all(0 <= r.quality_score <= 1 for r in rows)
    unseen = [r for r in rows if r.doc_id is not None and 250 <= r.doc_id < 400]
    assert np.mean([(r.quality_score >= 0.7) == (r.doc_id % 4 > 0) for r in unseen]) > 0.97
    # Labels that may not be used have no effect.
    turned = labels.withColumn("quality", F.when(F.col("doc_id") < 250, F.col("quality")).otherwise(1 - F.col("quality")))
    again = {r.doc_id: r.quality_score for r in score_quality(docs, turned, usable=F.col("doc_id") < 250).collect()}
    assert all(again[r.doc_id] == pytest.approx(r.quality_score) for r in rows)


def test_without_documents_or_labels(spark, docs):
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, quality int")
    assert score_quality(docs.limit(0), labels).count() == 0
    assert {r.quality_score for r in score_quality(docs, labels.limit(0)).select("quality_score").distinct().collect()} == {0.5}
