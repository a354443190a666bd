"""Toxicity grades by cumulative-link ordinal regression on hashed words.

All grades share one set of word weights; only the thresholds between grades
differ: P(grade > k) = sigmoid(x . w - threshold_k). The expected severity is
the sum of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlens.llm import words
from spinlens.llm.labelled import MOST_LABELLED, labelled_sample

BUCKETS = 1 << 20
GRADES = 4
#: A word is used if it is so many times as frequent in toxic documents as in others, or the reverse.
LIFT = 8.0


@dataclass
class SeverityModel:
    """Word buckets in use (sorted), their weights, and the increasing thresholds between grades."""

    bucket: np.ndarray
    weight: np.ndarray
    threshold: np.ndarray

    def exceedance(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) of each text for every threshold k."""
        row, column, value = features(texts, self.bucket)
        score = np.bincount(row, value * self.weight[column], minlength=len(texts))
        return _sigmoid(score[:, None] - self.threshold[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, first = words.word_hashes(texts)
    return (hashes >> np.uint64(44)).astype(np.int64), first


def features(texts: pa.Array, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of the texts: row, column in `used`, and 1 + log of how often the word occurs."""
    bucket, first = _word_buckets(texts)
    column = np.full(BUCKETS, -1)
    column[used] = np.arange(len(used))
    found = column[bucket]
    hit = found >= 0
    pair, n = np.unique(words.owner(first)[hit] * max(1, len(used)) + found[hit], return_counts=True)
    return pair // max(1, len(used)), pair % max(1, len(used)), 1 + np.log(n)


def fit_severity(sample: DataFrame, most_features: int = 4096, least_documents: int = 5) -> SeverityModel:
    """Learn grades from rows (text, value), value 1 for toxic documents and 0 for others.

    Only word buckets that tell the two apart are used: at most `most_features`
    by log-likelihood ratio. Grades are 0 for documents that are not toxic and
    1 to 3 for thirds of the toxic ones by how often they use the words that
    mark toxic documents. With labels of one kind only, no words are used and
    the thresholds give the share of each grade.
    """
    def presence(batches):
        total = np.zeros((2, BUCKETS), np.int64)
        size = np.zeros(2, np.int64)
        for batch in words.small_batches(batches, "text"):
            bucket, first = _word_buckets(batch.column("text"))
            toxic = batch.column("value").to_numpy().astype(np.int64)
            pair = np.unique(words.owner(first) * BUCKETS + bucket)
            size += np.bincount(toxic, minlength=2)
            for kind in (0, 1):
                total[kind] += np.bincount(pair[toxic[pair // BUCKETS] == kind] % BUCKETS, minlength=BUCKETS)
        full = np.flatnonzero(total.sum(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(full, -1)), *(pa.array(np.append(total[k][full], size[k])) for k in (0, 1))],
            ["bucket", "clean", "toxic"])

    # Copies of one text count once, or their words would pass for signs of toxicity.
    rows = sample.groupBy("text").agg(F.max("value").cast("int").alias("value"))
    counted = (rows.mapInArrow(presence, "bucket bigint, clean bigint, toxic bigint")
               .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
               .where(f"clean + toxic >= {least_documents} or bucket = -1").toArrow())
    bucket, clean, toxic = (counted.column(c).to_numpy() for c in ("bucket", "clean", "toxic"))
    whole = bucket == -1
    n = np.array([clean[whole].sum(), toxic[whole].sum()])
    if not n.all():
        share = (n[1] + 0.5) / (n.sum() + 1)
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), np.log((1 - share) / share) + np.arange(GRADES - 1.0))
    bucket, held = bucket[~whole], np.stack([clean, toxic])[:, ~whole]
    expected = held.sum(axis=0) * n[:, None] / n.sum()
    gain = 2 * (held * np.log(np.maximum(held, 1e-9) / expected)).sum(axis=0)
    lift = (held[1] + 0.5) / n[1] * n[0] / (held[0] + 0.5)
    best = np.argsort(-np.where((lift > LIFT) | (lift < 1 / LIFT), gain, 0), kind="stable")[:most_features]
    best = best[(gain[best] > 15) & ((lift[best] > LIFT) | (lift[best] < 1 / LIFT))]
    chosen = best[np.argsort(bucket[best])]
    used = bucket[chosen]
    marking = lift[chosen] > LIFT

    def collect(batches):
        for batch in words.small_batches(batches, "text"):
            row, column, value = features(batch.column("text"), used)
            edge = np.searchsorted(row, np.arange(batch.num_rows + 1))
            offsets = pa.array(edge, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("value"), pa.ListArray.from_arrays(offsets, pa.array(column)),
                 pa.ListArray.from_arrays(offsets, pa.array(value))], ["toxic", "column", "value"])

    table = rows.mapInArrow(collect, "toxic int, column array<bigint>, value array<double>").toArrow()
    toxic = table.column("toxic").to_numpy()
    columns = table.column("column").combine_chunks()
    row = np.repeat(np.arange(len(toxic)), columns.value_lengths().to_numpy())
    column, value = columns.flatten().to_numpy(), table.column("value").combine_chunks().flatten().to_numpy()
    uses = np.bincount(row, np.where(marking[column], np.exp(value - 1), 0), minlength=len(toxic))
    cuts = np.quantile(uses[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(toxic == 1, 1 + np.searchsorted(cuts, uses), 0)
    weight, threshold = _fit(row, column, value, grade, len(used))
    return SeverityModel(used, weight, threshold)


def _fit(row: np.ndarray, column: np.ndarray, value: np.ndarray, grade: np.ndarray, width: int,
         penalty: float = 3e-4, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ordered thresholds that minimise the penalised negative log-likelihood."""
    n = len(grade)
    above = np.array([(grade > k).mean() for k in range(GRADES - 1)]).clip(1e-4, 1 - 1e-4)
    start = np.log((1 - above) / above)
    # The first threshold is free; the others lie above it by the exponential of a parameter.
    state = np.concatenate([np.zeros(width), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    moment, speed = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        threshold = np.cumsum(np.append(state[width], np.exp(state[width + 1:])))
        score = np.bincount(row, value * state[column], minlength=n)
        over = np.concatenate([np.ones((n, 1)), _sigmoid(score[:, None] - threshold), np.zeros((n, 1))], axis=1)
        slope = over * (1 - over)
        at = np.arange(n)
        chance = np.maximum(over[at, grade] - over[at, grade + 1], 1e-12)
        d_score = -(slope[at, grade] - slope[at, grade + 1]) / chance / n
        d_threshold = np.array([((grade == k + 1) * slope[:, k + 1] / chance - (grade == k) * slope[:, k + 1] / chance).sum() / n
                                for k in range(GRADES - 1)])
        tail = np.cumsum(d_threshold[::-1])[::-1]
        gradient = np.concatenate([np.bincount(column, value * d_score[row], minlength=width) + penalty * state[:width],
                                   tail[:1], tail[1:] * np.exp(state[width + 1:])])
        moment, speed = 0.9 * moment + 0.1 * gradient, 0.999 * speed + 0.001 * gradient**2
        state = state - rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
    return state[:width], np.cumsum(np.append(state[width], np.exp(state[width + 1:])))


def grade_toxicity(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED, cutoff: float = 0.3) -> DataFrame:
    """Add expected_severity (0 to 3), severity_grade (the likeliest) and toxic (P(grade > 0) >= cutoff) to docs.

    The model is fitted on at most `most_labelled` labelled documents and
    judges every document by its whole text. A NULL or empty text has no
    features and is judged by the thresholds alone. Columns of docs that have
    one of these names are replaced.
    """
    model = fit_severity(labelled_sample(docs, labels, (F.col("toxic") > 0).cast("int"), most_labelled))
    added = {"expected_severity": T.DoubleType(), "severity_grade": T.IntegerType(), "toxic": T.BooleanType()}
    kept = docs.drop(*added)
    names = kept.columns

    def judge(batches):
        for batch in words.small_batches(batches, "text"):
            over = model.exceedance(batch.column("text"))
            chance = np.concatenate([1 - over[:, :1], over[:, :-1] - over[:, 1:], over[:, -1:]], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(over.sum(axis=1)), pa.array(chance.argmax(axis=1), pa.int32()),
                 pa.array(over[:, 0] >= cutoff)], [*names, *added])

    extra = [T.StructField(name, kind) for name, kind in added.items()]
    return kept.mapInArrow(judge, T.StructType([*kept.schema.fields, *extra]))
