"""Document quality by a factorisation machine.

Features are the hashed words of a text, statistics of its structure and
metadata. Besides a weight, every feature has a short vector, and each pair of
features counts by the product of theirs: an unusual word means something else
among symbols than in prose. The sum over all pairs is half the difference
between the squared sum of the vectors and the sum of their squares, so scoring
takes time in proportion to the features of a document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlens.llm import words
from spinlens.llm.labelled import labelled_sample

#: Words are hashed to so many features.
BUCKETS = 1 << 12
#: Statistics and metadata count so many times as much as words, so that a few labelled documents are enough.
_EMPHASIS = 3
#: Length of the vectors by which features interact.
FACTORS = 4
#: The model is fitted on at most so many labelled documents.
MOST_FITTED = 8_000
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=_\\/~^", b"!", b".,;:?"]
_STATISTICS = 6 + len(_KINDS)


def structure(texts: pa.Array, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Statistics of each text's structure, from 0 to about 1: one row per text.

    They are a constant, the length, mean length of words, words per line, the
    share of distinct words, words repeated at once, and characters of some kinds.
    `hashes` and `first` are the texts' words.
    """
    data, offsets = words.text_bytes(texts)

    def total(marked: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked, dtype=np.int64))[edges])

    size, n = np.diff(offsets), np.diff(first)
    some = np.maximum(n, 1)
    own = words.owner(first)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1]))[:len(hashes)]
    order = np.lexsort((hashes, own))
    distinct = np.append(True, (hashes[order][1:] != hashes[order][:-1]) | (own[1:] != own[:-1]))[:len(hashes)]
    kinds = []
    for kind in _KINDS:
        table = np.zeros(256, bool)
        table[list(kind)] = True
        kinds.append(np.minimum(total(table[data], offsets) / some / 2, 1))
    return np.stack([np.ones(len(n)), np.log1p(size) / 16, np.minimum(size / some / 16, 1), np.log1p(n / (total(data == 10, offsets) + 1)) / 8,
                     total(distinct, first) / some, total(again, first) / some, *kinds], axis=1)


def features(texts: pa.Array, metadata: Sequence[pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of the texts: row, column and value, in order of rows.

    The values of a text's words have squares that add up to 1. A number of the metadata has
    one feature for its size and one that says whether it is missing.
    """
    hashes, first = words.word_hashes(texts)
    pair = np.unique(words.owner(first) * BUCKETS + (hashes >> np.uint64(52)).astype(np.int64))
    row = pair // BUCKETS
    dense = [structure(texts, hashes, first)]
    for values in metadata:
        value = pc.fill_null(pc.cast(values, pa.float64()), np.nan).to_numpy(zero_copy_only=False)
        missing = ~np.isfinite(value)
        dense.append(np.stack([np.log1p(np.abs(np.where(missing, 0, value))) / 16, missing], axis=1))
    dense = _EMPHASIS * np.concatenate(dense, axis=1)
    at = np.nonzero(dense)
    row_all = np.concatenate([row, at[0]])
    order = np.argsort(row_all, kind="stable")
    value = np.concatenate([1 / np.sqrt(np.bincount(row, minlength=len(texts)))[row], dense[at]])
    return row_all[order], np.concatenate([pair % BUCKETS, BUCKETS + at[1]])[order], value[order]


@dataclass
class FactorisationMachine:
    """In each column of `table` a feature's weight and then its vector."""

    table: np.ndarray

    def sums(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of each of n documents, and the sum of the vectors of its features."""
        parts = self.table[:, column] * value
        total = np.stack([np.bincount(row, part, minlength=n) for part in parts])
        squares = np.bincount(row, (parts[1:] ** 2).sum(axis=0), minlength=n)
        return total[0] + ((total[1:] ** 2).sum(axis=0) - squares) / 2, total[1:]

    def chance(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        return _sigmoid(self.sums(row, column, value, n)[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, width: int,
        steps: int = 800, batch: int = 128, rate: float = 0.02, penalty: float = 1e-4) -> FactorisationMachine:
    """Minimise the penalised log loss over sparse features in order of rows, in small steps (Adam).

    All documents are used equally often, in `steps` steps or a little more.
    Features that no document has are left without effect. Without documents every score is one half.
    """
    rng = np.random.default_rng(20260302)
    seen = np.bincount(column, minlength=width) > 0
    model = FactorisationMachine(np.concatenate([np.zeros((1, width)), rng.normal(0, 0.05, (FACTORS, width))]) * seen)
    moment, speed, step = np.zeros_like(model.table), np.zeros_like(model.table), 0
    edge = np.searchsorted(row, np.arange(len(label) + 1))
    while len(label) and step < steps:
        for chosen in np.array_split(rng.permutation(len(label)), max(1, len(label) // batch)):
            length = edge[chosen + 1] - edge[chosen]
            own = np.repeat(np.arange(len(chosen)), length)
            at = np.arange(len(own)) - np.repeat(np.cumsum(length) - length, length) + np.repeat(edge[chosen], length)
            c, x = column[at], value[at]
            odds, total = model.sums(own, c, x, len(chosen))
            slope = ((_sigmoid(odds) - label[chosen]) / len(chosen))[own] * x
            inner = total[:, own] - model.table[1:, c] * x
            gradient = np.stack([np.bincount(c, slope * part, minlength=width) for part in [np.ones(len(c)), *inner]]) + penalty * model.table
            step += 1
            moment, speed = 0.9 * moment + 0.1 * gradient, 0.999 * speed + 0.001 * gradient**2
            model.table = model.table - rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = ("n_chars",), usable: Column | None = None,
                  most_fitted: int = MOST_FITTED) -> DataFrame:
    """Add quality_score to docs: how likely the label quality = 1 is for each document, from 0 to 1.

    The machine is fitted on at most `most_fitted` documents with a label,
    only on those where `usable` (of doc_id) holds, and scores every document by
    its whole text and the numbers in the columns `metadata`. An empty or NULL
    text is scored by its lack of words. Without any label all scores are one
    half. A column quality_score of docs is replaced.
    """
    numbers = [F.col(c).cast("double").alias(f"number{k}") for k, c in enumerate(metadata)]
    known = labels if usable is None else labels.where(usable)
    sample = labelled_sample(docs, known, (F.col("quality") > 0).cast("int"), most_fitted, numbers)
    names = [f"number{k}" for k in range(len(metadata))]
    width = BUCKETS + _STATISTICS + 2 * len(names)

    def of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return features(batch.column("text"), [batch.column(c) for c in names])

    def collect(batches):
        for batch in words.small_batches(batches, "text"):
            row, column, value = of(batch)
            start = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("value"), pa.ListArray.from_arrays(start, pa.array(column, pa.int16())),
                 pa.ListArray.from_arrays(start, pa.array(value, pa.float32()))], ["label", "column", "value"])

    found = sample.mapInArrow(collect, "label int, column array<smallint>, value array<float>").toArrow()
    lists = found.column("column").combine_chunks()
    model = fit(np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy(),
                found.column("value").combine_chunks().flatten().to_numpy(), found.column("label").to_numpy(), width)

    kept = docs.drop("quality_score")
    others = [F.col(f"`{c}`") for c in kept.columns if c != "text"]
    packed = kept.select(F.struct(*others).alias("row"), F.col("text").cast("string").alias("text"), *numbers)

    def score(batches):
        for batch in words.small_batches(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(model.chance(*of(batch), batch.num_rows))], ["row", "text", "quality_score"])

    schema = T.StructType([*packed.select("row", "text").schema.fields, T.StructField("quality_score", T.DoubleType())])
    return packed.mapInArrow(score, schema).select(
        *(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in kept.columns), "quality_score")
