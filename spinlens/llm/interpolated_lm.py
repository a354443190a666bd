"""Scores of texts under a bigram language model with deleted interpolation.

The probability of a token is a mixture of three maximum-likelihood estimates:
of the token after the one before it, of the token alone, and a uniform one.
The mixture weights depend on how often the preceding token was seen, and are
learned by expectation-maximisation on a fold of the training documents, with
the fold's own counts subtracted. Test documents shape neither.

No task holds the model. Documents are dealt into chunks of bounded size. Each
chunk asks for the counts of the n-grams it contains, once each, and the
answers come back in the order of the questions. A frequent n-gram therefore
costs one entry per chunk and not one per use.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.llm import words
from spinlens.llm.store import stored

_CHUNK_BYTES = 8_000_000
_END = words.mix(np.array([0xE0D], np.uint64))[0]
#: Probabilities enter the learning of the weights rounded to so many steps per factor of two.
_STEPS = 8


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text followed by an end, and where each text begins."""
    hashes, first = words.word_hashes(texts)
    starts = first + np.arange(len(first))
    tokens = np.empty(starts[-1], np.uint64)
    ends = np.zeros(len(tokens), dtype=bool)
    ends[starts[1:] - 1] = True
    tokens[ends], tokens[~ends] = _END, hashes
    return tokens, starts


def _grams(tokens: np.ndarray) -> np.ndarray:
    """Keys of all single tokens (odd) and then of all pairs with the token before (even)."""
    before = np.append(_END, tokens[:-1])
    pairs = words.mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)
    return np.concatenate([tokens | np.uint64(1), pairs & ~np.uint64(1)])


def _indexed(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the place of each key among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def learn_weights(histogram: dict[str, np.ndarray], uniform: float, rounds: int = 200) -> np.ndarray:
    """Mixture weights (pair, single, uniform) for each bucket of context frequency.

    histogram has, for tokens left out of the counts, the context bucket, the
    two estimates and how many tokens share them.
    """
    context, pair, single, n = (histogram[c] for c in ("context", "pair", "single", "n"))
    weights = np.full((64, 3), 1 / 3)
    parts = np.stack([pair, single, np.full(len(pair), uniform)], axis=1)
    for _ in range(rounds):
        share = weights[context] * parts
        share *= (n / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(context, share[:, k], minlength=64) for k in range(3)], axis=1) + [1e-3, 1e-3, 1e-2]
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Documents whose crc32(doc_id) is divisible by 10 are held out: the model
    learns nothing from them. Those with a remainder of 1 are the fold on which
    the weights are learned; the final counts include them. Scores are log10
    probabilities of the whole text with its end; base_score is that of a
    unigram model with 0.1 added to every count. A NULL text is empty and
    scores as an end alone.
    """
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        (remainder == 0).alias("held_out"), F.least(remainder, F.lit(2)).cast("int").alias("part"))
    sizes = {r[0]: r[1] for r in texts.groupBy("part").agg(F.sum(F.octet_length("text") + 1)).collect()}
    held, fold, others = (max(1, math.ceil((sizes.get(k) or 0) / _CHUNK_BYTES)) for k in range(3))
    buckets = held + fold + others
    spread = F.xxhash64("doc_id", F.octet_length("text"))
    # The fold's chunks come first, from 0; those held out are below zero.
    texts = texts.withColumn("chunk", F.when(F.col("part") == 0, -1 - F.pmod(spread, F.lit(held)))
                             .when(F.col("part") == 1, F.pmod(spread, F.lit(fold)))
                             .otherwise(fold + F.pmod(spread, F.lit(others))).cast("int")).drop("part")

    def ask(table: pa.Table) -> pa.Table:
        keys = np.sort(_grams(_tokens(table.column("text").combine_chunks())[0]))
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.diff(np.append(new, len(keys))) * (not table.column("held_out")[0].as_py())
        keys = keys[new]
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        edge = np.searchsorted(bucket, np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(edge))
        offsets = pa.array(np.append(edge[full], edge[-1]), pa.int32())
        return pa.table({"bucket": pa.array(full, pa.int32()),
                         "chunk": pa.array(np.full(len(full), table.column("chunk")[0].as_py()), pa.int32()),
                         "key": pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
                         "n": pa.ListArray.from_arrays(offsets, pa.array(n, pa.int32()))})

    def answer(table: pa.Table) -> pa.Table:
        asked = table.column("key").combine_chunks()
        keys, place = _indexed(asked.flatten().to_numpy().view(np.uint64))
        n, lengths = table.column("n").combine_chunks().flatten().to_numpy(), asked.value_lengths().to_numpy()
        total = np.bincount(place, n, minlength=len(keys)).astype(np.int64)
        chunk = table.column("chunk").to_numpy()
        in_fold = (chunk >= 0) & (chunk < fold)
        own = np.repeat(in_fold, lengths)
        rest = total - np.bincount(place[own], n[own], minlength=len(keys)).astype(np.int64)
        single = (keys & np.uint64(1)) == 1
        offsets, rest_offsets = (pa.array(np.append(0, np.cumsum(x)), pa.int32()) for x in (lengths, lengths * in_fold))
        once = np.arange(table.num_rows) == 0
        return pa.table({"bucket": table.column("bucket"), "chunk": table.column("chunk"),
                         "n": pa.ListArray.from_arrays(offsets, pa.array(total[place])),
                         "rest": pa.ListArray.from_arrays(rest_offsets, pa.array(rest[place[own]])),
                         "distinct": pa.array(once * int((total[single] > 0).sum())),
                         "tokens": pa.array(once * int(total[single].sum())),
                         "rest_distinct": pa.array(once * int((rest[single] > 0).sum())),
                         "rest_tokens": pa.array(once * int(rest[single].sum()))})

    asked = texts.groupBy("chunk").applyInArrow(ask, "bucket int, chunk int, key array<bigint>, n array<int>")
    answers = stored(asked.groupBy("bucket").applyInArrow(
        answer, "bucket int, chunk int, n array<bigint>, rest array<bigint>, distinct bigint, tokens bigint, "
                "rest_distinct bigint, rest_tokens bigint"), "ngram-counts")
    distinct, trained, rest_distinct, rest_trained = (int(x or 0) for x in answers.agg(
        *(F.sum(c) for c in ("distinct", "tokens", "rest_distinct", "rest_tokens"))).first())
    uniform = 1 / (distinct + 1)
    answers = answers.select("bucket", "chunk", "n", "rest")

    def counts(texts: pa.Table, answers: pa.Table) -> tuple[np.ndarray, ...]:
        """For each token: its count, that of the token before, and that of the pair; and where texts begin."""
        tokens, starts = _tokens(texts.column("text").combine_chunks())
        _, place = _indexed(_grams(tokens))
        n = answers.sort_by("bucket").column("n").combine_chunks().flatten().to_numpy()[place]
        single, pair = n[:len(tokens)], n[len(tokens):]
        return single, np.append(single[starts[1] - 1], single[:-1]), pair, starts

    def estimates(single, context, pair, trained):
        return (np.frexp(context.astype(np.float64))[1], pair / np.maximum(context, 1), single / max(1, trained))

    def rounded(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.round(np.log2(np.maximum(p, 1e-300)) * _STEPS), 1).astype(np.int64)

    def survey(key, texts: pa.Table, answers: pa.Table) -> pa.Table:
        bucket, pair, single = estimates(*counts(texts, answers)[:3], rest_trained)
        cell, n = np.unique(np.stack([bucket, rounded(pair), rounded(single)]), axis=1, return_counts=True)
        return pa.table({"context": cell[0], "pair": cell[1], "single": cell[2], "n": n})

    in_fold = F.col("chunk").between(0, fold - 1)
    without_fold = answers.where(in_fold).select("bucket", "chunk", F.col("rest").alias("n"))
    found = (texts.where(in_fold).groupBy("chunk").cogroup(without_fold.groupBy("chunk"))
             .applyInArrow(survey, "context bigint, pair bigint, single bigint, n bigint")
             .groupBy("context", "pair", "single").agg(F.sum("n").alias("n")).toArrow())
    cells = {c: found.column(c).to_numpy() for c in found.column_names}
    for c in ("pair", "single"):
        cells[c] = np.where(cells[c] == 1, 0.0, 2.0 ** (cells[c] / _STEPS))
    weights = learn_weights(cells, 1 / (rest_distinct + 1))

    def score(key, texts: pa.Table, answers: pa.Table) -> pa.Table:
        single, context, pair, starts = counts(texts, answers)
        bucket, p_pair, p_single = estimates(single, context, pair, trained)
        mixed = weights[bucket]
        logs = np.log10(mixed[:, 0] * p_pair + mixed[:, 1] * p_single + mixed[:, 2] * uniform)
        base = np.log10((single + 0.1) / (trained + 0.1 * (distinct + 1)))
        return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
                         "n_tokens": np.diff(starts), "n_known": np.add.reduceat((single > 0).astype(np.int64), starts[:-1]),
                         "train_tokens": np.full(texts.num_rows, trained),
                         "base_score": np.add.reduceat(base, starts[:-1]), "score": np.add.reduceat(logs, starts[:-1])})

    return texts.groupBy("chunk").cogroup(answers.drop("rest").groupBy("chunk")).applyInArrow(
        score, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, n_tokens bigint, n_known bigint, "
               "train_tokens bigint, base_score double, score double")
