"""Packing of tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on whole sequences, not on single
documents. Crossover puts the best-filled sequences of one solution into
another, removes the sequences that hold the same documents, and best-fits the
displaced ones. Documents are dealt into shards of bounded size. Several
islands evolve solutions for each shard in tasks of their own, and after each
epoch the best solution of an island moves on to the next one.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, insort
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.llm import words
from spinlens.llm.store import stored
from spinlens.llm.token_ids import word_tokenizer

_SHARD_PIECES = 8192
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Put items, in the given order, into the fullest bin that has room; bins is -1 for items without one."""
    bins = bins.copy()
    placed = bins >= 0
    used = np.bincount(bins[placed], lengths[placed]).astype(np.int64)
    room = sorted((capacity - int(u), k) for k, u in enumerate(used) if u)
    opened = len(used)
    size = lengths.tolist()
    for item in order.tolist():
        need = size[item]
        at = bisect_left(room, (need, -1))
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k, opened = capacity, opened, opened + 1
        bins[item] = k
        if left > need:
            insort(room, (left - need, k))
    return np.unique(bins, return_inverse=True)[1]


def fitness(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, more unequal fills are, as they leave a bin that can go."""
    fill = np.bincount(bins, lengths) / capacity
    return -len(fill), float((fill**2).sum())


def crossover(lengths: np.ndarray, into: np.ndarray, source: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Inject well-filled bins of `source` into `into`, remove bins with duplicates, best-fit what was displaced."""
    fill = np.bincount(source, lengths)
    best = np.argsort(-(fill + rng.random(len(fill))), kind="stable")[:max(1, int(len(fill) * rng.uniform(0.2, 0.7)))]
    injected = np.isin(source, best)
    broken = np.unique(into[injected])
    child = np.where(np.isin(into, broken), -1, into)
    child[injected] = source[injected] + into.max() + 1
    kept = child >= 0
    child[kept] = np.unique(child[kept], return_inverse=True)[1]
    displaced = np.flatnonzero(~kept)
    return best_fit(lengths, displaced[np.argsort(-lengths[displaced], kind="stable")], child, capacity)


def evolve(lengths: np.ndarray, population: list[np.ndarray], capacity: int, seed: int,
           size: int = 4, generations: int = 6) -> list[np.ndarray]:
    """Evolve a population of solutions, best first. It stops early at the least possible number of bins."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)
    for k in range(size - len(population)):
        noise = rng.uniform(1, 1 + 0.1 * (k + seed % 3), len(lengths))
        population = [*population, best_fit(lengths, np.argsort(-lengths * noise, kind="stable"), np.full(len(lengths), -1), capacity)]
    ranked = sorted(population, key=lambda x: fitness(lengths, x, capacity), reverse=True)
    for _ in range(generations):
        if -fitness(lengths, ranked[0], capacity)[0] <= least:
            break
        a, b = rng.permutation(len(ranked))[:2]
        child = crossover(lengths, ranked[max(a, b)], ranked[min(a, b)], capacity, rng)
        ranked = sorted([*ranked, child], key=lambda x: fitness(lengths, x, capacity), reverse=True)[:size]
    return ranked


def pieces_of(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Token pieces of every document: its ids and an end (id 0), cut only where longer than the capacity."""
    def cut(batches):
        encoder = word_tokenizer(tokenizer)
        for batch in words.small_batches(batches, "text"):
            ids, first = encoder.encode(batch.column("text"))
            ids = np.insert(ids, first[1:], 0).astype("<u4")
            first = first + np.arange(len(first))
            count = -(-np.diff(first) // capacity)
            piece = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            row = np.repeat(np.arange(len(count)), count)
            start = piece * capacity
            length = np.minimum(np.diff(first)[row] - start, capacity)
            begin = (first[row] + start).tolist()
            crc = [zlib.crc32(ids[a:a + n]) for a, n in zip(begin, length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, islands: int = 2, epochs: int = 2) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. A NULL or empty text is its end token alone.
    Repeated rows are packed as often as they occur.
    """
    pieces = stored(pieces_of(docs, Path(tokenizer_file).read_text(encoding="utf-8"), capacity), "token-pieces")
    shards = max(1, math.ceil(pieces.count() / _SHARD_PIECES))
    keys = ["doc_id", "piece", "ids_crc32", "length", "start"]
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(*keys), F.lit(shards)).cast("int"))

    def begin(table: pa.Table) -> pa.Table:
        lengths = np.sort(table.column("length").to_numpy())[::-1]
        lengths = lengths[lengths < capacity]
        return pa.table({"shard": pa.array([table.column("shard")[0].as_py()] * islands, pa.int32()),
                         "island": pa.array(range(islands), pa.int32()),
                         "lengths": pa.array([lengths] * islands, pa.list_(pa.int64())),
                         "bins": pa.array([[]] * islands, pa.list_(pa.int64()))})

    def epoch(number: int):
        def run(table: pa.Table) -> pa.Table:
            shard, island = table.column("shard")[0].as_py(), table.column("island")[0].as_py()
            lengths = table.column("lengths")[0].values.to_numpy()
            known = [x.values.to_numpy() for x in table.column("bins") if len(x)]
            best = evolve(lengths, known, capacity, seed=(shard * islands + island) * epochs + number)[:2] if len(lengths) else []
            # The elite goes to the next island, the runner-up stays.
            to = [(island + 1) % islands, island][:len(best)]
            return pa.table({"shard": pa.array([shard] * len(best), pa.int32()), "island": pa.array(to, pa.int32()),
                             "lengths": pa.array([lengths] * len(best), pa.list_(pa.int64())),
                             "bins": pa.array(best, pa.list_(pa.int64()))})
        return run

    state_schema = "shard int, island int, lengths array<bigint>, bins array<bigint>"
    state = dealt.groupBy("shard").applyInArrow(begin, state_schema)
    for number in range(epochs):
        state = state.groupBy("shard", "island").applyInArrow(epoch(number), state_schema)

    def place(key, items: pa.Table, solutions: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending"), *((k, "ascending") for k in keys if k != "length")])
        lengths = items.column("length").to_numpy()
        whole = int((lengths >= capacity).sum())
        options = [x.values.to_numpy() for x in solutions.column("bins")]
        best = max(options, key=lambda x: fitness(lengths[whole:], x, capacity), default=np.zeros(0, np.int64))
        bins = np.concatenate([np.arange(whole), best + whole])
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.append(True, np.diff(bins[order]) != 0)
        offset = np.empty(len(bins), np.int64)
        offset[order] = before - before[np.flatnonzero(first)][np.cumsum(first) - 1]
        packed = {c: items.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
        return pa.table(packed | {"sequence_id": pa.array(key[0].as_py() * 2**32 + bins), "offset": pa.array(offset)})

    return dealt.groupBy("shard").cogroup(state.groupBy("shard")).applyInArrow(place, f"{_PIECES}, sequence_id bigint, offset bigint")
