"""Ranked lexical search: the best documents for each of a set of queries, exactly.

Documents are reduced to the terms that queries use and arranged as a tree:
terms in order of how many documents hold them, so documents that share their
most frequent terms share a path. Each subtree keeps the greatest frequency of
every term and the least length norm in it. Together they bound the score that
any of its documents can reach, so a query leaves out whole subtrees that can't
beat the best documents found so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spinlens.llm import words
from spinlens.llm.store import stored

#: Subtrees of up to so many documents are scored as a whole.
_LEAF = 64
#: Queries are answered in passes of about so many, which bounds what every task holds.
_QUERIES_PER_PASS = 5_000


def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term with weight 1 adds to a document's score, in whole numbers. Grows with tf and falls with norm."""
    return (1_000_000_000 * tf) // (1000 * tf + 8 * norm)


class TermTree:
    """Documents as term vectors in one order of terms, sorted so that every subtree is a range.

    `start` says where each document's terms begin (plus the end). Terms are
    numbered from the most frequent one; each document has its own in
    increasing order. `limit` has, for every subtree, the most that each term
    can add to the score of a document in it.
    """

    def __init__(self, start: np.ndarray, term: np.ndarray, tf: np.ndarray, norm: np.ndarray, weight: np.ndarray):
        paths = term.astype(">u4").tobytes()
        self.order = np.array(sorted(range(len(norm)), key=lambda k: paths[4 * start[k]:4 * start[k + 1]]), np.int64)
        length = np.diff(start)[self.order]
        self.start = np.append(0, np.cumsum(length))
        at = np.arange(self.start[-1]) - np.repeat(self.start[:-1] - start[self.order], length)
        self.term, norm = term[at], norm[self.order]
        self.score = weight[self.term] * impact(tf[at], np.repeat(norm, length))
        self.range = [(0, len(norm), 0)]
        self.children: list[range] = []
        for first, last, depth in self.range:  # grows on the way
            below = self._below(first, last, depth) if last - first > _LEAF else []
            self.children.append(range(len(self.range), len(self.range) + len(below)))
            self.range.extend(below)
        most, least = np.zeros((len(self.range), len(weight)), np.int64), np.empty((len(self.range), 1), np.int64)
        for k in reversed(range(len(self.range))):
            first, last, _ = self.range[k]
            if self.children[k]:
                own = slice(self.children[k].start, self.children[k].stop)
                most[k], least[k] = most[own].max(axis=0), least[own].min()
            else:
                own = slice(self.start[first], self.start[last])
                np.maximum.at(most[k], self.term[own], tf[at[own]])
                least[k] = norm[first:last].min()
        self.limit = weight * impact(most, least)

    def _below(self, first: int, last: int, depth: int) -> list[tuple[int, int, int]]:
        """The branches of a subtree whose documents agree in their first `depth` terms; small ones are taken together."""
        while True:
            at = self.start[first:last] + depth
            inside = at < self.start[first + 1:last + 1]
            if not inside.any():
                return []
            following = np.full(last - first, -1)
            following[inside] = self.term[at[inside]]
            ends = np.append(np.flatnonzero(np.diff(following)) + 1, last - first) + first
            depth += 1
            if len(ends) > 1:
                break
        branches, begin = [], first
        for end, following in zip(ends, np.append(ends[1:], np.iinfo(np.int64).max)):
            if following - begin > _LEAF:
                branches.append((begin, int(end), depth))
                begin = int(end)
        return branches

    def search(self, terms: np.ndarray, wanted: int, best: list[tuple], key: Callable[[int], tuple]) -> None:
        """Add the best documents for a query to the heap `best`, which keeps `wanted` entries (score, key(document))."""
        limit = self.limit[:, terms].sum(axis=1)
        asked = np.zeros(self.limit.shape[1], bool)
        asked[terms] = True
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if limit[node] < (best[0][0] if len(best) == wanted else 1):
                continue
            if self.children[node]:
                waiting.extend(sorted(self.children[node], key=limit.__getitem__))
                continue
            first, last, _ = self.range[node]
            own = slice(self.start[first], self.start[last])
            total = np.append(0, np.cumsum(np.where(asked[self.term[own]], self.score[own], 0)))
            score = np.diff(total[self.start[first:last + 1] - own.start])
            for k in np.flatnonzero(score >= (best[0][0] if len(best) == wanted else 1)):
                entry = (int(score[k]), key(self.order[first + k]))
                if len(best) < wanted:
                    heapq.heappush(best, entry)
                else:
                    heapq.heappushpop(best, entry)


def _document_key(doc_id: int | None) -> tuple[bool, int]:
    """Sorts smaller ids above greater ones, and rows without an id below all."""
    return (doc_id is not None, -(doc_id or 0))


def _distinct_terms(texts: pa.Array) -> np.ndarray:
    return np.unique(words.word_hashes(texts, gap=words.NOT_ALPHANUMERIC)[0])


def term_vectors(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Of every document its number of terms and how often it uses the given ones: doc_id, n, term, tf.

    `terms` are sorted hashes; `term` has places among them, in increasing order.
    """
    def count(batches):
        for batch in words.small_batches(batches, "text"):
            hashes, first = words.word_hashes(batch.column("text"), gap=words.NOT_ALPHANUMERIC)
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            hit = terms[at] == hashes
            pair, n = np.unique(words.owner(first)[hit] * len(terms) + at[hit], return_counts=True)
            start = pa.array(np.searchsorted(pair, np.arange(batch.num_rows + 1) * len(terms)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(start, pa.array(pair % len(terms), pa.int32())),
                 pa.ListArray.from_arrays(start, pa.array(n, pa.int32()))], ["doc_id", "n", "term", "tf"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "doc_id bigint, n bigint, term array<int>, tf array<int>")


def best_documents(docs: DataFrame, queries: DataFrame, wanted: int = 10) -> DataFrame:
    """The `wanted` best documents for each query: item_id, rank, doc_id, score.

    `queries` has columns item_id and text. Terms are runs of letters, digits
    and non-ASCII characters; only A-Z are lower-cased. Scores are whole numbers
    and exact. Documents that share no term with a query aren't listed for it;
    equal scores are ranked by doc_id, rows without one last. Repeated rows of
    docs are documents of their own. Rows of queries that share an item_id are
    one query with the terms of all; those without an item_id are left out.
    """
    queries = queries.where("item_id is not null").select("item_id", F.col("text").cast("string").alias("text"))
    passes = max(1, math.ceil(queries.count() / _QUERIES_PER_PASS))
    part = F.pmod(F.xxhash64("item_id"), F.lit(passes))
    found = [_answered(docs, queries.where(part == k), wanted) for k in range(passes)]
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select("item_id", "rank", "doc_id", "score")


def _answered(docs: DataFrame, queries: DataFrame, wanted: int) -> DataFrame:
    """The best documents of each task for each query, which hold the best of all: item_id, doc_id, score."""
    asked: dict[int, list[np.ndarray]] = {}
    for row in queries.collect():
        asked.setdefault(row.item_id, []).append(_distinct_terms(pa.array([row.text], pa.string())))
    own = {item: np.unique(np.concatenate(parts)) for item, parts in asked.items()}
    terms = np.unique(np.concatenate([np.zeros(1, np.uint64), *own.values()]))
    vectors = stored(term_vectors(docs, terms), "search-terms")
    documents, length = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(terms), np.int64)
    counted = vectors.select(F.explode("term").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    holders[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    by_frequency = np.argsort(-holders, kind="stable")
    number = np.empty(len(terms), np.int64)
    number[by_frequency] = np.arange(len(terms))
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders[by_frequency] + 1))).astype(np.int64)
    items = [(item, number[np.searchsorted(terms, hashes)]) for item, hashes in own.items()]

    def search(batches):
        best: list[list[tuple]] = [[] for _ in items]
        for batch in batches:
            lists = batch.column("term")
            start = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            term, tf = number[lists.flatten().to_numpy()], batch.column("tf").flatten().to_numpy().astype(np.int64)
            order = np.lexsort((term, words.owner(start)))
            norm = 10 + (90 * batch.column("n").to_numpy() * documents) // length
            tree = TermTree(start, term[order], tf[order], norm, weight)
            ids = batch.column("doc_id").to_pylist()
            for (_, own_terms), held in zip(items, best):
                tree.search(own_terms, wanted, held, lambda k: _document_key(ids[k]))
        rows = [(item, -key[1] if key[0] else None, score) for (item, _), held in zip(items, best) for score, key in held]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], pa.int64()) for k in range(3)], ["item_id", "doc_id", "score"])

    return vectors.where(F.size("term") > 0).mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")
