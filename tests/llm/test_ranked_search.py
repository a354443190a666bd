"""The best documents for each query, against scores of all documents."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from spinlens.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {k: k + 32 for k in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(SMALL))


def full_ranking(docs: list, queries: list, wanted: int) -> list[tuple]:
    held = [(k, collections.Counter(terms(t))) for k, t in docs if terms(t)]
    total = sum(sum(c.values()) for _, c in held)
    holders = collections.Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        found = []
        for doc_id, c in held:
            norm = 10 + 90 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                        for t in set(terms(text)) if t in c)
            if score:
                found.append((-score, doc_id is None, doc_id or 0))
        out += [(item, k + 1, None if none else doc_id, -score) for k, (score, none, doc_id) in enumerate(sorted(found)[:wanted])]
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("per_pass", [5000, 7])
def test_ranking_is_that_of_all_scores(spark, monkeypatch, per_pass):
    monkeypatch.setattr(ranked_search, "_QUERIES_PER_PASS", per_pass)
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("Ä", "b", "C", "d", "é", "7") for b in "abcdefghij"]

    def text(n: int) -> str:
        return rng.choice([" ", "-", ".\n"]).join(words[min(int(rng.expovariate(0.08)), 59)] for _ in range(n))

    docs = [(k, text(rng.choice([1, 5, 30, 200]))) for k in range(700)]
    # Odd rows: no text, no terms, no id, a repeated row, equal texts, one very long text.
    docs += [(900, None), (901, " ."), (None, docs[5][1]), docs[3], docs[3], (902, docs[3][1]), (903, text(60_000))]
    queries = [(k, text(12)) for k in range(20)] + [(50, None), (51, "unheard"), (52, docs[3][1])]
    found = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3),
                                         spark.createDataFrame([*queries, (None, "ba")], "item_id bigint, text string"), 10)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == full_ranking(docs, queries, 10)


def test_whole_branches_are_left_out():
    import numpy as np

    # One term per document: all but the documents with term 2 are in branches that can't score.
    term = np.repeat(np.arange(3), 500)
    tree = ranked_search.TermTree(np.arange(1501), term, np.ones(1500, np.int64), np.full(1500, 100), np.array([5, 6, 7]))
    assert len(tree.children[0]) == 3
    best: list[tuple] = []
    tree.search(np.array([2]), 3, best, lambda k: -k)
    assert sorted(-k for _, k in best) == [1000, 1001, 1002]


def test_no_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert ranked_search.best_documents(docs.limit(0), queries).count() == 0
    assert ranked_search.best_documents(docs, queries.limit(0)).count() == 0
