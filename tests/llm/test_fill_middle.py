"""Texts rearranged for fill-in-the-middle training, against a plain version with a pattern over characters."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlens.llm.fill_middle import OffsetSet, fill_in_middle, original_text

UNIT = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize("kind", ["list", "bitmap", "runs", "sparse"])
def test_offset_sets_find_every_offset(kind):
    rng = np.random.default_rng(1)
    offsets = {"list": np.flatnonzero(rng.random(200_000) < 0.01), "bitmap": np.flatnonzero(rng.random(3 << 16) < 0.4),
               "runs": np.concatenate([np.arange(10, 9_000), np.arange(70_000, 140_000)]), "sparse": np.array([0, 65_535, 65_536, 9_999_999])}[kind]
    found = OffsetSet(offsets)
    assert {k for k, _ in found.containers} == {"list" if kind == "sparse" else kind}
    places = [0, len(offsets) - 1, *rng.integers(0, len(offsets), 200)]
    assert [found.select(int(k)) for k in places] == offsets[places].tolist()
    with pytest.raises(IndexError):
        found.select(len(offsets))


def test_texts_are_cut_and_rebuilt_as_by_characters(spark):
    # Made-up texts: white space at either end, marks within the text, no words, characters of several bytes.
    texts = [None, "", " ", "a", " a", "a \n", "x<P>y z", "é 中文\tb  c", "word " * 30_000, *(" ".join("abcdefgh"[:k]) for k in range(1, 9))]
    rows = [(k, texts[k % len(texts)], k) for k in range(12 * len(texts))] + [(None, "no id here", 1), (3, "a", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, draws int")
    found = fill_in_middle(docs).withColumn("rebuilt", original_text(F.col("fim_text"), F.col("form")))
    assert found.columns[:3] == docs.columns and found.count() == len(rows)
    forms = set()
    for r in found.collect():
        text, digest = r.text or "", hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        units, h = UNIT.findall(text), [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
        form = "plain" if not text or "<P>" in text or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        forms.add(form)
        assert (r.n_units, r.form, r.rebuilt) == (len(units), form, text)
        assert r.fim_text == {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (len(prefix), len(middle)))
    assert forms == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
