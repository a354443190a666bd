"""Quality rules: base counts of a text, and how much it reads like trusted text.

Two multinomials over hashed byte n-grams are estimated, one from documents
labelled as good and one from the whole raw corpus. A document's score is the
log-likelihood ratio of the two, divided by the number of n-grams. A document
is kept when its base counts are in order and its score is at most a margin
below the one that nearly all trusted documents reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.functions.stats import value_above_share
from spinlens.llm import words
from spinlens.llm.store import stored

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    data, offsets = words.text_bytes(texts)
    starts, ends, first = words.word_spans(data, offsets)
    hashes = words.hash_spans(data, starts, ends)

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(flags))
        return total[bounds[1:]] - total[bounds[:-1]]

    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    repeated = np.zeros(len(hashes), dtype=bool)
    grams, at = words.windows(hashes, first, 3)
    twice = at[_in_groups(grams, words.owner(first)[at])]
    for k in range(3):
        repeated[twice + k] = True
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[np.maximum(line_ends - 1, 0)] == 10)
    words_before = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    with_word = words_before[1] > words_before[0]
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    of = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = words.mix(words.hash_spans(data, line_starts, line_ends) ^ words.mix(of.astype(np.uint64)))
    _, index = np.unique(lines, return_index=True)
    earlier = np.ones(len(lines), dtype=bool)
    earlier[index] = False
    return {"n_words": np.diff(first), "word_chars": per_text(characters[ends] - characters[starts], first),
            "n_symbols": per_text(_IS_SYMBOL[data], offsets),
            "n_dup_lines": np.bincount(of[earlier], minlength=len(offsets) - 1),
            "n_repeat_words": per_text(repeated, first)}


def _in_groups(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which keys occur more than once in their text."""
    keys = words.mix(keys ^ words.mix(text.astype(np.uint64)))
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order] = np.append(equal, False)[:len(keys)] | np.append(False, equal)[:len(keys)]
    return out


def gram_buckets(data: np.ndarray, offsets: np.ndarray, size: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every byte n-gram of every text and where each text's n-grams begin."""
    n = max(0, len(data) - size + 1)
    h = np.zeros(n, np.uint32)
    for k in range(size):
        h = h * np.uint32(0x01000193) + data[k:k + n]
    h = (h * np.uint32(0x9E3779B1) >> np.uint32(32 - buckets.bit_length() + 1)).astype(np.int64)
    inside = np.ones(n, dtype=bool)
    for k in range(1, size):
        crossing = offsets[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < n)]] = False
    return h[inside], np.append(0, np.cumsum(inside))[np.minimum(offsets, n)]


def judge_quality(docs: DataFrame, labels: DataFrame, size: int = 3, buckets: int = 1 << 16,
                  lost_trusted: float = 0.005, margin: float = 0.5) -> DataFrame:
    """Base counts, score and verdict of every document.

    Labels with quality 1 and not toxic mark trusted documents. All of them are
    counted, and the threshold lies `margin` (in nats per n-gram) below the
    score that all but a share of `lost_trusted` of them reach.
    `buckets` is a power of two. Columns: doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, target_score. A NULL text has no words and fails; without trusted
    documents every score is 0 and only the base rules decide.
    """
    # Labels grow with the documents, so they are shuffled and not broadcast; hashing them spares a sort of the texts.
    labelled_good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").hint("shuffle_hash")

    def trusted(rows: DataFrame) -> DataFrame:
        return rows.join(labelled_good, "doc_id", "left_semi")

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in words.small_batches(batches, "text"):
            total += np.bincount(gram_buckets(*words.text_bytes(batch.column("text")), size, buckets)[0], minlength=buckets)
        slices = np.split(total, min(16, buckets))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array(slices)], ["slice", "n"])

    def add(counts: pa.Table) -> pa.Table:
        n = counts.column("n").combine_chunks().flatten().to_numpy().reshape(len(counts), -1)
        return pa.table({"slice": counts.column("slice")[:1], "n": [n.sum(axis=0)]})

    def multinomial(texts: DataFrame) -> np.ndarray:
        schema = "slice int, n array<bigint>"
        counted = texts.mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).toArrow().sort_by("slice")
        n = counted.column("n").combine_chunks().flatten().to_numpy() + 0.5
        return np.log(n / n.sum())

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    any_trusted = not trusted(texts.select("doc_id")).isEmpty()
    ratio = multinomial(trusted(texts)) - multinomial(texts) if any_trusted else np.zeros(buckets)

    def scores(batch: pa.RecordBatch) -> np.ndarray:
        grams, first = gram_buckets(*words.text_bytes(batch.column("text")), size, buckets)
        total = np.append(0, np.cumsum(ratio[grams]))
        return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches):
        for batch in words.small_batches(batches, "text"):
            found = text_statistics(batch.column("text"))
            failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
            score = scores(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(found[c].astype(np.int64)) for c in names), pa.array(failed), pa.array(score)],
                ["doc_id", *names, "base_failed", "target_score"])

    # Stored, as the threshold needs the scores before any verdict can be given.
    judged = stored(texts.mapInArrow(judge, f"doc_id {dict(docs.dtypes)['doc_id']}, {' bigint, '.join(names)} bigint, "
                                            "base_failed boolean, target_score double"), "quality-judged")
    threshold = value_above_share(trusted(judged), "target_score", lost_trusted) - margin if any_trusted else 0.0
    kept = ~F.col("base_failed") & (F.col("target_score") >= threshold)
    return judged.select("doc_id", *names, "base_failed", kept.alias("kept"), "target_score")
