"""Document fingerprints from terms of middling rarity (I-Match with several lexicons).

A text is reduced to its distinct terms whose document frequency lies within a
band: common words say nothing about a text and the rarest ones are mostly
noise. Random subsets of that lexicon are drawn at several rates; for each one
the text's terms in it are sorted and hashed. A small edit changes the hash
only under the lexicons that hold a changed term, so near copies keep many
hashes in common.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlens.llm import words

#: One term in so many is in a lexicon of each level; a level has SLOTS lexicons.
RATES = (4, 16, 64, 256, 1024)
SLOTS = 32
#: Terms that a task holds before it passes their counts on.
_MOST_HELD = 2_000_000
_NO_ID = -(1 << 63)


def _distinct_terms(texts: pa.Array) -> list[np.ndarray]:
    hashes, first = words.word_hashes(texts)
    out = []
    for k in range(len(first) - 1):
        own = np.sort(hashes[first[k]:first[k + 1]])
        out.append(own[np.append(True, own[1:] != own[:-1])[:len(own)]])
    return out


def _tally(terms: list[np.ndarray]) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(terms), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["term", "n"])


def band_lexicon(docs: DataFrame, least: float = 0.001, most: float = 0.05) -> np.ndarray:
    """Sorted hashes of the terms that occur in a share of all documents from `least` to `most`.

    Tasks count the terms of a few million places at a time and Spark adds the
    counts up. Only the terms within the band are collected, at most (mean
    distinct terms of a document) / least, however large the corpus.
    """
    def count(batches):
        held = []
        for batch in words.small_batches(batches, "text"):
            held += _distinct_terms(batch.column("text"))
            if sum(map(len, held)) > _MOST_HELD:
                yield _tally(held)
                held = []
        if held:
            yield _tally(held)

    total = docs.count()
    counted = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "term bigint, n bigint")
               .groupBy("term").agg(F.sum("n").alias("n")))
    inside = counted.where(F.col("n").between(least * total, max(1, most * total))).select("term").toArrow()
    return np.sort(inside.column("term").to_numpy().view(np.uint64))


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """A 16-bit hash per text and lexicon subset; 0 where the text has no term in the subset.

    A text without any term in the band is judged by all its terms.
    """
    out = np.zeros((len(texts), len(RATES) * SLOTS), np.uint16)
    seeds = words.mix(np.arange(1, SLOTS + 1, dtype=np.uint64))
    for k, terms in enumerate(_distinct_terms(texts)):
        if not len(terms):
            continue
        if len(lexicon):
            at = np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)
            inside = lexicon[at] == terms
            terms = terms[inside] if inside.any() else terms
        draw = words.mix(terms[None, :] ^ seeds[:, None])
        slot, term = np.nonzero(draw < np.uint64(2**64 // RATES[0]))
        draw = draw[slot, term]
        for level, rate in enumerate(RATES):
            inside = draw < np.uint64(2**64 // rate)
            slot, term, draw = slot[inside], term[inside], draw[inside]
            if not len(slot):
                break
            begins = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
            # The terms are in sorted order, and each is weighted by its place among those of its subset.
            place = np.arange(len(slot)) - np.repeat(begins, np.diff(np.append(begins, len(slot))))
            total = np.add.reduceat(words.mix(terms[term] + place.astype(np.uint64)), begins)
            out[k, level * SLOTS + slot[begins]] = words.mix(total) % np.uint64(65535) + np.uint64(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes, from 0 to 1, under the sparsest lexicons that still cover both texts.

    Sparse subsets hold about one term of a text each, so the share is close
    to the overlap of the two sets of terms whatever their length.
    """
    a, b = (x.reshape(len(x), len(RATES), SLOTS) for x in (a, b))
    filled = ((a != 0) | (b != 0)).sum(axis=2)
    same = ((a == b) & (a != 0)).sum(axis=2)
    enough = filled >= SLOTS // 2
    level = np.where(enough.any(axis=1), len(RATES) - 1 - enough[:, ::-1].argmax(axis=1), 0)
    rows = np.arange(len(a))
    share = same[rows, level] / np.maximum(filled[rows, level], 1)
    return np.where((a == b).all(axis=(1, 2)), 1.0, share)


def range_bounds(docs: DataFrame, documents_per_range: int = 4096) -> np.ndarray:
    """Bounds that cut the documents into ranges of doc_id of about equal size, however the ids are spread.

    There are at most 65,536 ranges; in a larger corpus they hold more, and
    Spark sorts each on disk. Rows without a doc_id count as below all ids.
    """
    ids = docs.select(_place(F.col("doc_id")).cast("double").alias("id"))
    ranges = min(65_536, math.ceil(ids.count() / documents_per_range))
    if ranges < 2:
        return np.zeros(0)
    return np.unique(ids.approxQuantile("id", [k / ranges for k in range(1, ranges)], 0.1 / ranges))


def _place(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("bigint"), F.lit(_NO_ID))


def with_next(docs: DataFrame, columns: list[str], ids: DataFrame) -> DataFrame:
    """Add next_<column> of the document that follows in descending doc_id; the first follows the last.

    docs has the number of each document's range in column bucket, and ids has
    doc_id and bucket of the same rows, without what is costly to compute. The first
    document of each range is also sent to the range before it, so no task
    orders all of them. Rows without a doc_id come last; rows with equal ids
    are in order of `columns`.
    """
    placed = docs.withColumn("place", _place(F.col("doc_id")))
    tops = ids.groupBy("bucket").agg(F.max(_place(F.col("doc_id"))).alias("place"))
    order = Window.orderBy("bucket")
    tops = tops.select("place", F.coalesce(F.lead("bucket").over(order), F.first("bucket").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("also"))
    own, copy = (F.struct(F.col(c).alias("bucket"), F.lit(extra).alias("extra")) for extra, c in enumerate(("bucket", "also")))
    dealt = (placed.join(F.broadcast(tops), "place", "left")
             .withColumn("to", F.explode(F.when(F.col("also").isNull(), F.array(own)).otherwise(F.array(own, copy)))))
    following = Window.partitionBy("to.bucket").orderBy("to.extra", F.desc("place"), *columns)
    return (dealt.select("*", *(F.lead(c).over(following).alias(f"next_{c}") for c in columns))
            .where("to.extra = 0").drop("to", "also", "place", "bucket"))


def compare_with_edits(docs: DataFrame, least: float = 0.001, most: float = 0.05) -> DataFrame:
    """Fingerprint every text, an edited version of it and the next text, and say how alike they are.

    The edited version ends with the beginning of the next document (in
    descending doc_id) in place of the text's own last third. NULL texts are
    empty, and rows without a doc_id follow all others. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next.
    """
    lexicon, bounds = band_lexicon(docs, least, most), range_bounds(docs)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def bucket(ids: pa.Array) -> pa.Array:
        place = pc.fill_null(ids, _NO_ID).to_numpy().astype(np.float64)
        return pa.array(np.searchsorted(bounds, place, side="right"), pa.int32())

    def deal(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bucket(batch.column("doc_id"))], ["doc_id", "bucket"])

    def mark(batches):
        for batch in words.small_batches(batches, "text"):
            marks = fingerprints(batch.column("text"), lexicon)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, bucket(batch.column("doc_id")), pa.array([x.tobytes() for x in marks], pa.binary())],
                ["doc_id", "text", "bucket", "mark"])

    def compare(batches):
        for batch in words.small_batches(batches, "edited"):
            own, following = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                              .reshape(batch.num_rows, -1) for c in ("mark", "next_mark"))
            edited = fingerprints(batch.column("edited"), lexicon)
            written = [pa.array([x.byteswap().tobytes().hex() for x in marks], pa.string()) for marks in (own, edited)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_chars"), batch.column("edited_sha256"), *written,
                 pa.array(likeness(own, edited)), pa.array(likeness(own, following))], schema.names)

    n, tail = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - tail), F.substring("next_text", F.lit(1), tail))
    marked = texts.mapInArrow(mark, "doc_id bigint, text string, bucket int, mark binary")
    pairs = (with_next(marked, ["text", "mark"], texts.select("doc_id").mapInArrow(deal, "doc_id bigint, bucket int"))
             .select("doc_id", n.cast("bigint").alias("n_chars"), "mark", "next_mark", edited.alias("edited"))
             .withColumn("edited_sha256", F.sha2("edited", 256)))
    result = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    schema = pa.schema([(c.split()[0], pa.null()) for c in result.split(", ")])
    return pairs.mapInArrow(compare, result)
