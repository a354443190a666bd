"""Exact similarity join of documents on word shingles.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold. Finding all links takes four steps, none of
which misses one:

1. Two close sets share most of their shingles. In any common order of all
   shingles, the first l common ones are therefore among the first few of both
   sets. Each set posts that many, those of widespread passages last.
2. A posted shingle counts if another set of similar size posted it too. A set
   with fewer than l of these has no close partner and is done; that settles
   nearly all documents that aren't copies, however large the corpus.
3. The others are matched by the rarest of their shared shingles. Sets that
   share one, directly or through others, form a candidate group. Groups are
   small; a very large one is cut into blocks and every pair of blocks is
   searched.
4. Within a group, a T-occurrence search finds the sets that share enough
   shingles with a given one: the short inverted lists are merged and counted,
   the few long ones are only probed for the documents still in question
   (DivideSkip).

Equal sets are one node from the start, so copies cost nothing extra.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlens.llm import words
from spinlens.llm.components import connected_components
from spinlens.llm.store import stored

_PAIRS_PER_BUCKET = 1_000_000
_SHINGLES_PER_BLOCK = 2_000_000
_PLACES = 1 << 20
#: Widespread shingles are told by counters for the first bits of their hash, in ranges of so many counters.
_COUNTER_BITS, _RANGE = 23, 1 << 16
#: Shingles of so many texts, of such a part of all texts, and of so many times the mean counter are widespread.
_WIDESPREAD, _WIDESPREAD_PART, _WIDESPREAD_MEANS = 10_000, 1e-4, 4
#: Sets are first matched by so many common shingles at least, or by all they must share.
_LEAST_COMMON = 16
#: Sizes of sets are compared in steps of this part of the largest ratio that two close sets can have.
_SIZE_STEPS = 8
_POSTED_SCHEMA = "bucket int, shingle array<bigint>, node array<bigint>, size array<int>"
_SHARED_SCHEMA = "bucket int, shingle array<bigint>, node array<bigint>, size array<int>, holders array<int>"
_PAIR_SCHEMA = "bucket int, shingle array<bigint>, size array<smallint>, node array<bigint>"
_PROFILE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, place int, counts binary"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in order, where each text's begin, and a hash of each set.

    A text with fewer words than `size` has its whole word sequence as one
    shingle; a text without words has an empty set.
    """
    hashes, first = words.word_hashes(texts)
    grams, at = words.windows(hashes, first, size)
    edges = np.searchsorted(at, first)
    found = []
    for k in range(len(first) - 1):
        if edges[k] < edges[k + 1]:
            own = np.sort(grams[edges[k]:edges[k + 1]])
            found.append(own[np.append(True, own[1:] != own[:-1])])
        elif first[k] < first[k + 1]:
            own = hashes[first[k]:first[k + 1]]
            found.append(words.mix(np.array([sum(int(h) * (2 * i + 3) for i, h in enumerate(own)) % 2**64], np.uint64)))
        else:
            found.append(grams[:0])
    starts = np.append(0, np.cumsum([len(x) for x in found], dtype=np.int64)).astype(np.int64)
    keys = np.concatenate(found) if found else grams[:0]
    sums = np.append(np.uint64(0), np.cumsum(words.mix(keys), dtype=np.uint64))
    return keys, starts, words.mix(sums[starts[1:]] - sums[starts[:-1]]).view(np.int64)


def _counter(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def widespread_counters(tallies: DataFrame, texts: int, shingles: int) -> np.ndarray:
    """Which counters hold a shingle of very many texts.

    The limit rises with the corpus, as the counters do, so at any size only a
    small part of them reaches it, and no other shingle is in more than a small
    part of all texts.
    """
    limit = max(_WIDESPREAD, _WIDESPREAD_PART * texts, _WIDESPREAD_MEANS * shingles / (1 << _COUNTER_BITS))

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_RANGE, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(pa.decompress(counts.as_buffer(), 4 * _RANGE, "zstd"), np.int32)
        return pa.table({"counter": np.flatnonzero(total >= limit) + table.column("place")[0].as_py() * _RANGE})

    found = np.zeros(1 << _COUNTER_BITS, bool)
    found[tallies.groupBy("place").applyInArrow(add, "counter bigint").toArrow().column("counter").to_numpy()] = True
    return found


def _agreement(sizes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """How many common shingles sets of these sizes are first matched by, and how many of its own a set posts for that.

    A close set shares at least threshold * n of a set's n shingles. So after
    the l-th common one, in any order, follow all but l of these, and it is
    among the first n - threshold * n + l.
    """
    shared = np.ceil(threshold * sizes - 1e-9).astype(np.int64)
    common = np.minimum(shared, np.maximum(sizes - shared + 1, _LEAST_COMMON))
    return common, sizes - shared + common


def posted_shingles(keys: np.ndarray, starts: np.ndarray, widespread: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first shingles of each set in the common order: their places in keys, their sets, and which are widespread.

    The order is by hash, with widespread shingles last.
    """
    sets, sizes = words.owner(starts), np.diff(starts)
    late = widespread[_counter(keys)]
    early = np.append(0, np.cumsum(~late))
    within = early[:-1] - early[starts[sets]]
    rank = np.where(late, (early[starts[1:]] - early[starts[:-1]])[sets] + np.arange(len(keys)) - starts[sets] - within, within)
    at = np.flatnonzero(rank < _agreement(sizes, threshold)[1][sets])
    return at, sets[at], late[at]


def _rows(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per bucket, with the values of each column in a list."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    begins = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
    offsets = pa.array(np.append(begins, len(bucket)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[begins], pa.int32()), *(pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in columns.values())],
        ["bucket", *columns])


def _flat(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table.column(c).combine_chunks().flatten().to_numpy() for c in columns]


def shared_postings(shingle: np.ndarray, node: np.ndarray, size: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """Postings whose shingle another set of similar size posted too, once each, and how many sets posted it."""
    order = np.lexsort((node, size, shingle))
    shingle, node, size = shingle[order], node[order], size[order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1]))[:len(shingle)]
    shingle, node, size = shingle[new], node[new], size[new]
    near = (shingle[1:] == shingle[:-1]) & (size[:-1] >= threshold * size[1:] - 1e-6)
    shared = np.append(near, False)[:len(shingle)] | np.append(False, near)[:len(shingle)]
    begins = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])[:len(shingle)])
    holders = np.repeat(np.diff(np.append(begins, len(shingle))), np.diff(np.append(begins, len(shingle))))
    return shingle[shared], node[shared], size[shared], holders[shared].astype(np.int32)


def rarest_shared(shingle: np.ndarray, node: np.ndarray, size: np.ndarray, holders: np.ndarray, threshold: float) -> np.ndarray:
    """Places of the postings by which sets are matched: the rarest shared ones of each set that has enough.

    The smallest possible partner decides how many are enough.
    """
    order = np.lexsort((shingle, holders, node))
    begins = np.flatnonzero(np.append(True, np.diff(node[order]) != 0)[:len(order)])
    length = np.diff(np.append(begins, len(order)))
    least = np.ceil(threshold * size[order][begins] - 1e-9).astype(np.int64)
    wanted = length - _agreement(least, threshold)[0] + 1
    return order[np.arange(len(order)) - np.repeat(begins, length) < np.repeat(wanted, length)]


def _stars(shingle: np.ndarray, size: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each shingle and size once with its least node, and an edge from every other node of the two to that one."""
    order = np.lexsort((node, size, shingle))
    shingle, size, node = shingle[order], size[order], node[order]
    new = np.append(True, (shingle[1:] != shingle[:-1]) | (size[1:] != size[:-1]))[:len(shingle)]
    least = node[np.flatnonzero(new)][np.cumsum(new) - 1] if len(shingle) else node
    other = node != least
    pairs = np.unique(np.stack([node[other], least[other]]), axis=1)
    return shingle[new], size[new], node[new], pairs[0], pairs[1]


def _matched(shingle: np.ndarray, size: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all sets with a common shingle whose sizes are close enough.

    Only neighbours in order of size are compared: whatever lies between two
    close sizes is close to both. One step more is allowed for rounding.
    """
    shingle, size, node, a, b = _stars(shingle, size, node)
    near = (shingle[1:] == shingle[:-1]) & (size[1:] - size[:-1] <= _SIZE_STEPS + 1)
    return np.append(a, node[1:][near]), np.append(b, node[:-1][near])


def _dealt(shingle: np.ndarray, size: np.ndarray, node: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Shingles in rows by bucket; edges found on the way go to buckets of their own, below zero."""
    shingle, size, node, a, b = _stars(shingle, size, node)
    for keys, sizes, values, sign in ((shingle, size, node, 1), (a, np.zeros(len(a), np.int16), b, -1)):
        bucket = (words.mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edge = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(edge))
        if len(full):
            offsets = pa.array(np.append(edge[full], edge[-1]), pa.int32())
            number = full if sign > 0 else -1 - full
            yield pa.RecordBatch.from_arrays(
                [pa.array(number, pa.int32()), *(pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (keys, sizes, values))],
                ["bucket", "shingle", "size", "node"])


def _search(query: int, lists: list[np.ndarray], length: np.ndarray, start: np.ndarray, posting: np.ndarray,
            sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Sets that are close to the query set, by T-occurrence search over inverted lists."""
    own = lists[query]
    own = own[np.argsort(length[own], kind="stable")]
    needed = math.ceil(threshold * len(own) - 1e-9)
    longest = int(length[own[-1]])
    skipped = min(needed - 1, int(needed / (math.log2(longest + 1) + 1)))
    short, long = own[:len(own) - skipped], own[len(own) - skipped:]
    n = length[short]
    merged = np.sort(posting[np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[short], n)])
    new = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
    candidate, shared = merged[new], np.diff(np.append(new, len(merged)))
    hopeful = shared >= needed - skipped
    candidate, shared = candidate[hopeful], shared[hopeful]
    for k in long:
        listed = posting[start[k]:start[k] + length[k]]
        at = np.minimum(np.searchsorted(listed, candidate), len(listed) - 1)
        shared = shared + (listed[at] == candidate)
    union = len(own) + sizes[candidate] - shared
    return candidate[shared >= threshold * union - 1e-9]


def close_sets(keys: np.ndarray, starts: np.ndarray, group: np.ndarray, threshold: float) -> np.ndarray:
    """For each set the least index of a set that it reaches through links within its group.

    A set is searched only while its answer can matter: once all sets of a
    group that were not searched yet are connected, no further link can
    connect anything new.
    """
    sizes = np.diff(starts)
    listed, lists = np.unique(keys, return_inverse=True)
    order = np.argsort(lists, kind="stable")
    posting = words.owner(starts)[order]
    length = np.bincount(lists, minlength=len(listed))
    start = np.cumsum(length) - length
    per_set = [lists[starts[k]:starts[k + 1]] for k in range(len(sizes))]
    label = np.arange(len(sizes))
    by_group = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.diff(group[by_group])) + 1
    for members in np.split(by_group, cuts):
        waiting = members
        while len(waiting) > 1:
            held = label[waiting]
            names, counts = np.unique(held, return_counts=True)
            if len(names) == 1:
                break
            outside = waiting[held != names[np.argmax(counts)]]
            query = int(outside[0])
            found = _search(query, per_set, length, start, posting, sizes, threshold)
            joined = np.unique(label[found])
            label[members[np.isin(label[members], joined)]] = joined.min(initial=label[query])
            waiting = waiting[waiting != query]
    return label


def similar_documents(docs: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """Classes of documents that are linked by similar texts: doc_id, n_shingles, component_id.

    Text is lower-cased (A-Z) and split at ASCII white space. component_id is
    the least doc_id reachable through links, the document itself included.
    Documents without words have an empty set and are linked with nothing;
    rows without a doc_id keep an empty component_id. Repeated rows are kept.
    """
    labelled = _text_classes(docs, threshold, shingle)
    least = labelled.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return labelled.join(least, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))


def surplus_documents(docs: DataFrame, threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """All documents but one of each class of similar texts: doc_id, text_hash (xxhash64 of the text).

    The one left out here has the least doc_id, and among texts that share it
    the least hash. Rows without a doc_id are never listed.
    """
    labelled = _text_classes(docs, threshold, shingle).where("class is not null and doc_id is not null")
    row = F.struct("doc_id", "text_hash")
    least = labelled.groupBy("class").agg(F.min(row).alias("least"))
    return labelled.join(least, "class").where(row != F.col("least")).select("doc_id", "text_hash")


def _text_classes(docs: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """The class of each row's text: doc_id, text_hash, n_shingles, class (NULL without words)."""
    def profile(batches):
        total = np.zeros(1 << _COUNTER_BITS, np.int32)
        for batch in words.small_batches(batches, "text"):
            keys, starts, ids = shingle_sets(batch.column("text"), shingle)
            np.add.at(total, _counter(keys), 1)
            size = np.diff(starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(size), pa.array(ids, mask=size == 0),
                 pa.nulls(len(size), pa.int32()), pa.nulls(len(size), pa.binary())], names)
        ranges = total.reshape(-1, _RANGE)
        for place in np.flatnonzero(ranges.any(axis=1)):
            none = pa.nulls(1, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, none, pa.array([place], pa.int32()),
                 pa.array([pa.compress(ranges[place].tobytes(), "zstd", asbytes=True)], pa.binary())], names)

    names = ["doc_id", "text_hash", "n_shingles", "node", "place", "counts"]
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = stored(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(profile, _PROFILE_SCHEMA), "shingle-profiles")
    profiles = counted.where("place is null").select("doc_id", "text_hash", "n_shingles", "node")
    rows, total = profiles.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    widespread = widespread_counters(counted.where("place is not null").select("place", "counts"), rows, total)
    buckets = max(1, math.ceil(2 * total * (1 - threshold) / _PAIRS_PER_BUCKET))

    def dealt(keys: np.ndarray) -> np.ndarray:
        return (words.mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)

    def post(batches):
        for batch in words.small_batches(batches, "text"):
            keys, starts, ids = shingle_sets(batch.column("text"), shingle)
            at, sets, late = posted_shingles(keys, starts, widespread, threshold)
            once = np.zeros(len(ids), bool)
            once[np.unique(ids, return_index=True)[1]] = True
            at, sets, late = at[once[sets]], sets[once[sets]], late[once[sets]]
            # Nobody counts the holders of widespread shingles; these go with their set, to buckets below zero.
            keys, ids = keys[at].view(np.int64), ids[sets]
            yield _rows(np.where(late, -1 - dealt(ids), dealt(keys)), shingle=keys, node=ids, size=np.diff(starts)[sets].astype(np.int32))

    def share(table: pa.Table) -> pa.Table:
        posted = _flat(table, "shingle", "node", "size")
        if table.column("bucket")[0].as_py() < 0:
            posted.append(np.full(len(posted[0]), np.iinfo(np.int32).max, np.int32))
        else:
            posted = shared_postings(*posted, threshold)
        return pa.Table.from_batches([_rows(dealt(posted[1]), **dict(zip(("shingle", "node", "size", "holders"), posted)))])

    def choose(table: pa.Table) -> pa.Table:
        keys, ids, size, holders = _flat(table, "shingle", "node", "size", "holders")
        new = np.unique(words.mix(ids.view(np.uint64)) ^ keys.view(np.uint64), return_index=True)[1]
        at = new[rarest_shared(keys[new], ids[new], size[new], holders[new], threshold)]
        step = np.log(size[at]) / -math.log(min(threshold, 0.99)) * _SIZE_STEPS
        return pa.Table.from_batches(_dealt(keys[at], step.astype(np.int16), ids[at], buckets), pair_schema)

    def match(table: pa.Table) -> pa.Table:
        first, size, node = _flat(table, "shingle", "size", "node")
        a, b = _matched(first, size, node) if table.column("bucket")[0].as_py() >= 0 else (first, node)
        return pa.table({"a": a, "b": b})

    pair_schema = pa.schema([("bucket", pa.int32()), *((c, pa.list_(t)) for c, t in (
        ("shingle", pa.int64()), ("size", pa.int16()), ("node", pa.int64())))])
    candidates = (texts.mapInArrow(post, _POSTED_SCHEMA).groupBy("bucket").applyInArrow(share, _SHARED_SCHEMA)
                  .groupBy("bucket").applyInArrow(choose, _PAIR_SCHEMA)
                  .groupBy("bucket").applyInArrow(match, "a bigint, b bigint"))
    groups = connected_components(candidates)
    links = _links(texts, profiles, groups, threshold, shingle)
    classes = connected_components(links)
    return profiles.join(classes, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("root", "node").alias("class"))


def _links(texts: DataFrame, profiles: DataFrame, groups: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """Links (a, b) that connect the close sets of each candidate group."""
    members = stored(profiles.join(groups, "node").groupBy("node", "root").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")), "shingle-groups")
    size = members.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    works = max(1, math.ceil((members.agg(F.sum("n_shingles")).first()[0] or 0) / _SHINGLES_PER_BLOCK * 4))
    blocks = F.ceil(F.col("total") / _SHINGLES_PER_BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    # Small groups share a task; a group of several blocks gets a task for each pair of blocks.
    tile = F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))))
    dealt = (members.join(size, "root").withColumn("tile", tile)
             .withColumn("work", F.when(F.col("total") <= _SHINGLES_PER_BLOCK, F.pmod(F.xxhash64("root"), F.lit(works)))
                         .otherwise(F.xxhash64("root", "tile.low", "tile.high")))
             .select("doc_id", "root", "work"))

    def search(table: pa.Table) -> pa.Table:
        keys, starts, ids = shingle_sets(table.column("text").combine_chunks(), shingle)
        label = close_sets(keys, starts, table.column("root").to_numpy(), threshold)
        linked = ids != ids[label]
        return pa.table({"a": ids[linked], "b": ids[label][linked]})

    # Most documents are in no group. A table of at most _PLACES hashes of the members' ids, small
    # enough to broadcast, keeps nearly all of their texts out of the shuffle.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES)).alias("place")
    likely = F.broadcast(dealt.select(place).distinct())
    wanted = texts.select("*", place).join(likely, "place", "left_semi").drop("place")
    return (wanted.join(dealt, "doc_id").groupBy("work").applyInArrow(search, "a bigint, b bigint"))
