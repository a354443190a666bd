"""Mixing of sources to target weights along a time-varying curriculum.

Each source gets a share of all training words by its weight, up to a number of
repeats of its own. Over the training run its weight follows a schedule. The
integral of the schedule is the source's cumulative demand for words; the time
at which that demand reaches a document is the document's training position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spinlens.llm.columns import set_aside
from spinlens.llm.store import stored

_WORD = r"[^\x20\x09-\x0D]+"
_SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(_WORD)), F.lit(0)).cast("bigint")


def source_targets(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Words to take from each source: rank, source, source_size, target, weight.

    Sources in code-point order, NULL last, weigh `weights` in turn and share
    the size of the whole corpus. A source stops at most_repeats times its own
    size, and the rest is shared by weight among the others. Sources are taken
    in order of how soon they reach that limit: one is full if the share it
    would get with all fuller ones set aside exceeds the limit.
    """
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("rank", F.row_number().over(by_name))
    turn = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("rank") - 1) % len(weights))
    sources = sources.withColumn("weight", turn).withColumn("limit", F.col("source_size") * F.lit(float(most_repeats)))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    total = F.sum("source_size").over(soonest.rowsBetween(*everything))
    fuller = F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    shares = sources.withColumn("share", (total - fuller) / waiting).withColumn("full", F.col("limit") <= F.col("share") * F.col("weight"))
    # The first source that isn't full sees exactly the full ones set aside, so its share is everybody's.
    common = F.max(F.when(~F.col("full"), F.struct(-F.col("limit") / F.col("weight"), -F.col("rank"), F.col("share").alias("share")))).over(
        soonest.rowsBetween(*everything))["share"]
    return shares.select("rank", "source", "source_size", "weight",
                         F.when(F.col("full"), F.col("limit")).otherwise(common * F.col("weight")).alias("target"))


def _position(demand: Column, slope: Column) -> Column:
    """The time from 0 to 1 at which a source with weight 1 + slope * (2t - 1) has been asked for a share of its words.

    The integral of the weight is slope * t^2 + (1 - slope) * t, solved for t.
    """
    return 2 * demand / ((1 - slope) + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * demand))


def schedule(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: int = 3, steepness: float = 0.5) -> DataFrame:
    """Add size, source_size, target, taken and positions to docs (columns of these names are replaced).

    Documents are taken in an order given by a hash of their row. A source's
    demand takes whole passes over it and then a part of one more; the last
    document of that part may be taken in part, so the words taken meet the
    target. `positions` has the training time, from 0 to 1, of each copy.
    Sources of less than average weight fade out and the others grow over time,
    by `steepness`. Documents without words take none and have no position.
    """
    docs = docs.drop("source_size", "target", "taken", "positions").withColumn("size", word_count(F.col("text")) if "text" in docs.columns else F.col("size"))
    key = F.xxhash64("doc_id", "source", "size")
    part = F.pmod(key, F.lit(_SLICES)).cast("int")
    tally = docs.select("source", "size", part.alias("slice")).groupBy("source", "slice").agg(F.sum("size").alias("size"))
    tally = stored(tally, "source-sizes")
    targets = source_targets(tally, weights, most_repeats)
    before = F.sum("size").over(Window.partitionBy("source").orderBy("slice")) - F.col("size")
    places = (tally.select(F.col("source").alias("of"), F.col("slice").alias("at"), before.alias("words_before"))
              .join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source"))
    own = Window.partitionBy("source", "at").orderBy(key, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.join(places, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("at")))
    start = F.col("words_before") + F.coalesce(F.sum("size").over(own), F.lit(0))
    demand = F.round("target").cast("bigint")
    passes = F.floor(demand / F.greatest("source_size", F.lit(1)))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), demand - passes * F.col("source_size") - F.col("start")))
    average = sum(weights) / len(weights)
    slope = F.lit(steepness) * (F.col("weight") - average) / max(weights)
    copies = F.ceil(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    positions = F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda k: _position(
        (F.col("start") + k * F.col("source_size")) / demand, slope))).otherwise(F.array().cast("array<double>"))
    return (placed.withColumn("start", start).withColumn("taken", passes * F.col("size") + extra)
            .withColumn("positions", positions)
            .drop("of", "at", "words_before", "rank", "weight", "start"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every copy of every document, range-sorted by training position, with the columns of docs.

    No text is cut: where the schedule takes a part of a copy, the mix has the
    whole copy if that part is half of it or more, and else leaves it out. So
    each source comes as near to its target as its last document allows.
    Columns other than doc_id, source and text are carried along, whatever their names.
    """
    packed, unpacked = set_aside(docs, "doc_id", "source", "text")
    copies = schedule(packed, **options).select("*", F.posexplode("positions").alias("copy", "position"))
    left = F.col("taken") - F.col("copy") * F.col("size")
    return copies.where(2 * left >= F.col("size")).orderBy("position", "doc_id").transform(unpacked)
