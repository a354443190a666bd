"""Exact distinct counts per cell across micro-batches, without per-key streaming state.

Each micro-batch reduces its rows to distinct (cell, item) pairs, which Spark
combines map-side, so a key holding a large share of the rows never lands
whole in one task. The pairs are compared with the pairs of earlier batches
(read only for the dates the batch touches), the new ones are stored under
the batch id, and the batch's count increase per cell is written beside them.
A replayed batch reads only earlier batch ids and rewrites its own folders,
so the counts are exact whatever fails and restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlens.sources.sinks import committed_children
from spinlens.streaming.changelog import BATCH_COL, batch_path, read_changelog


def _matches(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def distinct_count_sink(spark: SparkSession, root: str, cell: Sequence[str], item: str,
                        date_col: str = "date"):
    """A foreachBatch function maintaining exact distinct counts of item per cell under root."""
    pairs_root, deltas_root = f"{root.rstrip('/')}/pairs", f"{root.rstrip('/')}/deltas"
    cols = [*cell, item]

    def write(batch: DataFrame, batch_id: int) -> None:
        pairs = batch.select(*cols).distinct()
        # The dates one batch touches are bounded by the extract's date span.
        dates = [r[0] for r in pairs.select(date_col).distinct().collect()]
        if not dates:
            return
        earlier = [n for n in committed_children(spark, pairs_root, f"{BATCH_COL}=")
                   if int(n.split("=")[1]) < batch_id]
        new = pairs
        if earlier:
            seen = (spark.read.schema(pairs.schema).option("basePath", pairs_root)
                    .parquet(*[f"{pairs_root}/{n}" for n in earlier])
                    .where(F.col(date_col).isin(dates)).select(*cols))
            new = pairs.join(seen, _matches(pairs, seen, cols), "left_anti")
        path = batch_path(pairs_root, batch_id)
        (new.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(date_col).parquet(path))
        stored = spark.read.schema(pairs.schema).parquet(path)
        (stored.groupBy(*cell).agg(F.count(F.lit(1)).alias("added"))
         .write.mode("overwrite").parquet(batch_path(deltas_root, batch_id)))

    return write


def distinct_counts(spark: SparkSession, root: str, cell_schema: T.StructType, name: str, until: int | None = None) -> DataFrame:
    """Distinct count per cell: the sum of every batch's increase, up to the batch `until` if given."""
    schema = T.StructType([*cell_schema.fields, T.StructField("added", T.LongType())])
    deltas = read_changelog(spark, f"{root.rstrip('/')}/deltas", schema)
    if until is not None:
        deltas = deltas.where(F.col(BATCH_COL) <= until)
    return deltas.groupBy(*cell_schema.names).agg(F.sum("added").cast("bigint").alias(name))
