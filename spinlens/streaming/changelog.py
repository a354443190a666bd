"""Idempotent per-batch sinks and the current view of what they hold.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key the batch touched. ``changelog_sink`` writes each batch to its own
folder named by batch id, replacing that folder, so a batch replayed after a
failure rewrites the same folder instead of adding rows twice. The current
table is the latest emission of each key; ``keyed_sink`` merges old batches, so
that reading it doesn't take longer with every batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spinlens.sources.sinks import committed_children

BATCH_COL = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id:012d}"


def changelog_sink(root: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A foreachBatch function writing each micro-batch to its own folder under root."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare else batch
        out.write.mode("overwrite").parquet(batch_path(root, batch_id))
    return write


def read_changelog(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All emitted rows with the batch id that emitted them; none before the first batch was written."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    if not committed_children(spark, root, f"{BATCH_COL}="):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", root).parquet(root)


def _numbered(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    return {int(n.split("=")[1]): f"{root}/{n}" for n in committed_children(spark, root, f"{prefix}=")}


def latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], until: int | None = None) -> DataFrame:
    """The rows of every key's most recent emission, up to the batch `until` if given (NULL key parts compare equal).

    Starts from the newest base that keyed_sink wrote and reads only the batches after it.
    """
    full = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    bases = {n: path for n, path in _numbered(spark, f"{root}-base", BATCH_COL).items() if until is None or n < until}
    start = max(bases, default=-1)
    batches = [path for n, path in _numbered(spark, root, BATCH_COL).items() if n > start and (until is None or n <= until)]
    rows = spark.createDataFrame([], full)
    if bases:
        rows = spark.read.schema(full).option("basePath", f"{root}-base").parquet(bases[start])
    if batches:
        newer = spark.read.schema(full).option("basePath", root).parquet(*batches)
        rows = rows.unionByName(newer) if bases else newer
    last = F.max(BATCH_COL).over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where(F.col(BATCH_COL) == F.col("_last")).select(*schema.names)


def keyed_sink(root: str, schema: T.StructType, keys: Sequence[str], every: int = 32):
    """A changelog_sink of complete sets of rows per key that merges what it holds every so many batches.

    The merged base lies beside the changelog, so latest() reads at most
    `every` batches however long the stream has run.
    """
    write = changelog_sink(root)

    def step(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        if (batch_id + 1) % every == 0:
            latest(batch.sparkSession, root, schema, keys, batch_id).write.mode("overwrite").parquet(batch_path(f"{root}-base", batch_id))
    return step


def run_available(queries) -> None:
    """Wait for queries started with an available-now trigger; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
