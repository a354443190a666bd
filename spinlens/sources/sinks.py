"""Writing tables, reading them back, and keyed merges of plain Parquet tables.

Plain Parquet has no transactions, so a merge never overwrites the folder it
reads: it writes a new folder and the caller switches to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spinlens.session import work_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None,
                replace: str = "static") -> None:
    """Write df to path, replacing it.

    replace='static' replaces the whole folder; 'dynamic' replaces only the
    partitions df holds. CSV gets a header row; JSON keeps NULL fields.
    """
    writer = df
    if partition_by:
        # Gathers each value's rows into few files, but splits a value too large for one task.
        writer = writer.hint("rebalance", partition_by)
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", replace)
    if partition_by:
        w = w.partitionBy(partition_by)
    if fmt == "csv":
        # Keep leading and trailing spaces: they make distinct codes (such as 'KBX ').
        (w.option("header", True).option("encoding", "UTF-8")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    elif fmt == "json":
        w.option("ignoreNullFields", False).json(path)
    else:
        w.format(fmt).save(path)


def read_back(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema; partition columns keep their declared type."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return (reader.option("header", True).option("encoding", "UTF-8")
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path).select(*schema.names))
    if fmt == "json":
        return reader.json(path).select(*schema.names)
    return reader.format(fmt).load(path).select(*schema.names)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet to a new folder below the checkpoint root and read it from there.

    For rows that several steps of one query need: they are computed once, and
    a lost executor costs a re-read. The folder stays, as the query's result
    reads it when it is used.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like stored(), for jobs that write their results: the folder is deleted at the end of the block."""
    folder = work_dir(df.sparkSession, name)
    try:
        df.write.parquet(f"{folder}/table")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")
    finally:
        path = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def upsert_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-or-replace: rows of new win on a key match; new must be unique on keys.

    Keys compare NULL-safely, so a NULL domain is a key like any other.
    """
    incoming = new.select(*keys)
    return old.join(incoming, _same_key(old, incoming, keys), "left_anti").unionByName(new)


def insert_missing(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-or-ignore: rows of old win; rows of new are added only for new keys."""
    present = old.select(*keys)
    return old.unionByName(new.join(present, _same_key(new, present, keys), "left_anti"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to path finished (its _SUCCESS marker is present)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of sub-folders of root starting with prefix whose writes finished, sorted."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix) and is_committed(spark, f"{root}/{n}"))
