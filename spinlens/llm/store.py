"""Intermediate tables in the cluster's shared folder.

A stored table cuts the lineage: later steps read files that every executor
can reach, so a lost executor costs a re-read and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spinlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet below ``spark.checkpoint.dir`` and read it back."""
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
