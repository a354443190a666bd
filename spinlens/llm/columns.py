"""Columns that an operator doesn't use, kept out of its way."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """docs with all columns but the used ones packed into one, and a function that unpacks them in the old order.

    Whatever names the packed columns have, none can clash with those that an
    operator adds on the way. Used columns that docs lacks are left out.
    """
    others = [c for c in docs.columns if c not in used]
    packed = docs.select(*(c for c in docs.columns if c in used), F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(others))).alias("set_aside"))

    def unpacked(result: DataFrame) -> DataFrame:
        return result.select(*(F.col(f"set_aside.c{others.index(c)}").alias(c) if c in others else F.col(c) for c in docs.columns))

    return packed, unpacked
