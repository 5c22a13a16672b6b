"""Surrogate keys for a dimension table that grows from load to load."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..staging import stage


def same_values(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """All ``columns`` are equal in both frames, null being a value."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_keys(rows: DataFrame, known: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """``key`` and ``columns`` of the distinct values in ``rows`` that ``known`` lacks.

    Keys go on from the greatest known one without gaps.  Each task numbers its own rows,
    and only the number of rows per task is added up in one place.
    """
    found = rows.select(*columns).distinct()
    fresh = found.join(known, same_values(found, known, columns), "left_anti")
    # The low 33 bits of this id count the rows of a task from 0.
    numbered = stage(fresh.withColumns({"__task": F.spark_partition_id(), "__nth": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}), "new-keys")
    sizes = numbered.groupBy("__task").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__task", F.coalesce(before, F.lit(0)).alias("start"))
    last = known.agg(F.max(key)).first()[0] or 0
    return numbered.join(F.broadcast(starts), "__task").select((F.col("start") + F.col("__nth") + 1 + last).cast("bigint").alias(key), *columns)
