"""Keeping one row per key.

Both forms reduce each key to a single row inside every map task before the
shuffle (a partial aggregate, or a partial per-key limit), so a key holding a
third of all rows costs one row per map task on the wire, never a whole group
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One whole copy per key; null keys form one group.

    Without ``order_by`` the copy is arbitrary; with it, the first copy in that
    order (see ``keep_first``).
    """
    if order_by is not None:
        return keep_first(df, keys, order_by)
    return df.dropDuplicates(list(keys))


def asc_nulls_last(*cols) -> list[Column]:
    """Sort keys for ``keep_first``: each column ascending with nulls after values."""
    out = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        out.extend([c.isNull(), c])
    return out


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first in ``order`` (ascending; strings in byte order).

    ``order`` holds value expressions compared ascending, nulls first; negate a
    number for descending order and use ``asc_nulls_last`` to put nulls last.
    The remaining columns break ties, so the survivor is repeatable.  Without
    ``order`` the row sorting first on all other columns, nulls last, is kept.

    Planned as ``row_number() = 1`` over the key: Spark limits each key to one
    row in every map task before the shuffle, so a key holding a third of all
    rows sends one row per task, never the whole group.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else []
    sort = [o.asc_nulls_first() for o in order] + [o.asc_nulls_first() for o in asc_nulls_last(*payload)]
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*sort)
    ranked = df.withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") == 1).drop("__rn")
