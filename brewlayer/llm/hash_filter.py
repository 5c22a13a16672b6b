"""A small filter of hashes that tasks ask before they pass rows on.

It never turns away a hash that was put in, but lets some strangers through, so a join
must follow.  It grows with the number of hashes up to a fixed size; beyond that, more
strangers pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..staging import stage

MOST_BITS = 27  # 16 MB
ROOM = 16  # places for each hash, as long as there is room


class HashFilter:
    def __init__(self, rows: DataFrame, hashes: Column):
        """Of the 64-bit integers ``hashes`` in ``rows``, which are read twice; at most 2**MOST_BITS / 64 rows come to the driver."""
        self.bits = min(max((rows.count() * ROOM).bit_length(), 16), MOST_BITS)
        slots = rows.select(F.shiftrightunsigned(hashes, 64 - self.bits).alias("slot")).where("slot is not null")
        words = (slots.groupBy(F.shiftrightunsigned("slot", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow())
        table = np.zeros(1 << (self.bits - 6), dtype=np.int64)
        table[words["word"].to_numpy()] = words["bits"].to_numpy()
        self.words = rows.sparkSession.sparkContext.broadcast(table)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes (unsigned 64-bit) may have been put in."""
        slots = hashes >> np.uint64(64 - self.bits)
        words = self.words.value.view(np.uint64)[(slots >> np.uint64(6)).astype(np.int64)]
        return (words >> (slots & np.uint64(63))) & np.uint64(1) == 1


def leave_out(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` without those whose ``key`` is among ``ids``.

    Only rows that a filter of these ids lets through are joined with them, so most rows,
    with their long texts, stay where they are.
    """
    ids = stage(ids.select(key).distinct(), "left-out-ids")
    known = HashFilter(ids, F.xxhash64(key))

    @F.pandas_udf("boolean")
    def may_be_known(hashes):
        import pandas as pd

        return pd.Series(known.passes(hashes.to_numpy().view(np.uint64)))

    asked = rows.withColumn("__known", may_be_known(F.xxhash64(key)))
    joined = asked.where("__known").join(ids, key, "left_anti")
    return asked.where("NOT __known").unionByName(joined).drop("__known")
