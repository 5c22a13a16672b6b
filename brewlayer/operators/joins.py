"""Joins against small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table that is broadcast; beyond it the joins shuffle.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A small table for broadcast joins, or ``df`` itself when it is not small.

    Only the number of rows is looked at, and at most ``max_rows + 1`` of them are
    counted; beyond that the joins over it shuffle as usual, with adaptive execution
    splitting hot keys.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


DAY = 86_400_000_000  # microseconds


def join_valid_at(left: DataFrame, at: str, right: DataFrame, since: str, until: str) -> DataFrame:
    """``left`` with the row of ``right`` that was valid at the time ``at``, or nulls.

    A row is valid from ``since`` on and before ``until`` (null: still valid); no two rows are
    valid at once.  Rows meet by the days on which they are valid, never all with all.
    """
    last = left.agg(F.max(F.unix_micros(at))).first()[0] or 0
    day = lambda micros: F.floor(micros / DAY)
    end = F.least(F.coalesce(F.unix_micros(until), F.lit(last)), F.lit(last))
    daily = (right.where((F.unix_micros(since) <= last) & (F.col(until).isNull() | (F.col(since) < F.col(until))))
             .withColumn("__day", F.explode(F.sequence(day(F.unix_micros(since)), day(end)))))
    asked = left.withColumn("__asked", day(F.unix_micros(at)))
    valid = (F.col("__asked") == F.col("__day")) & (F.col(since) <= F.col(at)) & (F.col(until).isNull() | (F.col(at) < F.col(until)))
    return asked.join(daily, valid, "left").drop("__asked", "__day")
