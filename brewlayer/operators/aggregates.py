"""Grouped counts, rankings and row-count audits.

Counts are partial + final hash aggregates, so skewed groups (one state or
country holding a large share of rows) are combined map-side before the shuffle.
Rankings run over the aggregated groups, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], of: str | None = None, alias: str = "count") -> DataFrame:
    """Rows per group (``of`` set: non-null values of that column); nulls form a group."""
    counted = F.count(F.lit(1)) if of is None else F.count(F.col(of))
    return df.groupBy(*keys).agg(counted.alias(alias))


def with_subtotals(counts: DataFrame, keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """``sums`` for every combination of kept and totalled ``keys``, the grand total included.

    A totalled key is null and its ``<key>_is_total`` true, so a total differs from a group
    of nulls.  Give it one row per group: rows are repeated for every combination.
    """
    cube = counts.cube(*keys).agg(*[F.grouping(k).cast("boolean").alias(f"{k}_is_total") for k in keys], *[F.sum(s).alias(s) for s in sums])
    return cube.select(*keys, *[f"{k}_is_total" for k in keys], *sums)


def _order(by: str, tie_break: Sequence[str]) -> list[Column]:
    return [F.col(by).desc()] + [F.col(c).asc_nulls_last() for c in tie_break]


def top_k(df: DataFrame, by: str, k: int = 10, tie_break: Sequence[str] = (), rank: str | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_break`` ascending
    (byte order, nulls last).  Planned as one bounded sort of ``k`` rows per task."""
    order = _order(by, tie_break)
    top = df.orderBy(*order).limit(k)
    if rank:
        top = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
        top = top.select(rank, *[c for c in df.columns])
    return top


def top_k_per_group(df: DataFrame, group: Sequence[str], by: str, k: int = 10,
                    tie_break: Sequence[str] = (), rank: str = "rank") -> DataFrame:
    """Ranks 1..k within each group, ordered by ``by`` descending then ``tie_break``."""
    w = Window.partitionBy(*group).orderBy(*_order(by, tie_break))
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank) <= k)


def observe_count(df: DataFrame, name: str):
    """Attach a row counter that is filled by the next action over ``df``.

    Returns the observed frame and the ``Observation`` holding ``n_rows``.
    """
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n_rows")), obs


def observed_rows(obs, df: DataFrame) -> int:
    """Rows counted by an observation; if Spark never ran the observed plan (an
    input optimised away as empty), the frame is counted directly."""
    try:
        return int(obs.get.get("n_rows", 0))
    except Exception:
        return df.count()


def audit_frame(spark, counts: dict[str, int]) -> DataFrame:
    """A (stage, n_rows) table of recorded counts, in the given order."""
    rows = [(stage, int(n)) for stage, n in counts.items()]
    return spark.createDataFrame(rows, "stage string, n_rows bigint")


def audit_counts(spark, **stages) -> DataFrame:
    """(stage, n_rows) for named frames or counts; frames are counted here.

    Inside a job prefer ``observe_count``, which counts while the stage writes.
    """
    counts = {k: (v if isinstance(v, int) else v.count()) for k, v in stages.items()}
    return audit_frame(spark, counts)
