"""Shared steps of the jobs: loading inputs, picking snapshots, publishing silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators.aggregates import observe_count, observed_rows
from ..operators.cleaning import clean_records
from ..session import work_dir
from ..sources.listing import latest_snapshot_key, snapshot_at_rank
from ..sources.parquet import read_partitioned, write_partitioned
from ..sources.snapshots import records_of
from ..sources.tables import read_table
from ..staging import stage

log = logging.getLogger("brewlayer")


def listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "snapshot_files")


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brewery_records")


def page_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_pages")


def snapshot_raw(spark: SparkSession, root: str, rank: int = 1, key: str | None = None):
    """(key, raw rows without snapshot_key) of the snapshot with the given recency rank.

    Rank 1 raises FileNotFoundError when no snapshot is listed; a missing lower
    rank gives an empty frame.
    """
    if key is None:
        key = latest_snapshot_key(listing(spark, root)) if rank == 1 else snapshot_at_rank(listing(spark, root), rank)
    recs = records(spark, root)
    if key is None:
        return None, recs.limit(0).drop("snapshot_key")
    return key, records_of(recs, key)


def publish_silver(raw: DataFrame, path: str) -> DataFrame:
    """Clean raw rows, replace the silver table at ``path`` and read it back.

    Raw and silver row counts are observed during the write and logged.
    """
    raw_obs, raw_counter = observe_count(raw, "raw_rows")
    silver, silver_counter = observe_count(clean_records(raw_obs), "silver_rows")
    write_partitioned(silver, path)
    n_raw = observed_rows(raw_counter, raw)
    n_silver = observed_rows(silver_counter, silver)
    log.info("silver table %s written: %s raw rows, %s silver rows", path, n_raw, n_silver)
    back = read_partitioned(raw.sparkSession, path)
    back.counts = {"raw": n_raw, "silver": n_silver}
    return back


def latest_silver(spark: SparkSession, root: str, rank: int = 1, key: str | None = None) -> DataFrame:
    """Silver table of one snapshot, written to new shared storage and read back."""
    _, raw = snapshot_raw(spark, root, rank, key)
    return publish_silver(raw, work_dir(spark, "silver"))
