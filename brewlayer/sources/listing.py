"""Object listings and the choice of the snapshot to clean.

A listing is a DataFrame of (key, size_bytes, last_modified, ...) - the layout of
an object-store listing.  ``list_objects`` builds one for a Hadoop-compatible
folder; the functions below work on any listing.  "Latest" means the greatest
modification time (ties: greater key), not the time written in the name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import LISTING_SCHEMA, SNAPSHOT_PREFIX


def _hadoop_fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    _, p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the Spark job that writes the folder ``path`` has finished."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_folders(spark: SparkSession, root: str) -> list[str]:
    """Paths of the folders directly under ``root`` whose Spark job has finished, by name."""
    _, path, fs = _hadoop_fs(spark, root)
    found = [st.getPath().toString() for st in fs.listStatus(path) if st.isDirectory()] if fs.exists(path) else []
    return sorted(p for p in found if is_committed(spark, p))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """One row per object directly under ``root``.

    A folder written by Spark counts as one object once its job committed (it
    holds ``_SUCCESS``); its size is the sum of its data files and its
    modification time that of the commit marker.  Uncommitted folders are left
    out, so a snapshot becomes visible only when complete.
    """
    jvm, path, fs = _hadoop_fs(spark, root)
    rows = []
    if fs.exists(path):
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.startswith("_") or name.startswith("."):
                continue
            if st.isDirectory():
                marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
                if not fs.exists(marker):
                    continue
                size = sum(c.getLen() for c in fs.listStatus(st.getPath())
                           if not c.getPath().getName().startswith(("_", ".")))
                mtime = fs.getFileStatus(marker).getModificationTime()
            else:
                size, mtime = st.getLen(), st.getModificationTime()
            when = dt.datetime.fromtimestamp(mtime / 1000.0, tz=dt.timezone.utc)
            rows.append((name, int(size), when, None, None))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def snapshot_candidates(listing: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Objects whose key starts with ``prefix`` (case-sensitive)."""
    return listing.where(F.col("key").startswith(prefix))


def snapshot_listing(listing: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """key, last_modified, size_bytes and recency rank (1 = newest; ties by key descending).

    A listing holds one row per object, so the ranking window is small.
    """
    w = Window.orderBy(F.col("last_modified").desc(), F.col("key").desc())
    return (snapshot_candidates(listing, prefix)
            .select("key", "last_modified", "size_bytes", F.row_number().over(w).cast("int").alias("rank")))


def snapshot_at_rank(listing: DataFrame, rank: int = 1, prefix: str = SNAPSHOT_PREFIX) -> str | None:
    """Key of the snapshot with the given recency rank, or None."""
    order = [F.col("last_modified").desc(), F.col("key").desc()]
    rows = snapshot_candidates(listing, prefix).orderBy(*order).select("key").limit(rank).collect()
    return rows[rank - 1]["key"] if len(rows) >= rank else None


def latest_snapshot(listing: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """One row (key, last_modified): the newest candidate.  Raises FileNotFoundError if none."""
    order = [F.col("last_modified").desc(), F.col("key").desc()]
    newest = snapshot_candidates(listing, prefix).orderBy(*order).select("key", "last_modified").limit(1)
    if newest.isEmpty():
        raise FileNotFoundError(f"no snapshot with prefix {prefix!r} in the listing")
    return newest


def latest_snapshot_key(listing: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> str:
    """Key of the newest snapshot.  Raises FileNotFoundError if no key matches."""
    key = snapshot_at_rank(listing, 1, prefix)
    if key is None:
        raise FileNotFoundError(f"no snapshot with prefix {prefix!r} in the listing")
    return key


def list_snapshots(spark: SparkSession, root: str, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Committed snapshots under ``root`` with their recency rank."""
    return snapshot_listing(list_objects(spark, root), prefix)
