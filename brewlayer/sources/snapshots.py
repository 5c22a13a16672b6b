"""Raw snapshots: landing records as timestamped JSON and reading them back.

A snapshot is written once under ``<prefix><UTC yyyy-MM-dd_HH-mm-ss>.json`` as a
folder of JSON Lines files, so later reads split across tasks.  Writing never
replaces an existing name.  The folder becomes visible to ``list_objects`` only
after Spark commits the job.  Single-array JSON files (one top-level array per
file) are read as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.snapshot_names import snapshot_name
from ..schemas import RAW_FIELDS, RAW_SCHEMA, SNAPSHOT_PREFIX
from .listing import is_directory, path_exists


class SnapshotExistsError(FileExistsError):
    """A snapshot with the same name was landed before."""


def write_snapshot(df: DataFrame, root: str, prefix: str = SNAPSHOT_PREFIX,
                   at: dt.datetime | None = None, fields=RAW_FIELDS) -> str:
    """Land ``df``'s records as UTF-8 JSON under a timestamped name; returns the path.

    With a column ``record`` (the JSON text of each record as it was received) that text
    is written as it is.  Otherwise objects are made of ``fields``; nulls are left out,
    which reads back as null.  Fails if the name exists.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    path = f"{root.rstrip('/')}/{snapshot_name(prefix, at)}"
    spark = df.sparkSession
    if path_exists(spark, path):
        raise SnapshotExistsError(f"snapshot {path} exists")
    if "record" in df.columns:
        df.select("record").write.mode("errorifexists").text(path)
        return path
    df.select(*fields).write.mode("errorifexists").option("encoding", "UTF-8").json(path)
    return path


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = RAW_SCHEMA,
                  multi_line: bool | None = None) -> DataFrame:
    """Read a snapshot with every field typed as given (text by default).

    A folder is read as JSON Lines; a single file as one top-level array
    (``multi_line``), where an empty array yields an empty table.  Without a schema,
    fields and types are inferred from all records.  A damaged file fails the read.
    """
    if multi_line is None:
        multi_line = not is_directory(spark, path)
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def records_of(records: DataFrame, key: str, keep_key: bool = False) -> DataFrame:
    """Rows of one snapshot from a table of landed records keyed by snapshot_key."""
    rows = records.where(F.col("snapshot_key") == F.lit(key))
    return rows if keep_key else rows.drop("snapshot_key")


def read_latest_snapshot(spark: SparkSession, root: str, prefix: str = SNAPSHOT_PREFIX,
                         schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """The most recently modified committed snapshot under ``root``.

    Raises FileNotFoundError when no object name starts with ``prefix``.
    """
    from .listing import latest_snapshot_key, list_objects
    key = latest_snapshot_key(list_objects(spark, root), prefix)
    return read_snapshot(spark, f"{root.rstrip('/')}/{key}", schema)


read_json = read_snapshot
