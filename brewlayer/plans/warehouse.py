"""A warehouse of the directory's cleaned history for BI tools, loaded snapshot by snapshot.

Three tables below one path refer to each other:

* ``places``: one row per distinct (country, state, city) as cleaned, null being a value, with
  a ``place_key`` that never changes once given.  Loads only append to it.
* ``breweries``: one row per id with what its newest snapshot says.  Every load leaves a whole
  table in a folder of its own; the last finished one counts.
* ``listings``: one row per snapshot and id, in one folder per snapshot, with the place's key.

Places are written first and listings last, so a listing never refers to a missing row.  A load
that was stopped is simply done again.  One load runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.history import clean_per_snapshot
from ..operators.joins import bounded_broadcast
from ..operators.keys import new_keys, same_values
from ..session import work_dir
from ..sources.listing import committed_folders, path_exists
from ..sources.parquet import read_partitioned, write_partitions
from ..staging import stage
from . import common
from .history import SILVER_ALL_SNAPSHOTS_SQL, listed_records

PLACE = ("country", "state", "city")
PLACES = "place_key bigint, country string, state string, city string"
BREWERIES = "id string, name string, address string, postal_code string, latitude double, longitude double, snapshot_key string"
LISTINGS = "id string, place_key bigint, brewery_type string, is_active boolean, snapshot_key string"


def read_places(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, f"{path}/places"):
        return spark.createDataFrame([], PLACES)
    return spark.read.schema(PLACES).parquet(f"{path}/places")


def read_breweries(spark: SparkSession, path: str) -> DataFrame:
    loads = committed_folders(spark, f"{path}/breweries")
    return spark.read.schema(BREWERIES).parquet(loads[-1]) if loads else spark.createDataFrame([], BREWERIES)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, f"{path}/listings", T.StructType.fromDDL(LISTINGS), ["snapshot_key"])


def load_snapshots(cleaned: DataFrame, listing: DataFrame, path: str) -> None:
    """Bring the warehouse at ``path`` up to date with the cleaned rows of one or more snapshots.

    ``cleaned`` has silver columns and ``snapshot_key``, with one row per snapshot and id;
    ``listing`` says when each snapshot was modified.  Snapshots may come in any order, and
    again: the result is the same but for the values of new place keys.
    """
    spark = cleaned.sparkSession
    cleaned = stage(cleaned, "cleaned-snapshots")
    new_keys(cleaned, read_places(spark, path), PLACE, "place_key").write.mode("append").parquet(f"{path}/places")

    modified = listing.groupBy(F.col("key").alias("snapshot_key")).agg(F.max("last_modified").alias("modified_at"))
    columns = T.StructType.fromDDL(BREWERIES).names
    versions = cleaned.select(*columns).unionByName(read_breweries(spark, path)).join(bounded_broadcast(modified), "snapshot_key", "left")
    newest = versions.groupBy("id").agg(F.max_by(F.struct(*columns[1:]), F.struct("modified_at", "snapshot_key")).alias("newest"))
    loads = committed_folders(spark, f"{path}/breweries")
    number = int(loads[-1].rsplit("-", 1)[1]) + 1 if loads else 1
    newest.select("id", "newest.*").write.mode("overwrite").parquet(f"{path}/breweries/load-{number:06d}")

    places = read_places(spark, path)
    listings = cleaned.join(places, same_values(cleaned, places, PLACE)).select(
        "id", "place_key", "brewery_type", (F.col("active_status") == "true").alias("is_active"), "snapshot_key")
    write_partitions(listings, f"{path}/listings", ["snapshot_key"])


def dated_listings(spark: SparkSession, path: str) -> DataFrame:
    """Every listing in the warehouse with its place, and the brewery's newest name."""
    names = read_breweries(spark, path).select("id", F.col("name").alias("current_name"))
    return (read_listings(spark, path).join(read_places(spark, path), "place_key").join(names, "id")
            .select("snapshot_key", "id", "place_key", *PLACE, "brewery_type", "is_active", "current_name"))


def warehouse_star_load(spark: SparkSession, root: str) -> DataFrame:
    """All dated listings of a warehouse that held every snapshot but the newest, which was then loaded."""
    listing, path = common.listing(spark, root), work_dir(spark, "warehouse")
    records = listed_records(spark, root)
    newest = (records.select("snapshot_key").distinct().join(listing, F.col("snapshot_key") == F.col("key"))
              .orderBy(F.desc("last_modified"), F.desc("key")).limit(1).collect())
    is_newest = F.col("snapshot_key") == (newest[0]["key"] if newest else "")
    load_snapshots(clean_per_snapshot(records.where(~is_newest)), listing, path)
    load_snapshots(clean_per_snapshot(records.where(is_newest)), listing, path)
    return dated_listings(spark, path)


# Reference SQL (DuckDB): the same rows without place_key, whose values are open.
DATED_LISTINGS_SQL = f"""
WITH s AS ({SILVER_ALL_SNAPSHOTS_SQL}), modified AS (SELECT key, max(last_modified) AS t FROM snapshot_files GROUP BY 1)
SELECT snapshot_key, id, country, state, city, brewery_type, active_status = 'true' AS is_active,
  first_value(name) OVER (PARTITION BY id ORDER BY t DESC, key DESC) AS current_name
FROM s JOIN modified ON key = snapshot_key
"""
