"""Silver-layer jobs: choosing the newest raw snapshot, cleaning it, and the single
cleaning steps as stand-alone queries over that snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.snapshot_names import name_time
from ..functions.text import ascii_fold
from ..operators.cleaning import (
    clean_records, conform, drop_columns, flag_absent, merge_columns, normalize_profiles,
    normalize_text, require, to_double,
)
from ..operators.clusters import near_duplicate_ids
from ..operators.dedup import asc_nulls_last, keep_first
from ..operators.joins import join_valid_at
from ..operators.quality import invalid_coordinates as invalid_coordinate_rows
from ..operators.quality import integrity_problems, quarantine, type_spelling_variants as spelling_variants
from ..schemas import BREWERY_TYPES, RAW_FIELDS, REQUIRED_FIELDS, SILVER_PARTITIONS, SILVER_SOURCE_FIELDS
from ..session import work_dir
from ..sources.listing import latest_snapshot, snapshot_listing as rank_snapshots
from ..sources.parquet import read_partitioned, write_partitioned, write_report
from ..sources.tables import read_table
from . import common
from . import sqltext as sql


def latest_snapshot_key(spark: SparkSession, root: str, prefix: str = "breweries_") -> DataFrame:
    """The snapshot to clean: newest modification time among keys with ``prefix``."""
    return latest_snapshot(common.listing(spark, root), prefix)


def snapshot_listing(spark: SparkSession, root: str, prefix: str = "breweries_") -> DataFrame:
    """All snapshot objects with their recency rank (1 = most recently modified)."""
    return rank_snapshots(common.listing(spark, root), prefix)


def snapshot_name_time(spark: SparkSession, root: str) -> DataFrame:
    """Time written in each key next to the modification time; a large lag marks a re-upload."""
    l = common.listing(spark, root)
    t = name_time("key")
    micros = F.unix_micros(F.col("last_modified")) - F.unix_micros(t)
    # Whole seconds, truncated toward zero.
    lag = F.when(t.isNotNull(), (micros / F.lit(1_000_000)).cast("long"))
    return l.select("key", t.alias("name_time"), lag.cast("bigint").alias("lag_seconds"))


def snapshot_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Listed snapshots that are empty or have no records, and records of unlisted keys."""
    return integrity_problems(common.listing(spark, root), common.records(spark, root))


def silver_clean(spark: SparkSession, root: str) -> DataFrame:
    """The silver table of the newest snapshot, written partitioned and read back."""
    return common.latest_silver(spark, root)


def silver_clean_empty_input(spark: SparkSession, root: str) -> DataFrame:
    """Silver from a snapshot without records (the listed size-0 one, else any key
    without rows): an empty table that replaces the filled one."""
    l = common.listing(spark, root)
    recs = common.records(spark, root)
    keys = l.where(F.col("key").startswith("breweries_")).join(
        recs.select(F.col("snapshot_key").alias("key")).distinct(), "key", "left_anti")
    row = keys.orderBy(F.col("size_bytes").asc(), F.col("last_modified").desc(), F.col("key").desc()).limit(1).collect()
    key = row[0]["key"] if row else "breweries_0000-00-00_00-00-00.json"
    path = work_dir(spark, "silver")
    common.publish_silver(common.snapshot_raw(spark, root)[1], path)
    return common.publish_silver(common.snapshot_raw(spark, root, key=key)[1], path)


def silver_freshness(spark: SparkSession, root: str) -> DataFrame:
    """One row that compares the snapshot behind the published silver table with the newest one.

    The published table is that of the successful rebuild that finished last.  It is stale
    if the newest snapshot was modified after the one it was built from, or if none was.
    Raises FileNotFoundError when no snapshot is listed.
    """
    runs = read_table(spark, root, "silver_runs").where("status = 'succeeded' AND finished_at IS NOT NULL")
    published = (runs.orderBy(F.desc("finished_at"), F.desc("attempt_id")).limit(1)
                 .select(F.lit(1).alias("one"), F.col("snapshot_key").alias("published_key"),
                         F.col("snapshot_modified_at").alias("published_modified_at")))
    newest = latest_snapshot(common.listing(spark, root)).select(
        F.lit(1).alias("one"), F.col("key").alias("newest_key"), F.col("last_modified").alias("newest_modified_at"))
    age = F.expr("(unix_micros(newest_modified_at) - unix_micros(published_modified_at)) DIV 1000000")
    newer = F.coalesce(F.col("newest_modified_at") > F.col("published_modified_at"), F.lit(True))
    return newest.join(published, "one", "left").select("published_key", "published_modified_at", "newest_key", "newest_modified_at",
                                                        age.alias("age_seconds"), newer.alias("is_stale"))


SILVER_FRESHNESS_SQL = """
WITH n AS (SELECT key AS newest_key, last_modified AS newest_modified_at FROM snapshot_files
  WHERE starts_with(key, 'breweries_') ORDER BY last_modified DESC, key DESC LIMIT 1),
p AS (SELECT snapshot_key AS published_key, snapshot_modified_at AS published_modified_at FROM silver_runs
  WHERE status = 'succeeded' AND finished_at IS NOT NULL ORDER BY finished_at DESC, attempt_id DESC LIMIT 1)
SELECT published_key, published_modified_at, newest_key, newest_modified_at,
  CAST(trunc((epoch_us(newest_modified_at) - epoch_us(published_modified_at)) / 1000000) AS BIGINT) AS age_seconds,
  coalesce(newest_modified_at > published_modified_at, true) AS is_stale
FROM n LEFT JOIN p ON true
"""


def silver_live_during_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch run, the silver table that was live when it started, and how many replaced it meanwhile.

    A rebuild that succeeded replaces the table when it finishes; of those finishing at once,
    the one with the greatest id counts.  Rebuilds are few: they are numbered in one task.
    """
    rebuilds = read_table(spark, root, "silver_runs").where("status = 'succeeded' AND finished_at IS NOT NULL")
    order = Window.orderBy("finished_at", "attempt_id")
    published = rebuilds.select("attempt_id", "snapshot_key", F.col("finished_at").alias("published_at"),
                                F.lead("finished_at").over(order).alias("replaced_at"), F.row_number().over(order).alias("number"))
    runs = common.page_log(spark, root).groupBy("run_id").agg(F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"))
    at_start = join_valid_at(runs, "started_at", published, "published_at", "replaced_at").withColumnRenamed("number", "first").drop("replaced_at")
    at_end = join_valid_at(at_start, "ended_at", published.select(F.col("published_at").alias("since"), "replaced_at", "number"), "since", "replaced_at")
    n_replaced = F.coalesce("number", F.lit(0)) - F.coalesce("first", F.lit(0))
    return at_end.select("run_id", "started_at", "ended_at", "attempt_id", "snapshot_key", "published_at", n_replaced.cast("bigint").alias("n_replaced"))


SILVER_LIVE_DURING_FETCH_SQL = """
WITH runs AS (SELECT run_id, min(requested_at) AS started_at, max(requested_at) AS ended_at FROM api_pages GROUP BY 1),
p AS (SELECT attempt_id, snapshot_key, finished_at AS published_at FROM silver_runs WHERE status = 'succeeded' AND finished_at IS NOT NULL)
SELECT run_id, started_at, ended_at, live.attempt_id, live.snapshot_key, live.published_at,
  (SELECT count(*) FROM p WHERE published_at > started_at AND published_at <= ended_at) AS n_replaced
FROM runs LEFT JOIN LATERAL (SELECT * FROM p WHERE published_at <= started_at ORDER BY published_at DESC, attempt_id DESC LIMIT 1) live ON true
"""


def silver_rebuild_times(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures and durations of silver rebuilds by the UTC month in which they started."""
    took = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1_000_000
    runs = read_table(spark, root, "silver_runs").select(
        F.trunc(F.to_date(F.to_utc_timestamp("started_at", F.current_timezone())), "month").alias("month"), "status",
        F.when((F.col("status") == "succeeded") & (took >= 0), took).alias("seconds"))
    months = runs.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_attempts"), F.count_if(F.col("status") == "succeeded").alias("n_succeeded"),
        F.count_if(F.col("status") == "failed").alias("n_failed"), F.median("seconds").alias("median_seconds"),
        F.percentile("seconds", 0.95).alias("p95_seconds"), F.max("seconds").alias("max_seconds"))
    ended = F.col("n_succeeded") + F.col("n_failed")
    return months.select("month", "n_attempts", "n_succeeded", "n_failed", (F.col("n_attempts") - ended).alias("n_unfinished"),
                         F.when(ended > 0, F.col("n_failed") / ended).alias("failed_share"), "median_seconds", "p95_seconds", "max_seconds")


SILVER_REBUILD_TIMES_SQL = """
WITH r AS (SELECT *, CASE WHEN status = 'succeeded' AND finished_at >= started_at
  THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1000000 END AS seconds FROM silver_runs)
SELECT CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS n_attempts, count(*) FILTER (WHERE status = 'succeeded') AS n_succeeded,
  count(*) FILTER (WHERE status = 'failed') AS n_failed, count(*) FILTER (WHERE status NOT IN ('succeeded', 'failed')) AS n_unfinished,
  count(*) FILTER (WHERE status = 'failed') / NULLIF(count(*) FILTER (WHERE status IN ('succeeded', 'failed')), 0) AS failed_share,
  quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds, max(seconds) AS max_seconds
FROM r GROUP BY 1
"""


def dedup_by_id(spark: SparkSession, root: str) -> DataFrame:
    """One whole raw copy per id of the newest snapshot (null ids: one row).

    Any copy would do; the first in field order is kept so reruns agree.
    """
    _, raw = common.snapshot_raw(spark, root)
    return keep_first(raw.select(*RAW_FIELDS), ["id"])


def required_fields_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the newest snapshot carrying all five required fields."""
    _, raw = common.snapshot_raw(spark, root)
    return require(raw.select(*RAW_FIELDS))


def quarantine_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows lacking required fields, with their names; also written beside silver."""
    _, raw = common.snapshot_raw(spark, root)
    rejected = quarantine(raw.select(*RAW_FIELDS))
    path = work_dir(spark, "quarantine")
    write_report(rejected, path)
    return spark.read.parquet(path)


def normalize_text_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The three text profiles applied to every raw row of the newest snapshot."""
    _, raw = common.snapshot_raw(spark, root)
    return normalize_profiles(raw.select("id", "name", "brewery_type", "city", "state", "country"))


def merge_address(spark: SparkSession, root: str) -> DataFrame:
    """id and the merged address of every raw row of the newest snapshot."""
    _, raw = common.snapshot_raw(spark, root)
    return merge_columns(raw.select("id", "address_1", "address_2", "address_3"),
                         ["address_1", "address_2", "address_3"], "address")


def cast_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Raw coordinate text and its parsed double for every row of the newest snapshot."""
    _, raw = common.snapshot_raw(spark, root)
    return raw.select("id", "latitude", "longitude",
                      parse_decimal("latitude").alias("latitude_value"),
                      parse_decimal("longitude").alias("longitude_value"))


def active_flag(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned type and the active flag derived from it, per raw row."""
    _, raw = common.snapshot_raw(spark, root)
    typed = normalize_text(raw.select("id", "brewery_type"), ["brewery_type"], fold=False, lower=True)
    return flag_absent(typed, "brewery_type", "closed", "active_status")


def drop_unused_columns(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the newest snapshot without the address parts and contact columns."""
    key, _ = common.snapshot_raw(spark, root)
    return drop_columns(common.records(spark, root).where(F.col("snapshot_key") == key))


def conform_silver_schema(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows that still carry extra columns in another order and a boolean
    flag, projected onto the declared silver schema."""
    _, raw = common.snapshot_raw(spark, root)
    order = [f for f in SILVER_SOURCE_FIELDS if f != "id"]
    one = keep_first(raw.select(*RAW_FIELDS), ["id"], asc_nulls_last(*order))
    cleaned = normalize_profiles(require(one))
    cleaned = merge_columns(cleaned, ["address_1", "address_2", "address_3"], "address")
    cleaned = to_double(cleaned, ["latitude", "longitude"])
    cleaned = flag_absent(cleaned, "brewery_type", "closed", "active_status")
    return conform(cleaned.select(*reversed(cleaned.columns)))


def invalid_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the newest snapshot whose coordinates are present but unusable."""
    _, raw = common.snapshot_raw(spark, root)
    return invalid_coordinate_rows(raw)


def type_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of brewery_type and the cleaned type each folds into."""
    _, raw = common.snapshot_raw(spark, root)
    return spelling_variants(raw)


def near_duplicate_breweries(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of ids in the newest snapshot that look like one brewery listed twice."""
    _, raw = common.snapshot_raw(spark, root)
    return near_duplicate_ids(raw)


def partitioned_silver_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Silver of the newest snapshot written over the previous snapshot's table, read back."""
    path = work_dir(spark, "silver")
    _, older = common.snapshot_raw(spark, root, rank=2)
    write_partitioned(clean_records(older), path)
    _, newer = common.snapshot_raw(spark, root, rank=1)
    write_partitioned(clean_records(newer), path)
    return read_partitioned(spark, path)


def silver_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (country, state) folder of the silver table."""
    silver = common.latest_silver(spark, root)
    return silver.groupBy(*SILVER_PARTITIONS).agg(F.count(F.lit(1)).alias("n_rows"))


def silver_country_slice(spark: SparkSession, root: str, country: str = "united states") -> DataFrame:
    """One country's silver rows; only that country's folders are read."""
    silver = common.latest_silver(spark, root)
    return silver.where(F.col("country") == F.lit(country))


def ascii_fold_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with Latin diacritics folded to ASCII (other scripts unchanged)."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", ascii_fold("text").alias("text_ascii"))


# Reference SQL (DuckDB) over the same tables, one constant per query above.
LATEST_SNAPSHOT_KEY_SQL = (
    "SELECT key, last_modified FROM snapshot_files WHERE starts_with(key, 'breweries_') "
    "ORDER BY last_modified DESC, key DESC LIMIT 1")

SNAPSHOT_LISTING_SQL = (
    "SELECT key, last_modified, size_bytes, CAST(row_number() OVER (ORDER BY last_modified DESC, key DESC) AS INTEGER) "
    "AS rank FROM snapshot_files WHERE starts_with(key, 'breweries_')")

SNAPSHOT_NAME_TIME_SQL = f"""
SELECT key, name_time, CAST(trunc(epoch_us(last_modified) / 1000000.0 - epoch_us(name_time) / 1000000.0) AS BIGINT) AS lag_seconds
FROM (SELECT key, last_modified, {sql.name_time('key')} AS name_time FROM snapshot_files)
"""

SNAPSHOT_INTEGRITY_SQL = """
WITH listed AS (SELECT key, size_bytes FROM snapshot_files WHERE starts_with(key, 'breweries_')),
counts AS (SELECT snapshot_key AS key, count(*) AS n_rows FROM brewery_records GROUP BY 1)
SELECT l.key, 'empty_object' AS problem, coalesce(c.n_rows, 0) AS n_rows FROM listed l LEFT JOIN counts c USING (key) WHERE l.size_bytes = 0
UNION ALL
SELECT l.key, 'no_records', 0 FROM listed l LEFT JOIN counts c USING (key) WHERE l.size_bytes > 0 AND c.n_rows IS NULL
UNION ALL
SELECT c.key, 'unlisted', c.n_rows FROM counts c WHERE c.key NOT IN (SELECT key FROM listed)
"""

SILVER_CLEAN_SQL = f"SELECT * FROM {sql.silver(sql.snapshot_rows(1), read_back=True)}"

CONFORM_SILVER_SCHEMA_SQL = f"SELECT * FROM {sql.silver(sql.snapshot_rows(1))}"

PARTITIONED_SILVER_ROUNDTRIP_SQL = SILVER_CLEAN_SQL

DEDUP_BY_ID_SQL = f"SELECT {sql.RAW_LIST} FROM {sql.first_copy(sql.snapshot_rows(1))}"

REQUIRED_FIELDS_FILTER_SQL = (
    f"SELECT {sql.RAW_LIST} FROM {sql.snapshot_rows(1)} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FIELDS))

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT * FROM (SELECT {sql.RAW_LIST}, list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in REQUIRED_FIELDS)}], lambda x: x IS NOT NULL) AS missing_fields
FROM {sql.snapshot_rows(1)}) WHERE len(missing_fields) > 0
"""

NORMALIZE_TEXT_PROFILES_SQL = f"""
SELECT id, {sql.name('name')} AS name, {sql.btype('brewery_type')} AS brewery_type, {sql.place('city')} AS city,
  {sql.place('state')} AS state, {sql.place('country')} AS country FROM {sql.snapshot_rows(1)}
"""

MERGE_ADDRESS_SQL = f"SELECT id, concat_ws(', ', address_1, address_2, address_3) AS address FROM {sql.snapshot_rows(1)}"

CAST_COORDINATES_SQL = f"""
SELECT id, latitude, longitude, {sql.decimal('latitude')} AS latitude_value, {sql.decimal('longitude')} AS longitude_value
FROM {sql.snapshot_rows(1)}
"""

ACTIVE_FLAG_SQL = f"""
SELECT id, {sql.btype('brewery_type')} AS brewery_type, NOT contains({sql.btype('brewery_type')}, 'closed') AS active_status
FROM {sql.snapshot_rows(1)}
"""

DROP_UNUSED_COLUMNS_SQL = (
    "SELECT snapshot_key, id, name, brewery_type, city, postal_code, country, longitude, latitude, state, street "
    f"FROM {sql.snapshot_rows(1)}")

INVALID_COORDINATES_SQL = f"""
SELECT id, latitude, longitude, problem FROM (
  SELECT id, latitude, longitude,
    CASE WHEN (latitude IS NOT NULL AND {sql.decimal('latitude')} IS NULL)
           OR (longitude IS NOT NULL AND {sql.decimal('longitude')} IS NULL) THEN 'unparsable'
         WHEN NOT coalesce({sql.decimal('latitude')} BETWEEN -90 AND 90, TRUE)
           OR NOT coalesce({sql.decimal('longitude')} BETWEEN -180 AND 180, TRUE) THEN 'out_of_range' END AS problem
  FROM {sql.snapshot_rows(1)}) WHERE problem IS NOT NULL
"""

TYPE_SPELLING_VARIANTS_SQL = f"""
SELECT brewery_type AS raw_type, {sql.btype('brewery_type')} AS clean_type, count(*) AS n_rows,
  {sql.btype('brewery_type')} IN ({', '.join(sql.q(t) for t in BREWERY_TYPES)}) AS in_domain
FROM {sql.snapshot_rows(1)} WHERE brewery_type IS NOT NULL GROUP BY brewery_type
"""

SILVER_PARTITION_COUNTS_SQL = f"SELECT country, state, count(*) AS n_rows FROM ({SILVER_CLEAN_SQL}) GROUP BY 1, 2"

SILVER_COUNTRY_SLICE_SQL = f"SELECT * FROM ({SILVER_CLEAN_SQL}) WHERE country = 'united states'"

ASCII_FOLD_SQL = f"SELECT doc_id, {sql.fold('text')} AS text_ascii FROM documents"


def ascii_fold_full_transliteration(spark: SparkSession, root: str) -> DataFrame:
    """Names and places of every raw record transliterated to ASCII from any script."""
    from ..functions.transliterate import transliterate
    from ..session import ship_package

    ship_package(spark)
    recs = common.records(spark, root)
    return recs.select("snapshot_key", "id", *[transliterate(c).alias(c) for c in ("name", "city", "state", "country")])
