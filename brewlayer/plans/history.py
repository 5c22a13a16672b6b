"""Jobs over all raw snapshots: backfill, trends, lifetimes, changes and history."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.aggregates import count_by
from ..operators.cleaning import clean_records, flag_is_true
from ..operators.dedup import asc_nulls_last, keep_first
from ..operators.history import (
    bounded_broadcast, brewery_moves, build_history, clean_per_snapshot, cohort_survival, distinct_ids_by_period, group_jumps, lifetimes, merge_into_history,
    openings_and_closures, snapshot_diff, summarise_ids, timed_snapshots, type_transitions,
)
from ..operators.linkage import reissued_ids
from ..operators.quality import duplicate_ids, null_profile
from ..schemas import RAW_FIELDS, SILVER_COLUMNS, SILVER_PARTITIONS, SILVER_SCHEMA, silver_with_key
from ..session import work_dir
from ..sources.listing import is_committed, snapshot_listing
from ..sources.parquet import read_partitioned, write_partitioned, write_partitions
from . import common
from . import sqltext as sql


def listed_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw records whose snapshot is listed in the bucket listing."""
    keys = common.listing(spark, root).select(F.col("key").alias("snapshot_key")).distinct()
    return common.records(spark, root).join(bounded_broadcast(keys), "snapshot_key", "left_semi")


def silver_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every listed snapshot cleaned on its own into one history table partitioned by snapshot."""
    history = clean_per_snapshot(listed_records(spark, root))
    path = work_dir(spark, "silver_history")
    write_partitioned(history, path, ["snapshot_key"])
    return read_partitioned(spark, path, silver_with_key(), ["snapshot_key"])


def active_counts_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Active, inactive and total breweries per snapshot."""
    history = clean_per_snapshot(listed_records(spark, root))
    active = flag_is_true(history, "active_status")
    return history.groupBy("snapshot_key").agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(active, 1)).alias("n_active"),
        F.count(F.when(F.col("active_status") == "false", 1)).alias("n_inactive"))


def type_country_trend(spark: SparkSession, root: str) -> DataFrame:
    """The type-and-country report for every snapshot."""
    history = clean_per_snapshot(listed_records(spark, root))
    country = F.when(F.col("country") != "", F.col("country")).alias("country")
    return count_by(history.select("snapshot_key", "brewery_type", country),
                    ["snapshot_key", "brewery_type", "country"], alias="count")


def brewery_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    """First and last appearance of each id and the number of snapshots holding it."""
    return lifetimes(common.records(spark, root))


def openings_and_closures_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: ids new, delisted and newly closed compared with the previous one."""
    return openings_and_closures(common.records(spark, root))


def snapshot_diff_latest(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed and changed breweries between the two most recently modified snapshots."""
    _, newest = common.snapshot_raw(spark, root, rank=1)
    _, previous = common.snapshot_raw(spark, root, rank=2)
    return snapshot_diff(clean_records(newest), clean_records(previous))


def update_history(records: DataFrame, path: str) -> DataFrame:
    """The type-2 history stored below ``path``, brought up to the newest snapshot in ``records``.

    Each merge leaves a whole table in ``<path>/<snapshot key>``; the newest one whose job
    finished is the history so far.  Only later snapshots are cleaned and merged into it,
    one after the other; with no history yet, all are built in one pass.  A rerun changes
    nothing, and a merge that was stopped is done again.  A snapshot that turns up late,
    with a time before the last merge, needs a new ``path``.
    """
    spark = records.sparkSession
    snaps = timed_snapshots(records).orderBy("idx").select("key", F.unix_micros("t").alias("micros")).collect()
    if not snaps:
        return build_history(records)
    tables = [f"{path.rstrip('/')}/{snap['key']}" for snap in snaps]
    merged = next((i for i in reversed(range(len(snaps))) if is_committed(spark, tables[i])), None)
    if merged is None:
        merged = len(snaps) - 1
        build_history(records).write.mode("overwrite").parquet(tables[merged])
    for i in range(merged + 1, len(snaps)):
        newest = clean_records(records.where(F.col("snapshot_key") == snaps[i]["key"]).drop("snapshot_key"))
        taken = F.timestamp_micros(F.lit(snaps[i]["micros"]))
        merge_into_history(spark.read.parquet(tables[i - 1]), newest, taken).write.mode("overwrite").parquet(tables[i])
    return spark.read.parquet(tables[-1])


def brewery_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of every brewery: stored up to the previous snapshot, then the newest
    one merged in (closing changed versions, opening new ones)."""
    recs, path = common.records(spark, root), work_dir(spark, "history")
    newest = timed_snapshots(recs).orderBy(F.col("idx").desc()).limit(1).select("key").collect()
    if newest:
        update_history(recs.where(F.col("snapshot_key") != newest[0]["key"]), path)
    return update_history(recs, path)


def brewery_moves_between_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Breweries whose city, state or country changed from one snapshot to the next."""
    return brewery_moves(common.records(spark, root))


def brewery_type_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How many breweries changed type between consecutive snapshots, by old and new type."""
    return type_transitions(common.records(spark, root))


def brewery_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of the breweries first listed in the same snapshot that is still active in each later one."""
    return cohort_survival(common.records(spark, root))


def row_count_jumps(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots in which the breweries of a country and state suddenly became fewer or more."""
    silver = clean_per_snapshot(listed_records(spark, root))
    named = silver.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in SILVER_PARTITIONS})
    return group_jumps(count_by(named, ["snapshot_key", *SILVER_PARTITIONS], alias="n_rows"), list(SILVER_PARTITIONS))


def distinct_breweries_by_period(spark: SparkSession, root: str) -> DataFrame:
    """How many different breweries were listed in any period, from one stored summary per snapshot."""
    path = work_dir(spark, "listed_ids")
    write_partitioned(summarise_ids(common.records(spark, root)), path, ["snapshot_key"])
    return distinct_ids_by_period(spark.read.schema("ids binary, snapshot_key string").parquet(path))


def reissued_brewery_ids(spark: SparkSession, root: str) -> DataFrame:
    """Breweries that stayed in the directory from one snapshot to the next but got a new id."""
    return reissued_ids(common.records(spark, root))


def duplicate_ids_in_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed more than once in a snapshot, and how many distinct versions they have."""
    return duplicate_ids(common.records(spark, root))


def null_profile_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Null and blank counts of every raw field in every snapshot."""
    return null_profile(common.records(spark, root))


def dedup_by_id_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Latest known raw version of every id across all listed snapshots."""
    ranks = snapshot_listing(common.listing(spark, root), prefix="").select(
        F.col("key").alias("snapshot_key"), "rank")
    recs = common.records(spark, root).join(bounded_broadcast(ranks), "snapshot_key")
    order = [F.col("rank")] + asc_nulls_last(*RAW_FIELDS)
    best = keep_first(recs.select("id", "rank", "snapshot_key", *[f for f in RAW_FIELDS if f != "id"]), ["id"], order)
    return best.select("snapshot_key", *RAW_FIELDS)


def upsert_silver(silver_path: str, new_rows: DataFrame) -> dict:
    """Merge new silver rows into the partitioned silver table at ``silver_path`` by id.

    New ids are inserted, changed rows replaced and ids absent from ``new_rows``
    deleted.  Only the (country, state) folders holding a change are rewritten
    (dynamic overwrite); a folder left without rows is overwritten with an empty
    file.  The merge is computed from the table as it is, so a rerun after an
    interruption, or a second run, converges on the same table.
    """
    spark = new_rows.sparkSession
    # An empty partition value is stored as the default folder and reads back as null.
    new_rows = new_rows.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in SILVER_PARTITIONS})
    new_rows = common.stage(new_rows, "new_silver_rows")
    current = read_partitioned(spark, silver_path)
    changed_ids = snapshot_diff(new_rows, current).select("id")
    old_parts = current.join(changed_ids, "id", "left_semi").select(*SILVER_PARTITIONS)
    new_parts = new_rows.join(changed_ids, "id", "left_semi").select(*SILVER_PARTITIONS)
    touched = common.stage(old_parts.unionByName(new_parts).distinct(), "touched_partitions")
    same_part = [new_rows[c].eqNullSafe(touched[c]) for c in SILVER_PARTITIONS]
    merged = common.stage(new_rows.join(touched, same_part, "left_semi").select(*SILVER_COLUMNS), "merged_rows")
    write_partitions(merged, silver_path, SILVER_PARTITIONS)
    # Folders whose rows all went away: found through the files that hold them.
    files = spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(
        *SILVER_PARTITIONS, F.col("_metadata.file_path").alias("file_path"))
    still = merged.select(*SILVER_PARTITIONS).distinct()
    emptied_files = files.join(touched, [files[c].eqNullSafe(touched[c]) for c in SILVER_PARTITIONS], "left_semi") \
        .join(still, [files[c].eqNullSafe(still[c]) for c in SILVER_PARTITIONS], "left_anti")
    # File paths are URL-encoded; the folder's own name isn't.
    folders = sorted({unquote(r["file_path"]).rsplit("/", 1)[0] for r in emptied_files.select("file_path").distinct().collect()})
    data_schema = T.StructType([f for f in SILVER_SCHEMA.fields if f.name not in SILVER_PARTITIONS])
    for folder in folders:
        spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(folder)
    return {"partitions_rewritten": touched.count(), "partitions_emptied": len(folders)}


def silver_incremental_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Silver of the previous snapshot brought up to the newest one by merging by id."""
    path = work_dir(spark, "silver")
    _, previous = common.snapshot_raw(spark, root, rank=2)
    write_partitioned(clean_records(previous), path)
    _, newest = common.snapshot_raw(spark, root, rank=1)
    upsert_silver(path, clean_records(newest))
    return read_partitioned(spark, path)


# Reference SQL (DuckDB) over the same tables, one constant per query above.
_LISTED = "(SELECT * FROM brewery_records WHERE snapshot_key IN (SELECT key FROM snapshot_files))"
_PER_SNAPSHOT = f"({sql.silver(_LISTED, keys=('snapshot_key', 'id'))})"

SILVER_ALL_SNAPSHOTS_SQL = f"SELECT * FROM {_PER_SNAPSHOT}"

ACTIVE_COUNTS_BY_SNAPSHOT_SQL = f"""
SELECT snapshot_key, count(*) AS n_total, count(*) FILTER (WHERE active_status = 'true') AS n_active,
  count(*) FILTER (WHERE active_status = 'false') AS n_inactive
FROM {_PER_SNAPSHOT} GROUP BY 1
"""

TYPE_COUNTRY_TREND_SQL = (
    f"SELECT snapshot_key, brewery_type, NULLIF(country, '') AS country, count(*) AS count FROM {_PER_SNAPSHOT} GROUP BY 1, 2, 3")

_TIMED = f"""(SELECT key, t, row_number() OVER (ORDER BY t, key) AS idx FROM (
  SELECT key, {sql.name_time('key')} AS t FROM (SELECT DISTINCT snapshot_key AS key FROM brewery_records)) WHERE t IS NOT NULL)"""

BREWERY_LIFETIMES_SQL = f"""
WITH snaps AS {_TIMED}, pairs AS (SELECT DISTINCT snapshot_key AS key, id FROM brewery_records WHERE id IS NOT NULL)
SELECT id, min(t) AS first_seen, max(t) AS last_seen, count(*) AS n_snapshots,
  bool_or(idx = (SELECT max(idx) FROM snaps)) AS present_in_last
FROM pairs JOIN snaps USING (key) GROUP BY id
"""

_TIMED_SILVER = f"""(SELECT s.*, snaps.idx, snaps.t FROM ({sql.silver('brewery_records', keys=('snapshot_key', 'id'))}) s
  JOIN {_TIMED} snaps ON s.snapshot_key = snaps.key)"""

OPENINGS_AND_CLOSURES_BY_SNAPSHOT_SQL = f"""
WITH s AS {_TIMED_SILVER}, snaps AS {_TIMED},
cur AS (SELECT snaps.key AS snapshot_key, snaps.idx FROM snaps)
SELECT c.snapshot_key,
  (SELECT count(*) FROM s WHERE s.idx = c.idx AND NOT EXISTS (SELECT 1 FROM s e WHERE e.id = s.id AND e.idx < c.idx)) AS n_new,
  (SELECT count(*) FROM s p WHERE p.idx = c.idx - 1 AND NOT EXISTS (SELECT 1 FROM s n WHERE n.id = p.id AND n.idx = c.idx)) AS n_gone,
  (SELECT count(*) FROM s p JOIN s n ON p.id = n.id WHERE p.idx = c.idx - 1 AND n.idx = c.idx
     AND p.active_status = 'true' AND n.active_status = 'false') AS n_newly_inactive
FROM cur c
"""

_SILVER_COLS_EQ = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in SILVER_COLUMNS)

SNAPSHOT_DIFF_LATEST_SQL = f"""
WITH a AS ({sql.silver(sql.snapshot_rows(1))}), b AS ({sql.silver(sql.snapshot_rows(2))})
SELECT coalesce(a.id, b.id) AS id,
  CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
  CASE WHEN a.id IS NULL OR b.id IS NULL THEN CAST([] AS VARCHAR[]) ELSE
    list_filter([{', '.join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in SILVER_COLUMNS)}], lambda x: x IS NOT NULL) END AS changed_columns
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL OR NOT ({_SILVER_COLS_EQ})
"""

BREWERY_HISTORY_SCD2_SQL = f"""
WITH s AS {_TIMED_SILVER}, snaps AS {_TIMED},
flagged AS (
  SELECT s.*, CASE WHEN lag(idx) OVER w IS NULL OR lag(idx) OVER w <> idx - 1
    OR NOT ({' AND '.join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in SILVER_COLUMNS)}) THEN 1 ELSE 0 END AS starts
  FROM s WINDOW w AS (PARTITION BY id ORDER BY idx)),
versioned AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS version FROM flagged),
runs AS (SELECT id, version, min(idx) AS first_idx, max(idx) AS last_idx FROM versioned GROUP BY 1, 2)
SELECT {', '.join(f'v.{c}' for c in SILVER_COLUMNS)}, f.t AS valid_from, nx.t AS valid_to, nx.t IS NULL AS is_current
FROM runs r JOIN versioned v ON v.id = r.id AND v.idx = r.first_idx
JOIN snaps f ON f.idx = r.first_idx LEFT JOIN snaps nx ON nx.idx = r.last_idx + 1
"""

SILVER_INCREMENTAL_UPSERT_SQL = f"SELECT * FROM {sql.silver(sql.snapshot_rows(1), read_back=True)}"

BREWERY_SURVIVAL_SQL = f"""
WITH s AS {_TIMED_SILVER}, snaps AS {_TIMED},
cohorts AS (SELECT id, min(idx) AS cohort FROM s GROUP BY id HAVING arg_min(active_status, idx) = 'true')
SELECT f.key AS cohort_key, n.key AS snapshot_key, count(DISTINCT c.id) AS n_cohort, count(s.id) AS n_listed,
  count(*) FILTER (WHERE s.active_status = 'true') AS n_active,
  count(*) FILTER (WHERE s.active_status = 'true') / count(DISTINCT c.id) AS share_active
FROM cohorts c JOIN snaps f ON f.idx = c.cohort JOIN snaps n ON n.idx >= c.cohort
LEFT JOIN s ON s.id = c.id AND s.idx = n.idx GROUP BY 1, 2
"""

DUPLICATE_IDS_IN_SNAPSHOT_SQL = f"""
SELECT snapshot_key, id, sum(c) AS n_copies, count(*) AS n_versions FROM (
  SELECT snapshot_key, {sql.RAW_LIST}, count(*) AS c FROM brewery_records WHERE id IS NOT NULL
  GROUP BY ALL) GROUP BY 1, 2 HAVING sum(c) > 1
"""

_WHITE = "^[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*$"

NULL_PROFILE_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT snapshot_key, '{f}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {f} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {f} IS NOT NULL AND regexp_matches({f}, {sql.q(_WHITE)})) AS n_blank "
    f"FROM brewery_records GROUP BY 1" for f in RAW_FIELDS)

DEDUP_BY_ID_ORDERED_SQL = f"""
SELECT snapshot_key, {sql.RAW_LIST} FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.id ORDER BY k.rank, {', '.join(f'r.{f} ASC NULLS LAST' for f in RAW_FIELDS)}) AS rn
  FROM brewery_records r JOIN (SELECT key, row_number() OVER (ORDER BY last_modified DESC, key DESC) AS rank FROM snapshot_files) k
  ON r.snapshot_key = k.key) WHERE rn = 1
"""

_CONSECUTIVE = f"""(SELECT s.*, lag(idx) OVER w AS prev_idx, lag(city) OVER w AS prev_city, lag(state) OVER w AS prev_state,
  lag(country) OVER w AS prev_country, lag(brewery_type) OVER w AS prev_type
  FROM {_TIMED_SILVER} s WINDOW w AS (PARTITION BY id ORDER BY idx))"""

BREWERY_MOVES_SQL = f"""
SELECT snapshot_key, id, prev_city AS from_city, prev_state AS from_state, prev_country AS from_country,
  city AS to_city, state AS to_state, country AS to_country
FROM {_CONSECUTIVE} WHERE prev_idx = idx - 1
  AND (city IS DISTINCT FROM prev_city OR state IS DISTINCT FROM prev_state OR country IS DISTINCT FROM prev_country)
"""

TYPE_TRANSITIONS_SQL = f"""
SELECT snapshot_key, prev_type AS from_type, brewery_type AS to_type, count(*) AS n_ids
FROM {_CONSECUTIVE} WHERE prev_idx = idx - 1 AND brewery_type IS DISTINCT FROM prev_type GROUP BY 1, 2, 3
"""

ROW_COUNT_JUMPS_SQL = f"""
WITH s AS (SELECT snapshot_key AS key, NULLIF(country, '') AS country, NULLIF(state, '') AS state FROM {_PER_SNAPSHOT}
  WHERE {sql.name_time('snapshot_key')} IS NOT NULL),
snaps AS (SELECT key, row_number() OVER (ORDER BY {sql.name_time('key')}, key) AS idx FROM (SELECT DISTINCT key FROM s)),
grid AS (SELECT g.country, g.state, n.key, n.idx, (SELECT count(*) FROM s WHERE s.key = n.key AND s.country IS NOT DISTINCT FROM g.country
  AND s.state IS NOT DISTINCT FROM g.state) AS n_rows FROM (SELECT DISTINCT country, state FROM s) g, snaps n),
steps AS (SELECT *, lag(n_rows) OVER (PARTITION BY country, state ORDER BY idx) AS n_before FROM grid),
ratios AS (SELECT *, (n_rows + 10) / (n_before + 10) AS ratio FROM steps WHERE n_before IS NOT NULL),
typical AS (SELECT *, median(ratio) OVER (PARTITION BY country, state) AS typical_ratio FROM ratios)
SELECT key AS snapshot_key, country, state, n_before, n_rows, ratio, typical_ratio,
  greatest(ratio, typical_ratio) - 1.2 * least(ratio, typical_ratio) > 1e-9 AS is_jump FROM typical
"""

# Exact counts, which the estimates come close to.
DISTINCT_BREWERIES_BY_PERIOD_SQL = f"""
WITH snaps AS (SELECT key, row_number() OVER (ORDER BY t, key) AS idx FROM (SELECT key, {sql.name_time('key')} AS t
  FROM (SELECT DISTINCT snapshot_key AS key FROM brewery_records WHERE id IS NOT NULL)) WHERE t IS NOT NULL),
ids AS (SELECT DISTINCT idx, id FROM brewery_records JOIN snaps ON key = snapshot_key WHERE id IS NOT NULL)
SELECT a.key AS from_key, b.key AS to_key, (SELECT count(DISTINCT id) FROM ids WHERE idx BETWEEN a.idx AND b.idx) AS n_ids
FROM snaps a JOIN snaps b ON a.idx <= b.idx
"""
