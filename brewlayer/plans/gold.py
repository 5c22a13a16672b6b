"""Gold-layer reports over the silver table, and the rankings derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import within
from ..functions.text import PROFILE_PLACE, clean_text
from ..operators.aggregates import count_by, top_k, top_k_per_group, with_subtotals
from ..operators.cleaning import flag_is_true, where_flag
from ..operators.geo import nearest_on_sphere
from ..operators.quality import state_collisions, validate_silver
from ..operators.spelling import likely_misspellings
from ..schemas import BREWERY_TYPES, TYPE_COUNTRY_SCHEMA
from ..session import work_dir
from ..sources.parquet import read_report, write_report
from . import common
from . import sqltext as sql


def type_country_report(silver: DataFrame) -> DataFrame:
    """Silver rows per (brewery_type, country), inactive rows included."""
    return count_by(silver, ["brewery_type", "country"], alias="count")


def active_by_state(silver: DataFrame) -> DataFrame:
    """Non-null ids of active rows per state (state alone, not per country)."""
    return count_by(where_flag(silver, "active_status"), ["state"], of="id", alias="total_breweries")


def top_active_report(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` states with the most active breweries, largest first (ties by state)."""
    return top_k(active_by_state(silver), "total_breweries", k, tie_break=["state"])


def publish_report(report: DataFrame, path: str) -> DataFrame:
    """Replace the report at ``path`` and read it back."""
    write_report(report, path)
    return read_report(report.sparkSession, path)


def gold_type_country_report(spark: SparkSession, root: str) -> DataFrame:
    """Main gold view: silver breweries per brewery type and country."""
    silver = common.latest_silver(spark, root)
    return publish_report(type_country_report(silver), work_dir(spark, "breweries_by_type_country"))


def gold_top_active_states(spark: SparkSession, root: str) -> DataFrame:
    """Extra gold view: the ten states with the most active breweries."""
    silver = common.latest_silver(spark, root)
    report = publish_report(top_active_report(silver), work_dir(spark, "top_states_active"))
    return report.orderBy(F.col("total_breweries").desc(), F.col("state").asc_nulls_last())


def active_count_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Active breweries per state, every state."""
    return active_by_state(common.latest_silver(spark, root))


def top_k_states(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """States ranked by active breweries with ties broken by name; ranks 1..k."""
    counts = active_by_state(common.latest_silver(spark, root))
    return top_k(counts, "total_breweries", k, tie_break=["state"], rank="rank")


def active_filter(spark: SparkSession, root: str) -> DataFrame:
    """Active rows of the silver table."""
    return where_flag(common.latest_silver(spark, root), "active_status")


def count_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Breweries and active breweries per country."""
    silver = common.latest_silver(spark, root)
    active = flag_is_true(silver, "active_status")
    return silver.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_breweries"), F.count(F.when(active, 1)).alias("n_active"))


def top_states_by_country(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` states by active breweries within each country."""
    silver = common.latest_silver(spark, root)
    counts = count_by(where_flag(silver, "active_status"), ["country", "state"], of="id", alias="n_active")
    ranked = top_k_per_group(counts, ["country"], "n_active", k, tie_break=["state"])
    return ranked.select("country", "rank", "state", "n_active")


def top_cities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` (country, state, city) groups with the most active breweries."""
    silver = common.latest_silver(spark, root)
    active = where_flag(silver, "active_status").where(F.col("city").isNotNull())
    counts = count_by(active, ["country", "state", "city"], alias="n_active")
    ranked = top_k(counts, "n_active", k, tie_break=["country", "state", "city"], rank="rank")
    return ranked.select("rank", "country", "state", "city", "n_active")


def coordinate_coverage_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country: rows, rows placeable on a map, and their share."""
    silver = common.latest_silver(spark, root)
    mapped = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
              & within("latitude", -90, 90) & within("longitude", -180, 180))
    agg = silver.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(mapped, 1)).alias("n_mapped"))
    return agg.withColumn("share_mapped", F.col("n_mapped") / F.col("n_rows"))


def counts_with_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """All and active breweries by type, country and state, with every subtotal and the grand total."""
    silver = common.latest_silver(spark, root)
    keys = ["brewery_type", "country", "state"]
    counts = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_breweries"), F.count_if(flag_is_true(silver, "active_status")).alias("n_active"))
    return with_subtotals(counts, keys, ["n_breweries", "n_active"]).withColumnRenamed("brewery_type_is_total", "type_is_total")


def nearest_breweries(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other active breweries of every active brewery on the map."""
    return nearest_on_sphere(where_flag(common.latest_silver(spark, root), "active_status"), k)


def misspelt_places(spark: SparkSession, root: str) -> DataFrame:
    """City and state spellings that are one edit away from a more frequent one of the same place.

    States are compared within a country, cities within a country and state.  Places that
    differ only by a letter are listed too.
    """
    silver = common.latest_silver(spark, root).withColumn("city", F.when(F.col("city") != "", F.col("city")))
    cities = count_by(silver, ["country", "state", "city"], alias="n")
    states = cities.groupBy("country", "state").agg(F.sum("n").alias("n"))
    columns = ["level", "country", "state", "spelling", "suggestion", "n_breweries", "n_suggestion"]
    found = likely_misspellings(cities, ["country", "state"], "city").withColumn("level", F.lit("city"))
    return found.select(*columns).unionByName(
        likely_misspellings(states, ["country"], "state").withColumns({"level": F.lit("state"), "state": F.lit(None).cast("string")}).select(*columns))


def state_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """State names used by more than one country (merged by the state ranking)."""
    return state_collisions(common.latest_silver(spark, root))


def silver_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quality checks on the published silver table."""
    return validate_silver(common.latest_silver(spark, root))


def report_parquet_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The type-and-country report written over an older one (from the previous
    snapshot) and read back."""
    path = work_dir(spark, "breweries_by_type_country")
    older = common.latest_silver(spark, root, rank=2)
    write_report(type_country_report(older), path)
    newer = common.latest_silver(spark, root)
    return publish_report(type_country_report(newer), path).select(
        *[F.col(f.name).cast(f.dataType) for f in TYPE_COUNTRY_SCHEMA.fields])


def approx_latitude_quantiles_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median latitude and longitude per country (a map centre)."""
    silver = common.latest_silver(spark, root)
    located = silver.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_located"),
        F.percentile_approx("latitude", 0.5, 10000).alias("median_latitude"),
        F.percentile_approx("longitude", 0.5, 10000).alias("median_longitude"))


def approx_distinct_ids_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ids ever listed per cleaned state, over all snapshots."""
    recs = common.records(spark, root).where(F.col("id").isNotNull())
    state = clean_text("state", **PROFILE_PLACE).alias("state")
    agg = recs.groupBy(state).agg(F.approx_count_distinct("id", 0.01).alias("approx_ids"),
                                  F.count(F.lit(1)).alias("n"))
    return agg.select("state", F.least(F.col("approx_ids"), F.col("n")).cast("double").alias("approx_ids"))


def approx_top_states(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """States holding at least ``min_share`` of all raw rows over all snapshots.

    The state key space is small, so exact per-state counts (combined map-side)
    are cheaper than a sketch and carry no error.
    """
    recs = common.records(spark, root)
    state = clean_text("state", **PROFILE_PLACE).alias("state")
    counts = recs.groupBy(state).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("total", total).where(F.col("n") >= F.lit(min_share) * F.col("total")) \
        .select("state", F.col("n").cast("double").alias("approx_rows"))


# Reference SQL (DuckDB) over the same tables, one constant per query above.
_SILVER = f"({sql.silver(sql.snapshot_rows(1), read_back=True)})"

GOLD_TYPE_COUNTRY_REPORT_SQL = f"SELECT brewery_type, country, count(*) AS count FROM {_SILVER} GROUP BY 1, 2"

REPORT_PARQUET_ROUNDTRIP_SQL = GOLD_TYPE_COUNTRY_REPORT_SQL

ACTIVE_COUNT_BY_STATE_SQL = (
    f"SELECT state, count(id) AS total_breweries FROM {_SILVER} WHERE active_status = 'true' GROUP BY 1")

GOLD_TOP_ACTIVE_STATES_SQL = (
    f"SELECT * FROM ({ACTIVE_COUNT_BY_STATE_SQL}) ORDER BY total_breweries DESC, state ASC NULLS LAST LIMIT 10")

TOP_K_STATES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY total_breweries DESC, state ASC NULLS LAST) AS INTEGER) AS rank, "
    f"state, total_breweries FROM ({ACTIVE_COUNT_BY_STATE_SQL}) ORDER BY rank LIMIT 10")

ACTIVE_FILTER_SQL = f"SELECT * FROM {_SILVER} WHERE active_status = 'true'"

COUNT_BY_COUNTRY_SQL = (
    f"SELECT country, count(*) AS n_breweries, count(*) FILTER (WHERE active_status = 'true') AS n_active "
    f"FROM {_SILVER} GROUP BY 1")

TOP_STATES_BY_COUNTRY_SQL = f"""
SELECT country, rank, state, n_active FROM (
  SELECT country, state, n_active,
    CAST(row_number() OVER (PARTITION BY country ORDER BY n_active DESC, state ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT country, state, count(id) AS n_active FROM {_SILVER} WHERE active_status = 'true' GROUP BY 1, 2))
WHERE rank <= 10
"""

TOP_CITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_active DESC, country ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS rank,
  country, state, city, n_active
FROM (SELECT country, state, city, count(*) AS n_active FROM {_SILVER}
      WHERE active_status = 'true' AND city IS NOT NULL GROUP BY 1, 2, 3)
ORDER BY rank LIMIT 10
"""

COORDINATE_COVERAGE_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS n_rows,
  count(*) FILTER (WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) AS n_mapped,
  count(*) FILTER (WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180) / count(*) AS share_mapped
FROM {_SILVER} GROUP BY 1
"""

STATE_NAME_COLLISIONS_SQL = f"""
SELECT state, count(DISTINCT country) AS n_countries, list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
  count(*) AS n_rows
FROM {_SILVER} WHERE state IS NOT NULL GROUP BY 1 HAVING count(DISTINCT country) >= 2
"""

SILVER_VALIDATION_SQL = f"""
WITH s AS {_SILVER}, checks AS (
SELECT 'id_unique' AS check_name, coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failing_rows FROM (SELECT id, count(*) AS n FROM s GROUP BY 1)
UNION ALL SELECT 'required_present', count(*) FILTER (WHERE id IS NULL OR name IS NULL OR state IS NULL OR country IS NULL OR brewery_type IS NULL) FROM s
UNION ALL SELECT 'flag_domain', count(*) FILTER (WHERE active_status IS NULL OR active_status NOT IN ('true', 'false')) FROM s
UNION ALL SELECT 'type_domain', count(*) FILTER (WHERE brewery_type IS NULL OR brewery_type NOT IN ({', '.join(sql.q(t) for t in BREWERY_TYPES)})) FROM s
UNION ALL SELECT 'latitude_range', count(*) FILTER (WHERE latitude IS NOT NULL AND NOT latitude BETWEEN -90 AND 90) FROM s
UNION ALL SELECT 'longitude_range', count(*) FILTER (WHERE longitude IS NOT NULL AND NOT longitude BETWEEN -180 AND 180) FROM s
UNION ALL SELECT 'blank_state', count(*) FILTER (WHERE state IS NULL OR state = '') FROM s)
SELECT check_name, failing_rows, failing_rows = 0 AS passed FROM checks
"""

APPROX_TOP_STATES_SQL = f"""
SELECT state, CAST(n AS DOUBLE) AS approx_rows FROM (
  SELECT {sql.place('state')} AS state, count(*) AS n, sum(count(*)) OVER () AS total FROM brewery_records GROUP BY 1)
WHERE n >= 0.01 * total
"""

COUNTS_WITH_SUBTOTALS_SQL = f"""
SELECT brewery_type, country, state, grouping(brewery_type) = 1 AS type_is_total, grouping(country) = 1 AS country_is_total,
  grouping(state) = 1 AS state_is_total, count(*) AS n_breweries, count(*) FILTER (WHERE active_status = 'true') AS n_active
FROM {_SILVER} GROUP BY CUBE (brewery_type, country, state) HAVING count(*) > 0
"""

# Every pair is compared: for small tables only.
NEAREST_BREWERIES_SQL = f"""
WITH b AS (SELECT id, latitude AS lat, longitude AS lon FROM {_SILVER}
  WHERE active_status = 'true' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (SELECT a.id, b.id AS neighbour_id, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(a.lat - b.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) AS distance_km FROM b a JOIN b ON a.id <> b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbour_id) AS INTEGER) AS rank, neighbour_id, distance_km
FROM pairs QUALIFY rank <= 5
"""

MISSPELT_PLACES_SQL = f"""
WITH silver AS (SELECT country, state, NULLIF(city, '') AS city FROM {_SILVER}),
counts AS (SELECT 'city' AS level, country, state, city AS spelling, count(*) AS n FROM silver WHERE city IS NOT NULL GROUP BY ALL
  UNION ALL SELECT 'state', country, NULL, state, count(*) FROM silver WHERE state IS NOT NULL GROUP BY ALL)
SELECT a.level, a.country, a.state, a.spelling, b.spelling AS suggestion, a.n AS n_breweries, b.n AS n_suggestion
FROM counts a JOIN counts b ON a.level = b.level AND a.country IS NOT DISTINCT FROM b.country AND a.state IS NOT DISTINCT FROM b.state
  AND a.n < b.n AND damerau_levenshtein(a.spelling, b.spelling) = 1
QUALIFY row_number() OVER (PARTITION BY a.level, a.country, a.state, a.spelling ORDER BY b.n DESC, b.spelling) = 1
"""
