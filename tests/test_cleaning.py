"""Silver cleaning on the edge-case rows, table round trips and plan shapes."""

import pytest
from pyspark.sql import functions as F

from brewlayer.operators.cleaning import clean_records, conform
from brewlayer.operators.dedup import keep_first
from brewlayer.plans import gold, silver
from brewlayer.plans.gold import top_active_report, type_country_report
from brewlayer.schemas import RAW_FIELDS, SILVER_SCHEMA
from brewlayer.sources.listing import latest_snapshot_key, list_objects, snapshot_listing
from brewlayer.sources.parquet import read_partitioned, write_partitioned

from .conftest import data_dir

# Made-up raw rows covering the cleaning rules; the highest seq wins.
EDGE = [
    (1, "a", " Bräu ", "Micro", "1 Main", None, "Rear", " München ", "Kärnten", "Austria", "46.6"),
    (2, "a", " Bräu ", "Micro", "1 Main", None, "Rear", " München ", "Kärnten", "Austria", "46.6"),
    (3, "b", "Old", " CLOSED ", None, None, None, None, "Kärnten ", "AUSTRIA", "n/a"),
    (4, "c", "Shed", "enclosed", "2 High", "", "Top", "Gießen", "Hessen", "Germany", " 50.5 "),
    (5, "d", "Blank", "micro", "3 Low", None, None, "X", "  ", "Germany", None),
    (6, None, "NoId", "micro", None, None, None, "X", "Hessen", "Germany", None),
    (7, "e", None, "micro", None, None, None, "X", "Hessen", "Germany", None),
    (8, "f", "First", "micro", None, None, None, "X", "Hessen", "Germany", None),
    (9, "f", None, "micro", None, None, None, "X", "Hessen", "Germany", None),
]
EDGE_COLS = ["seq", "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "state",
             "country", "latitude"]


def edge_raw(spark):
    df = spark.createDataFrame(EDGE, ", ".join(f"{c} {'int' if c == 'seq' else 'string'}" for c in EDGE_COLS))
    return df.select("seq", *[F.col(f) if f in df.columns else F.lit(None).cast("string").alias(f) for f in RAW_FIELDS]) \
        .withColumn("postal_code", F.lit("01"))


def test_edge_rows_clean_to_the_expected_silver(spark):
    out = clean_records(edge_raw(spark), order_by=[-F.col("seq")]).orderBy("id").collect()
    got = [(r.id, r.name, r.brewery_type, r.active_status, r.address, r.city, r.state, r.country, r.latitude)
           for r in out]
    assert got == [
        ("a", "Brau", "micro", "true", "1 Main, Rear", "munchen", "karnten", "austria", 46.6),
        ("b", "Old", "closed", "false", "", None, "karnten", "austria", None),
        ("c", "Shed", "enclosed", "false", "2 High, , Top", "giessen", "hessen", "germany", 50.5),
        ("d", "Blank", "micro", "true", "3 Low", "x", "", "germany", None),
    ]
    assert all(r.postal_code == "01" and r.longitude is None for r in out)


def test_partitioned_round_trip_reads_empty_values_as_null(spark, tmp_path):
    silver_rows = clean_records(edge_raw(spark), order_by=[-F.col("seq")])
    path = str(tmp_path / "silver")
    write_partitioned(silver_rows, path)
    back = read_partitioned(spark, path)
    assert back.columns == list(SILVER_SCHEMA.names)
    assert sorted((r[0], r[1], r[2]) for r in type_country_report(back).collect()) == [
        ("closed", "austria", 1), ("enclosed", "germany", 1), ("micro", "austria", 1), ("micro", "germany", 1)]
    assert [tuple(r) for r in top_active_report(back).collect()] == [("karnten", 1), (None, 1)]


def test_partition_values_round_trip_unchanged_and_overwrite_is_static(spark, tmp_path):
    rows = [(str(i), "n", "micro", "true", "", "c", s, "p", "x", None, None) for i, s in enumerate(["01", "1", "a/b c"])]
    first = spark.createDataFrame(rows, SILVER_SCHEMA)
    path = str(tmp_path / "silver")
    write_partitioned(first, path)
    assert sorted(r.state for r in read_partitioned(spark, path).collect()) == ["01", "1", "a/b c"]
    second = spark.createDataFrame([("9", "n", "micro", "true", "", "c", "z", "p", "y", None, None)], SILVER_SCHEMA)
    write_partitioned(second, path)
    assert [(r.id, r.country) for r in read_partitioned(spark, path).collect()] == [("9", "y")]


def test_conform_refuses_a_missing_column(spark):
    df = spark.createDataFrame([("a",)], "id string")
    with pytest.raises(ValueError, match="missing"):
        conform(df)


def test_keep_first_is_independent_of_partitioning(spark):
    raw = spark.read.parquet(data_dir("odd") + "/brewery_records.parquet").select(*RAW_FIELDS)
    a = keep_first(raw, ["id"]).collect()
    b = keep_first(raw.repartition(13, "name"), ["id"]).collect()
    def key(r):
        return repr(tuple(r))

    assert sorted(a, key=key) == sorted(b, key=key)
    ids = [r.id for r in a]
    assert len(ids) == len(set(ids))


def test_latest_snapshot_uses_modification_time_and_ignores_other_keys(spark):
    listing = spark.read.parquet(data_dir("sf0.01") + "/snapshot_files.parquet")
    key = latest_snapshot_key(listing)
    assert key == "breweries_2026-12-21_03-00-07.json"
    ranks = snapshot_listing(listing).collect()
    assert all(r.key.startswith("breweries_") for r in ranks)
    assert sorted(r.rank for r in ranks) == list(range(1, len(ranks) + 1))
    assert [r.key for r in ranks if r.rank == 1] == [key]
    empty = listing.where("key = 'none'")
    with pytest.raises(FileNotFoundError):
        latest_snapshot_key(empty)


def test_listing_of_a_folder_skips_uncommitted_snapshots(spark, tmp_path):
    root = str(tmp_path / "bronze")
    df = spark.createDataFrame([("a",)], "id string")
    df.write.json(root + "/breweries_2027-01-01_00-00-00.json")
    (tmp_path / "bronze" / "breweries_2027-01-02_00-00-00.json").mkdir()
    (tmp_path / "bronze" / "other_2027-01-03.json").write_text("[]")
    keys = {r.key for r in list_objects(spark, root).collect()}
    assert keys == {"breweries_2027-01-01_00-00-00.json", "other_2027-01-03.json"}
    assert latest_snapshot_key(list_objects(spark, root)) == "breweries_2027-01-01_00-00-00.json"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_silver_plan_stays_in_the_jvm_and_pushes_the_snapshot_filter(spark):
    root = data_dir("sf0.01")
    from brewlayer.plans import common
    _, raw = common.snapshot_raw(spark, root)
    plan = _plan(clean_records(raw))
    assert "Python" not in plan and "ExistingRDD" not in plan
    assert "PushedFilters: [IsNotNull(snapshot_key), EqualTo(snapshot_key" in plan
    assert "phone" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_country_slice_reads_only_that_country(spark):
    df = silver.silver_country_slice(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(country" in plan and "united states" in plan


def test_top_k_is_a_bounded_sort(spark):
    counts = spark.range(1000).select((F.col("id") % 37).cast("string").alias("state"), F.lit(1).alias("x")) \
        .groupBy("state").agg(F.count("x").alias("total_breweries"))
    plan = _plan(gold.top_k(counts, "total_breweries", 10, tie_break=["state"]))
    assert "TakeOrderedAndProject" in plan


def test_silver_fails_when_no_snapshot_matches(spark, tmp_path):
    # Made-up tables: a listing without any snapshot key, and no records.
    root = str(tmp_path / "tables")
    listing = spark.createDataFrame([("archive/x.json", 1, None, '"e"', "STANDARD")],
                                    "key string, size_bytes bigint, last_modified timestamp, etag string, storage_class string")
    listing.write.parquet(root + "/snapshot_files.parquet")
    spark.read.parquet(data_dir("sf0.001") + "/brewery_records.parquet").limit(0) \
        .write.parquet(root + "/brewery_records.parquet")
    with pytest.raises(FileNotFoundError):
        silver.silver_clean(spark, root)
