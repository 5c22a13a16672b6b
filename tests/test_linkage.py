"""Breweries with a new id are found again, and nobody else is."""

import pytest
from pyspark.sql import functions as F

from brewlayer.operators import linkage
from brewlayer.operators.linkage import reissued_ids

from .conftest import data_dir


@pytest.fixture(scope="module")
def records(spark):
    return spark.read.parquet(data_dir("sf0.01") + "/brewery_records.parquet")


def with_new_ids(records, changed=None):
    """The records with made-up new ids for a twentieth of the last snapshot's old breweries."""
    keys = sorted(r[0] for r in records.select("snapshot_key").distinct().collect())[-2:]
    common = records.where(F.col("snapshot_key") == keys[0]).select("id").distinct().where("id IS NOT NULL").withColumn("known", F.lit(True))
    moved = F.col("known") & (F.col("snapshot_key") == keys[1]) & (F.pmod(F.xxhash64("id"), F.lit(20)) == 3)
    out = records.join(common, "id", "left").withColumn("moved", F.coalesce(moved, F.lit(False)))
    if changed:
        out = out.withColumn(changed, F.when(F.col("moved"), F.concat(F.lit("new "), F.md5("id"))).otherwise(F.col(changed)))
    n = out.where("moved").select("id").distinct().count()
    return out.withColumn("id", F.when(F.col("moved"), F.concat(F.lit("new-"), "id")).otherwise(F.col("id"))).drop("moved", "known"), n, keys[1]


@pytest.mark.parametrize("changed", [None, "name", "phone"])
def test_planted_changes_are_found(spark, records, changed):
    planted, n, last = with_new_ids(records, changed)
    found = reissued_ids(planted).where(F.col("snapshot_key") == last).collect()
    right = sum(r["new_id"] == "new-" + r["old_id"] for r in found)
    assert n > 30 and right >= 0.95 * n and right >= 0.95 * len(found)
    assert all(0.5 < r["probability"] <= 1 for r in found)


def test_nothing_is_found_where_no_id_changed(spark, records):
    assert reissued_ids(records).count() == 0


def test_a_value_that_many_share_needs_another(spark, monkeypatch):
    monkeypatch.setattr(linkage, "MOST_PAIRS", 5)
    # Made-up ids: all share a phone, two pairs share a name as well, one of them the postal code too.
    values = lambda name, post: {f: 1 if f == "phone" else name if f == "name" else post if f == "postal_code" else None for f in linkage.FIELDS}
    schema = "idx int, id string, v struct<" + ", ".join(f"{f}: bigint" for f in linkage.FIELDS) + ">"
    old = spark.createDataFrame([(1, f"o{i}", values(i, i)) for i in range(9)], schema)
    new = spark.createDataFrame([(1, f"n{i}", values(i if i < 2 else i + 100, i if i < 1 else i + 100)) for i in range(9)], schema)
    found = {(r["old_id"], r["new_id"]) for r in linkage.pairs_that_share(old, new).collect()}
    assert found == {("o0", "n0"), ("o1", "n1")}
