"""Breweries that stayed in the directory under a new id, by record linkage.

An id that vanished and one that is new in the same snapshot may be one brewery.  How far
each equal or different value speaks for it is learnt from the data: ids that were listed
twice in a row show how often a brewery keeps its values, and the values' shares of a
snapshot how often strangers have them in common.  Values that go together (a place's
address, position and postal code) count once, by the strongest.  A pair's chance is set
against that of every other pair of either id, so an id gets one partner at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import alnum_key
from ..staging import stage
from .history import timed_snapshots
from .joins import bounded_broadcast

# What is compared; values of one group say the same thing twice.
GROUPS = (("name", "website"), ("phone",), ("address", "position", "postal_code"))
FIELDS = tuple(f for group in GROUPS for f in group)
REISSUED = 0.1  # expected share of new ids that are old breweries, before anything is compared
CHANGED = 0.05  # least chance that a brewery with a new id has another value too; most never change otherwise
MOST_PAIRS = 10_000  # of ids that share a value; where more do, they must share another


def compared_values(records: DataFrame) -> DataFrame:
    """snapshot_key, id and a hash of each of FIELDS (null: unknown), one row per snapshot and id."""
    def known(*parts: Column) -> Column:
        return F.when(reduce(lambda a, b: a & b, [p.isNotNull() & (p != "") for p in parts]), F.xxhash64(*parts))

    values = {"name": known(alnum_key("name")), "website": known(F.lower("website_url")), "phone": known(F.col("phone")),
              "address": known(alnum_key("address_1"), alnum_key("city")), "position": known(F.trim("latitude"), F.trim("longitude")),
              "postal_code": known(F.upper("postal_code"), F.lower("country"))}
    rows = records.where(F.col("id").isNotNull()).select("snapshot_key", "id", *[values[f].alias(f) for f in FIELDS])
    # Of copies that differ, one value is taken for each field, if any copy has one.
    return rows.groupBy("snapshot_key", "id").agg(F.struct(*[F.max(f).alias(f) for f in FIELDS]).alias("v"))


def pairs_that_share(old: DataFrame, new: DataFrame) -> DataFrame:
    """(idx, old_id, new_id) of ids with an equal value.

    Where a value is shared by more than MOST_PAIRS pairs, they must share another as well, and
    so on.  Ids that agree in nothing else can't be told from so many others anyway.
    """
    values = F.array(*[F.col("v")[f] for f in FIELDS])
    sides = old.select("idx", "id", values.alias("values"), F.lit(True).alias("is_old")).unionByName(
        new.select("idx", "id", values.alias("values"), F.lit(False).alias("is_old")))
    keyed = sides.withColumns({"key": F.lit(0).cast("bigint"), "last": F.lit(-1)})
    found = []
    while True:
        keyed = keyed.select("*", F.posexplode("values").alias("at", "value")).where("value IS NOT NULL AND at > last")
        keyed = stage(keyed.select("idx", "id", "values", "is_old", F.xxhash64("key", "at", "value").alias("key"), F.col("at").alias("last")), "shared-values")
        sizes = keyed.groupBy("idx", "key").agg((F.count_if("is_old") * F.count_if(~F.col("is_old"))).alias("pairs")).where("pairs > 0")
        few = keyed.join(sizes.where(F.col("pairs") <= MOST_PAIRS), ["idx", "key"], "left_semi")
        found.append(few.where("is_old").select("idx", "key", F.col("id").alias("old_id"))
                     .join(few.where("NOT is_old").select("idx", "key", F.col("id").alias("new_id")), ["idx", "key"]).select("idx", "old_id", "new_id"))
        many = stage(sizes.where(F.col("pairs") > MOST_PAIRS), "frequent-values")
        if many.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct()
        keyed = keyed.join(many, ["idx", "key"], "left_semi")


def reissued_ids(records: DataFrame, prefix: str = "breweries_") -> DataFrame:
    """snapshot_key, old_id, new_id and probability of breweries that got a new id in a snapshot.

    The old id is in the snapshot before but not in this one, the new one in none before.
    Only pairs that are more likely than not are listed.
    """
    snaps = bounded_broadcast(timed_snapshots(records, prefix).select(F.col("key").alias("snapshot_key"), "idx"))
    by_id = Window.partitionBy("id").orderBy("idx")
    rows = stage(compared_values(records).join(snaps, "snapshot_key").select(
        "id", "idx", "v", F.lag("idx").over(by_id).alias("before"), F.lag("v").over(by_id).alias("old_v"), F.lead("idx").over(by_id).alias("after")), "compared")

    # How often a brewery that is listed twice in a row keeps each value.
    kept = rows.where(F.col("before") == F.col("idx") - 1).agg(
        *[F.count_if(F.col("v")[f] == F.col("old_v")[f]).alias(f) for f in FIELDS],
        *[F.count(F.col("v")[f] == F.col("old_v")[f]).alias(f"{f}_known") for f in FIELDS]).first()
    keeps = {f: min((kept[f] + 1) / (kept[f"{f}_known"] + 2), 1 - CHANGED) for f in FIELDS}

    sizes = rows.groupBy("idx").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("after") != F.col("idx") + 1, F.lit(True))).alias("gone"))
    old = rows.where(F.coalesce(F.col("after") != F.col("idx") + 1, F.lit(True))).select((F.col("idx") + 1).alias("idx"), "id", "v")
    new = rows.where((F.col("idx") > 1) & F.col("before").isNull()).select("idx", "id", "v")
    pairs = stage(pairs_that_share(old, new), "possible-pairs")
    pairs = (pairs.join(old.select("idx", F.col("id").alias("old_id"), F.col("v").alias("a")), ["idx", "old_id"])
             .join(new.select("idx", F.col("id").alias("new_id"), F.col("v").alias("b")), ["idx", "new_id"]))

    # How many rows of the snapshot have a value that a pair shares.
    shared = pairs.select("idx", F.explode(F.array(*[F.when(F.col("a")[f] == F.col("b")[f], F.struct(F.lit(f).alias("field"), F.col("b")[f].alias("value")))
                                                    for f in FIELDS])).alias("s")).where("s IS NOT NULL").select("idx", "s.*").distinct()
    held = rows.select("idx", F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col("v")[f].alias("value")) for f in FIELDS])).alias("s"))
    counts = stage(held.select("idx", "s.*").join(shared, ["idx", "field", "value"]).groupBy("idx", "field", "value").agg(F.count(F.lit(1)).alias("rows")), "value-counts")
    for f in FIELDS:
        own = counts.where(F.col("field") == f).select("idx", F.col("value").alias(f"value_{f}"), F.col("rows").alias(f"rows_{f}"))
        pairs = pairs.withColumn(f"value_{f}", F.when(F.col("a")[f] == F.col("b")[f], F.col("b")[f])).join(own, ["idx", f"value_{f}"], "left")

    pairs = pairs.join(sizes.select("idx", "n"), "idx").join(sizes.select((F.col("idx") + 1).alias("idx"), "gone"), "idx")
    odds = REISSUED / F.col("gone")
    for group in GROUPS:
        equal = F.greatest(*[F.when(F.col("a")[f] == F.col("b")[f], keeps[f] * F.col("n") / F.col(f"rows_{f}")) for f in group], F.lit(None))
        differing = F.least(*[F.when(F.col("a")[f] != F.col("b")[f], F.lit(1 - keeps[f])) for f in group], F.lit(None))
        odds = odds * F.coalesce(equal, differing, F.lit(1.0))
    pairs = pairs.select("idx", "old_id", "new_id", odds.alias("odds"))
    share = lambda side: F.col("odds") / (1 + F.sum("odds").over(Window.partitionBy("idx", side)))
    found = pairs.withColumn("probability", F.least(share("old_id"), share("new_id"))).where("probability > 0.5")
    return found.join(snaps, "idx").select("snapshot_key", "old_id", "new_id", "probability")
