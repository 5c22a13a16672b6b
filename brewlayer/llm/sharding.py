"""Even shards of a corpus by sampled splitters, without moving the texts.

Records are ordered by a key and cut into ranges.  The cuts come from a sample in
which a record's chance grows with its size, so every range holds about the same
number of bytes.  Ranges with too many rows (one text repeated all over the corpus)
are subdivided.  Sizes of the ranges are then summed, which gives every record its
exact byte and row position in the whole order, and shards are equal slices of it.
Only native expressions run; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..staging import stage

RANGES_PER_SHARD = 4
SAMPLES_PER_RANGE = 64
ROWS_PER_RANGE = 1_000_000


def text_size(text: Column, overhead: int = 16) -> Column:
    """UTF-8 bytes of a text plus a fixed overhead per record; a null text has no bytes."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(overhead)).cast("long")


def splitters(items: DataFrame, total: int, ranges: int) -> list:
    """Up to ``ranges - 1`` keys that cut ``items`` (key, size) into ranges of about equal size.

    The draw depends on the key alone, so a task that is run again draws the same rows.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    draw = (F.xxhash64("key", F.lit("sample")).cast("double") / 2.0**64) + 0.5
    sample = items.where(draw < F.col("size") * F.lit(wanted / total)).select("key")
    # The sample has about `wanted` rows whatever the input's size, so one task can order it.
    tile = F.ntile(ranges).over(Window.orderBy("key"))
    firsts = sample.select("key", tile.alias("tile")).groupBy("tile").agg(F.min("key").alias("key"))
    return [row["key"] for row in firsts.where("tile > 1").orderBy("key").collect()]


def assign_shards(records: DataFrame, shards: int, key: Column, size: Column,
                  rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``records`` with ``size``, ``shard`` (0 to shards - 1) and ``slot`` (from 0, gapless).

    ``key`` is a struct of sortable fields that tells records apart; records next to
    each other in key order land in the same or in neighbouring shards.  Shards have
    equal sizes up to half of the record at each end.  Columns of ``records`` are kept
    as they are; select only those worth shuffling.  An empty input gives no rows.
    """
    items = stage(records.select(F.struct(*records.columns).alias("record"), key.alias("key"),
                                 size.cast("long").alias("size")), "shard-items")
    total = items.agg(F.sum("size")).first()[0] or 1
    cuts = splitters(items, total, shards * RANGES_PER_SHARD)
    if cuts:
        kind = items.schema["key"].dataType.simpleString()
        bounds = F.array(*[F.struct(*[F.lit(v) for v in cut]).cast(kind) for cut in cuts])
        band = F.size(F.filter(bounds, lambda cut: cut <= F.col("key")))
    else:
        band = F.lit(0)
    items = items.withColumn("band", band)

    counts = items.groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    pieces = counts.select("band", F.ceil(F.col("n") / rows_per_range).cast("int").alias("pieces"))
    items = (items.join(F.broadcast(pieces), "band")  # one row per range: at most shards * RANGES_PER_SHARD
             .withColumn("piece", F.pmod(F.xxhash64("key"), F.col("pieces")).cast("int")))

    # Start of each piece in the whole order; one row per piece of up to `rows_per_range` rows.
    before = Window.orderBy("band", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (items.groupBy("band", "piece").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
              .select("band", "piece", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before")))

    inside = Window.partitionBy("band", "piece").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    placed = (items.withColumn("end", F.sum("size").over(inside)).withColumn("nth", F.count(F.lit(1)).over(inside))
              .join(starts, ["band", "piece"]))
    middle = F.col("bytes_before") + F.col("end") - F.col("size") / 2
    placed = placed.select("record", "size", (F.col("rows_before") + F.col("nth")).alias("row"),
                           F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int").alias("shard"))
    placed = stage(placed, "shard-rows")
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .select("record.*", "size", "shard", (F.col("row") - F.col("first_row")).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every document.

    Equal texts have equal checksums and so lie side by side.  The law is ``bytes``:
    shards hold near equal numbers of bytes.  A null text counts as no bytes.
    """
    checksum = F.crc32(F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8"))
    slim = docs.select("doc_id", text_size(F.col("text")).alias("text_bytes"), checksum.alias("text_crc32"))
    out = assign_shards(slim, shards, F.struct("text_crc32", "doc_id"), F.col("text_bytes"))
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write the documents as Parquet folders ``shard=0`` to ``shard=<shards - 1>``.

    Rows that repeat a doc_id all go to the shard of one of them.
    """
    places = shard_documents(docs, shards).select("doc_id", "shard", "slot").dropDuplicates(["doc_id"])
    (docs.drop("shard", "slot").join(places, "doc_id").repartition("shard", F.floor(F.col("slot") / 100_000))
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
