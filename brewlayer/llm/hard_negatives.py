"""Hard negatives: for each anchor and each of its positives, the strongest rows of other labels in a band below it.

Rows are put into buckets of similar length.  A row of a bucket can only reach a score if its
angle to the anchor is small enough, which bounds each of its coordinates.  Every bucket holds
its rows sorted by each coordinate; an anchor's largest coordinates, its focus, give ranges in
these lists, and only rows in all of them are scored exactly.  Where the ranges hold most rows
anyway, the whole bucket is scored at once.

Vectors are made of whole numbers, so all scores are exact.  Blocks of anchors meet blocks of
rows; from each meeting only the best few per anchor return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..staging import stage
from .workers import ready_workers

ROWS = 20_000  # of a block
ANCHORS = 2_000  # of a block
FIRST = 500  # rows of a block that every anchor is compared with
FOCUS = 4  # coordinates of an anchor that choose its candidates


class Bucket:
    """Rows of about one length, with their coordinates in order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # ties go to the smaller id
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        lengths = np.sqrt((self.vectors ** 2).sum(axis=1))
        self.longest = lengths.max(initial=0.0)
        directions = self.vectors / np.maximum(lengths, 1e-300)[:, None]
        self.by_coordinate = np.argsort(directions, axis=0)
        self.sorted = np.take_along_axis(directions, self.by_coordinate, axis=0)

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | None:
        """Rows that may score ``least`` or more with the anchor; None if too many to choose from."""
        length = np.sqrt(anchor @ anchor)
        if least <= 0 or not length:
            return None
        cosine = least / (length * max(self.longest, 1e-300)) - 1e-9
        if cosine > 1:
            return np.zeros(0, dtype=np.int64)
        chosen = None
        for axis in np.argsort(-np.abs(anchor))[:FOCUS]:
            # Both angles are known; the row's own with this axis lies between their difference and sum.
            own, most = np.arccos(np.clip(anchor[axis] / length, -1, 1)), np.arccos(cosine)
            low, high = np.cos(min(own + most, np.pi)) - 1e-9, np.cos(max(own - most, 0.0)) + 1e-9
            a, b = np.searchsorted(self.sorted[:, axis], low), np.searchsorted(self.sorted[:, axis], high, side="right")
            if b - a < len(self.ids) // 4:
                inside = np.zeros(len(self.ids), dtype=bool)
                inside[self.by_coordinate[a:b, axis]] = True
                chosen = inside if chosen is None else chosen & inside
        return None if chosen is None else np.flatnonzero(chosen)


def best_in_bucket(bucket: Bucket, anchor_id: int, anchor: np.ndarray, label: int, bands: np.ndarray, same_label: bool, most: int):
    """(band, id, score) of the ``most`` best rows in each band of scores, both of its ends included."""
    def best(rows, low, high):
        """Of some rows, the best in a band, ties in the order of ids, and their scores."""
        scores = bucket.vectors[rows] @ anchor
        fits = ((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != anchor_id)
        for a, b in zip(low, high):
            inside = np.flatnonzero(fits & (scores >= a) & (scores <= b))
            if len(inside) > most:
                limit = np.partition(scores[inside], len(inside) - most)[len(inside) - most]
                inside = inside[scores[inside] >= limit]
            inside = inside[np.argsort(-scores[inside], kind="stable")][:most]
            yield inside if isinstance(rows, slice) else rows[inside], scores[inside]

    # The best of a few rows tell what the others have to reach.
    low, high = bands.T
    least = min(max(a, scores[-1]) if len(scores) == most else a for a, (_, scores) in zip(low, best(slice(FIRST), low, high)))
    rows = bucket.candidates(anchor, least)
    for band, (found, scores) in enumerate(best(slice(None) if rows is None else rows, low, high)):
        yield from ((band, bucket.ids[i], score) for i, score in zip(found, scores))


def whole_vectors(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """vec_id, label and vector of the rows that take part, in whole steps; the vector as text of 64-bit numbers."""
    usable = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    rows = embeddings.where(usable).select(F.col("vec_id").cast("long"), moved.cast("int").alias("label"), vector.alias("vector"))
    return rows.dropDuplicates(["vec_id"])


def in_blocks(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``block``: rows of one size and about one length, ROWS of them or fewer on average."""
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    kind = F.struct(F.size("vector").alias("size"), F.floor(F.log2(squares + 1)).cast("int").alias("length"))
    rows = vectors.withColumn("kind", kind)
    # There are as many kinds as sizes and powers of two.
    parts = rows.groupBy("kind").agg(F.ceil(F.count(F.lit(1)) / ROWS).alias("parts"))
    block = F.concat_ws("-", "kind.size", "kind.length", F.pmod(F.xxhash64("vec_id"), "parts"))
    return rows.join(F.broadcast(parts), "kind").select("vec_id", "label", "vector", F.col("kind.size").alias("size"), block.alias("block"))


def best_rows(rows: DataFrame, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """anchor_id, band, vec_id and score: the ``most`` best rows for each of the anchors' bands.

    ``anchors`` have vec_id, label, vector and ``bands``, an array of (low, high) scores.
    """
    groups = int(np.ceil(anchors.count() / ANCHORS))
    blocks = rows.select("block", "size").distinct()
    asked = (anchors.withColumns({"size": F.size("vector"), "group": F.pmod(F.xxhash64("vec_id"), F.lit(max(groups, 1)))})
             .join(blocks, "size").select("block", "group", F.col("vec_id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("anchor"), "bands"))
    held = rows.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1)).cast("array<bigint>")))

    def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate([c.flatten().to_numpy() for c in vectors.chunks]).reshape(len(vectors), -1)

    def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            bucket = Bucket(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"]))
            vectors, bands = matrix(anchors["anchor"]), anchors["bands"].to_pylist()
            for i, (anchor_id, label) in enumerate(zip(anchors["anchor_id"].to_pylist(), anchors["own_label"].to_pylist())):
                own = np.array([(b["low"], b["high"]) for b in bands[i]])
                found += [(anchor_id, *hit) for hit in best_in_bucket(bucket, anchor_id, vectors[i], label, own, same_label, most)]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int64()),
                         pa.array(np.array(columns[3], dtype=np.int64))], names=["anchor_id", "band", "vec_id", "score"])

    found = (asked.groupBy("block", "group").cogroup(held.select("block", "group", "vec_id", "label", "vector").groupBy("block", "group"))
             .applyInArrow(meet, "anchor_id long, band int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the inner product with the anchor.  An anchor's positives are its best other
    rows of the same label.  For each, the best rows of other labels that score between 50%
    and 95% of it are returned; ties go to the smaller id.  Rows without a label or a complete
    vector take no part, vectors meet only those of their own size, and of rows with one id
    one counts.
    """
    ready_workers(embeddings.sparkSession)
    rows = stage(in_blocks(whole_vectors(embeddings)), "vectors")
    anchors = rows.where(is_anchor).select("vec_id", "label", "vector")
    every = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    found = stage(best_rows(rows, anchors.withColumn("bands", every), True, positives), "positives")

    # 100 * score has to lie between 50 and 95 times the positive's score.
    bands = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))
    bands = bands.withColumn("bands", F.transform("found", lambda p: F.struct(
        F.ceil(p["score"] / 2).cast("double").alias("low"), F.floor(p["score"] * 95 / 100).cast("double").alias("high"))))
    below = best_rows(rows, anchors.join(bands.select("vec_id", "bands"), "vec_id"), False, negatives)
    named = found.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return below.join(named, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
