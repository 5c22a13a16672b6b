"""Groups of texts whose sets of word n-grams overlap, by vertical partitioning.

The global order of all n-grams (by hash) is cut into fragments, so every text becomes
a row of small segments.  Two sets that are similar enough differ in fewer n-grams than
there are fragments, so at least one segment is the same in both: equal segments bring
candidates together without looking at frequent n-grams at all.  A text sends only as
many of its segments as this needs, largest first, so short and common ones stay at home.
Most segments occur in one text only.  These are found first, from four bytes of each, and
never sent with their texts.

Overlaps of candidates are then counted part by part of the order, each part on its
own, and summed per pair.  Every text is compared with the first of those it shares a
segment with.  Only where that leaves texts of one segment unlinked, all that may still
link are compared, block by block inside tasks, which give back no more links than texts.
No pair is lost: results equal those of comparing all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.clusters import linked_components
from ..staging import stage
from .hash_filter import HashFilter
from .memo import free_worker, tidy
from .word_hashes import mix, shingles, word_hashes
from .workers import ready_workers

PARTS = 4  # of the order, for counting overlaps
BLOCK_GRAMS = 500_000  # n-grams of texts that are compared with each other in one task


class Fragments:
    """How sets of each size are cut so that similar ones share a segment.

    Level ``j`` joins sets with less than ``bounds[j + 1]`` n-grams; similar sets are at
    most one level apart, and each set takes part in its own level and the next.
    """

    def __init__(self, percent: int):
        self.percent, bounds = percent, [1]
        while bounds[-1] < 1 << 40:
            bounds.append(bounds[-1] * 100 // percent + 1)
        self.bounds = np.array(bounds)

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of the segments that a sorted set sends to find candidates."""
        own = int(np.searchsorted(self.bounds, len(grams), side="right")) - 1
        return np.concatenate([self.at_level(grams, level) for level in (own, own + 1)])

    def at_level(self, grams: np.ndarray, level: int) -> np.ndarray:
        # Similar sets of this level differ in at most so many n-grams.
        differing = 2 * (int(self.bounds[level + 1]) - 1) * (100 - self.percent) // (100 + self.percent)
        sent = differing + 1
        fragments = sent + sent // 4
        cut = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(cut.astype(np.int64), prepend=-1))
        sizes = np.diff(starts, append=len(grams))
        salt = mix(np.arange(fragments, dtype=np.uint64) + np.uint64(level << 40))
        content = mix(np.add.reduceat(mix(grams), starts) ^ salt[cut[starts].astype(np.int64)])
        # At least `fragments - differing` segments are the same in both sets.  Both leave out
        # fewer than that, the least in one common order, so they send one of them.
        found = content[np.lexsort((content, -sizes))[:sent]]
        if len(found) < sent:
            empty = np.delete(salt, cut[starts].astype(np.int64))
            found = np.concatenate([found, np.sort(mix(empty))[: sent - len(found)]])
        return found


def gram_sets(texts: pa.Array, width: int):
    """Yield the sorted set of word n-grams of each text; no words, no n-grams."""
    for _, words, ends in word_hashes(texts):
        grams, gram_ends = shingles(words, ends, width)
        for one in np.split(grams, gram_ends[:-1]):
            yield np.unique(one)


def repeated_segments(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``segment``: the first 42 bits, then zeros, of the signatures that rows of ``docs`` have in common.

    Signatures are dealt out by their first ten bits; only the next 32 travel.
    """
    fragments = Fragments(percent)

    def deal(batches):
        for batch in batches:
            sent = [fragments.signatures(grams) for grams in gram_sets(batch.column(0), width) if len(grams)]
            sent = np.sort(np.concatenate([*sent, np.zeros(0, np.uint64)]))
            dealt, starts = np.unique(sent >> np.uint64(54), return_index=True)
            rest = np.split((sent >> np.uint64(22)).astype(np.uint32), starts[1:]) if len(sent) else []
            yield pa.RecordBatch.from_arrays([pa.array(dealt.astype(np.int32)), pa.array([r.tobytes() for r in rest], pa.binary())],
                                             names=["top", "rest"])

    def common(rows: pa.Table) -> pa.Table:
        rest = np.sort(np.concatenate([np.frombuffer(r, np.uint32) for r in rows["rest"].to_pylist()]))
        again = np.unique(rest[1:][rest[1:] == rest[:-1]]).astype(np.uint64)
        top = np.uint64(rows["top"][0].as_py())
        return pa.table({"segment": ((top << np.uint64(54)) | (again << np.uint64(22))).view(np.int64)})

    return docs.select("text").mapInArrow(tidy(deal), "top int, rest binary").groupBy("top").applyInArrow(common, "segment long")


def set_identity(docs: DataFrame, width: int, percent: int | None = None, wanted: HashFilter | None = None) -> DataFrame:
    """(doc_id, n, a, b) per row: size and 128-bit identity of its n-gram set.

    With ``percent`` also the ``signatures`` for that similarity which pass ``wanted``.
    """
    fields = [("doc_id", pa.int64()), ("n", pa.int64()), ("a", pa.int64()), ("b", pa.int64())]
    fragments = Fragments(percent) if percent else None

    def summarise(batches):
        for batch in batches:
            rows, sent = [], []
            for grams in gram_sets(batch.column(1), width):
                total, twice = grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64)
                rows.append((len(grams), total, twice))
                if fragments:
                    own = fragments.signatures(grams) if len(grams) else np.zeros(0, np.uint64)
                    sent.append(own[wanted.passes(own)].view(np.int64))
            table = np.array(rows, dtype=np.uint64).reshape(-1, 3).view(np.int64)
            columns = [batch.column(0), *(pa.array(table[:, i]) for i in range(3))]
            if fragments:
                ends = np.cumsum([0, *map(len, sent)])
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*sent, np.zeros(0, np.int64)]))))
            yield pa.RecordBatch.from_arrays(columns, names=[f for f, _ in fields] + ["signatures"] * bool(fragments))

    schema = "doc_id long, n long, a long, b long" + ", signatures array<long>" * bool(percent)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tidy(summarise), schema)


def gram_parts(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, part, grams): the n-grams of the documents in ``wanted`` and of a few others, by part of the order.

    A document whose row is stored more than once gives each part as often.
    """
    asked = HashFilter(wanted, F.xxhash64("doc_id"))

    def cut(batches):
        bounds = (np.arange(1, PARTS, dtype=np.uint64) * np.uint64((1 << 64) // PARTS))
        for batch in batches:
            batch = batch.filter(pa.array(asked.passes(batch.column(2).to_numpy().view(np.uint64))))
            ids, parts, blobs = [], [], []
            for doc_id, grams in zip(batch.column(0).to_pylist(), gram_sets(batch.column(1), width)):
                for part, own in enumerate(np.split(grams, np.searchsorted(grams, bounds))):
                    if len(own):
                        ids.append(doc_id), parts.append(part), blobs.append(own.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(blobs, pa.binary())],
                                             names=["doc_id", "part", "grams"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("hash", F.xxhash64("doc_id"))
    return rows.mapInArrow(tidy(cut), "doc_id long, part int, grams binary")


def similar(shared: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return shared * 100 >= (n_a + n_b - shared) * percent


@F.pandas_udf(T.LongType())
def overlap(left, right):
    """How many n-grams two sets share."""
    import pandas as pd

    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in zip(left, right)], dtype="int64")


@F.pandas_udf(T.BinaryType())
def profile(grams):
    """How many n-grams of a part lie in each 64th of it, 255 for that or more."""
    import pandas as pd

    cells = (np.frombuffer(x, np.uint64) >> np.uint64(56) & np.uint64(63) for x in grams)
    return pd.Series([np.minimum(np.bincount(c.astype(np.int64), minlength=64), 255).astype(np.uint8).tobytes() for c in cells], dtype=object)


@F.pandas_udf(T.LongType())
def most_shared(left, right):
    """How many n-grams two sets with these profiles can share at most."""
    import pandas as pd

    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(-1, 64) for x in (left, right))
    least = np.minimum(a, b)
    return pd.Series(np.where((least == 255).any(axis=1), 1 << 40, least.sum(axis=1, dtype=np.int64)))


def similar_pairs(pairs: DataFrame, parts: DataFrame, percent: int, count=overlap) -> DataFrame:
    """Those of ``pairs`` (a, n_a, b, n_b) whose overlap, by ``count`` and summed over all parts, is large enough."""
    left = parts.select(F.col("doc_id").alias("a"), "part", F.col("grams").alias("left"))
    right = parts.select(F.col("doc_id").alias("b"), "part", F.col("grams").alias("right"))
    # Both joins deal the parts out by the same keys, so they are shuffled once.
    by_part = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    partial = by_part.join(left, ["a", "part"]).join(right, ["b", "part"]).withColumn("shared", count("left", "right"))
    once = partial.groupBy("a", "b", "n_a", "n_b", "part").agg(F.max("shared").alias("shared"))  # rows may be stored twice
    summed = once.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
    return summed.where(similar(F.col("shared"), F.col("n_a"), F.col("n_b"), percent)).select("a", "n_a", "b", "n_b")


def links_between(ids, sizes, labels, first, grams: list[np.ndarray], percent: int):
    """Links from the texts marked in ``first`` to any that join different labels; no more than texts.

    Texts come in the order of their sizes.  One at a time is counted against all those
    of a size that could link, in a single pass over their n-grams.
    """
    group = {label: label for label in labels}

    def top(x):
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    places = np.unique(np.concatenate(grams), return_inverse=True)[1]
    starts = np.cumsum([0, *map(len, grams)])
    here, found = np.zeros(places.max() + 1, dtype=np.int32), []
    low = np.searchsorted(sizes * 100, sizes * percent, side="left")
    high = np.searchsorted(sizes * percent, sizes * 100, side="right")
    for i in np.flatnonzero(first):
        own, others = places[starts[i] : starts[i + 1]], slice(low[i], high[i])
        here[own] = 1
        shared = np.add.reduceat(here[places[starts[low[i]] : starts[high[i]]]], starts[others] - starts[low[i]])
        here[own] = 0
        near = shared * 100 >= (sizes[others] + sizes[i] - shared) * percent
        for j in low[i] + np.flatnonzero(near):
            a, b = top(labels[i]), top(labels[j])
            if a != b:
                group[max(a, b)] = min(a, b)
                found.append((ids[i], ids[j]))
    return found


def links_in_blocks(members: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """(a, b) links that join different labels within each ``cluster`` of ``members``.

    ``members`` has doc_id, n, label and cluster.  Blocks hold a bounded number of
    n-grams of texts of about one size; every pair of blocks with sizes that could link is
    one group of work.
    """
    before = Window.partitionBy("cluster").orderBy("n", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = members.withColumn("block", F.floor(F.sum("n").over(before) / BLOCK_GRAMS))
    blocks = placed.groupBy("cluster", F.col("block").alias("other")).agg(F.min("n").alias("low"), F.max("n").alias("high"))
    may_link = (F.col("high") * 100 >= F.col("n") * percent) & (F.col("low") * percent <= F.col("n") * 100)
    placed = (placed.join(blocks, "cluster").where(may_link)
              .select("doc_id", "n", "label", "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                      (F.col("block") > F.col("other")).cast("int").alias("side")))

    def compare(frame):
        import pandas as pd

        free_worker()
        texts = frame.drop_duplicates(["doc_id", "part"]).groupby(["n", "doc_id"], sort=True)
        first = texts.first().reset_index()
        grams = [np.concatenate([np.frombuffer(x, np.uint64) for x in own]) for _, own in texts["grams"]]
        found = links_between(first["doc_id"].to_list(), first["n"].to_numpy(), first["label"].to_list(), first["side"].to_numpy() == 0, grams, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return placed.join(parts, "doc_id").groupBy("cluster", "i", "j").applyInPandas(compare, "a long, b long")


def similar_text_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs``.

    Texts are sets of distinct runs of ``width`` words, parted by white space, with A-Z
    in lower case; a shorter text is one run.  Two texts link when ``percent`` of the
    n-grams of both are shared.  component_id is the smallest doc_id that links lead to,
    the row's own included.  Null texts and texts without words have no n-grams and link
    with nothing.  Copies form one group, however many there are.
    """
    ready_workers(docs.sparkSession)
    documents = stage(set_identity(docs, width), "gram-sets")
    sets = documents.where("n > 0").groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"))

    # One text of each distinct set sends its segments; texts with an equal segment are candidates.
    wanted = HashFilter(stage(repeated_segments(docs, width, percent), "repeated-segments"), F.col("segment"))
    sent = (set_identity(docs, width, percent, wanted).where(F.size("signatures") > 0).groupBy("n", "a", "b")
            .agg(F.min_by("signatures", "doc_id").alias("signatures"), F.min("doc_id").alias("doc_id"))
            .select("doc_id", "n", F.explode("signatures").alias("signature")))
    first = F.first(F.struct(F.col("doc_id").alias("a"), F.col("n").alias("n_a"))).over(
        Window.partitionBy("signature").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0))
    shared = stage(sent.withColumn("first", first).where("first.a != doc_id")
                   .select("signature", "first.*", F.col("doc_id").alias("b"), F.col("n").alias("n_b")), "shared-segments")
    texts = stage(shared.select(F.col("a").alias("doc_id"), F.col("n_a").alias("n"))
                  .unionByName(shared.select(F.col("b").alias("doc_id"), F.col("n_b").alias("n"))).distinct(), "candidates")
    parts = stage(gram_parts(docs, texts.select("doc_id"), width), "gram-parts")
    pairs = shared.select("a", "n_a", "b", "n_b").distinct().where(similar(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b"), percent))
    # Profiles are much smaller than n-grams and rule most pairs out.
    pairs = stage(similar_pairs(pairs, parts.withColumn("grams", profile("grams")), percent, most_shared), "possible-pairs")
    links = stage(similar_pairs(pairs, parts, percent).select("a", "b"), "similar-pairs")
    labels = linked_components(links, "a", "b", "doc_id")

    # Segments whose texts are not all linked by now may hide more links.
    texts = stage(texts.join(labels, "doc_id", "left").select("doc_id", "n", F.coalesce("component", "doc_id").alias("label")), "labelled")
    ends = (shared.join(texts.select(F.col("doc_id").alias("a"), F.col("label").alias("label_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("label").alias("label_b")), "b"))
    open_segments = ends.groupBy("signature").agg(F.max(F.col("label_a") != F.col("label_b")).alias("open"),
                                                  F.count(F.lit(1)).alias("others")).where("open and others > 1")
    clusters = linked_components(shared.join(open_segments, "signature", "left_semi"), "a", "b", "doc_id")
    members = texts.join(clusters.withColumnRenamed("component", "cluster"), "doc_id")
    more = links_in_blocks(members, parts, percent)

    groups = linked_components(links.unionByName(more), "a", "b", "first").withColumnRenamed("component", "group")
    found = sets.join(groups, "first", "left").select("n", "a", "b", F.coalesce("group", "first").alias("component"))
    return (documents.join(found, ["n", "a", "b"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
