"""Finds documents that hold passages of benchmark items, word substitutions included.

A passage is a window of consecutive words.  Fixed masks hash some positions of a window
and ignore the others, so a window still hits after words were swapped in ignored places.
The masks are chosen so that every window with the allowed number of substitutions is hit
by at least one.  Hits are then checked word by word.  An item shorter than a window is
one window of its own length, in which no word may be swapped.

All windows of all documents are hashed, but only those that a fixed-size filter of
benchmark hashes lets through leave their task.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hash_filter import HashFilter
from .word_hashes import mix, word_hashes
from .workers import ready_workers


def spaced_masks(window: int, swapped: int) -> list[np.ndarray]:
    """Positions that each mask looks at.

    The window is cut into ``2 * swapped`` stretches (one more if none may be swapped);
    a mask ignores ``swapped`` of them, for every choice, so any so many words are ignored
    together by one mask.
    """
    stretches = np.array_split(np.arange(window), max(2 * swapped, 1))
    return [np.concatenate([s for i, s in enumerate(stretches) if i not in ignored])
            for ignored in combinations(range(len(stretches)), swapped)]


def masked_windows(words: np.ndarray, ends: np.ndarray, window: int, masks: list[np.ndarray]):
    """Starts of all windows that lie inside one text, and their hashes under each mask."""
    counts = np.diff(ends, prepend=0)
    windows = np.maximum(counts - window + 1, 0)
    rows = np.repeat(np.arange(len(ends)), windows)
    starts = np.arange(len(rows)) - (np.cumsum(windows) - windows)[rows] + (ends - counts)[rows]
    factors = mix(np.arange(1, window + 1, dtype=np.uint64)) | np.uint64(1)
    hashes = []
    for number, mask in enumerate(masks):
        total = np.full(len(starts), number, dtype=np.uint64)
        for position in mask:
            total += words[starts + position] * factors[position]
        hashes.append(mix(total))
    return rows, starts, hashes


def window_hits(table: DataFrame, key: str, window: int, masks: list[np.ndarray], shorter: list[int],
                wanted: HashFilter | None = None) -> DataFrame:
    """(key, at, seed, size, words): windows by masked hash, those that ``wanted`` lets through.

    Words are runs of letters and digits of any script, in lower case.  Windows of
    the sizes ``shorter`` are hashed whole, and their ``words`` filled up with zeros.  Without
    ``wanted`` only those that are a whole text count.
    """
    names = [key, "at", "seed", "size", "words"]
    shapes = [(window, masks), *((size, [np.arange(size)]) for size in shorter)]

    def scan(batches):
        for batch in batches:
            ids = batch.column(0)
            for row, words, ends in word_hashes(batch.column(1), letters_only=True):
                offsets = np.concatenate([[0], ends])[:-1]
                for size, own_masks in shapes:
                    rows, starts, hashes = masked_windows(words, ends, size, own_masks)
                    whole = (ends - offsets)[rows] == size
                    for seeds in hashes:
                        if size < window:
                            seeds = mix(seeds + np.uint64(size))
                        kept = np.flatnonzero(wanted.passes(seeds) if wanted else whole | (size == window))
                        if len(kept):
                            passages = np.zeros((len(kept), window), dtype=np.uint64)
                            passages[:, :size] = words[starts[kept][:, None] + np.arange(size)]
                            yield pa.RecordBatch.from_arrays(
                                [ids.take(pa.array(row + rows[kept])), pa.array(starts[kept] - offsets[rows[kept]]), pa.array(seeds[kept].view(np.int64)),
                                 pa.array(np.full(len(kept), size, np.int32)), pa.array([p.tobytes() for p in passages], pa.binary())], names=names)

    # What isn't ASCII counts as letters from here on, so other punctuation and spaces go first.
    plain = F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}\p{N}\x00-\x7F]+", " ")
    return table.select(F.col(key).cast("long"), plain).mapInArrow(scan, f"{key} long, at long, seed long, size int, words binary")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, swapped: int = 2) -> DataFrame:
    """doc_id, item_id, windows, first_word and same_words of documents that hold benchmark text.

    A document is listed if ``window`` words in a row stand in an item with at most
    ``swapped`` of them replaced; once, with the smallest item of its best window.
    ``windows`` counts the places where such a run starts, ``same_words`` is of the best
    one.  An item with fewer words matches where all of it stands unchanged.  Items may
    repeat and be null.
    """
    ready_workers(docs.sparkSession)
    masks = spaced_masks(window, swapped)
    # Equal passages of many items count once, for the smallest item.
    items = (window_hits(benchmark, "item_id", window, masks, list(range(1, window))).groupBy("seed", "size", "words")
             .agg(F.min("item_id").alias("item_id")).withColumnRenamed("words", "item_words"))
    shorter = sorted(r["size"] for r in items.where(F.col("size") < window).select("size").distinct().collect())
    hits = window_hits(docs, "doc_id", window, masks, shorter, HashFilter(items, F.col("seed"))).join(items, ["seed", "size"])

    # Counted by Spark itself: each Python step more would take another worker beside the one that hashes texts.
    word = lambda side, i: F.substring(side, 8 * i + 1, 8)
    same = sum(((word("words", i) == word("item_words", i)) & (word("item_words", i) != F.lit(bytes(8)))).cast("int") for i in range(window))
    least = F.when(F.col("size") < window, F.col("size")).otherwise(window - swapped)
    places = (hits.withColumn("same_words", same).where(F.col("same_words") >= least)
              .groupBy("doc_id", "at").agg(F.max(F.struct("same_words", (-F.col("item_id")).alias("item"))).alias("best")))
    best = F.max(F.struct("best.same_words", "best.item", (-F.col("at")).alias("at")))
    return (places.groupBy("doc_id").agg(best.alias("best"), F.count(F.lit(1)).alias("windows"))
            .select("doc_id", (-F.col("best.item")).alias("item_id"), "windows", (-F.col("best.at")).alias("first_word"),
                    F.col("best.same_words").alias("same_words")))


def leaking_documents(docs: DataFrame, benchmark: DataFrame, window: int = 13, swapped: int = 2, phrase: int = 4, rare: float = 1e-4, few: int = 10) -> DataFrame:
    """doc_id of the documents to leave out of training.

    These hold ``window`` words of an item, or the whole of a shorter one that is no common
    phrase: it has at least ``phrase`` words, and at most a share ``rare`` of all documents, or
    ``few`` of them, hold it.
    """
    found = benchmark_passages(docs, benchmark, window, swapped)
    passages = found.where(F.col("same_words") >= window - swapped).select("doc_id")
    short = found.where(F.col("same_words").between(phrase, window - swapped - 1))
    most = max(few, int(rare * docs.count()))
    rarely = short.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") <= most)
    return passages.unionByName(short.join(rarely, "item_id", "left_semi").select("doc_id")).distinct()
