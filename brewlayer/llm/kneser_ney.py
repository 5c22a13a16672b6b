"""A word-pair language model of a whole corpus, with interpolated modified Kneser-Ney smoothing.

A text's probability is the product of its words' and of its end's, each given the word
before.  Pairs are counted in Spark.  Their hashes are dealt into buckets, merged there and
stored as sorted arrays in the shared folder, together with what smoothing needs to know of
each word: how often it came, after how many others, and what followed it.  Workers map these
files into memory instead of loading them, so the model may be larger than a worker.

Nothing is cut off: every pair of every text counts, however rare.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from ..staging import stage
from .word_hashes import mix, word_hashes
from .workers import ready_workers

START, END = np.uint64(0x5354415254), np.uint64(0x454E44)  # stand before and after the words of a text
PENDING = 4_000_000  # words whose pairs a task counts before it passes them on


def with_ends(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of texts (words, then the end), the token before each, and where each text's tokens stop."""
    stops = ends + np.arange(len(ends))
    tokens = np.full(len(words) + len(ends), END)
    inner = np.ones(len(tokens), dtype=bool)
    inner[stops] = False
    tokens[inner] = words
    before = np.concatenate([[START], tokens[:-1]])
    before[stops[:-1] + 1] = START
    return tokens, before, stops + 1


def pair_hashes(before: np.ndarray, tokens: np.ndarray, bits: int) -> np.ndarray:
    """Hashes whose first ``bits`` depend on a pair's first word only, all others on both words.

    So all pairs of a first word share a bucket, and it may be followed by any number of
    different words without two pairs being taken for one.
    """
    first = mix(before)
    own = np.uint64(64 - bits)
    return (first >> own << own) | (mix(first + mix(tokens + np.uint64(1))) >> np.uint64(bits))


def summed(hashes: np.ndarray, *columns: np.ndarray) -> tuple:
    """Sorted distinct hashes, the row where each came first, and the columns' sums."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)
    return ordered[starts], order[starts], *(np.add.reduceat(c[order], starts) if len(starts) else c for c in columns)


def dealt(hashes: np.ndarray, bits: int) -> list[slice]:
    """Where each bucket's part of sorted hashes lies."""
    edges = np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    return [slice(a, b) for a, b in zip([0, *edges], [*edges, len(hashes)])]


def local_folder(uri: str) -> tuple[fs.FileSystem, str]:
    if urlparse(uri).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(uri).path
    return fs.FileSystem.from_uri(uri)


def save_arrays(folder: str, **arrays: np.ndarray) -> str:
    """Write arrays to a new file in a shared folder; each attempt of a task has a file of its own."""
    system, path = local_folder(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.arrow"
    table = pa.table({k: pa.LargeListArray.from_arrays([0, len(v)], pa.array(v)) for k, v in arrays.items()})
    with system.open_output_stream(f"{path}/{name}") as out, pa.ipc.new_file(out, table.schema) as writer:
        writer.write_table(table)
    return name


@lru_cache(maxsize=None)
def mapped_arrays(folder: str, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory; a file in a remote store is first copied to this worker."""
    system, path = local_folder(folder)
    path = f"{path}/{name}"
    if not isinstance(system, fs.LocalFileSystem):
        copy = os.path.join(tempfile.mkdtemp(prefix="model-"), name)
        fs.copy_files(path, copy, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
        path = copy
    table = pa.ipc.open_file(pa.memory_map(path)).read_all()
    return {c: table[c].chunk(0).values.to_numpy(zero_copy_only=True) for c in table.column_names}


def discounts(times: np.ndarray) -> np.ndarray:
    """What is taken off counts of 1, 2 and more, from how many things were counted 1, 2, 3 and 4 times.

    Small corpora lack some of these numbers; something is always taken off, so that unseen
    words keep a chance.
    """
    n1, n2, n3, n4 = np.maximum(times, 1e-9)
    share = n1 / (n1 + 2 * n2)
    return np.clip([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], [0.1, 0.2, 0.3], [0.9, 1.9, 2.9])


def times_counted(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


@dataclass(frozen=True)
class PairModel:
    folder: str
    bits: int
    pairs: tuple[str, ...]  # a file for each bucket, '' where it is empty
    words: tuple[str, ...]
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    n_tokens: int
    n_words: int
    n_pairs: int
    kinds: np.ndarray  # words that came after 1, 2 and more others

    def look_up(self, files: tuple[str, ...], key: str, hashes: np.ndarray, columns: list[str]) -> np.ndarray:
        """The columns' values for sorted hashes; 0 where the model has none."""
        found = np.zeros((len(columns), len(hashes)))
        for part, name in zip(dealt(hashes, self.bits), files):
            if name and part.start < part.stop:
                arrays = mapped_arrays(self.folder, name)
                known = arrays[key]
                at = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
                hit = known[at] == hashes[part]
                for row, column in zip(found, columns):
                    row[part] = np.where(hit, arrays[column][at], 0)
        return found

    def of_tokens(self, tokens: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: whether it is known, its log10 share of all tokens, and its log10 probability."""
        distinct, own = np.unique(mix(tokens), return_inverse=True)
        count, after = self.look_up(self.words, "word", distinct, ["count", "after"])
        taken = np.where(after > 0, self.word_discounts[np.clip(after, 1, 3).astype(int) - 1], 0)
        total = max(self.n_pairs, 1)
        rest = self.kinds @ self.word_discounts / total if self.n_pairs else 1.0
        alone = (after - taken) / total + rest / (self.n_words + 1)
        share = np.log10((count + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))

        pairs, of_pair = np.unique(pair_hashes(before, tokens, self.bits), return_inverse=True)
        together, = self.look_up(self.pairs, "pair", pairs, ["count"])
        less = np.where(together > 0, self.pair_discounts[np.clip(together, 1, 3).astype(int) - 1], 0)
        firsts, of_first = np.unique(mix(before), return_inverse=True)
        followed, *kinds = self.look_up(self.pairs, "first", firsts, ["followed", "once", "twice", "more"])
        left, seen = self.pair_discounts @ np.array(kinds), followed > 0
        with np.errstate(divide="ignore", invalid="ignore"):
            left = np.where(seen, left / followed, 1.0)
            given = np.where(seen[of_first], (together - less)[of_pair] / followed[of_first], 0.0)
        return (count > 0)[own], share[own], np.log10(given + left[of_first] * alone[own])


def train_pair_model(docs: DataFrame, bits: int = 8) -> PairModel:
    """Count all texts of ``docs``; null and empty texts consist of their end.

    The corpus is merged in 2 ** ``bits`` buckets, each by one task in memory: take more for
    larger corpora, so that a bucket has some million pairs at most.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    folder = work_dir(spark, "pair-model")
    schema = "bucket int, firsts binary, runs binary, seconds binary, counts binary"

    def count(batches):
        def passed_on():
            before, tokens = (np.concatenate(side) for side in zip(*pending))
            _, at, n = summed(pair_hashes(before, tokens, bits), np.ones(len(tokens), np.uint32))
            # Sorted by its hash, a first word is sent once for all that follow it.
            firsts = mix(before[at])
            order = np.argsort(firsts, kind="stable")
            before, tokens, n = before[at][order], tokens[at][order], n[order]
            rows = []
            for bucket, part in enumerate(dealt(firsts[order], bits)):
                if part.start < part.stop:
                    starts = np.flatnonzero(np.concatenate([[True], before[part][1:] != before[part][:-1]]))
                    runs = np.diff(starts, append=part.stop - part.start).astype(np.uint32)
                    rows.append((bucket, before[part][starts].tobytes(), runs.tobytes(), tokens[part].tobytes(), n[part].astype(np.uint32).tobytes()))
            pending.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)], names=["bucket", "firsts", "runs", "seconds", "counts"])

        pending, size = [], 0
        for batch in batches:
            for _, words, ends in word_hashes(batch.column(0)):
                tokens, before, _ = with_ends(words, ends)
                pending.append((before, tokens))
                size += len(tokens)
                if size >= PENDING:
                    size = 0
                    yield passed_on()
        if pending:
            yield passed_on()

    def joined(table, column, kind):
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[column]])

    def merge_pairs(table: pa.Table) -> pa.Table:
        before = np.repeat(joined(table, "firsts", np.uint64), joined(table, "runs", np.uint32))
        tokens = joined(table, "seconds", np.uint64)
        hashes, at, n = summed(pair_hashes(before, tokens, bits), joined(table, "counts", np.uint32).astype(np.int64))
        before, tokens = before[at], tokens[at]
        firsts, of_first = np.unique(mix(before), return_inverse=True)
        kinds = [np.bincount(of_first, weights=n == 1, minlength=len(firsts)), np.bincount(of_first, weights=n == 2, minlength=len(firsts)),
                 np.bincount(of_first, weights=n > 2, minlength=len(firsts))]
        name = save_arrays(folder, pair=hashes, count=n.astype(np.uint32), first=firsts, followed=np.bincount(of_first, weights=n, minlength=len(firsts)),
                           once=kinds[0].astype(np.uint32), twice=kinds[1].astype(np.uint32), more=kinds[2].astype(np.uint32))
        # Each of the pairs is one more word that its second word came after.
        words, _, after, count = summed(mix(tokens), np.ones(len(tokens), np.int64), n)
        rows = [(None, name, int(hashes[0] >> np.uint64(64 - bits)), times_counted(n).tolist(), None, None, None)]
        rows += [(bucket, None, None, None, words[part].tobytes(), after[part].astype(np.uint32).tobytes(), count[part].tobytes())
                 for bucket, part in enumerate(dealt(words, bits)) if part.start < part.stop]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PART.types)], schema=PART)

    def merge_words(table: pa.Table) -> pa.Table:
        words, _, after, count = summed(joined(table, "words", np.uint64), joined(table, "after", np.uint32).astype(np.int64), joined(table, "counts", np.int64))
        name = save_arrays(folder, word=words, after=after, count=count)
        kinds = [int((after == 1).sum()), int((after == 2).sum()), int((after > 2).sum())]
        return pa.table({"file": [name], "of": pa.array([int(words[0] >> np.uint64(64 - bits))], pa.int32()), "times": [times_counted(after).tolist()],
                         "kinds": [kinds], "sums": [[int(count.sum()), len(words), int(after.sum())]]})

    counted = docs.select("text").mapInArrow(count, schema)
    merged = stage(counted.groupBy("bucket").applyInArrow(
        merge_pairs, "bucket int, file string, of int, times array<bigint>, words binary, after binary, counts binary"), "pair-model-words")
    pairs = merged.where("file IS NOT NULL").select("file", "of", "times").collect()
    words = (merged.where("file IS NULL").groupBy("bucket")
             .applyInArrow(merge_words, "file string, of int, times array<bigint>, kinds array<bigint>, sums array<bigint>").collect())

    def files(rows):
        by_bucket = {r["of"]: r["file"] for r in rows}
        return tuple(by_bucket.get(b, "") for b in range(1 << bits))

    total = lambda rows, column, size: np.array([r[column] for r in rows] or [[0] * size], dtype=float).sum(axis=0)
    n_tokens, n_words, n_pairs = map(int, total(words, "sums", 3))
    return PairModel(folder, bits, files(pairs), files(words), discounts(total(pairs, "times", 4)), discounts(total(words, "times", 4)),
                     n_tokens, n_words, n_pairs, total(words, "kinds", 3))


PART = pa.schema([("bucket", pa.int32()), ("file", pa.string()), ("of", pa.int32()), ("times", pa.list_(pa.int64())),
                  ("words", pa.binary()), ("after", pa.binary()), ("counts", pa.binary())])


def score_texts(docs: DataFrame, model: PairModel) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every text.

    A text's end counts as a token, so a null or empty text has one.  base_score adds up the
    log10 shares that the tokens have of the training corpus, score their log10 probabilities.
    """
    ready_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score"]

    def score(batches):
        for batch in batches:
            for row, words, ends in word_hashes(batch.column(1)):
                tokens, before, stops = with_ends(words, ends)
                starts = np.concatenate([[0], stops[:-1]])
                known, share, chance = shared.value.of_tokens(tokens, before)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(ends)), pa.array(stops - starts), pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                     pa.array(np.add.reduceat(share, starts)), pa.array(np.add.reduceat(chance, starts))], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out_scores(docs: DataFrame, fold: int = 1, folds: int = 5) -> DataFrame:
    """Scores of all texts by a model of those whose id, hashed, doesn't fall into ``fold``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    model = train_pair_model(docs.where(~held_out))
    return score_texts(docs, model).withColumns({"held_out": held_out, "train_tokens": F.lit(model.n_tokens).cast("long")}).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
