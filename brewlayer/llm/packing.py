"""Packs token ids into rows of one length, ready for training.

Texts are encoded, and those longer than a row are cut into pieces that together hold
every token.  Pieces are dealt into groups of bounded size, and each group fills its rows
best fit first, longest piece first: a piece goes into the fullest row that still has room
for it.  A segment tree over the free room of rows finds that row in a few steps.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..staging import stage
from .memo import Memo, Shared
from .workers import ready_workers

GROUP_TOKENS = 4_000_000  # packed together in one task
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankEncoder:
    """Byte-pair ids of texts, from a file of token ranks."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.words = Memo(lambda word: np.array(coder.encode_ordinary(word), dtype="<u4").tobytes())
        self.end = len(table)

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a whole text.

        Words with the one space before them encode on their own; runs of white space stay with what
        follows them.
        """
        return b"".join(map(self.words.__getitem__, re.findall(r"\s*\S+|\s+$", text))) if text else b""


def best_fit(sizes: np.ndarray, room: int) -> np.ndarray:
    """Row of each piece, by best fit in the order of falling sizes.

    The tree counts the open rows by free room; its leaves are 0 to ``room``.
    """
    width = 1 << int(room).bit_length()
    counts, open_rows = [0] * (2 * width), [[] for _ in range(room + 1)]
    placed, rows = np.empty(len(sizes), dtype=np.int64), 0

    def change(free, by):
        at = free + width
        while at:
            counts[at] += by
            at >>= 1

    for piece in np.argsort(-sizes, kind="stable"):
        size = int(sizes[piece])
        # The least free room of at least `size`: up to the first right branch with rows, then down its left side.
        at = size + width
        if not counts[at]:
            while at > 1 and (at & 1 or not counts[at + 1]):
                at >>= 1
            at = at + 1 if at > 1 else 0
            while 0 < at < width:
                at = 2 * at if counts[2 * at] else 2 * at + 1
        if at:
            free = at - width
            row = open_rows[free].pop()
            change(free, -1)
        else:
            free, row, rows = room, rows, rows + 1
        placed[piece] = row
        if free > size:
            open_rows[free - size].append(row)
            change(free - size, 1)
    return placed


def packed_rows(ids: list[int], parts: list[int], tokens: list[np.ndarray], room: int, padding: int):
    """One record per packed row of a group of pieces."""
    rows = best_fit(np.array([len(t) for t in tokens]), room)
    order = np.argsort(rows, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(rows[order])) + 1):
        lengths = [len(tokens[i]) for i in own]
        used = sum(lengths)
        line = np.full(room, padding, dtype="<u4")
        line[:used] = np.concatenate([tokens[i] for i in own])
        positions = np.concatenate([*(np.arange(n) for n in lengths), np.zeros(room - used, int)]).astype("<u4")
        yield ([ids[i] for i in own], [parts[i] for i in own], line.tobytes(), [0, *np.cumsum(lengths).tolist()], positions.tobytes(), used)


def pack_documents(docs: DataFrame, ranks: str, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``length`` token ids that hold all texts.

    Columns: group and row (together the row's name), doc_ids and parts (what it holds, in
    order; part 0, 1 and so on of a document follow each other), input_ids and position_ids
    (little-endian 32-bit integers; positions start again with each piece), cu_seqlens (where
    pieces start and end) and n_tokens (without padding).  Padding has the first id after the
    vocabulary.  Null and empty texts have no tokens and stand in no row.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    shared = Shared(spark, ranks)

    @F.pandas_udf("array<binary>")
    def pieces(texts: pd.Series) -> pd.Series:
        def cut(value):
            ids = shared.get(RankEncoder).encode(value)
            return [ids[i : i + 4 * length] for i in range(0, len(ids), 4 * length)]
        return texts.map(cut)

    cut = stage(docs.select(F.col(key).cast("long").alias("doc_id"), F.posexplode(pieces(F.col(text))).alias("part", "tokens")), "pieces")
    total = cut.agg(F.sum(F.octet_length("tokens") / 4)).first()[0] or 0
    groups = int(total // GROUP_TOKENS) + 1

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "part"], kind="stable")
        tokens = [np.frombuffer(t, dtype="<u4") for t in frame["tokens"]]
        rows = packed_rows(frame["doc_id"].to_list(), frame["part"].to_list(), tokens, length, shared.get(RankEncoder).end)
        out = pd.DataFrame(rows, columns=["doc_ids", "parts", "input_ids", "cu_seqlens", "position_ids", "n_tokens"])
        return out.assign(group=frame["group"].iloc[0], row=np.arange(len(out)))

    spread = F.pmod(F.xxhash64("doc_id", "part"), F.lit(groups)).alias("group")
    return cut.select("*", spread).groupBy("group").applyInPandas(
        pack, "group long, row long, doc_ids array<long>, parts array<int>, input_ids binary, position_ids binary, "
              "cu_seqlens array<int>, n_tokens int")
