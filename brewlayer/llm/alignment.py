"""Alignment of two tokenizers' tokens over a corpus.

Tokens of both kinds cover the same bytes, so wherever one of each ends at the same byte, the
text can be cut into groups.  Neither tokenizer joins characters across a single space between
other characters.  Texts are therefore cut there, and each distinct piece of a block of texts
is tokenized and aligned once, by Arrow tables: lists are flattened with their parent's index,
token lengths are summed up within each piece, and a hash join on (piece, end) finds the common
ends.

How often two tokens overlap in the whole corpus is first counted within blocks and then
summed by Spark.  Each block gets back the counts of its own pairs only.  A block is stored in
many small rows, as readers and writers hold thousands of rows at a time.
"""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..staging import stage
from .bpe import byte_letters
from .memo import Shared, give_back
from .workers import ready_workers

BLOCK = 3_000_000  # characters of texts that are aligned together, unless one is longer
RUN = 16_000  # distinct pieces whose tokens are held and joined together
TOGETHER = 256  # pieces whose links are stored in one row
AT_ONCE = 1000  # pieces that are tokenized as one text
pieces_of = re.compile(r"(?<=[^ ]) (?=\S)").split
MARK = "▁"  # stands for a space in pieces of the second tokenizer
BLANK = r"[\pZ\x09-\x0d\x1c-\x1f\x{85}]"
ODD = f"^{BLANK}|{BLANK}$|{MARK}"  # pieces that are tokenized alone, as white space may join with what follows


class ByteTokens:
    """Ids and bytes of a byte-level tokenizer file; strings of special tokens are plain text."""

    def __init__(self, file: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file.decode())
        self.tokenizer.encode_special_tokens = True
        letters = byte_letters()
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.bytes = pa.array([bytes(letters[c] for c in n) if all(c in letters for c in n) else n.encode() for n in names], pa.large_binary())

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class PieceTokens:
    """Ids and bytes of a sentencepiece model that puts a space before each text."""

    def __init__(self, file: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in n.lstrip(MARK) for n in names):
            raise ValueError("a piece of this model goes on past the end of a word")
        self.bytes = pa.array([bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace(MARK, " ").encode() for i, n in enumerate(names)],
                              pa.large_binary())

    def ids(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def token_table(tokens, pieces: pa.Array, at_once: int) -> tuple[pa.Table, np.ndarray]:
    """piece, end (in bytes, within the piece) and id of every token, and which pieces the tokens spell right.

    So many pieces are tokenized ``at_once``, as a text with spaces between them.
    """
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    spaced = pc.binary_join_element_wise(empty, pieces.cast(pa.large_string()), space)
    borders = np.concatenate([[0], np.cumsum(pc.binary_length(spaced).to_numpy())])
    offsets = np.minimum(np.arange(0, len(pieces) + at_once, at_once), len(pieces)).astype(np.int32)
    lists = pa.array(tokens.ids(pc.binary_join(pa.ListArray.from_arrays(offsets, pieces), " ").to_pylist()), pa.large_list(pa.int32()))
    ids, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    spelt = tokens.bytes.take(ids)
    ends = np.concatenate([[0], pc.cumulative_sum(pc.binary_length(spelt)).to_numpy()]).astype(np.int64)
    said, wanted = (memoryview(x.buffers()[2] or b"")[:size] for x, size in ((spelt, ends[-1]), (spaced, borders[-1])))
    if said == wanted:
        piece, right = np.searchsorted(borders[1:], ends[1:]), np.ones(len(pieces), dtype=bool)
        return pa.table({"piece": piece, "end": ends[1:] - borders[piece], "id": ids}), right
    if at_once > 1:  # find the piece that is spelt in another way
        return token_table(tokens, pieces, 1)
    starts, piece = ends[lists.offsets.to_numpy()], text.to_numpy()
    right = np.array([said[a:b] == wanted[c:d] for a, b, c, d in zip(starts, starts[1:], borders, borders[1:])], dtype=bool)
    return pa.table({"piece": piece, "end": ends[1:] - starts[piece], "id": ids}).filter(pa.array(right[piece])), right


def align_run(a, b, pieces: pa.Array, at_once: int) -> pa.Table:
    """Per piece: right, n_a, n_b, n_groups, ``groups`` as text and ``links``, each as a's id * size of b + b's id."""
    (left, right_a), (other, right_b) = token_table(a, pieces, at_once), token_table(b, pieces, at_once)
    right = right_a & right_b
    if not right.all():
        left, other = (t.filter(pa.array(right[t["piece"].to_numpy()])) for t in (left, other))
    common = left.select(["piece", "end"]).join(other.select(["piece", "end"]), ["piece", "end"], join_type="inner")

    # Pieces lie behind one another, so one number is enough for a place in all of them.
    borders = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy() + np.int64(1))])
    place = lambda t: borders[t["piece"].to_numpy()] + t["end"].to_numpy()
    at_a, at_b, cuts = place(left), place(other), np.sort(place(common))
    upto = lambda at: np.searchsorted(at, borders, side="right").astype(np.int32)  # places before each piece

    def grouped(table, at):
        """The ids of each group as text, parted by commas."""
        offsets = np.concatenate([[0], np.searchsorted(at, cuts, side="right")]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pc.cast(table["id"], pa.string()).combine_chunks()), ",")

    groups = pc.binary_join_element_wise(grouped(left, at_a), grouped(other, at_b), "|")
    # Between two neighbouring ends of any kind lie one token of each: a link.
    ends = np.sort(np.concatenate([at_a, at_b]), kind="stable")
    ends = ends[np.diff(ends, prepend=-1) > 0]
    links = left["id"].to_numpy()[np.searchsorted(at_a, ends)].astype(np.int64) * len(b.bytes) + other["id"].to_numpy()[np.searchsorted(at_b, ends)]
    return pa.table({
        "right": pa.array(right), "n_a": np.diff(upto(at_a)), "n_b": np.diff(upto(at_b)), "n_groups": np.diff(upto(cuts)),
        "groups": pc.binary_join(pa.ListArray.from_arrays(upto(cuts), groups), ";"), "links": pa.ListArray.from_arrays(upto(ends), pa.array(links))})


def align_pieces(a, b, pieces: pa.Array) -> pa.Table:
    """``align_run`` of distinct pieces, most of them many at once; the rows are in their order.

    Tokens take far more memory than what is kept of them, so only a run of pieces has any at a time.
    """
    odd = pc.match_substring_regex(pieces, ODD).to_numpy(zero_copy_only=False)
    order = np.argsort(odd, kind="stable")
    several = pieces.take(pa.array(order))
    n = len(pieces) - int(odd.sum())
    runs = [(several[:n], AT_ONCE), (several[n:], 1)]
    tables = [align_run(a, b, part[at : at + RUN], at_once) for part, at_once in runs for at in range(0, max(len(part), 1), RUN)]
    return pa.concat_tables(tables).take(pa.array(np.argsort(order))).combine_chunks()


def blocks_of(batches, size: int):
    """Arrow batches of (id, text) in slices of about ``size`` characters."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


STORED = pa.schema({
    "block": pa.int64(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "groups_sha256": pa.string(),
    "pieces": pa.binary(), "first": pa.int32(), "links": pa.binary(), "sizes": pa.binary(), "pair": pa.int64(), "n": pa.int64()})
STORED_DDL = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
              "pieces binary, first int, links binary, sizes binary, pair long, n long")


def stored_rows(block: int, **columns) -> pa.RecordBatch:
    """Rows of ``STORED`` with these columns; the others are null."""
    n = len(next(iter(columns.values())))
    columns["block"] = np.full(n, block)
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in STORED], schema=STORED)


def align_block(a, b, block: int, batch: pa.RecordBatch):
    """Yield a block of texts as small rows of three kinds.

    Each text has one with its digests and the numbers of its pieces.  Each pair of ids that is
    linked in the block has one with ``n``, how often.  The links of the block's distinct pieces
    follow in runs of pieces from ``first`` on, as places in the sorted pairs.
    """
    cut = pa.array([pieces_of(t) if t else [] for t in batch.column(1).to_pylist()], pa.list_(pa.string()))
    coded = pc.list_flatten(cut).dictionary_encode()
    table, codes = align_pieces(a, b, coded.dictionary), coded.indices.to_numpy()
    offsets = cut.offsets.to_numpy()
    runs = [codes[i:j] for i, j in zip(offsets, offsets[1:])]
    right = table["right"].to_numpy()
    runs = [r if right[r].all() else r[:0] for r in runs]
    counts = {c: [int(n[r].sum()) for r in runs] for c in ("n_a", "n_b", "n_groups") for n in [table[c].to_numpy()]}
    texts = np.array(table["groups"].to_pylist(), dtype=object)
    hashed = [sha256(";".join(texts[r]).encode()).hexdigest() if len(r) else "" for r in runs]
    yield stored_rows(block, doc_id=batch.column(0), **counts, groups_sha256=hashed, pieces=[r.astype(np.int32).tobytes() for r in runs])

    uses = np.bincount(np.concatenate([*runs, codes[:0]]), minlength=len(right))
    links = table["links"].combine_chunks()
    piece = pc.list_parent_indices(links).to_numpy()
    used = uses[piece] > 0  # not so for pieces of texts without tokens
    piece = piece[used]
    pairs, places = np.unique(pc.list_flatten(links).to_numpy()[used], return_inverse=True)
    yield stored_rows(block, pair=pairs, n=np.bincount(places, weights=uses[piece], minlength=len(pairs)).astype(np.int64))

    sizes, places = np.bincount(piece, minlength=len(right)).astype(np.int32), places.astype(np.int32)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    first = np.arange(0, len(sizes), TOGETHER)
    last = np.minimum(first + TOGETHER, len(sizes))
    yield stored_rows(block, first=first, links=[places[ends[i] : ends[j]].tobytes() for i, j in zip(first, last)],
                      sizes=[sizes[i:j].tobytes() for i, j in zip(first, last)])


def align_blocks(docs: DataFrame, shared_a: Shared, shared_b: Shared) -> DataFrame:
    """``align_block`` of all blocks.

    A Python worker keeps its tokenizers for all its tasks: a byte-level one that is dropped
    leaves what its threads remember behind, some 35 MB each time.
    """
    def align(batches):
        a, b = shared_a.get(ByteTokens), shared_b.get(PieceTokens)
        task = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(blocks_of(batches, BLOCK)):
            yield from align_block(a, b, task + block, batch)
            give_back()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, STORED_DDL)


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """All 32-bit integers that a binary column holds."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def finish_block(block: pa.Table, known: pa.Table) -> pa.Table:
    """The results of a block's texts; ``known`` has n and best of each of its pairs."""
    known = known.sort_by("pair")
    texts = block.filter(pc.is_valid(block["pieces"]))
    runs = block.filter(pc.is_valid(block["links"])).sort_by("first")
    links, sizes, pieces = unpacked(runs["links"]), unpacked(runs["sizes"]), unpacked(texts["pieces"])
    piece = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts["pieces"]).to_numpy() // 4)])
    sums = {}
    for name, weights in (("n_links", np.ones(len(known))), ("n_best", known["best"].to_numpy()), ("count_sum", known["n"].to_numpy())):
        per_piece = np.bincount(piece, weights=weights[links], minlength=len(sizes)).astype(np.int64)
        sums[name] = np.diff(np.concatenate([[0], np.cumsum(per_piece[pieces])])[ends])
    return pa.table({c: texts[c] for c in ("doc_id", "n_a", "n_b", "n_groups")} | sums | {"groups_sha256": texts["groups_sha256"]})


def align_tokenizers(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every text.

    Both tokenizers see a space and the text.  A link is a pair of tokens, one of each, whose
    bytes overlap; its count is how many links of the corpus have the same ids.  n_best counts
    the links whose count is the highest for their second id.  Null and empty texts, and texts
    that the tokens don't spell byte by byte, have no tokens: all counts are 0, the hash is ''.
    """
    spark = docs.sparkSession
    ready_workers(spark)
    shared_a, shared_b = Shared(spark, byte_vocabulary), Shared(spark, piece_vocabulary)
    size_b = len(PieceTokens(shared_b.data.value).bytes)
    blocks = stage(align_blocks(docs, shared_a, shared_b), "aligned-blocks")

    in_blocks = blocks.where("pair IS NOT NULL").select("block", "pair", "n")
    counts = in_blocks.groupBy("pair").agg(F.sum("n").alias("n"))
    # A second id stands in no more pairs than there are first ids.
    highest = F.max("n").over(Window.partitionBy(F.col("pair") % size_b))
    counts = counts.withColumn("best", F.col("n") == highest)
    known = in_blocks.select(F.col("block").alias("in_block"), "pair").join(counts, "pair")
    texts = blocks.where("pair IS NULL").drop("pair", "n")
    return texts.groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(
        finish_block, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
