"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has one result per word, and cutting off that result's last token
leaves the result of the shorter prefix.  So it is enough to know, for every prefix
of a word, its last token.  An automaton over the vocabulary lists the tokens that
end at each position; one of them is the prefix's last token exactly if the merges
never join it with the last token of what stands before it.  Following these last
tokens back from the end of the word gives its ids.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memo import Memo, Shared
from .workers import ready_workers

NEVER = 1 << 60
CONTROLS = re.compile("[\x1c-\x1f]")  # Python splits at these separators, the tokenizer doesn't


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for letters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEncoder:
    """Encodes and decodes as a lower-casing word tokenizer file with word-end tokens does."""

    def __init__(self, file: bytes):
        import ahocorasick
        import regex

        spec = json.loads(file)
        model, end = spec["model"], spec["model"]["end_of_word_suffix"]
        kinds = [part["type"] for part in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not end or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("this file isn't of a lower-casing tokenizer with word ends")
        vocab = model["vocab"]
        # Symbols of a word: a byte as itself, the last one raised by 256.
        letters = byte_letters()
        self.automaton = ahocorasick.Automaton()
        self.lengths = {}
        for token, i in vocab.items():
            last = token.endswith(end) and token != end
            symbols = [letters[c] for c in (token[: -len(end)] if last else token)]
            word = "".join(map(chr, symbols[:-1])) + chr(symbols[-1] + 256 * last)
            self.automaton.add_word(word, (i, len(word)))
            self.lengths[i] = len(word)
        self.automaton.make_automaton()
        self.joins: dict[tuple[int, int], tuple[int, int]] = {}  # pair -> rank, token
        self.made: dict[int, tuple[int, int, int]] = {}  # token -> rank, its parts
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocab[a], vocab[b]), vocab[a + b]
            self.joins[pair] = rank, token
            self.made.setdefault(token, (rank, *pair))
        self.apart = Memo(lambda key: self.stay_apart(key >> 20, key & 0xFFFFF), limit=100_000)
        self.encoded = Memo(self.encode_chunk, limit=100_000)

        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in specials.items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")").split if specials else None
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        names = {i: t.encode() for t, i in (vocab | specials).items()}
        self.names = [names.get(i, b"") for i in range(max(names) + 1)]

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether the merges leave tokens ``a`` and ``b`` as they are when they stand side by side.

        Merges run by rank, from left to right.  Taking them back one by one, latest
        first, shows all pairs that ever meet at the border.  Such a pair would have
        been joined if its own merge came before both of its sides went into longer tokens.
        """
        a_until = b_until = NEVER
        while True:
            rank = self.joins.get((a, b), (NEVER, 0))[0]
            if rank < a_until and (rank < b_until or rank == b_until < NEVER):
                return False
            a_made, b_made = self.made.get(a), self.made.get(b)
            if a_made is None and b_made is None:
                return True
            if b_made is None or (a_made is not None and a_made[0] > b_made[0]):
                a_until, a = a_made[0], a_made[2]
            else:
                b_until, b = b_made[0], b_made[1]

    def encode_word(self, word: str) -> bytes:
        """Little-endian 32-bit ids of one word."""
        raw = word if word.isascii() else word.encode().decode("latin-1")
        apart, last = self.apart, [-1] * len(raw)
        for at, (token, length) in self.automaton.iter(raw[:-1] + chr(ord(raw[-1]) + 256)):
            if last[at] < 0 and (length > at or apart[last[at - length] << 20 | token]):
                last[at] = token
        ids, at, lengths = [], len(raw) - 1, self.lengths
        while at >= 0:
            ids.append(last[at])
            at -= lengths[last[at]]
        ids.reverse()
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of lower-case text, word for word; words never hold white space."""
        words = [chunk] if chunk.isalpha() else self.words(chunk)
        if len(words) == 1:
            return self.encode_word(words[0])
        return b"".join(map(self.encoded.__getitem__, words))

    def encode_plain(self, text: str) -> bytes:
        if not text.isascii():
            # Lower-casing letter by letter knows no final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if CONTROLS.search(text):
            return self.encode_chunk(text)
        return b"".join(map(self.encoded.__getitem__, text.split()))

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a whole text; special tokens in it count as such."""
        if not text:
            return b""
        if self.special_split is None or not any(s in text for s in self.special):
            return self.encode_plain(text)
        return b"".join(self.special.get(part) or self.encode_plain(part) for part in self.special_split(text))

    def decode(self, ids: bytes) -> str:
        """Names of the tokens, parted by spaces, as the file sets no other decoder."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """``docs`` with each whole text's ids as little-endian 32-bit integers in one binary.

    Null and empty texts have no ids.  A column already called ``output`` is replaced.
    """
    ready_workers(docs.sparkSession)
    shared = Shared(docs.sparkSession, vocabulary)

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from shared.in_task(WordEncoder, lambda encoder, texts: texts.map(encoder.encode), batches)

    return docs.withColumn(output, encoded(F.col(text)))


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ids stand for."""
    ready_workers(encoded.sparkSession)
    shared = Shared(encoded.sparkSession, vocabulary)

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from shared.in_task(WordEncoder, lambda encoder, rows: rows.map(encoder.decode), batches)

    return encoded.withColumn(output, decoded(F.col(ids)))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the ids and of the decoded text of every document."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary).drop("text")
    both = decode_ids(encoded, vocabulary)
    return both.select("doc_id", F.floor(F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
