"""Token counts of texts without encoding most of them.

A byte-pair vocabulary of pieces in which a word mark opens every word never joins
characters across the start of a word or next to a character that stands in no
longer piece.  Texts can therefore be cut at those places, and the counts of the
parts add up.  Pieces that provably encode alone as one token are counted by looking
them up; only the other parts are merged, by the tokenizer's own library, and
remembered for the next time.
"""

from __future__ import annotations

import re
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .memo import Memo, Shared
from .workers import ready_workers

MARK = "▁"  # stands for a space inside pieces


class PieceCounter:
    """Counts tokens as a sentencepiece byte-pair model does, from the model file's bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("this model rewrites texts before it splits them")
        self.opening = MARK if rules.add_dummy_prefix else ""
        rules.add_dummy_prefix = False  # the parts of a text get no word mark of their own
        self.part = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        pieces = [self.part.id_to_piece(i) for i in range(self.part.get_piece_size())
                  if not (self.part.is_control(i) or self.part.is_unknown(i) or self.part.is_byte(i))]
        inner = set(chain.from_iterable(p for p in pieces if len(p) > 1))
        # Characters that no longer piece holds never merge with their neighbours.
        lone = "".join(re.escape(c) for c in "\n\t\r" if c not in inner)
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece of this model goes on past the end of a word")
        rest = f"[^{MARK}{lone}]"
        self.split = re.compile(f"{MARK}+{rest}*|{rest}+" + (f"|[{lone}]" if lone else "")).findall
        self.single = frozenset(p for p, ids in zip(pieces, self.part.encode(pieces)) if len(ids) == 1)
        self.parts, self.words = Memo(self.merge), Memo(self.merge_word)
        self.plain = bool(self.opening) and "\n" in lone.replace("\\", "")

    def merge(self, part: str) -> int:
        return 1 if part in self.single else len(self.part.encode(part))

    def merge_word(self, word: str) -> int:
        """Tokens of a word after a space, or of a line break and the word after it."""
        return 1 + (self.merge(word[1:]) if len(word) > 1 else 0) if word[0] == "\n" else self.merge(MARK + word)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        spaced = text.replace("\n", " \n")
        if self.plain and "  " not in spaced and spaced[0] != " " and spaced[-1] != " " and MARK not in spaced:
            return sum(map(self.words.__getitem__, spaced.split(" ")))  # single spaces: words are the parts
        return sum(map(self.parts.__getitem__, self.split(self.opening + text.replace(" ", MARK))))


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text; null and empty texts have none.

    A column that is already called ``output`` is replaced.
    """
    ready_workers(docs.sparkSession)
    model = Shared(docs.sparkSession, model_path)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        counter = model.get(PieceCounter)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(output, counted(F.col(text)))


def document_token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document."""
    counted = count_tokens(docs.select("doc_id", "text"), model_path)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
