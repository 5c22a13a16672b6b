"""Encoders against the libraries they agree with, on odd and on ordinary texts."""

import base64
import hashlib
import os

import numpy as np
import pytest

from brewlayer.llm import bpe, packing, token_counts

from ..conftest import data_dir

ODD = ["", " ", "  ", "a ", " A", "a\n b", "\n", "x\ty", "it's We'LL", "▁a▁b", "<s> </s><unk>", "<|endoftext|>x <|startoftext|>", "日本語 テキスト",
       "😀 x", "\x00a", "é É é", "1234 56", "ΟΔΟΣ ΣΑΣ.", "İ ǅ ẞ", "a\r\nb\x1cc\x1fd\x85e", "!!!???...", "aaaa" * 800, "the " * 2000]


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("text").collect()
    return ODD + [r["text"] for r in rows]


def test_ids_and_decoded_text_match_the_library(docs_of, texts, tokenizers_dir):
    import tokenizers

    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for row in bpe.encoding_digests(docs_of(texts), path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_counts_match_the_library(docs_of, texts, tokenizers_dir):
    import sentencepiece

    path = os.path.join(tokenizers_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in token_counts.document_token_counts(docs_of(texts), path, limit=100).collect():
        text = texts[row["doc_id"]] or ""
        n = len(library.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 100)


def test_packed_rows_hold_every_token_once(docs_of, texts, tokenizers_dir):
    import tiktoken

    path = os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = {}
    for row in packing.pack_documents(docs_of(texts), path, length=256).collect():
        ids, positions = (np.frombuffer(row[c], "<u4") for c in ("input_ids", "position_ids"))
        assert len(ids) == len(positions) == 256 and row["cu_seqlens"][-1] == row["n_tokens"]
        assert (ids[row["n_tokens"] :] == len(ranks)).all()
        for doc_id, part, start, end in zip(row["doc_ids"], row["parts"], row["cu_seqlens"], row["cu_seqlens"][1:]):
            assert positions[start:end].tolist() == list(range(end - start)) and (doc_id, part) not in pieces
            pieces[doc_id, part] = ids[start:end].tolist()
    joined = {}
    for doc_id, part in sorted(pieces):
        joined.setdefault(doc_id, []).extend(pieces[doc_id, part])
    assert joined == {i: library.encode_ordinary(t) for i, t in enumerate(texts) if t}


def test_best_fit_equals_a_search_through_all_rows():
    random = np.random.default_rng(1)
    for _ in range(100):
        room = int(random.integers(1, 40))
        sizes = random.integers(1, room + 1, int(random.integers(1, 60)))
        free = []
        for size in sorted(sizes.tolist(), reverse=True):
            fitting = [f for f in free if f >= size]
            if fitting:
                free.remove(min(fitting))
            free.append((min(fitting) if fitting else room) - size)
        assert sorted(room - np.bincount(packing.best_fit(sizes, room), weights=sizes)) == sorted(free)
