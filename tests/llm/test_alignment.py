"""Alignments of two tokenizers against a plain loop over all tokens of whole texts."""

import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from brewlayer.llm import alignment
from brewlayer.llm.alignment import align_tokenizers
from brewlayer.llm.bpe import byte_letters


def brute_force(texts, folder):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters, rows, counts = byte_letters(), [], Counter()

    def spans(tokens):
        at, out = 0, []
        for i, data in tokens:
            out.append((i, at, at := at + len(data)))
        return out, b"".join(d for _, d in tokens)

    for text in texts:
        left, said = spans([(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else [])
        right, also = spans([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                             for i in b.encode(text)] if text else [])
        if not text or not said == also == (" " + text).encode():
            rows.append((0, 0, [], []))
            continue
        cuts = sorted({e for _, _, e in left} & {e for _, _, e in right})
        in_group = defaultdict(list), defaultdict(list)
        for side, tokens in zip(in_group, (left, right)):
            for i, _, end in tokens:
                side[bisect_left(cuts, end)].append(str(i))
        groups = [",".join(in_group[0][n]) + "|" + ",".join(in_group[1][n]) for n in range(len(cuts))]
        links, j = [], 0
        for i, start, end in left:
            while j and right[j - 1][2] > start:
                j -= 1
            while j < len(right) and right[j][1] < end:
                if right[j][2] > start:
                    links.append((i, right[j][0]))
                j += 1
        counts.update(links)
        rows.append((len(left), len(right), groups, links))
    best = defaultdict(int)
    for (_, i), n in counts.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


def test_alignment_equals_brute_force(spark, docs_of, tokenizers_dir):
    rng = random.Random(6)
    parts = ["word", "Straße", "naïve", "日本語", "🙂", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "don't", "it's", "12345", "...", "<s>", "<|endoftext|>", "<0x41>", "a", ",", "(x)", "́"]
    # Made-up texts, among them some that a tokenizer doesn't spell as they are.
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 25))) for _ in range(600)]
    texts += [None, "", " ", "  ", " leading", "trailing ", "a ▁ b", "▁", "same text", "same text", "\x00 nul", "lorem ipsum " * 3000, "x" * 5000]
    got = sorted(align_tokenizers(docs_of(texts), os.path.join(tokenizers_dir, "byte_bpe_50k.json"), os.path.join(tokenizers_dir, "piece_bpe_32k.model")).collect())
    want = brute_force(texts, tokenizers_dir)
    assert len(got) == len(want)
    wrong = [(texts[i], tuple(r)[1:], w) for i, (r, w) in enumerate(zip(got, want)) if tuple(r)[1:] != w]
    assert not wrong, (len(wrong), wrong[:3])
    assert sum(w[0] > 0 for w in want) > 500


def test_no_texts(spark, docs_of, tokenizers_dir):
    files = [os.path.join(tokenizers_dir, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert align_tokenizers(docs_of(["a"]).limit(0), *files).count() == 0
    assert [tuple(r) for r in align_tokenizers(docs_of([None]), *files).collect()] == [(0, 0, 0, 0, 0, 0, 0, "")]


def test_pieces_are_aligned_in_runs_of_bounded_size(tokenizers_dir, monkeypatch):
    read = lambda name: open(os.path.join(tokenizers_dir, name), "rb").read()
    a, b = alignment.ByteTokens(read("byte_bpe_50k.json")), alignment.PieceTokens(read("piece_bpe_32k.model"))
    pieces = pa.array([f"word{i}" if i % 9 else f"\t{i}" for i in range(40_000)])
    sizes, align_run = [], alignment.align_run
    monkeypatch.setattr(alignment, "align_run", lambda a, b, part, at_once: sizes.append(len(part)) or align_run(a, b, part, at_once))
    table = alignment.align_pieces(a, b, pieces)
    assert max(sizes) < 20_000 and sum(sizes) == len(table) == len(pieces)
    for i in (0, 1, 17_999, 39_999):
        assert table.slice(i, 1).to_pylist() == align_run(a, b, pieces[i : i + 1], 1).to_pylist()


def test_blocks_are_stored_in_small_rows(tokenizers_dir):
    read = lambda name: open(os.path.join(tokenizers_dir, name), "rb").read()
    a, b = alignment.ByteTokens(read("byte_bpe_50k.json")), alignment.PieceTokens(read("piece_bpe_32k.model"))
    texts = pa.record_batch({"doc_id": range(400), "text": [" ".join(f"word{i * 100 + j}" for j in range(100)) for i in range(400)]})
    stored = pa.Table.from_batches(alignment.align_block(a, b, 7, texts))
    assert stored.nbytes > 1_000_000 and stored.nbytes / len(stored) < 2000
    assert max(len(x) for c in ("pieces", "links", "sizes") for x in stored[c].to_pylist() if x) < 20_000
