"""The pair model against the same formulas over plain dictionaries."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from brewlayer.llm import kneser_ney
from brewlayer.llm.kneser_ney import held_out_scores, score_texts, train_pair_model


def words_of(text):
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall("[^ \t-\r]+", text or "")] + [None]


def brute_force(texts, train):
    """text -> (tokens, known, base, score) by dictionaries."""
    pairs = Counter()
    for text in train:
        tokens = words_of(text)
        pairs.update(zip(["<start>"] + tokens[:-1], tokens))
    counts, after, followed = Counter(), Counter(), {}
    for (a, b), n in pairs.items():
        counts[b] += n
        after[b] += 1
        followed.setdefault(a, []).append(n)
    total, size, kinds = sum(counts.values()), len(counts), sum(after.values())

    def taken(values):
        d = kneser_ney.discounts(np.array([sum(v == i for v in values) for i in (1, 2, 3, 4)], dtype=float))
        return lambda n: d[min(n, 3) - 1] if n else 0.0

    less, fewer = taken(pairs.values()), taken(after.values())
    rest = sum(map(fewer, after.values())) / kinds if kinds else 1.0

    def score(text):
        tokens = words_of(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (size + 1))) for t in tokens)
        result = 0.0
        for a, b in zip(["<start>"] + tokens[:-1], tokens):
            chance = (after[b] - fewer(after[b])) / max(kinds, 1) + rest / (size + 1)
            if a in followed:
                n = sum(followed[a])
                chance = (pairs[a, b] - less(pairs[a, b])) / n + sum(map(less, followed[a])) / n * chance
            result += math.log10(chance)
        return len(tokens), sum(t in counts for t in tokens), base, result
    return [score(t) for t in texts]


@pytest.fixture
def texts():
    rng = random.Random(8)
    # Made-up texts with odd ones among them.
    made = [" ".join(rng.choice("the of a Bee cat dog é x1 y2 z3".split()) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    return made + [None, "", "   ", "\tThe\x0bcat\n", "a b", "same same same", "same same same", "long " * 3_000]


def test_scores_equal_brute_force(spark, docs_of, texts, monkeypatch):
    docs = docs_of(texts)
    train = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    got = sorted(held_out_scores(docs).collect())
    want = brute_force(texts, train)
    for i, (row, expected) in enumerate(zip(got, want, strict=True)):
        assert row["doc_id"] == i and row["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 1)
        assert row["train_tokens"] == sum(len(words_of(t)) for t in train)
        assert (row["n_tokens"], row["n_known"]) == expected[:2]
        assert row["base_score"] == pytest.approx(expected[2], rel=1e-9) and row["score"] == pytest.approx(expected[3], rel=1e-9)


def test_chances_after_any_word_add_up_to_one(spark, docs_of):
    model = train_pair_model(docs_of(["a b a b c", "b b a", "c a a d", "d a b"]))
    words = ["a", "b", "c", "d"]
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs_of(["a", *[f"a {w}" for w in words], "a unknown", *words, "unknown"]), model).collect()}
    # log10 P(w, end) - log10 P(end | w) leaves log10 P(w); one word stands for all unknown ones.
    tokens = np.concatenate([[kneser_ney.END], [h for w in [*words, "unknown"] for _, hs, _ in kneser_ney.word_hashes(kneser_ney.pa.array([w])) for h in hs]])
    for first in tokens:
        chance = model.of_tokens(tokens, np.full(len(tokens), first))[2]
        assert sum(10 ** chance) == pytest.approx(1)
    assert all(s < 0 for s in scores.values())


def test_no_training_texts(spark, docs_of):
    docs = docs_of(["a b", None])
    rows = sorted(score_texts(docs, train_pair_model(docs.limit(0))).collect())
    assert [tuple(r) for r in rows] == [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)]
    assert score_texts(docs.limit(0), train_pair_model(docs)).count() == 0


def test_one_word_before_many_different_ones(spark, docs_of):
    n = 300_000
    model = train_pair_model(docs_of([" ".join(f"no {i}" for i in range(n))]))
    assert (model.n_tokens, model.n_words, model.n_pairs) == (2 * n + 1, n + 2, 2 * n + 1)
