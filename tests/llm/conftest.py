import os
from collections import Counter, defaultdict

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, with ids from 0 and an extra column whose name may clash."""
    def make(texts, schema="doc_id long, text string, score string"):
        return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], schema)
    return make


def groups_by_brute_force(texts: dict, width: int, percent: int) -> dict:
    """doc_id -> (set size, smallest linked doc_id), comparing every pair that shares an n-gram."""
    sets = {}
    for doc_id, text in texts.items():
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(str.maketrans("\t\n\v\f\r", "     ")).split(" ")
        words = [w for w in words if w]
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        shared = Counter()
        for gram in sets[i]:
            shared.update(holders[gram])
            holders[gram].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}
