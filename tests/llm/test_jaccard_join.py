import random

import pytest

from brewlayer.llm.jaccard_join import repeated_segments, similar_text_groups

from ..conftest import data_dir
from .conftest import groups_by_brute_force


def found(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in frame.collect()}


def near_copies(seed=3):
    """Made-up texts: copies with few and with many swapped words, a common passage, odd rows."""
    rng = random.Random(seed)
    word = lambda: "w%d" % rng.randrange(2000)
    texts = [None, "", "  \n ", "one", "One", "one two", "A b C", "a B c"]
    for size in (12, 40, 150, 400):
        base = [word() for _ in range(size)]
        for swaps in [0, 0, 1, 1, 2, 3] + [size // 40] * 12 + [size // 15] * 8:
            text = list(base)
            for _ in range(swaps):
                text[rng.randrange(size)] = word()
            texts.append(" ".join(text))
    passage = " ".join(word() for _ in range(60))
    return texts + [passage + " " + " ".join(word() for _ in range(30)) for _ in range(10)] + [texts[-1]] * 5


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_equal_those_of_comparing_all_pairs(docs_of, width, percent):
    texts = near_copies()
    assert found(similar_text_groups(docs_of(texts), width, percent)) == groups_by_brute_force(dict(enumerate(texts)), width, percent)


def test_groups_of_the_documents_table(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    assert found(similar_text_groups(docs, 3, 90)) == groups_by_brute_force(texts, 3, 90)


def test_a_row_stored_twice_links_no_more_than_once(docs_of):
    words = ["w%d" % i for i in range(100)]  # made-up texts that share half of their n-grams
    texts = [" ".join(words), " ".join(words[:70] + ["x%d" % i for i in range(30)]), " ".join(words[:98] + ["y", "z"])]
    docs = docs_of(texts)
    rows = similar_text_groups(docs.unionByName(docs), 5, 80).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in rows) == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 0), (2, 0)]


def test_no_documents_give_no_groups(docs_of):
    assert similar_text_groups(docs_of([])).collect() == []


def test_only_segments_of_several_texts_travel(docs_of):
    apart = [" ".join(f"{i}w{j}" for j in range(200)) for i in range(20)]  # made-up texts without a common word
    assert repeated_segments(docs_of(apart), 5, 80).count() == 0
    near = [apart[0] + " and more"]
    assert 0 < repeated_segments(docs_of(apart + near), 5, 80).count() < 200
