import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from brewlayer.llm import neighbours, sharding

from ..conftest import data_dir


def test_shards_are_even_gapless_and_whole(docs_of):
    texts = ["same text"] * 3000 + [f"text {i} " * (i % 50) for i in range(3000)] + [None, ""]
    rows = sharding.shard_documents(docs_of(texts), shards=10).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    sizes, slots = np.zeros(10), {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sizes.max() - sizes.min() <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 10


def test_overfull_ranges_are_subdivided(docs_of):
    docs = docs_of(["x"] * 500).withColumn("key", F.struct("text", "doc_id"))
    out = sharding.assign_shards(docs.select("doc_id", "key"), 4, F.col("key"), F.lit(5), rows_per_range=7).collect()
    assert sorted((r["shard"], r["slot"]) for r in out) == [(s, i) for s in range(4) for i in range(125)]


def test_no_documents_fill_no_shards(docs_of):
    assert sharding.shard_documents(docs_of([])).collect() == []


def true_neighbours(ids, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    return [i for i in np.lexsort((ids, -scores)) if i != query][:k]


def test_neighbours_reach_the_wanted_recall(spark):
    table = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    rows = table.orderBy("vec_id").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_list()).astype(float)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas().groupby("query_id")
    shares = [len(set(own["vec_id"]) & set(ids[true_neighbours(ids, vectors, np.searchsorted(ids, q), 20)])) / 20 for q, own in found]
    assert len(shares) == (ids % 20 == 0).sum() and np.mean(shares) >= 0.9
    assert all(own.sort_values("rank")["rank"].tolist() == list(range(1, 21)) for _, own in found)


@pytest.mark.parametrize("recall", [0.5, 0.95])
def test_the_tree_alone_finds_the_wanted_share(spark, recall):
    table = spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet")
    rows = table.orderBy("vec_id").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_list()).astype(float)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 5 == 0, recall=recall, sample_rows=300).toPandas().groupby("query_id")
    shares = [len(set(own["vec_id"]) & set(ids[true_neighbours(ids, vectors, np.searchsorted(ids, q), 20)])) / 20 for q, own in found]
    assert recall - 0.05 <= np.mean(shares) <= recall + 0.15 and all(len(own) == 20 for _, own in found)


def test_a_row_stored_twice_has_as_many_neighbours(spark):
    rng = np.random.default_rng(7)
    table = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(50)], "vec_id long, embedding array<double>")
    found = lambda t: [tuple(r) for r in neighbours.nearest_neighbours(t, F.col("vec_id") < 5, recall=1.0).orderBy("query_id", "rank").collect()]
    once = found(table)
    assert len(once) == 100 and found(table.unionByName(table)) == once


def test_copies_odd_vectors_and_few_rows(spark):
    rows = [(i, [1.0, 0.0]) for i in range(60)] + [(100, [0.5, 0.5]), (101, [0.0, 0.0]), (102, None), (103, [1.0, float("nan")]), (104, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = neighbours.nearest_neighbours(table, F.col("vec_id").isin(3, 100, 101), k=4).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in out] == \
        [(3, i, 1.0) for i in (0, 1, 2, 4)] + [(100, i, 0.5) for i in (0, 1, 2)] + [(100, 3, 0.5)]
    few = neighbours.nearest_neighbours(table.where("vec_id in (1, 100)"), F.col("vec_id") == 1, k=4).collect()
    assert [(r["rank"], r["vec_id"]) for r in few] == [(1, 100)]
    assert neighbours.nearest_neighbours(table.limit(0), F.col("vec_id") == 1).collect() == []


def test_a_query_goes_to_a_shelf_once_and_brings_back_its_best_rows(monkeypatch):
    monkeypatch.setattr(neighbours, "SHELF_ROWS", 100)
    shelves = neighbours.shelve({3: 40, 5: 60, 6: 250, 9: 10})
    assert shelves == {3: (0, 1), 5: (0, 1), 6: (1, 3), 9: (4, 1)}
    rng = np.random.default_rng(5)
    vectors, leaves = rng.normal(size=(100, 4)), np.repeat([3, 5], [40, 60])
    rows = pa.table({"vec_id": np.arange(100), "v": pa.array(vectors.tolist()), "leaf": leaves})
    asking = pa.table({"twin_a": [7, 8], "twin_b": [1, 2], "v": pa.array(vectors[:2].tolist()), "floor": [-np.inf] * 2, "leaves": [[3, 5], [5]]})
    found = neighbours.matches_on_shelf(asking, rows, 3).to_pandas().groupby("twin_a")["vec_id"].agg(list).to_dict()
    scores = vectors[:2] @ vectors.T
    scores[1, :40] = -np.inf
    assert found == {7: np.argsort(-scores[0])[:3].tolist(), 8: np.argsort(-scores[1])[:3].tolist()}
