"""Hard negatives against scoring every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewlayer.llm import hard_negatives as module
from brewlayer.llm.hard_negatives import Bucket, hard_negatives


def brute_force(rows):
    known = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[vec_id] = ((label + 1) % 10 if vec_id % 7 == 0 else label, [math.floor(256 * x) for x in vector])
    out = set()
    for a, (label, vector) in known.items():
        if a % 50:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind) for i, (kind, other) in known.items() if i != a and len(other) == len(vector))
        for minus, positive, _ in [s for s in scores if s[2] == label][:5]:
            fitting = [(i, -s) for s, i, kind in scores if kind != label and 50 * -minus <= -100 * s <= 95 * -minus][:3]
            out |= {(a, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("blocks", [(20_000, 2_000), (150, 7)])
def test_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ROWS", blocks[0])
    monkeypatch.setattr(module, "ANCHORS", blocks[1])
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    # Made-up vectors around some centres, of all lengths, with ties and odd rows.
    vectors = (centres[rng.integers(0, 12, 1200)] + rng.normal(scale=0.3, size=(1200, 8))) * rng.choice([0.1, 1, 5], (1200, 1))
    vectors[200:230] = vectors[200]
    rows = [(i, [float(np.float32(x)) for x in v], int(rng.integers(0, 10))) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5050, [1.0] * 8, None), (5001, [float("nan")] * 8, 1), (5002, [float("inf")] * 8, 1), (5003, [None] * 8, 1),
             (5100, [0.0] * 8, 2), (5150, [1.0, 2.0], 3), (5151, [1.0, 1.0], 3), (5152, [0.9, 0.9], 4), (5200, [], 4)]
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(*rows[0], "x")], "vec_id long, embedding array<float>, label int, score string")
    got = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 50 == 0).collect()]
    assert len(got) == len(set(got)) > 100 and set(got) == brute_force(rows)


def test_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(df, F.col("vec_id") % 50 == 0).count() == 0


def test_ranges_of_coordinates_leave_rows_out_but_none_that_fits():
    rng = np.random.default_rng(4)
    # Made-up directions near twenty others, of about one length as in a block.
    vectors = rng.normal(size=(20, 6))[rng.integers(0, 20, 5000)] + rng.normal(scale=0.05, size=(5000, 6))
    vectors = np.floor(2560 * vectors / np.sqrt((vectors ** 2).sum(axis=1))[:, None])
    bucket = Bucket(np.arange(5000), np.zeros(5000, int), vectors)
    kept = []
    for anchor in vectors[:50]:
        scores = bucket.vectors @ anchor
        least = np.sort(scores)[-20]
        rows = bucket.candidates(anchor, least)
        assert rows is None or set(np.flatnonzero(scores >= least)) <= set(rows)
        kept.append(5000 if rows is None else len(rows))
    assert np.median(kept) < 1500
