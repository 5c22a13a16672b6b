"""Nearest neighbours on the sphere and misspelt names, against comparing every pair."""

import math
import random

import pytest

from brewlayer.operators.geo import nearest_on_sphere
from brewlayer.operators.spelling import likely_misspellings
from brewlayer.plans import gold, history

from .conftest import data_dir, duck


def brute_force(points, k):
    def km(a, b):
        (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    rows = {}
    for i, p in points.items():
        near = sorted((round(km(p, q), 6), j) for j, q in points.items() if j != i)[:k]
        rows.update({(i, rank): pair for rank, pair in enumerate(near, 1)})
    return rows


def found(df):
    return {(r["id"], r["rank"]): (round(r["distance_km"], 6), r["neighbour_id"]) for r in df.collect()}


@pytest.mark.parametrize("k", [1, 3])
def test_neighbours_equal_brute_force(spark, k):
    rng = random.Random(4)
    # Made-up points: a dense town, its fringe, both poles, the 180-degree meridian, one crowded spot.
    points = {f"town-{i}": (47 + rng.random() / 100, 8 + rng.random() / 100) for i in range(300)}
    points |= {f"fringe-{i}": (47 + rng.gauss(0, 3), 8 + rng.gauss(0, 3)) for i in range(60)}
    points |= {f"pole-{i}": (rng.choice([-1, 1]) * (89.9 + rng.random() / 10), rng.uniform(-180, 180)) for i in range(20)}
    points |= {f"line-{i}": (rng.uniform(-20, 20), rng.choice([-1, 1]) * (180 - rng.random())) for i in range(30)}
    points |= {f"spot-{i:02}": (10.0, 10.0) for i in range(40)} | {"far": (-45.0, -100.0)}
    rows = [(i, float(a), float(b)) for i, (a, b) in points.items()]
    odd = [("x1", None, 1.0), ("x2", 91.0, 1.0), ("x3", float("nan"), 1.0), ("x4", 1.0, 180.5)]
    df = spark.createDataFrame(rows + odd, "id string, latitude double, longitude double")
    assert found(nearest_on_sphere(df, k)) == brute_force(points, k)


def test_one_place_has_many_spellings_of_its_coordinates(spark):
    rows = [("a", 90.0, 10.0), ("b", 90.0, -50.0), ("c", 0.0, 180.0), ("d", -0.0, -180.0)]
    got = found(nearest_on_sphere(spark.createDataFrame(rows, "id string, latitude double, longitude double"), 1))
    assert got == {("a", 1): (0.0, "b"), ("b", 1): (0.0, "a"), ("c", 1): (0.0, "d"), ("d", 1): (0.0, "c")}


def test_few_rows_have_few_neighbours(spark):
    schema = "id string, latitude double, longitude double"
    assert found(nearest_on_sphere(spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 2.0)], schema))).keys() == {("a", 1), ("b", 1)}
    assert found(nearest_on_sphere(spark.createDataFrame([("a", 1.0, 1.0)], schema))) == {}
    assert found(nearest_on_sphere(spark.createDataFrame([], schema))) == {}


def test_nearest_breweries_match_reference_sql(spark):
    root = data_dir("sf0.01")
    want = duck(root).execute(gold.NEAREST_BREWERIES_SQL).fetchall()
    assert found(gold.nearest_breweries(spark, root)) == {(i, rank): (round(km, 6), j) for i, rank, j, km in want}


def one_edit(a, b):
    """Whether one edit turns a into b, by trying all of them but replacements of equal parts."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spellings_equal_brute_force(spark):
    rng = random.Random(2)
    # Made-up spellings over few letters, short and beyond the length at which the index changes.
    texts = {"".join(rng.choice("aб한 ") for _ in range(rng.randint(1, 6))) for _ in range(300)}
    for size in (99, 100, 101, 102, 150):
        long = "".join(rng.choice("abcdefg") for _ in range(size))
        at = rng.randrange(1, size - 1)
        texts |= {long, long[:at] + long[at + 1 :], "x" + long, long + "x", long[:at] + "z" + long[at + 1 :], long[1] + long[0] + long[2:], long[:-2] + long[-1] + long[-2]}
    counts = {t: rng.randint(1, 9) for t in texts}
    rows = [(place, t, n) for t, n in counts.items() for place in (None, "")] + [(None, None, 99)]
    got = likely_misspellings(spark.createDataFrame(rows, "place string, name string, n long"), ["place"], "name").collect()
    want = {}
    for a, n in counts.items():
        near = [(-m, b.encode(), b) for b, m in counts.items() if m > n and one_edit(a, b)]
        if near:
            want[a] = (min(near)[2], n, -min(near)[0])
    for place in (None, ""):
        assert {r["spelling"]: (r["suggestion"], r["n_breweries"], r["n_suggestion"]) for r in got if r["place"] == place} == want
    assert len(got) == 2 * len(want)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_estimates_of_distinct_breweries_are_close(spark, scale):
    root = data_dir(scale)
    exact = {(a, b): n for a, b, n in duck(root).execute(history.DISTINCT_BREWERIES_BY_PERIOD_SQL).fetchall()}
    got = {(r["from_key"], r["to_key"]): r["approx_ids"] for r in history.distinct_breweries_by_period(spark, root).collect()}
    assert got.keys() == exact.keys() and len(got) > 50
    assert all(abs(got[key] - n) <= 0.05 * n for key, n in exact.items())
