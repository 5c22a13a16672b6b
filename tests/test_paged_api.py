"""The paged_json source over page files (made-up pages written by the tests)."""

import json
import os

import pytest

from brewlayer.sources.listing import list_objects, latest_snapshot_key
from brewlayer.sources.paged_api import PageError, http_fetch, ingest, last_page, read_paged_json
from brewlayer.sources.snapshots import read_snapshot


def write_pages(folder, sizes, start=0):
    os.makedirs(folder, exist_ok=True)
    n = start
    for page, size in enumerate(sizes, start=1):
        recs = []
        for _ in range(size):
            recs.append({"id": f"id-{n}", "name": f"Brewery {n}", "latitude": 40.10 + n,
                         "brewery_type": "micro", "state": "Kärnten", "country": "Austria"})
            n += 1
        with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as fh:
            json.dump(recs, fh)
    # Past the end the API keeps answering with an empty array.
    for page in range(len(sizes) + 1, 2 * len(sizes) + 3):
        with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as fh:
            fh.write("[]")
    return "file://" + folder + "/page-{page}.json"


def test_pages_are_read_until_the_first_empty_page(spark, tmp_path):
    url = write_pages(str(tmp_path / "api"), [2, 2, 1, 0])
    df = read_paged_json(spark, url, pages_per_partition=1)
    rows = sorted((r["page"], r["position"], r["id"]) for r in df.collect())
    assert rows == [(1, 0, "id-0"), (1, 1, "id-1"), (2, 0, "id-2"), (2, 1, "id-3"), (3, 0, "id-4")]
    assert df.rdd.getNumPartitions() == 3


def test_many_pages_are_found_by_probing(spark, tmp_path):
    url = write_pages(str(tmp_path / "api"), [3] * 37 + [0])
    df = read_paged_json(spark, url, pages_per_partition=4)
    assert df.count() == 111 and df.rdd.getNumPartitions() == 10
    assert df.where("page = 37 AND position = 2").collect()[0]["id"] == "id-110"


class MadeUpPages:
    """Answers of an invented API: records up to ``last``, one empty page, then errors."""

    def __init__(self, last, broken=()):
        self.last, self.broken, self.asked = last, broken, []

    def get(self, page):
        self.asked.append(page)
        if page > self.last + 1 or page in self.broken:
            raise PageError(f"page {page}: status 500")
        return ["record"] if page <= self.last else []


@pytest.mark.parametrize("last", [0, 1, 2, 3, 4, 7, 8, 9, 100, 1000])
def test_the_end_is_found_though_later_pages_fail(last):
    pages = MadeUpPages(last)
    assert last_page(pages, 1) == last and len(pages.asked) < 25


def test_a_request_without_an_answer_is_not_a_missing_page():
    with pytest.raises(PageError, match="no answer"):
        http_fetch("http://127.0.0.1:9/closed-port", 1.0)


def test_an_error_in_place_of_the_empty_page_fails():
    with pytest.raises(PageError, match="page 6"):
        last_page(MadeUpPages(5, broken=(6,)), 1)


def test_pages_after_the_first_empty_one_may_be_missing(spark, tmp_path):
    folder = str(tmp_path / "api")
    url = write_pages(folder, [2, 2, 1, 0])
    for page in range(5, 11):
        os.remove(os.path.join(folder, f"page-{page}.json"))
    assert read_paged_json(spark, url).count() == 5


def test_a_missing_page_fails_the_read_naming_it(spark, tmp_path):
    folder = str(tmp_path / "api")
    url = write_pages(folder, [2, 2, 2, 0])
    os.remove(os.path.join(folder, "page-2.json"))
    with pytest.raises(Exception, match="page 2"):
        read_paged_json(spark, url, pages=3).collect()


def test_an_empty_first_page_gives_an_empty_snapshot(spark, tmp_path):
    url = write_pages(str(tmp_path / "api"), [0])
    bronze = str(tmp_path / "bronze")
    path = ingest(spark, url, bronze)
    assert read_snapshot(spark, path).count() == 0


def test_ingest_lands_one_snapshot_that_the_listing_finds(spark, tmp_path):
    url = write_pages(str(tmp_path / "api"), [2, 1, 0])
    bronze = str(tmp_path / "bronze")
    path = ingest(spark, url, bronze)
    key = latest_snapshot_key(list_objects(spark, bronze))
    assert path.endswith(key)
    back = read_snapshot(spark, path).orderBy("id").collect()
    assert [r["id"] for r in back] == ["id-0", "id-1", "id-2"]
    assert back[0]["latitude"] == "40.1"
