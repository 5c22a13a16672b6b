"""Page-log jobs against a brute-force reading of the run rules, on whole tables
and on small hand-built logs with odd pages."""

import datetime as dt
import json
import os

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from brewlayer.plans import bronze
from brewlayer.schemas import PAGE_LOG_SCHEMA, RAW_FIELDS

from .conftest import data_dir, norm


def _parse(body):
    try:
        return json.loads(body, parse_float=str, parse_int=str, parse_constant=lambda c: 1 / 0)
    except Exception:
        return None


def brute_runs(pages: pd.DataFrame):
    """Run outcomes and landed records, computed row by row in plain Python."""
    uniq = {int(r.request_id): r for r in pages.itertuples()}
    runs = {}
    for r in uniq.values():
        runs.setdefault(r.run_id, []).append(r)
    health, records = {}, []
    for run_id, rows in runs.items():
        def is_array_of_objects(r):
            v = None if r.body is None else _parse(r.body)
            return isinstance(v, list) and all(isinstance(e, dict) for e in v)
        empties = [r.page for r in rows if r.status_code == 200 and r.body is not None and _parse(r.body) == []]
        first_empty = min(empties) if empties else None
        counts = {}
        for r in rows:
            counts[r.page] = counts.get(r.page, 0) + 1
        bad = [r.page for r in rows
               if (first_empty is None or r.page < first_empty)
               and (r.status_code != 200 or not is_array_of_objects(r) or counts[r.page] > 1)]
        failed = min(bad) if bad else None
        ok = first_empty is not None and failed is None
        n = 0
        if ok:
            for r in sorted(rows, key=lambda r: r.page):
                if r.page < first_empty:
                    for pos, e in enumerate(_parse(r.body)):
                        records.append((run_id, r.page, pos, *[None if e.get(f) is None else e.get(f) for f in RAW_FIELDS]))
                        n += 1
        health[run_id] = (min(r.requested_at for r in rows), max(r.requested_at for r in rows), len(rows),
                          first_empty, failed, ok, n)
    return health, records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = data_dir(request.param)
    pages = pd.read_parquet(os.path.join(root, "api_pages.parquet"))
    pages = pages.astype(object).where(pages.notna(), None)
    return root, brute_runs(pages)


def test_run_health_matches_brute_force(spark, scale):
    root, (health, _) = scale
    got = {r["run_id"]: norm(tuple(r)[1:]) for r in bronze.run_health(spark, root).collect()}
    want = {k: norm(v) for k, v in health.items()}
    assert got == want


def test_bronze_ingest_matches_brute_force(spark, scale):
    root, (_, records) = scale
    got = sorted(norm(tuple(r)) for r in bronze.bronze_ingest(spark, root).collect())
    assert got == sorted(norm(r) for r in records)


def test_page_shift_duplicates_match_brute_force(spark, scale):
    root, (_, records) = scale
    per = {}
    for r in records:
        if r[3] is not None:
            per.setdefault((r[0], r[3]), []).append(r[1])
    want = sorted((k[0], k[1], tuple(sorted(set(v))), len(v)) for k, v in per.items() if len(set(v)) >= 2)
    got = sorted(norm(tuple(r)) for r in bronze.page_shift_duplicates(spark, root).collect())
    assert got == want


def _log(spark, rows):
    t0 = dt.datetime(2027, 1, 8, 2, 0, 0)
    data = [(i + 1, run, page, t0 + dt.timedelta(seconds=i), status, body, 100)
            for i, (run, page, status, body) in enumerate(rows)]
    return spark.createDataFrame(data, PAGE_LOG_SCHEMA)


# Made-up page bodies for the tests below.
GOOD = json.dumps([{"id": "a", "name": " Bräu ", "latitude": "1"}, {"id": "b"}])
NUMBERS = '[{"id": "n", "latitude": 40.10, "longitude": -1e5, "phone": 5550100}]'


def test_failed_and_corrupt_pages(spark):
    root = data_dir("sf0.01")
    pages = pd.read_parquet(os.path.join(root, "api_pages.parquet")).drop_duplicates("request_id")
    failed = bronze.failed_pages(spark, root).collect()
    assert sorted(r["request_id"] for r in failed) == sorted(pages[pages.status_code != 200].request_id)
    corrupt = {r["request_id"]: r["reason"] for r in bronze.corrupt_page_bodies(spark, root).collect()}
    ok = pages[pages.status_code == 200]
    want = {}
    for r in ok.itertuples():
        if r.body is None:
            want[r.request_id] = "null_body"
        elif _parse(r.body) is None:
            want[r.request_id] = "not_json"
        elif not (isinstance(_parse(r.body), list) and all(isinstance(e, dict) for e in _parse(r.body))):
            want[r.request_id] = "not_record_array"
    assert corrupt == want


def test_page_json_decode_and_record_counts(spark):
    root = data_dir("odd")
    pages = pd.read_parquet(os.path.join(root, "api_pages.parquet")).drop_duplicates("request_id")
    ok = pages[pages.status_code == 200]
    want, counts = [], {}
    for r in ok.itertuples():
        v = _parse(r.body) if r.body is not None else None
        if isinstance(v, list) and all(isinstance(e, dict) for e in v):
            counts[r.request_id] = (len(v), len({e.get("id") for e in v if e.get("id") is not None}))
            want += [(r.request_id, i, *[e.get(f) for f in RAW_FIELDS]) for i, e in enumerate(v)]
    got = sorted(norm(tuple(r)) for r in bronze.page_json_decode(spark, root).collect())
    assert got == sorted(norm(w) for w in want)
    rc = {r["request_id"]: (r["n_records"], r["n_ids"], r["off_size"]) for r in bronze.page_record_counts(spark, root).collect()}
    assert rc == {k: (n, i, n != 50) for k, (n, i) in counts.items()}


def test_snapshot_write_fails_on_a_name_collision(spark, tmp_path):
    from brewlayer.sources.snapshots import SnapshotExistsError, read_snapshot, write_snapshot
    at = dt.datetime(2027, 1, 8, 3, 0, 0, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([("a", "Ünïcode name")], "id string, name string")
    full = rows.select(*[F.col(f) if f in rows.columns else F.lit(None).cast("string").alias(f) for f in RAW_FIELDS])
    path = write_snapshot(full, str(tmp_path), at=at)
    assert path.endswith("breweries_2027-01-08_03-00-00.json")
    with pytest.raises(SnapshotExistsError):
        write_snapshot(full, str(tmp_path), at=at)
    back = read_snapshot(spark, path).collect()
    assert [(r["id"], r["name"], r["city"]) for r in back] == [("a", "Ünïcode name", None)]
