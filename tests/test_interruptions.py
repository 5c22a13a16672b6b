"""Landing, cleaning and merging after stops, with damaged files and with odd partition names."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from brewlayer.operators.joins import bounded_broadcast
from brewlayer.plans import bronze, history
from brewlayer.schemas import PAGE_LOG_SCHEMA, SILVER_SCHEMA
from brewlayer.sources.parquet import read_partitioned, write_partitioned

from .conftest import data_dir


def page_log(spark, *runs):
    """A made-up log: each run is (name, start, ids on its only page)."""
    rows = []
    for name, start, ids in runs:
        for page, body in enumerate((json.dumps([{"id": i, "name": i, "brewery_type": "micro", "state": "new york", "country": "us",
                                                  "founded": 1.50, "owner": None} for i in ids]), "[]"), start=1):
            rows.append((len(rows), name, page, start + dt.timedelta(seconds=page), 200, body, 5))
    columns = ["request_id", "run_id", "page", "requested_at", "status_code", "body", "elapsed_ms"]
    return spark.createDataFrame(rows, columns).select(*[F.col(f.name).cast(f.dataType) for f in PAGE_LOG_SCHEMA])


OLD, NEW = dt.datetime(2027, 1, 1, 2), dt.datetime(2027, 1, 2, 2)


def test_upsert_empties_partitions_with_spaces_in_their_names(spark, tmp_path):
    values = lambda i, state: [i if f.name == "id" else state if f.name == "state" else "united states" if f.name == "country" else None
                               for f in SILVER_SCHEMA]
    old = spark.createDataFrame([values("a", "new york"), values("b", "ohio")], SILVER_SCHEMA)
    write_partitioned(old, str(tmp_path / "silver"))
    history.upsert_silver(str(tmp_path / "silver"), old.where("id = 'b'"))
    assert [r["id"] for r in read_partitioned(spark, str(tmp_path / "silver")).collect()] == ["b"]
    assert not [d for d in os.listdir(tmp_path / "silver") if "%20" in d]


def test_error_pages_are_filtered_in_the_scan(spark):
    plan = bronze.failed_pages(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "status_code" in plan.split("PushedFilters:")[1].split("]")[0]


def test_timestamps_stay_exact_in_small_tables(spark):
    frame = spark.sql("SELECT timestamp_micros(1793514600000000) AS t")  # half past six, in the hour that New York repeats
    assert bounded_broadcast(frame).select(F.unix_micros("t")).first()[0] == 1793514600000000


def test_field_types_of_landed_runs(spark, tmp_path):
    # Two made-up runs between which the API changes.
    first = '[{"id": "1", "size": 2, "open": true}, {"id": "2", "size": 2.0, "size": 3, "open": null}]'
    second = '[{"id": 1, "size": 1e3, "Size": {"l": 1}}]'
    rows = [(i, run, page, OLD + dt.timedelta(days=day, seconds=page), 200, body, 5)
            for i, (run, day, page, body) in enumerate([("a", 0, 1, first), ("a", 0, 2, "[]"), ("b", 1, 1, second), ("b", 1, 2, "[]"), ("c", 2, 1, first)])]
    columns = ["request_id", "run_id", "page", "requested_at", "status_code", "body", "elapsed_ms"]
    log = spark.createDataFrame(rows, columns).select(*[F.col(f.name).cast(f.dataType) for f in PAGE_LOG_SCHEMA])
    log.write.parquet(str(tmp_path / "api_pages.parquet"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in bronze.landed_field_types(spark, str(tmp_path)).collect()}
    assert got == {
        ("a", "id"): (2, 0, 0, 0, 0, 0, "string"), ("b", "id"): (0, 1, 0, 0, 0, 0, "bigint"),
        ("a", "size"): (0, 2, 0, 0, 0, 0, "bigint"), ("b", "size"): (0, 1, 0, 0, 0, 0, "double"),
        ("a", "open"): (0, 0, 1, 0, 1, 0, "boolean"), ("b", "open"): (0, 0, 0, 0, 0, 1, "string"),
        ("a", "Size"): (0, 0, 0, 0, 0, 2, "string"), ("b", "Size"): (0, 0, 0, 1, 0, 0, "string")}
