"""Bronze-layer jobs over the page log of directory fetch runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_pages import (
    EMPTY_ARRAY, FIELD_KINDS, NOT_JSON, NOT_RECORD_ARRAY, NULL_BODY, RECORDS, body_field_types, record_field_kinds,
)
from ..operators.pages import (
    FailedRunError, decode_pages, explode_records, latest_run_id, page_status, received_records, run_records, run_summary,
    unique_requests,
)
from ..functions.snapshot_names import utc_from_micros
from ..schemas import DEFAULT_PAGE_SIZE, RAW_FIELDS
from ..session import ship_package, work_dir
from ..sources.snapshots import read_snapshot, write_snapshot
from ..sources.parquet import write_report
from . import common


def decoded_log(spark: SparkSession, root: str, staged: bool = True) -> DataFrame:
    """Unique page requests with decoded bodies; staged once when several branches use it."""
    decoded = decode_pages(unique_requests(common.page_log(spark, root)))
    return common.stage(decoded, "decoded_pages") if staged else decoded


def ingest_runs(decoded: DataFrame) -> DataFrame:
    """Records of every successful run: run_id, page, position and the 16 fields."""
    return run_records(decoded, run_summary(page_status(decoded)))


def land_runs(decoded: DataFrame, bronze: str) -> dict[str, str]:
    """Land every successful run as its own snapshot under ``bronze``; run_id -> path."""
    summary = run_summary(page_status(decoded)).where("succeeded") \
        .select("run_id", "first_empty_page", "n_records", F.unix_micros("ended_at").alias("ended_us")).collect()
    landed = {}
    for row in summary:
        pages = decoded.where((F.col("run_id") == row["run_id"]) & (F.col("page") < row["first_empty_page"])
                              & (F.col("body_kind") == RECORDS))
        path = write_snapshot(received_records(pages).orderBy("page", "position"), bronze, at=utc_from_micros(row["ended_us"]))
        common.log.info("run %s landed as %s with %s records", row["run_id"], path, row["n_records"])
        landed[row["run_id"]] = path
    return landed


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Each successful fetch run's records; every run is landed as its own snapshot."""
    decoded = decoded_log(spark, root)
    land_runs(decoded, work_dir(spark, "bronze"))
    return ingest_runs(decoded)


def landed_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Which fields and JSON types each successful run's landed records hold.

    One row per run and field name of any run: how many records hold text, a number, a
    boolean, a nested value or null there, or lack the field, and the type that fits the
    run's values.  A change of the API shows as a change between runs.
    """
    landed = land_runs(decoded_log(spark, root), work_dir(spark, "bronze"))
    runs = spark.createDataFrame([(run, os.path.basename(path)) for run, path in landed.items()], "run_id string, snapshot string")
    empty = spark.createDataFrame([], "value string, snapshot string")
    lines = spark.read.text(list(landed.values())).select(
        "value", F.element_at(F.split("_metadata.file_path", "/"), -2).alias("snapshot")) if landed else empty
    records = lines.join(F.broadcast(runs), "snapshot")  # one row per run
    sizes = runs.join(records.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")), "run_id", "left").select(
        "run_id", F.coalesce("n", F.lit(0)).alias("n"))
    kinds = records.select("run_id", F.explode(record_field_kinds("value")).alias("one")).groupBy(
        "run_id", "one.field").pivot("one.kind", FIELD_KINDS).count()
    fields = kinds.agg(F.collect_set("field").alias("fields"))
    grid = sizes.withColumn("one", F.lit(1)).join(fields.withColumn("one", F.lit(1)), "one").select(
        "run_id", "n", F.explode("fields").alias("field"))
    counts = grid.join(kinds, ["run_id", "field"], "left").fillna(0, FIELD_KINDS)
    text, whole, fraction, boolean, nested, null = map(F.col, FIELD_KINDS)
    values = text + whole + fraction + boolean + nested
    fitting = (F.when(values == 0, "string").when(boolean == values, "boolean").when(whole == values, "bigint")
               .when(whole + fraction == values, "double").otherwise("string"))
    return counts.select("run_id", "field", text.alias("n_string"), (whole + fraction).alias("n_number"), boolean.alias("n_boolean"),
                         nested.alias("n_nested"), null.alias("n_null"), (F.col("n") - values - null).alias("n_absent"),
                         fitting.alias("inferred_type"))


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Every fetch run: time span, requests, end page, first failure, outcome, records."""
    decoded = decoded_log(spark, root, staged=False)
    # The per-page status (no bodies) feeds three branches of the summary; staging
    # it keeps the bodies decoded once.
    return run_summary(common.stage(page_status(decoded), "page_status"))


def scan_run(decoded: DataFrame, run_id: str) -> DataFrame:
    """Records of one run (page, position, 16 fields); raises FailedRunError naming
    the first bad page if the run did not succeed."""
    one = decoded.where(F.col("run_id") == run_id)
    summary = run_summary(page_status(one)).collect()
    if not summary:
        raise FailedRunError(f"run {run_id} has no pages")
    s = summary[0]
    if not s["succeeded"]:
        where = s["failed_page"]
        if where is None:
            raise FailedRunError(f"run {run_id} has no empty page ending it")
        raise FailedRunError(f"run {run_id} failed at page {where}")
    kept = one.where((F.col("page") < s["first_empty_page"]) & (F.col("body_kind") == RECORDS))
    return explode_records(kept, keep=("page",))


def paged_api_scan(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """One run's pages read into records (default: the run started last)."""
    log = common.page_log(spark, root)
    run_id = run_id or latest_run_id(log)
    # Copies of a logged request share its run, so the run filter goes first and
    # reaches the scan; only that run's pages are deduplicated and decoded.
    one_run = unique_requests(log.where(F.col("run_id") == run_id))
    decoded = common.stage(decode_pages(one_run), "decoded_pages")
    return scan_run(decoded, run_id)


def answered_pages(spark: SparkSession, root: str) -> DataFrame:
    """Requests answered with status 200; copies of a log line share their status, so this filter goes first."""
    return common.page_log(spark, root).where(F.col("status_code") == 200)


def page_json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every well-formed status-200 body, whatever the run's outcome."""
    log = unique_requests(answered_pages(spark, root))
    decoded = decode_pages(log).where(F.col("body_kind") == RECORDS)
    return explode_records(decoded, keep=("request_id",))


def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page requests answered with an error status."""
    log = unique_requests(common.page_log(spark, root).where(F.col("status_code") != 200))
    return log.select(
        "request_id", "run_id", "page", "status_code", "requested_at", F.col("body").alias("message"))


def page_record_counts(spark: SparkSession, root: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Records and distinct ids per status-200 array page; pages not full are flagged."""
    log = unique_requests(answered_pages(spark, root))
    decoded = decode_pages(log).where(F.col("body_kind").isin(RECORDS, EMPTY_ARRAY))
    ids = F.filter(F.transform("records", lambda r: r["id"]), lambda x: x.isNotNull())
    return decoded.select(
        "request_id", "run_id", "page", F.col("n_elements").cast("int").alias("n_records"),
        F.size(F.array_distinct(ids)).cast("int").alias("n_ids"),
        (F.col("n_elements") != page_size).alias("off_size"))


def page_shift_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Ids a successful run returned on more than one page."""
    records = ingest_runs(decoded_log(spark, root)).where(F.col("id").isNotNull())
    per = records.groupBy("run_id", "id").agg(
        F.array_sort(F.collect_set(F.col("page").cast("bigint"))).alias("pages"),
        F.count(F.lit(1)).alias("n_copies"))
    return per.where(F.size("pages") >= 2)


def corrupt_page_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 pages whose body is not a list of records; also written to their own table."""
    log = unique_requests(answered_pages(spark, root))
    decoded = decode_pages(log).where(F.col("body_kind").isin(NULL_BODY, NOT_JSON, NOT_RECORD_ARRAY))
    out = decoded.select("request_id", "run_id", "page",
                         F.char_length("body").cast("bigint").alias("body_chars"),
                         F.col("body_kind").alias("reason"))
    path = work_dir(spark, "corrupt_pages")
    write_report(out, path)
    return spark.read.parquet(path)


def json_schema_inference(spark: SparkSession, root: str) -> DataFrame:
    """The record schema a schema-on-read scan infers from all decoded page bodies.

    Per field: boolean if all values are booleans, bigint if all are integers,
    double if all are numbers with some fractional, string otherwise (strings,
    mixtures, nested values, or only nulls).
    """
    log = unique_requests(answered_pages(spark, root))
    ship_package(spark)
    pairs = log.select(F.explode(body_field_types("body")).alias("p")).select("p.field", "p.json_type")
    types = pairs.groupBy("field").agg(F.collect_set("json_type").alias("ts"))
    ts = F.array_remove(F.col("ts"), "null")
    numeric = F.array_except(ts, F.array(F.lit("integer"), F.lit("float")))
    inferred = (F.when(F.size(ts) == 0, F.lit("string"))
                .when((F.size(ts) == 1) & F.array_contains(ts, "boolean"), F.lit("boolean"))
                .when((F.size(ts) == 1) & F.array_contains(ts, "integer"), F.lit("bigint"))
                .when(F.size(numeric) == 0, F.lit("double"))
                .otherwise(F.lit("string")))
    return types.select("field", inferred.alias("inferred_type"))


def latest_successful_run(spark: SparkSession, root: str):
    """(run_id, ended_at as UTC datetime) of the successful run started last, or None.

    Only the per-page status is staged (one small row per page); bodies are
    decoded once here and again only for the chosen run.
    """
    status = common.stage(page_status(decoded_log(spark, root, staged=False)), "page_status")
    ok = run_summary(status).where("succeeded").orderBy(F.col("started_at").desc(), F.col("run_id").desc()) \
        .select("run_id", F.unix_micros("ended_at").alias("ended_us")).limit(1).collect()
    return (ok[0]["run_id"], utc_from_micros(ok[0]["ended_us"])) if ok else None


def raw_snapshot_roundtrip(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """The newest successful run's records landed as a timestamped snapshot and read back."""
    latest = latest_successful_run(spark, root)
    if latest is None:
        return spark.createDataFrame([], common.records(spark, root).drop("snapshot_key").schema)
    run_id, ended = latest
    rows = paged_api_scan(spark, root, run_id).orderBy("page", "position")
    path = write_snapshot(rows, work_dir(spark, "bronze"), at=at or ended)
    return read_snapshot(spark, path).select(*RAW_FIELDS)


def approx_page_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile response time per run."""
    log = unique_requests(common.page_log(spark, root)).where(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], 10000)
    agg = log.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("run_id", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
