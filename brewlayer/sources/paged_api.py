"""Reading a paged JSON API in parallel: the ``paged_json`` Python data source.

The API answers ``page=1, 2, ...`` with JSON arrays of records and an empty array
past the end; what it answers after the first empty page doesn't matter.  The source
finds the last page (from the ``pages`` option, or by probing: doubling, then bisection
between a page with records and the first that is empty or fails), splits the pages into
contiguous ranges and fetches each range in its own task.  Every page must answer 200 with an array of
objects; an error status, a bad body or an empty page inside the range fails the
task naming the page, and Spark's task retries repeat the fetch.  Records come out
as (page, position, 16 fields as text), numbers keeping their literal spelling, or with
the option ``as_received`` as (page, position, record), the JSON text of each record.

Options: ``url`` (required; may hold a ``{page}`` placeholder, otherwise
``page=<n>`` is added as a query parameter), ``pages``, ``page_param`` (default
``page``), ``first_page`` (1), ``pages_per_partition`` (8), ``max_partitions``
(64, a bound on concurrent requests), ``timeout`` (10 seconds) and ``fetcher``
(``module:function`` taking (url, timeout) and returning (status, body)).
"""

from __future__ import annotations

import datetime as dt
import importlib
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..functions.json_pages import EMPTY_ARRAY, RECORDS, decode_body, record_texts
from ..schemas import RAW_FIELDS, RAW_SCHEMA

RECORD_SCHEMA = T.StructType([T.StructField("page", T.IntegerType(), False),
                              T.StructField("position", T.IntegerType(), False)] + list(RAW_SCHEMA.fields))


RECEIVED_SCHEMA = T.StructType([*RECORD_SCHEMA.fields[:2], T.StructField("record", T.StringType(), False)])


class PageError(RuntimeError):
    """A page answered with an error status or a body that is not a list of records."""


def http_fetch(url: str, timeout: float):
    """GET ``url``; (status, body text).  Error statuses are returned, not raised.

    A request that gets no answer raises PageError, but for a missing file, which counts as 404.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status if hasattr(resp, "status") and resp.status else 200, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError) or "No such file" in str(err.reason):
            return 404, None
        raise PageError(f"{url}: no answer: {err.reason}") from err


def page_url(url: str, page: int, page_param: str = "page") -> str:
    if "{page}" in url:
        return url.replace("{page}", str(page))
    parts = urllib.parse.urlsplit(url)
    query = urllib.parse.parse_qsl(parts.query) + [(page_param, str(page))]
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def _fetcher(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class _Pages:
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_param = options.get("page_param", "page")
        self.timeout = float(options.get("timeout", 10))
        self.fetch = _fetcher(options.get("fetcher"))
        self.as_received = options.get("as_received", "").lower() == "true"

    def get(self, page: int):
        status, body = self.fetch(page_url(self.url, page, self.page_param), self.timeout)
        if status != 200:
            raise PageError(f"page {page}: status {status}")
        kind, _, records = decode_body(body)
        if kind not in (RECORDS, EMPTY_ARRAY):
            raise PageError(f"page {page}: body is {kind}")
        return record_texts(body) if self.as_received and records else records


def last_page(pages: _Pages, first: int) -> int:
    """Last page before the first empty one, found by doubling then bisection (first - 1 if none).

    A page far ahead may lie past the end and answer with an error: then the search goes on
    before it.  The end counts only where the page after it really is empty; an error there
    is raised.
    """
    low, step = first - 1, 1
    while True:
        try:
            if not pages.get(low + step):
                break
        except PageError:
            break
        low, step = low + step, step * 2
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        try:
            found = bool(pages.get(mid))
        except PageError:
            found = False
        low, high = (mid, high) if found else (low, mid)
    # A page that failed once may answer now; then the end lies further on.
    return last_page(pages, high + 1) if pages.get(high) else low


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)

    def partitions(self):
        first = int(self.options.get("first_page", 1))
        if "pages" in self.options:
            last = first + int(self.options["pages"]) - 1
        else:
            last = last_page(_Pages(self.options), first)
        if last < first:
            return [PageRange(first, first - 1)]
        per = int(self.options.get("pages_per_partition", 8))
        cap = int(self.options.get("max_partitions", 64))
        n = last - first + 1
        per = max(per, -(-n // cap))
        return [PageRange(p, min(p + per - 1, last)) for p in range(first, last + 1, per)]

    def read(self, partition: PageRange):
        pages = _Pages(self.options)
        for page in range(partition.first, partition.last + 1):
            records = pages.get(page)
            if not records:
                raise PageError(f"page {page}: empty page inside the listed range")
            for position, rec in enumerate(records):
                yield (page, position, rec) if pages.as_received else (page, position, *[rec[f] for f in RAW_FIELDS])


class PagedJsonDataSource(DataSource):
    """``spark.read.format("paged_json").option("url", ...).load()``"""

    @classmethod
    def name(cls):
        return "paged_json"

    def schema(self):
        return RECEIVED_SCHEMA if self.options.get("as_received", "").lower() == "true" else RECORD_SCHEMA

    def reader(self, schema):
        return PagedJsonReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the ``paged_json`` source with the session."""
    from ..session import ship_package
    ship_package(spark)
    spark.dataSource.register(PagedJsonDataSource)


def read_paged_json(spark: SparkSession, url: str, **options) -> DataFrame:
    """All records of a paged JSON API: page, position and the 16 fields as text."""
    register(spark)
    reader = spark.read.format("paged_json").option("url", url)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def ingest(spark: SparkSession, url: str, bronze_root: str, at: dt.datetime | None = None, **options) -> str:
    """Fetch every page once and land the records as received, as one timestamped snapshot.

    Returns its path.  Records keep the order of pages, as tasks read page ranges in order.
    All or nothing: a failing page fails the job before the snapshot commits, and an
    uncommitted snapshot folder is never listed.
    """
    from ..operators.aggregates import observe_count, observed_rows
    from .snapshots import write_snapshot

    records, counter = observe_count(read_paged_json(spark, url, as_received=True, **options), "landed")
    path = write_snapshot(records, bronze_root, at=at)
    import logging
    logging.getLogger("brewlayer").info("landed %s records as %s", observed_rows(counter, records), path)
    return path
