"""Building blocks of the reference SQL (DuckDB dialect) kept beside the queries.

Each query module states, as a top-level constant, SQL over the same input tables
that returns what the query returns; the tests run it in DuckDB and compare.  These
helpers spell the cleaning rules in that dialect.
"""

from __future__ import annotations

from ..functions.numbers import DECIMAL_PATTERN
from ..functions.text import COMBINING_MARKS, _translate_args
from ..schemas import RAW_FIELDS, REQUIRED_FIELDS, SILVER_COLUMNS, SILVER_SOURCE_FIELDS


def q(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def fold(x: str) -> str:
    src, dst, multi = _translate_args()
    e = x
    for k, v in multi:
        e = f"replace({e}, {q(k)}, {q(v)})"
    e = f"translate({e}, {q(src)}, {q(dst)})"
    return f"regexp_replace({e}, {q(COMBINING_MARKS)}, '', 'g')"


def place(x: str) -> str:
    return f"lower(trim({fold(x)}, ' '))"


def name(x: str) -> str:
    return f"trim({fold(x)}, ' ')"


def btype(x: str) -> str:
    return f"lower(trim({x}, ' '))"


def stripped(x: str) -> str:
    return f"regexp_replace({x}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"


def decimal(x: str) -> str:
    s = stripped(x)
    return f"(CASE WHEN regexp_matches({s}, {q(DECIMAL_PATTERN)}) THEN TRY_CAST({s} AS DOUBLE) END)"


def active(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN contains({btype(x)}, 'closed') THEN 'false' ELSE 'true' END)"


RAW_LIST = ", ".join(RAW_FIELDS)

RANKED_SNAPSHOTS = (
    "(SELECT key, last_modified, row_number() OVER (ORDER BY last_modified DESC, key DESC) AS rank "
    "FROM snapshot_files WHERE starts_with(key, 'breweries_'))"
)


def snapshot_rows(rank: int = 1) -> str:
    """Raw rows (with snapshot_key) of the snapshot of the given recency rank."""
    return (f"(SELECT * FROM brewery_records WHERE snapshot_key = "
            f"(SELECT key FROM {RANKED_SNAPSHOTS} WHERE rank = {rank}))")


def name_time(key: str) -> str:
    pattern = "^breweries_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}[.]json$"
    return (f"(CASE WHEN regexp_matches({key}, {q(pattern)}) THEN "
            f"try_strptime(substr({key}, 11, 19) || ' +0000', '%Y-%m-%d_%H-%M-%S %z') END)")


def first_copy(rows: str, keys=("id",), fields=RAW_FIELDS) -> str:
    """One row per ``keys``: the first copy ordered by ``fields``, nulls last."""
    order = ", ".join(f"{f} ASC NULLS LAST" for f in fields if f not in keys)
    part = ", ".join(keys)
    return (f"(SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) "
            f"AS __rn FROM {rows}) WHERE __rn = 1)")


def silver(rows: str, keys=("id",), read_back: bool = False) -> str:
    """Silver rows (with any non-id ``keys`` in front) from raw ``rows``."""
    extra = [k for k in keys if k != "id"]
    required = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FIELDS)
    state, country = place("state"), place("country")
    if read_back:
        state, country = f"NULLIF({state}, '')", f"NULLIF({country}, '')"
    cols = [
        *extra,
        "id",
        f"{name('name')} AS name",
        f"{btype('brewery_type')} AS brewery_type",
        f"{active('brewery_type')} AS active_status",
        "concat_ws(', ', address_1, address_2, address_3) AS address",
        f"{place('city')} AS city",
        f"{state} AS state",
        "postal_code",
        f"{country} AS country",
        f"{decimal('latitude')} AS latitude",
        f"{decimal('longitude')} AS longitude",
    ]
    return f"(SELECT {', '.join(cols)} FROM {first_copy(rows, keys, SILVER_SOURCE_FIELDS)} WHERE {required})"


SILVER_LIST = ", ".join(SILVER_COLUMNS)
