"""Cleaning raw brewery records into silver rows.

Each step is a ``DataFrame -> DataFrame`` function taking column names as
arguments; ``clean_records`` chains them in the order the silver table needs:
deduplicate, require fields, normalise text, merge the address, parse
coordinates, derive the active flag and impose the silver schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numbers import parse_decimal
from ..functions.text import PROFILE_NAME, PROFILE_PLACE, PROFILE_TYPE, clean_text
from ..schemas import (
    RAW_FIELDS, REQUIRED_FIELDS, SILVER_SCHEMA, SILVER_SOURCE_FIELDS, SILVER_SPEC, UNUSED_FIELDS, CleaningSpec,
)
from .dedup import asc_nulls_last, deduplicate, keep_first


def require(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows where any of ``cols`` is null; empty or blank text passes."""
    return df.dropna(how="any", subset=list(cols))


def missing_fields(cols: Sequence[str] = REQUIRED_FIELDS):
    """Array of the names among ``cols`` whose value is null, in that order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())


def normalize_text(df: DataFrame, cols: Sequence[str], fold=True, lower=True) -> DataFrame:
    """Fold (optional), strip U+0020 and lower-case (optional) the given columns."""
    return df.withColumns({c: clean_text(c, fold=fold, lower=lower) for c in cols if c in df.columns})


def normalize_profiles(df: DataFrame) -> DataFrame:
    """The silver text profiles: places folded and lowered, type lowered, name folded."""
    exprs = {}
    for c in ("state", "country", "city"):
        exprs[c] = clean_text(c, **PROFILE_PLACE)
    exprs["brewery_type"] = clean_text("brewery_type", **PROFILE_TYPE)
    exprs["name"] = clean_text("name", **PROFILE_NAME)
    return df.withColumns({k: v for k, v in exprs.items() if k in df.columns})


def merge_columns(df: DataFrame, cols: Sequence[str], out: str, sep: str = ", ") -> DataFrame:
    """Join the non-null values of ``cols`` with ``sep`` into ``out`` and drop ``cols``.

    Nulls are skipped, empty strings kept; all null gives the empty string.
    """
    merged = df.withColumn(out, F.concat_ws(sep, *[F.col(c) for c in cols]))
    return merged.drop(*[c for c in cols if c != out])


def to_double(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Parse decimal text to double; unparsable text becomes null (or fails if strict)."""
    if strict:
        return df.withColumns({c: F.col(c).cast("double") for c in cols})
    return df.withColumns({c: parse_decimal(c) for c in cols})


def flag_absent(df: DataFrame, col: str, marker: str, out: str) -> DataFrame:
    """``out`` is false when ``col`` contains ``marker``, true otherwise, null if null."""
    return df.withColumn(out, ~F.col(col).contains(marker))


def flag_is_true(df: DataFrame, col: str):
    """Predicate for a flag stored as boolean or as the text 'true'."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.BooleanType):
        return F.col(col) == F.lit(True)
    return F.col(col) == F.lit("true")


def where_flag(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose flag is true; false and null are dropped."""
    return df.filter(flag_is_true(df, col))


def drop_columns(df: DataFrame, cols: Sequence[str] = UNUSED_FIELDS) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)


def conform(df: DataFrame, schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Exactly the schema's columns, in its order and types; a missing one is an error.

    A boolean column declared as text becomes 'true' / 'false'.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_records(raw: DataFrame, keys: Sequence[str] = ("id",), ordered: bool = True,
                  order_by=None, spec: CleaningSpec = SILVER_SPEC) -> DataFrame:
    """Silver rows from raw records: one row per ``keys``, cleaned and typed.

    ``keys`` other than ``id`` (such as a snapshot key) are kept in front of the
    silver columns.  The surviving copy of a key is the first in ``order_by`` (sort
    keys over the raw columns, such as a version column); by default the first of
    its copies in field order, nulls last, which is repeatable.  With ``ordered``
    false it is an arbitrary copy.
    """
    keys = list(keys)
    extra = [k for k in keys if k != "id"]
    if order_by is not None:
        one = keep_first(raw, keys, order_by)
    elif ordered:
        # Copies are ordered by the fields silver is made from: copies that differ
        # only in dropped fields give the same silver row, and the scan skips them.
        raw = raw.select(*(extra + [f for f in SILVER_SOURCE_FIELDS if f in raw.columns]))
        payload = [f for f in SILVER_SOURCE_FIELDS if f in raw.columns and f not in keys]
        one = keep_first(raw, keys, asc_nulls_last(*payload))
    else:
        one = deduplicate(raw.select(*(extra + [f for f in RAW_FIELDS if f in raw.columns])), keys)
    return clean_rows(one, extra, spec)


def clean_rows(one: DataFrame, extra: Sequence[str] = (), spec: CleaningSpec = SILVER_SPEC) -> DataFrame:
    """The row-by-row silver steps, for rows already reduced to one per key:
    required fields, text profiles, merged address, parsed coordinates, flag,
    declared schema (``extra`` key columns in front)."""
    kept = require(one, spec.required)
    exprs = {}
    for cols, profile in ((spec.place, PROFILE_PLACE), (spec.kind, PROFILE_TYPE), (spec.label, PROFILE_NAME)):
        exprs.update({c: clean_text(c, **profile) for c in cols if c in kept.columns})
    cleaned = kept.withColumns(exprs)
    cleaned = merge_columns(cleaned, list(spec.address), spec.address_out, spec.address_sep)
    cleaned = to_double(cleaned, list(spec.coordinates))
    cleaned = flag_absent(cleaned, spec.flag_source, spec.flag_marker, spec.flag_out)
    cleaned = drop_columns(cleaned, spec.drop)
    schema = T.StructType([one.schema[k] for k in extra] + list(spec.schema.fields))
    return conform(cleaned, schema)
