"""Column layouts of the raw, silver and gold brewery tables."""

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The sixteen fields of a brewery record as the directory API sends them.
RAW_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
)

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RAW_FIELDS])

# Fields a raw record must carry to enter the silver table.
REQUIRED_FIELDS = ("id", "name", "state", "country", "brewery_type")

# Raw fields removed once the address is merged.
UNUSED_FIELDS = ("address_1", "address_2", "address_3", "state_province", "phone", "website_url")

# Raw fields the silver columns are made from (the rest are dropped).
SILVER_SOURCE_FIELDS = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city", "postal_code",
    "country", "longitude", "latitude", "state",
)

SILVER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("brewery_type", T.StringType(), True),
    T.StructField("active_status", T.StringType(), True),
    T.StructField("address", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("postal_code", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)

# The silver table is laid out in folders by country, then state.
SILVER_PARTITIONS = ("country", "state")

# The brewery types the directory documents.
BREWERY_TYPES = (
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar", "contract",
    "proprietor", "closed", "taproom", "location",
)

# Records per page the directory API returns unless told otherwise.
DEFAULT_PAGE_SIZE = 50

SNAPSHOT_PREFIX = "breweries_"

# Gold report layouts.
TYPE_COUNTRY_SCHEMA = T.StructType([
    T.StructField("brewery_type", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("count", T.LongType(), False),
])

# The page log of directory fetch runs.
PAGE_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("page", T.IntegerType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("elapsed_ms", T.IntegerType(), True),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
    T.StructField("etag", T.StringType(), True),
    T.StructField("storage_class", T.StringType(), True),
])

RECORDS_SCHEMA = T.StructType([T.StructField("snapshot_key", T.StringType(), True)] + list(RAW_SCHEMA.fields))


def silver_with_key(key="snapshot_key"):
    """Silver layout with a leading snapshot key column."""
    return T.StructType([T.StructField(key, T.StringType(), True)] + list(SILVER_SCHEMA.fields))


@dataclass(frozen=True)
class CleaningSpec:
    """What the silver cleaning does, by column name.

    ``place``, ``kind`` and ``label`` columns get the three text profiles (fold,
    strip and lower; strip and lower; fold and strip).  ``address`` columns are
    merged into ``address_out``; ``coordinates`` are parsed to doubles; ``flag_out``
    is false where ``flag_source`` contains ``flag_marker``; ``drop`` columns are
    removed and ``schema`` is imposed last.
    """
    required: tuple = REQUIRED_FIELDS
    place: tuple = ("state", "country", "city")
    kind: tuple = ("brewery_type",)
    label: tuple = ("name",)
    address: tuple = ("address_1", "address_2", "address_3")
    address_out: str = "address"
    address_sep: str = ", "
    coordinates: tuple = ("latitude", "longitude")
    flag_source: str = "brewery_type"
    flag_marker: str = "closed"
    flag_out: str = "active_status"
    drop: tuple = UNUSED_FIELDS
    schema: T.StructType = field(default=SILVER_SCHEMA, hash=False, compare=False)


# The brewery silver table.
SILVER_SPEC = CleaningSpec()
