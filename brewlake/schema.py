"""Fixed schemas and value lists of the brewery directory."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 payload keys of a directory record, in raw-table column order.
RAW_PAYLOAD_COLUMNS: tuple[str, ...] = (
    "id", "name", "brewery_type", "address_1", "address_2", "address_3", "city",
    "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "state", "street",
)

LOAD_TIME = "ingestion_timestamp"

RAW_COLUMNS: tuple[str, ...] = RAW_PAYLOAD_COLUMNS + (LOAD_TIME,)

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_PAYLOAD_COLUMNS]
    + [T.StructField(LOAD_TIME, T.TimestampType(), False)]
)

RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_PAYLOAD_COLUMNS])

# The 14 accepted brewery types.
ACCEPTED_TYPES: tuple[str, ...] = (
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar", "contract",
    "proprietor", "closed", "taproom", "cidery", "beergarden", "location",
)

# The ten types that get their own count column in the state mart, in column order.
MART_TYPES: tuple[str, ...] = (
    "micro", "nano", "regional", "brewpub", "large", "planning", "bar", "contract",
    "proprietor", "closed",
)

STAGING_COLUMNS: tuple[str, ...] = (
    "brewery_id", "brewery_name", "brewery_type", "address_1", "address_2", "address_3",
    "city", "state_province", "postal_code", "country", "longitude", "latitude", "phone",
    "website_url", "deprecated_state", "deprecated_street", "ingestion_timestamp", "loaded_at",
)

CLEANED_COLUMNS: tuple[str, ...] = STAGING_COLUMNS + ("has_coordinates",)

MART_COLUMNS: tuple[str, ...] = (
    ("state", "total_breweries")
    + tuple(f"{t}_breweries" for t in MART_TYPES)
    + ("pct_with_websites", "pct_with_coordinates")
)

# Order in which the tasks of one daily run execute.
TASK_ORDER: tuple[str, ...] = ("extract", "load", "transform", "test", "validate")
