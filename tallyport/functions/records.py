"""Column expressions for shipment records."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    regexp_replace,
    sha2,
    struct,
    to_json,
    translate,
    trim,
    unhex,
)

from tallyport.functions.columns import quoted
from tallyport.functions.time import format_timestamp, parse_timestamp
from tallyport.schema import METADATA_COLUMNS, LAST_MODIFIED

# Fields that downstream systems use for change detection, in fingerprint order.
BUSINESS_FIELDS = (
    "shipment_id",
    "account_id",
    "status",
    "carrier",
    "service_level",
    "origin_depot",
    "destination.city",
    "destination.postcode",
    "is_insured",
    "notes",
)

_LOSSLESS_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# In JSON, an unescaped quote between a word character and a colon can only end a field name.
_NEGATIVE_ZERO_FIELD = r'":-0\.0(?<=\w":-0\.0)(?=[,}])'


def modified_timestamp(records: DataFrame) -> Column:
    """Return the last-modified value as a timestamp, whatever its raw type; null if malformed."""
    last_modified = col(LAST_MODIFIED)
    is_timestamp = dict(records.dtypes)[LAST_MODIFIED] == "timestamp"
    return (
        last_modified if is_timestamp else parse_timestamp(last_modified.cast("string"))
    )


def modified_time_string(records: DataFrame) -> Column:
    """Return the raw last-modified value as a string, using the export format for timestamps."""
    last_modified = col(LAST_MODIFIED)
    is_timestamp = dict(records.dtypes)[LAST_MODIFIED] == "timestamp"
    return (
        format_timestamp(last_modified)
        if is_timestamp
        else last_modified.cast("string")
    )


def normalize_status(status: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(status), string.ascii_lowercase, string.ascii_uppercase)


def fingerprint(fields: Sequence[str] = BUSINESS_FIELDS) -> Column:
    r"""Return the hex SHA-256 of scalar fields joined by ``|``, reproducible in other systems.

    Backslashes and pipes within a value are escaped and null is encoded as ``\N``, so different
    values never serialize to the same string.
    """
    escaped_fields = [
        expr(
            rf"coalesce(replace(replace(string({name}), r'\', r'\\'), '|', r'\|'), r'\N')"
        )
        for name in fields
    ]
    return sha2(concat_ws("|", *escaped_fields), 256)


def payload_digest(records: DataFrame) -> Column:
    """Return a 32-byte SHA-256 of the payload, to compare wide rows without shuffling them.

    Nested fields are included: array order matters, null differs from empty, NaN equals NaN and
    a field value of -0.0 equals 0.0.
    """
    payload_cols = [
        quoted(name) for name in records.columns if name not in METADATA_COLUMNS
    ]
    payload_json = to_json(struct(*payload_cols), _LOSSLESS_JSON)
    return unhex(sha2(regexp_replace(payload_json, _NEGATIVE_ZERO_FIELD, '":0.0'), 256))
