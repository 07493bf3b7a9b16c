"""Shared DuckDB SQL fragments for the reference statements that the queries are tested against."""

from string import ascii_lowercase, ascii_uppercase

# Unicode's White_Space characters and U+001C to U+001F.
_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# yyyy-MM-dd'T'HH:mm:ssZ with an offset of at most 18 hours.
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]((0\d|1[0-7])[0-5]\d|1800)"
)


def tokenize_sql(expr: str) -> str:
    """Return SQL that splits a string on whitespace into a list of words."""
    return f"regexp_extract_all({expr}, '[^{_WHITESPACE_CHARS}]+')"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a timestamp string, yielding null if it is malformed."""
    offset_minutes = (
        f"try_cast({expr}[21:22] as bigint) * 60 + try_cast({expr}[23:24] as bigint)"
    )
    return f"""case when regexp_full_match({expr}, '{_TIMESTAMP_PATTERN}') and {expr} not like '0000%'
        then make_timestamptz(epoch_us(try_cast({expr}[1:19] as timestamp))
            - if({expr}[20] = '-', -1, 1) * ({offset_minutes}) * 60000000) end"""


def utc_date_sql(timestamp_expr: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::date"


def floor_to_hours_sql(timestamp_expr: str, hours: int) -> str:
    """Return SQL that floors a timestamp to the start of its UTC-aligned ``hours``-hour window."""
    epoch_micros = f"epoch_us({timestamp_expr})"
    window_micros = hours * 3_600_000_000
    return f"make_timestamptz({epoch_micros} - ({epoch_micros} % {window_micros} + {window_micros}) % {window_micros})"


FILE_WORDS_CTE = f"""file_words as (
    select file_id, folder, added_at, unnest({tokenize_sql("body")}) as word from text_files)"""

FILE_LINES_CTE = r"""file_lines as (
    select file_id,
        unnest(regexp_split_to_array(regexp_replace(body, '\r?\n$', ''), '\r?\n')) as line
    from text_files where body <> '')"""

STREAM_WORDS_CTE = f"""stream_words as (
    select line_id, event_time, arrived_at, unnest({tokenize_sql("line")}) as word from line_stream)"""

LATEST_FIRST = "modified_at desc, record_id desc"

PAYLOAD = """struct_pack(account_id, status, carrier, service_level, origin_depot, destination,
    weight_kg, is_insured, created_at, promised_at, delivered_at, replaces_shipment_id, packages,
    scans, notes)"""

NORMALIZED_STATUS = (
    f"translate(trim(status, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
)

SUCCESSFUL_BATCHES_SUBQUERY = (
    "(select batch_id from processed_batches where status = 'SUCCESS')"
)

# ``landed`` has every row with its parsed timestamp; ``valid`` has those that pass validation.
VALID = f"""landed as (
    select *, {parse_timestamp_sql("shipment_last_modified_datetime")} as modified_at from shipment_landing),
valid as (select * from landed where shipment_id is not null and modified_at is not null)"""

VERSIONS_CTE = f"""{VALID},
versions as (
    select * from valid
    qualify row_number() over (partition by shipment_id, modified_at
        order by record_id desc) = 1)"""

# ``repaired`` has the rows of ``landed`` whose timestamp is malformed but recoverable.
REPAIRED_CTE = rf"""mended as (
    select * exclude (modified_at),
        trim(shipment_last_modified_datetime, ' ').regexp_replace('^([-\d]+) ', '\1T')
            .regexp_replace('(:\d\d:\d\d)\.\d+', '\1').regexp_replace('Z$', '+0000')
            .regexp_replace('([+-]\d\d):(\d\d)$', '\1\2') as text
    from landed where shipment_id is not null and modified_at is null),
repaired as (
    select * from (select *, {parse_timestamp_sql("text")} as modified_at from mended)
    where modified_at is not null)"""

STORED_CTE = """stored as (
    select * rename (shipment_last_modified_datetime as modified_at) from shipment_snapshot)"""

# ``winners`` has each shipment's latest pending record, classified as INSERT, UPDATE or SKIP.
UPSERT_CANDIDATES_CTE = f"""{VALID}, {STORED_CTE},
winners as (
    select w.*, s.modified_at as stored_modified_at,
        case when s.shipment_id is null then 'INSERT'
             when s.modified_at is null or s.modified_at < w.modified_at then 'UPDATE'
             else 'SKIP' end as operation_type
    from (select * from valid where batch_id not in {SUCCESSFUL_BATCHES_SUBQUERY}
          qualify row_number() over (partition by shipment_id order by {LATEST_FIRST}) = 1) w
    left join stored s using (shipment_id)),
changed as (select * from winners where operation_type <> 'SKIP')"""

# ``ingested`` is the snapshot after a run; ``operation_type`` is null for unchanged rows.
INGESTED_CTE = f"""{UPSERT_CANDIDATES_CTE},
ingested as (
    select * from changed
    union all by name
    select * from stored anti join changed using (shipment_id))"""
