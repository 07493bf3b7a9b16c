"""Column names, constants and schemas shared across jobs."""

# The last-modified time: a string or timestamp in landed data, and a timestamp in the snapshot.
LAST_MODIFIED = "shipment_last_modified_datetime"
REQUIRED_COLUMNS = ("shipment_id", LAST_MODIFIED)

# Record identity and lineage columns. All other columns are payload.
METADATA_COLUMNS = (
    "record_id",
    "batch_id",
    "shipment_id",
    LAST_MODIFIED,
    "modified_at",
)

# The jobs add these columns to landed records, so exports must not contain them.
RESERVED_COLUMNS = (
    "modified_at",
    "stored_modified_at",
    "operation_type",
    "reason",
    "run_id",
)

# Statuses used in the batch log and run summaries.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Batch rejection reasons.
UNREADABLE = "UNREADABLE"
MISSING_COLUMN = "MISSING_COLUMN"
UNEXPECTED_COLUMN = "UNEXPECTED_COLUMN"
TYPE_CONFLICT = "TYPE_CONFLICT"
FLAWED_ROWS = "FLAWED_ROWS"

# Operations a run can apply to a shipment. SKIP is never written to the audit trail.
INSERT = "INSERT"
UPDATE = "UPDATE"
SKIP = "SKIP"
RESTORE = "RESTORE"
DELETE = "DELETE"

# In-progress and terminal shipment statuses. No new version is expected after a terminal status.
OPEN_STATUSES = ("CREATED", "PICKED_UP", "IN_TRANSIT", "EXCEPTION", "OUT_FOR_DELIVERY")
FINAL_STATUSES = ("DELIVERED", "RETURNED", "CANCELLED")

# Schema of a landed file. The batch ID is derived from the folder name.
LANDED_FILE_SCHEMA = f"""
    record_id bigint,
    shipment_id bigint,
    {LAST_MODIFIED} string,
    account_id bigint,
    status string,
    carrier string,
    service_level string,
    origin_depot string,
    destination struct<depot: string, city: string, postcode: string>,
    weight_kg double,
    is_insured boolean,
    created_at timestamp,
    promised_at timestamp,
    delivered_at timestamp,
    replaces_shipment_id bigint,
    packages array<struct<
        barcode: string,
        weight_kg: double,
        contents: array<struct<sku: string, quantity: bigint, unit_price: double>>
    >>,
    scans array<struct<scan_time: string, code: string, depot: string>>,
    notes string
"""

# Schema of a line stream message. ``end_of_stream`` is set only on the final sentinel message.
LINE_SCHEMA = """
    line_id bigint,
    source_id bigint,
    event_time timestamp,
    arrived_at timestamp,
    line string,
    end_of_stream boolean
"""
