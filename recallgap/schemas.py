"""Schemas for the stored tables, raw feeds and lookup tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Composite vehicle key: make, model and model year strings, matched exactly.
VEHICLE_KEY = ("maketxt", "modeltxt", "yeartxt")
# Column names for the same key in API requests and in display output.
REQUEST_VEHICLE_KEY = ("make", "model", "model_year")
DISPLAY_VEHICLE_KEY = ("make", "model", "year")

_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _build_schema(column_names: str, **types: DataType) -> StructType:
    """Build a schema of nullable columns, which are strings unless overridden in `types`."""
    return StructType(
        [
            StructField(name, types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


# Column order and spelling match the public complaint dataset.
COMPLAINTS = _build_schema(
    """
    cmplid odino mfr_name maketxt modeltxt yeartxt crash faildate fire injured deaths compdesc
    city state vin datea ldate miles occurences cdescr cmpl_type police_rpt_yn purch_dt
    orig_owner_yn anti_brakes_yn cruise_cont_yn num_cyls drive_train fuel_sys fuel_type
    trans_type veh_speed dot tire_size loc_of_tire tire_fail_type orig_equip_yn manuf_dt
    seat_type restraint_type dealer_name dealer_tel dealer_city dealer_state dealer_zip
    prod_type repaired_yn medical_attn vehicles_towed_yn
    """,
    injured=_LONG,
    deaths=_LONG,
    miles=_LONG,
    occurences=_LONG,
    num_cyls=_LONG,
    veh_speed=_LONG,
)

# Column order and spelling match the public recall dataset.
RECALLS = _build_schema(
    """
    record_id campno maketxt modeltxt yeartxt mfgcampno compname mfgname bgman endman rcltypecd
    potaff odate influenced_by mfgtxt rcdate datea rpno fmvss desc_defect conequence_defect
    corrective_action notes rcl_cmpt_id mfr_comp_name mfr_comp_desc mfr_comp_ptno do_not_drive
    park_outside
    """,
    record_id=_LONG,
    potaff=_LONG,
)

COMPLAINT_TOTALS = _build_schema(
    "maketxt modeltxt yeartxt compdesc total_complaints crashes fires injuries deaths",
    total_complaints=_LONG,
    crashes=_LONG,
    fires=_LONG,
    injuries=_LONG,
    deaths=_LONG,
)

DUMP_LINES = _build_schema(
    "line_id file_name line_bytes", line_id=_LONG, line_bytes=BinaryType()
)

COMPLAINT_RESPONSES = _build_schema(
    "response_id fetched_at make model model_year http_status body",
    response_id=_LONG,
    fetched_at=_TIME,
    http_status=_INT,
)

RECALL_RESPONSES = _build_schema(
    "response_id fetched_at make model model_year attempt http_status body",
    response_id=_LONG,
    fetched_at=_TIME,
    attempt=_INT,
    http_status=_INT,
)

ETL_STATE = _build_schema("state_key state_value updated_at", updated_at=_TIME)

STATE_WRITES = _build_schema(
    "write_id state_key state_value written_at", write_id=_LONG, written_at=_TIME
)

SEEN_IDS = _build_schema("state_key seen_id")
# State keys that store each feed's previously seen IDs.
SEEN_COMPLAINTS_KEY = "seen_odi_numbers"
SEEN_CAMPAIGNS_KEY = "seen_campaign_numbers"

ALERT_STATE = _build_schema("alert_name last_payload_hash updated_at", updated_at=_TIME)

ALERT_PAYLOAD = _build_schema("position make model year value category", position=_INT)

ALERT_OUTBOX = _build_schema(
    """
    alert_name payload_hash previous_hash zero_recall_vehicles ratio_vehicles created_at message
    payload
    """,
    zero_recall_vehicles=_LONG,
    ratio_vehicles=_LONG,
    created_at=_TIME,
    payload=ArrayType(ALERT_PAYLOAD),
)

QUARANTINE = _build_schema(
    "line_id file_name reason line_bytes", line_id=_LONG, line_bytes=BinaryType()
)

IDLESS_RECORDS = _build_schema(
    "feed response_id result_index", response_id=_LONG, result_index=_INT
)

INCIDENTS = _build_schema(
    """
    incident_id complaint_rows make model model_year filed_date failed_date crash fire injured
    deaths systems
    """,
    complaint_rows=_LONG,
    model_year=_INT,
    filed_date=DateType(),
    failed_date=DateType(),
    crash=BooleanType(),
    fire=BooleanType(),
    injured=_LONG,
    deaths=_LONG,
)

DUMP_LOG = _build_schema(
    "file_name data_lines accepted_lines inserted_rows",
    data_lines=_LONG,
    accepted_lines=_LONG,
    inserted_rows=_LONG,
)

MAKE_ALIASES = _build_schema("alias_name maketxt")

MODEL_CATALOG = _build_schema("model_id maketxt modeltxt", model_id=_LONG)

COMPONENT_SUPPLIERS = _build_schema(
    "supply_id model_id system_name supplier_name first_year last_year",
    supply_id=_LONG,
    model_id=_LONG,
    first_year=_INT,
    last_year=_INT,
)

INPUT_TABLES = {
    "complaints": COMPLAINTS,
    "recalls": RECALLS,
    "complaint_file_lines": DUMP_LINES,
    "complaint_responses": COMPLAINT_RESPONSES,
    "recall_responses": RECALL_RESPONSES,
    "etl_state": ETL_STATE,
    "state_writes": STATE_WRITES,
    "alert_state": ALERT_STATE,
    "make_aliases": MAKE_ALIASES,
    "model_catalog": MODEL_CATALOG,
    "component_suppliers": COMPONENT_SUPPLIERS,
}
