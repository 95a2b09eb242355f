"""Explicit schemas for the tables that the jobs read and write. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(base: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended to `base`."""
    return StructType([*base, *schema(**columns)])


IDENTITY = {"user_id": STRING, "name": STRING, "department": STRING, "role": STRING}

# Fields of a work session record, in CSV column order.
ACTIVITY_FIELDS = {
    **IDENTITY,
    "date": DATE,
    "login_time": STRING,
    "logout_time": STRING,
    "files_accessed": STRING,
    "file_sensitivity": STRING,
    "data_transferred_mb": DOUBLE,
    "usb_connected": BOOLEAN,
    "login_location": STRING,
    "ip_address": STRING,
    "application_used": STRING,
}

# The six behaviour features of a user-day, in the input order of newly trained models.
FEATURE_FIELDS = {
    "login_hour_deviation": DOUBLE,
    "data_transfer_zscore": DOUBLE,
    "is_weekend_access": INT,
    "files_outside_role_pct": DOUBLE,
    "usb_freq_7day": BIGINT,
    "distinct_locations_7day": INT,
}
FEATURE_NAMES = tuple(FEATURE_FIELDS)

ACTIVITY_LOG = schema(log_id=BIGINT, **ACTIVITY_FIELDS, is_anomaly=INT)
LIVE_ACTIVITY = schema(record_id=BIGINT, received_at=TIMESTAMP, **ACTIVITY_FIELDS)
COMBINED_ACTIVITY = schema(
    origin=STRING,
    source_id=BIGINT,
    received_at=TIMESTAMP,
    **ACTIVITY_FIELDS,
    is_anomaly=INT,
)
ACTIVITY_REQUESTS = schema(request_id=BIGINT, received_at=TIMESTAMP, body=STRING)
ACTIVITY_CSV_LINES = schema(line_id=BIGINT, source_file=STRING, line=STRING)

FEATURES = schema(**IDENTITY, date=DATE, **FEATURE_FIELDS, is_anomaly=INT)
SCORED_DAYS = extend_schema(
    FEATURES, raw_score=DOUBLE, risk_score=DOUBLE, risk_level=STRING
)

ALERTS = schema(
    alert_timestamp=TIMESTAMP,
    **IDENTITY,
    date=DATE,
    risk_score=DOUBLE,
    risk_level=STRING,
    application_used=STRING,
    files_accessed=STRING,
    login_hour_dev=DOUBLE,
    data_zscore=DOUBLE,
    files_outside_pct=DOUBLE,
)

EMPLOYEES = schema(
    **IDENTITY,
    base_location=STRING,
    is_remote=BOOLEAN,
    base_ip=STRING,
    work_hours=schema(start_hour=INT, end_hour=INT),
    resignation_date=DATE,
)
FILE_CATALOG = schema(
    entry_id=BIGINT, file_name=STRING, department=STRING, confidential=BOOLEAN
)
APPROVED_APPS = schema(department=STRING, application=STRING)
FILE_TYPE_APPS = schema(extension=STRING, department=STRING, application=STRING)

_VECTOR = ArrayType(DOUBLE)
RISK_MODELS = schema(
    model_type=STRING,
    feature_cols=ArrayType(STRING),
    scaler_mean=_VECTOR,
    scaler_scale=_VECTOR,
    layers=ArrayType(
        schema(weights=ArrayType(_VECTOR), bias=_VECTOR, activation=STRING)
    ),
    score_min=DOUBLE,
    score_max=DOUBLE,
)
FOREST_TREES = schema(
    tree_id=BIGINT,
    nodes=ArrayType(
        schema(
            feature=INT,
            threshold=DOUBLE,
            left_child=INT,
            right_child=INT,
            n_samples=INT,
        )
    ),
)
