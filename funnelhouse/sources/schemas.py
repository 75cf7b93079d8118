"""Schemas of all input tables: columns in table order, with their Spark SQL types."""

from collections.abc import Mapping

from funnelhouse.functions.logic import column

Schema = Mapping[str, str]

TEXT = "string"
TIME = "timestamp_ntz"

# Source schemas of the five CRM feeds.
FEEDS: dict[str, Schema] = {
    "geography": {
        "country_code": TEXT,
        "country_name": TEXT,
        "region": TEXT,
        "market": TEXT,
        "currency": TEXT,
        "sales_region": TEXT,
    },
    "accounts": {
        "account_id": TEXT,
        "account_name": TEXT,
        "country_code": TEXT,
        "city": TEXT,
        "industry": TEXT,
        "employee_band": TEXT,
        "segment": TEXT,
        "created_at": TIME,
        "trial_start_date": TIME,
        "trial_end_date": TIME,
        "account_status": TEXT,
        "acquisition_channel": TEXT,
    },
    "users": {
        "user_id": TEXT,
        "account_id": TEXT,
        "full_name": TEXT,
        "email": TEXT,
        "job_role": TEXT,
        "user_status": TEXT,
        "created_at": TIME,
        "last_seen_at": TIME,
        "timezone": TEXT,
        "locale": TEXT,
        "is_admin": "int",
    },
    "deals": {
        "deal_id": TEXT,
        "account_id": TEXT,
        "owner_user_id": TEXT,
        "pipeline_id": TEXT,
        "current_stage_id": TEXT,
        "status": TEXT,
        "created_at": TIME,
        "closed_at": TIME,
        "last_stage_changed_at": TIME,
        "amount": "decimal(18,4)",
        "currency": TEXT,
        "country_code": TEXT,
        "source_system": TEXT,
    },
    "product_events": {
        "event_id": TEXT,
        "event_name": TEXT,
        "user_id": TEXT,
        "account_id": TEXT,
        "deal_id": TEXT,
        "event_timestamp": TIME,
        "ingested_at": TIME,
        "event_date": TIME,
        "platform": TEXT,
        "device_type": TEXT,
        "app_version": TEXT,
        "country_code": TEXT,
        "is_test_event": "int",
        "source_system": TEXT,
    },
}

# Load metadata columns added to every staged row.
LOAD_COLUMNS: Schema = {"batch_id": "bigint", "loaded_at": TIME, "source_file": TEXT}

STAGE_PREFIX = "stage_"
STAGE_TABLES: dict[str, Schema] = {
    STAGE_PREFIX + feed: {**fields, **LOAD_COLUMNS} for feed, fields in FEEDS.items()
}

ONBOARDING_TABLES: dict[str, Schema] = {
    "kyc_users": {
        "user_id": TEXT,
        "signup_time": TIME,
        "age": "bigint",
        "country": TEXT,
        "acquisition_source": TEXT,
        "fraud_risk_score": "double",
    },
    "kyc_devices": {
        "user_id": TEXT,
        "device_type": TEXT,
        "os": TEXT,
        "device_model": TEXT,
        "camera_quality_score": "bigint",
    },
    "kyc_network": {
        "user_id": TEXT,
        "network_type": TEXT,
        "latency_ms": "double",
        "packet_loss": "double",
        "upload_speed_mbps": "double",
    },
    "kyc_sessions": {
        "session_id": TEXT,
        "user_id": TEXT,
        "session_start": TIME,
        "time_of_day": TEXT,
    },
    "kyc_events": {
        "event_id": "bigint",
        "user_id": TEXT,
        "session_id": TEXT,
        "kyc_step": TEXT,
        "status": TEXT,
        "duration_seconds": "bigint",
        "retry_count": "bigint",
        "error_code": TEXT,
    },
}

TABLES: dict[str, Schema] = {
    **STAGE_TABLES,
    "currency_rates": {
        "currency_code": TEXT,
        "rate_to_eur": "decimal(12,6)",
        "effective_from": "date",
        "effective_to": "date",
        "notes": TEXT,
    },
    "extract_lines": {"source_file": TEXT, "line_no": "bigint", "line_text": TEXT},
    **ONBOARDING_TABLES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{column(name)} {data_type}" for name, data_type in schema.items()
    )
