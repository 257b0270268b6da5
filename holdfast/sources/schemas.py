"""Explicit schemas for all input tables, with columns in file order. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Mapping

MONEY_TYPE = "decimal(12,2)"
SCORE_TYPE = "decimal(5,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

TABLE_COLUMNS: dict[str, dict[str, str]] = {
    "households": {
        "household_id": "string",
        "address": "string",
        "state": "string",
        "postal_code": "string",
        "member_count": "bigint",
    },
    "parties": {
        "party_id": "string",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "email": "string",
        "phone": "string",
        "mailing_address": "string",
        "state": "string",
        "postal_code": "string",
        "created_at": TIMESTAMP_TYPE,
        "household_id": "string",
    },
    "policies": {
        "policy_id": "string",
        "party_id": "string",
        "line_of_business": "string",
        "status": "string",
        "effective_date": "date",
        "expiration_date": "date",
        "premium_amount": MONEY_TYPE,
        "deductible": MONEY_TYPE,
        "coverage_limit": MONEY_TYPE,
        "bind_date": "date",
        "cancellation_date": "date",
        "renewal_count": "bigint",
    },
    "claims": {
        "claim_id": "string",
        "policy_id": "string",
        "party_id": "string",
        "loss_date": "date",
        "report_date": "date",
        "claim_status": "string",
        "claim_type": "string",
        "reserve_amount": MONEY_TYPE,
        "paid_amount": MONEY_TYPE,
        "fault_indicator": "string",
    },
    "billing": {
        "billing_id": "string",
        "policy_id": "string",
        "party_id": "string",
        "due_date": "date",
        "amount_due": MONEY_TYPE,
        "amount_paid": MONEY_TYPE,
        "payment_date": "date",
        "payment_method": "string",
        "billing_status": "string",
    },
    "interactions": {
        "interaction_id": "string",
        "party_id": "string",
        "channel": "string",
        "direction": "string",
        "interaction_date": TIMESTAMP_TYPE,
        "duration_seconds": "bigint",
        "topic": "string",
        "transcript_text": "string",
        "summary": "string",
        "sentiment": "string",
        "sentiment_score": SCORE_TYPE,
        "resolution": "string",
        "related_policy_id": "string",
        "related_claim_id": "string",
    },
    "premium_quotes": {
        "quote_id": "string",
        "party_id": "string",
        "line_of_business": "string",
        "quoted_premium": MONEY_TYPE,
        "quote_date": "date",
        "quote_status": "string",
        "source": "string",
    },
    "model_replies": {
        "reply_id": "bigint",
        "interaction_id": "string",
        "raw_response": "string",
        "summary_vector": "array<float>",
        "replied_at": TIMESTAMP_TYPE,
    },
    "action_log": {
        "log_id": "string",
        "recommendation_id": "string",
        "party_id": "string",
        "action_type": "string",
        "executed_at": TIMESTAMP_TYPE,
        "executed_by": "string",
        "channel": "string",
        "outcome": "string",
        "notes": "string",
    },
    "action_requests": {
        "request_id": "bigint",
        "party_id": "string",
        "action_type": "string",
        "executed_by": "string",
        "requested_at": TIMESTAMP_TYPE,
    },
    "agent_questions": {
        "question_id": "bigint",
        "party_id": "string",
        "question": "string",
        "question_vector": "array<float>",
    },
    "staged_lines": {
        "line_id": "bigint",
        "target_table": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "moratoriums": {
        "state": "string",
        "start_date": "date",
        "end_date": "date",
    },
}

# Child tables reference a party. Raw tables are all those ingested from CSV extracts.
CHILD_TABLES = ("policies", "claims", "billing", "interactions", "premium_quotes")
RAW_TABLES = ("households", "parties", *CHILD_TABLES)

# Foreign keys required to load a row. The primary key is always required.
REQUIRED_KEYS = {
    "policies": ("party_id",),
    "claims": ("policy_id", "party_id"),
    "billing": ("policy_id", "party_id"),
    "interactions": ("party_id",),
}

# Maximum lengths of string columns, in characters.
MAX_LENGTHS = {"state": 2, "postal_code": 10}


def get_id_column(table: str) -> str:
    """Return the table's primary key, which is always its first column."""
    return next(iter(TABLE_COLUMNS[table]))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a ``{column: type}`` mapping to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def get_table_schema(table: str) -> str:
    """Return the DDL schema string for an input table."""
    return to_ddl(TABLE_COLUMNS[table])
