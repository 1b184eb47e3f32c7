"""Loan application schema: column names, column groups and label encoding."""

from __future__ import annotations

ROW_ID = "row_id"
LABEL = "label"
TARGET = "target"

# The fields of an application file, in order: 20 attributes and the target.
SOURCE_TYPES = {
    "checking_status": "string",
    "duration_months": "bigint",
    "credit_history": "string",
    "purpose": "string",
    "credit_amount": "bigint",
    "savings": "string",
    "employment_since": "string",
    "installment_rate": "bigint",
    "personal_status_sex": "string",
    "other_debtors": "string",
    "residence_since": "bigint",
    "property": "string",
    "age": "bigint",
    "other_plans": "string",
    "housing": "string",
    "existing_credits": "bigint",
    "job": "string",
    "dependents": "bigint",
    "telephone": "string",
    "foreign_worker": "string",
    TARGET: "bigint",
}

# The fields of a quoted CSV record, which includes its own row ID.
RECORD_TYPES = {ROW_ID: "bigint", **SOURCE_TYPES, TARGET: "int"}

SOURCE_COLUMNS = tuple(SOURCE_TYPES)
ATTRIBUTES = tuple(name for name in SOURCE_COLUMNS if name != TARGET)
NUMERIC_COLUMNS = tuple(name for name in ATTRIBUTES if SOURCE_TYPES[name] == "bigint")
CATEGORICAL_COLUMNS = tuple(
    name for name in ATTRIBUTES if SOURCE_TYPES[name] == "string"
)

# All numeric measures of a booked loan.
MEASURE_COLUMNS = (*NUMERIC_COLUMNS, "purchase_price")
# Numeric columns with a wide range; the other four are small counts and grades.
CONTINUOUS_COLUMNS = ("duration_months", "credit_amount", "age")
# Categorical columns whose levels have a natural order.
ORDINAL_COLUMNS = ("checking_status", "savings", "employment_since")

# Target 1 is a good loan (label 0) and target 2 a default (label 1).
LABEL_FROM_TARGET = f"CASE {TARGET} WHEN 1 THEN 0 WHEN 2 THEN 1 END"
# SQL predicate for each outcome group in reports.
OUTCOME_FILTERS = {
    "good": f"{LABEL} = 0",
    "default": f"{LABEL} = 1",
    "unknown": f"{LABEL} IS NULL",
    "all": "TRUE",
}

_ATTRIBUTE_FIELDS = ", ".join(f"{name} {SOURCE_TYPES[name]}" for name in ATTRIBUTES)

# Explicit schemas for the tables that are also read as streams.
STREAM_SCHEMAS = {
    "applications": (
        "row_id bigint, broker_id bigint, submitted_at timestamp_ntz, booking_period string, "
        f"currency string, purchase_price double, {_ATTRIBUTE_FIELDS}, target int"
    ),
    "incoming_applications": (
        "message_id bigint, application_id bigint, broker_id bigint, sent_at timestamp_ntz, "
        f"{_ATTRIBUTE_FIELDS}"
    ),
    "application_lines": "file_id bigint, delivered_at timestamp_ntz, line_no bigint, raw_line string",
    "model_scores": "row_id bigint, model_name string, score double, scored_at timestamp_ntz",
}
