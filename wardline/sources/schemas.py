"""Explicit schemas for all input tables. Schemas are never inferred from the files."""

from collections.abc import Mapping
from typing import NamedTuple

WHOLE_POUNDS_TYPE = "decimal(18,0)"


class ValueColumn(NamedTuple):
    """A non-key column of the source system, with a maximum length for string columns."""

    name: str
    type: str = "string"
    limit: int | None = None


# The source system's value columns, in the order used by staged inserts.
VALUE_COLUMNS = {
    "person": (
        ValueColumn("first_name", limit=50),
        ValueColumn("second_name", limit=50),
        ValueColumn("third_name", limit=50),
        ValueColumn("surname", limit=50),
        ValueColumn("nino", limit=15),
        ValueColumn("gender", limit=9),
        ValueColumn("dob", "timestamp_ntz"),
    ),
    "casenotes": (ValueColumn("case_notes", limit=7000),),
    "arrears": (
        ValueColumn("debt", WHOLE_POUNDS_TYPE),
        ValueColumn("credit", WHOLE_POUNDS_TYPE),
        ValueColumn("pending", WHOLE_POUNDS_TYPE),
    ),
    "address": (
        ValueColumn("address_line_1", limit=50),
        ValueColumn("address_line_2", limit=50),
        ValueColumn("address_line_3", limit=50),
        ValueColumn("address_line_4", limit=50),
        ValueColumn("postcode", limit=9),
        ValueColumn("upn", "bigint"),
    ),
    "dependents": (ValueColumn("name", limit=50), ValueColumn("age", "int")),
}

# Every source table ends with the row version and the last-modified timestamp.
TRACKING_COLUMNS = {"rv": "bigint", "modified_at": "timestamp_ntz"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def primary_key(table: str) -> str:
    """Return the name of a source table's primary key column."""
    return "id" if table == "dependents" else "person_id"


def _value_column_types(*tables: str) -> dict[str, str]:
    return {
        column.name: column.type for table in tables for column in VALUE_COLUMNS[table]
    }


def _build_source_schema(table: str, **extra_columns: str) -> dict[str, str]:
    key_columns = {primary_key(table): "bigint", "person_id": "bigint"}
    return key_columns | _value_column_types(table) | extra_columns | TRACKING_COLUMNS


SCHEMAS = {
    "person": _build_source_schema("person", ethnicity="string"),
    "casenotes": _build_source_schema("casenotes"),
    "arrears": _build_source_schema("arrears"),
    "address": _build_source_schema("address", area_id="bigint"),
    "dependents": _build_source_schema("dependents"),
    "change_log": {
        "version": "bigint",
        "table_name": "string",
        "person_id": "bigint",
        "dependent_id": "bigint",
        "op": "string",
        "committed_at": "timestamp_ntz",
        "old_row": f"struct<{to_ddl(_value_column_types(*VALUE_COLUMNS))}>",
    },
    "load_rows": {
        "load_seq": "bigint",
        "table_name": "string",
        "person_id": "bigint",
        "vals": "array<string>",
    },
    "file_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "period_date": "date",
        "sent_at": "timestamp_ntz",
        "raw_line": "binary",
    },
    "agency_records": {
        "record_id": "bigint",
        "agency": "string",
        "case_ref": "string",
        "nino": "string",
        "first_name": "string",
        "surname": "string",
        "dob": "date",
        "postcode": "string",
        "updated_at": "timestamp_ntz",
    },
    "care_events": {
        "event_id": "bigint",
        "person_id": "bigint",
        "feed": "string",
        "kind": "string",
        "event_date": "date",
        "recorded_at": "timestamp_ntz",
        "code": "string",
        "amount": "int",
        "end_date": "date",
    },
    "risk_scores": {"person_id": "bigint", "as_of": "date", "score": "double"},
    "areas": {
        "area_id": "bigint",
        "district": "string",
        "team": "string",
        "visit_slots": "int",
        "deprivation_score": "decimal(4,1)",
    },
}
