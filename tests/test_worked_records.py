"""Tests for loading, data quality and matching, using synthetic people and hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from tests.support.people import DEFAULT_DOB, address, change, person
from tests.support.results import collect_sorted_rows
from tests.support.tables import write_tables
from wardline.queries import loading, matching, quality


def test_rounds_half_away_from_zero(spark, tmp_path):
    staged_values = [
        ["2.5", "-2.5", "3.00"],
        ["0.49999", None, None],
        ["1.5", "lots", None],
    ]
    base_row = {"table_name": "arrears", "person_id": 1}
    rows = [
        base_row | {"load_seq": n, "vals": vals} for n, vals in enumerate(staged_values)
    ]
    losses_df = loading.load_rounding_loss(
        spark, write_tables(tmp_path, load_rows=rows)
    )
    half = Decimal("0.5")
    assert collect_sorted_rows(losses_df.drop("person_id")) == [
        (0, "credit", Decimal("-2.5"), -3, half),
        (0, "debt", Decimal("2.5"), 3, -half),
        (1, "debt", half, 0, half),
    ]


def test_flags_unsafe_characters_in_text_columns(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        person=[
            person(
                1, first_name="O'Dell\x7f", surname="\N{LEFT DOUBLE QUOTATION MARK}Ash"
            )
        ],
        casenotes=[{"person_id": 1, "case_notes": 'a\r"b"'}],
        dependents=[{"id": 7, "person_id": 1, "name": "a|\tb"}],
    )
    assert collect_sorted_rows(quality.text_hazards(spark, tables)) == [
        ("casenotes", 1, "case_notes", False, True, False, False, True),
        ("dependents", 7, "name", False, False, True, True, False),
        ("person", 1, "surname", True, False, False, False, False),
    ]


def test_fills_missing_fields_from_latest_record_with_a_value(spark, tmp_path):
    agency_rows = [
        (1, "gp", datetime(2025, 1, 1), date(1941, 1, 1), "aa1 1aa"),
        (2, "gp", datetime(2025, 1, 1), date(1942, 2, 2), " "),
        (3, "housing", None, date(1943, 3, 3), "BB1 1BB"),
    ]
    columns = ("record_id", "agency", "updated_at", "dob", "postcode")
    tables = write_tables(
        tmp_path,
        person=[person(1, nino="qq 123456 c", dob=None), person(2, nino="UNKNOWN")],
        agency_records=[
            dict(zip(columns, row), nino="QQ123456C") for row in agency_rows
        ],
    )
    assert collect_sorted_rows(matching.single_resident_record(spark, tables)) == [
        (1, 3, 2, "QQ123456C", date(1942, 2, 2), "AA11AA"),
        (2, 0, 0, None, DEFAULT_DOB.date(), None),
    ]
