"""Test merging duplicate registrations into one resident and history. All people are synthetic."""

from datetime import date

from tests.support.people import DEFAULT_DOB, address, event, person
from tests.support.results import collect_sorted_rows
from tests.support.tables import write_tables
from wardline import commands
from wardline.queries.matching import resident_merge
from wardline.sources.tables import read_tables


def test_merges_duplicate_registrations_and_related_records(spark, tmp_path):
    """IDs 3, 5 and 7 are the same person; the birth date for 7 is only in an agency record."""
    name_fields = {"first_name": "Edda", "surname": "Ash"}
    nino = "QQ123456C"
    person_ids = [3, 5, 7, 7, 8, 99, None]
    events = [
        event(n, person_id, "fall", date(2024, 1, 1))
        for n, person_id in enumerate(person_ids)
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        person=[
            person(3, **name_fields),
            person(5, first_name=" EDDA", surname="ash"),
            person(7, **name_fields, dob=None, nino=nino),
            person(8, **name_fields, dob=None),
        ],
        agency_records=[
            {"record_id": 1, "agency": "gp", "nino": nino, "dob": DEFAULT_DOB.date()}
        ],
        address=[
            address(3, 30),
            address(5, None, rv=2),
            address(7, 70, rv=2),
            address(99, 1),
        ],
        casenotes=[{"person_id": 7, "case_notes": "Seen", "rv": 0}],
        care_events=[*events, events[1]],
    )
    assert collect_sorted_rows(resident_merge(spark, tables_dir)) == [
        (3, [3, 5, 7], DEFAULT_DOB.date(), 5, 7, 4),
        (8, [8], None, None, None, 1),
    ]
    commands.merge_residents(spark, tables_dir, str(tmp_path))
    addresses_df, events_df = read_tables(
        spark, f"{tmp_path}/merged", "address", "care_events"
    )
    assert collect_sorted_rows(addresses_df, "person_id", "upn") == [(3, None), (99, 1)]
    assert [
        person_id for (person_id,) in collect_sorted_rows(events_df, "person_id")
    ] == [None, 3, 3, 3, 3, 3, 8, 99]
