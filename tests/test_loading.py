"""Test that loads are idempotent and resumable. All staged rows are synthetic."""

import pytest

from tests.support.people import person
from tests.support.results import collect_sorted_rows
from tests.support.stops import stopped_at
from tests.support.tables import source_tables, table
from wardline.operators.loading import to_staging_format
from wardline.plans import load

STAGED_ROWS = [
    {"load_seq": load_seq, "table_name": name, "person_id": person_id, "vals": vals}
    for load_seq, name, person_id, vals in [
        (1, "dependents", 2, ["Early", "4"]),
        (2, "person", 2, ["Bad", None, None, None, None, None, "1950-02-30"]),
        (3, "person", 2, ["Kept", None, None, None, None, None, " 1950-02-28 "]),
        (4, "person", 2, ["Second", None, None, None, None, None, None]),
        (5, "arrears", 2, ["34.99", "-0.4", None]),
        (8, "dependents", 1, ["Late", None]),
    ]
]


def test_rebuild_casts_types_quarantines_invalid_rows_and_is_idempotent(
    spark, tmp_path
):
    for _ in range(2):
        result = load.rebuild_tables(
            table(spark, "load_rows", STAGED_ROWS), str(tmp_path)
        )
    assert collect_sorted_rows(to_staging_format(result.tables)) == [
        ("arrears", 2, 2, ["35", "0", None]),
        ("dependents", 1, 2, ["Early", "4"]),
        ("person", 2, 2, ["Kept", None, None, None, None, None, "1950-02-28 00:00:00"]),
    ]
    rejection_reasons = dict(
        collect_sorted_rows(result.quarantine, "load_seq", "reason")
    )
    assert rejection_reasons == {2: "bad_column", 4: "duplicate_key", 8: "no_person"}
    counts = collect_sorted_rows(
        result.counts, "table_name", "staged", "loaded", "refused", "rows_held"
    )
    assert counts[-2:] == [("dependents", 2, 1, 1, 1), ("person", 3, 1, 2, 1)]


def test_append_interrupted_between_tables_resumes_without_duplicates(spark, tmp_path):
    existing = source_tables(
        spark,
        person=[person(1)],
        dependents=[{"id": 40, "person_id": 1, "name": "Old", "rv": 6}],
    )
    staged_df = table(spark, "load_rows", STAGED_ROWS)
    output_dir = str(tmp_path)
    load.copy_tables(existing, output_dir)
    with stopped_at(load, "_move_in", call=3):
        load.append_to_tables(staged_df, output_dir, "monday")
    for _ in range(2):
        result = load.append_to_tables(staged_df, output_dir, "monday")
    dependents = collect_sorted_rows(result.tables.dependents, "id", "name", "rv")
    assert dependents == [(40, "Old", 6), (41, "Early", 7), (42, "Late", 7)]
    assert collect_sorted_rows(result.tables.person, "person_id") == [(1,), (2,)]
    assert collect_sorted_rows(result.quarantine, "load_seq") == [(2,), (4,)]


def test_append_rejects_reused_batch_name_with_different_rows(spark, tmp_path):
    load.copy_tables(source_tables(spark), str(tmp_path))
    load.append_to_tables(
        table(spark, "load_rows", STAGED_ROWS[:3]), str(tmp_path), "monday"
    )
    with pytest.raises(ValueError, match="staged_rows"):
        load.append_to_tables(
            table(spark, "load_rows", STAGED_ROWS[3:]), str(tmp_path), "monday"
        )
