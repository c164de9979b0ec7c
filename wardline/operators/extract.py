"""Build the twelve-field person extract and its rejected records report."""

from enum import StrEnum
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import personal
from wardline.functions.dates import day_month_year
from wardline.functions.delimited import DELIMITER
from wardline.functions.text import all_matching_rules, trimmed
from wardline.operators.ordering import with_global_row_number
from wardline.operators.skew import with_group_size
from wardline.sources.tables import SourceTables


class Field(NamedTuple):
    """An extract field's column name, file header label and data type."""

    name: str
    label: str
    type: str = "string"


# The agreed output schema of the extract.
FIELDS = (
    Field("UPN", "UPN"),
    Field("FirstName", "First Name"),
    Field("MiddleNames", "Middle Names"),
    Field("Surname", "Surname"),
    Field("Address", "Address"),
    Field("NINO", "NINO"),
    Field("DOB", "DOB"),
    Field("CaseNotes", "Case Notes"),
    Field("Arrears", "Arrears", personal.MONEY_TYPE),
    Field("Credit", "Credit", personal.MONEY_TYPE),
    Field("NumDependents", "Number of Dependents", "int"),
    Field("Gender", "Gender"),
)
FIELD_NAMES = tuple(field.name for field in FIELDS)
HEADER = DELIMITER.join(field.label for field in FIELDS)


class KeySource(StrEnum):
    """The source column that supplies the UPN field. It is chosen per run, never per row."""

    UPN = "upn"
    PERSON_ID = "person_id"


def build_extract(
    sources: SourceTables,
    key_source: KeySource = KeySource.UPN,
    person_ids: DataFrame | None = None,
) -> DataFrame:
    """Return ``person_id`` and the twelve extract fields for each accepted person.

    If ``person_ids`` is given, only those people are included. Every join is on person_id, so each
    table is shuffled at most once. Dependents are aggregated before joining, which also removes
    skew from a catch-all person_id.
    """
    dependent_counts = sources.dependents.groupBy("person_id").agg(
        F.count("*").alias("n_dependents")
    )
    tables = sources._replace(dependents=dependent_counts)
    if person_ids is not None:
        tables = SourceTables(
            *(df.join(person_ids, "person_id", "semi") for df in tables)
        )
    joined = (
        _get_accepted_people(tables.person, tables.address, key_source)
        .join(tables.arrears, "person_id", "left")
        .join(tables.dependents, "person_id", "left")
        .join(tables.casenotes, "person_id", "left")
    )
    field_exprs = _field_values(key_source)
    return joined.select(
        "person_id", *[field_exprs[name].alias(name) for name in FIELD_NAMES]
    )


def extracted_upn(key_source: KeySource = KeySource.UPN) -> Column:
    """Return the extract UPN for a joined person and address row, or null if it is rejected."""
    return F.when(_is_accepted(key_source), _upn(key_source))


def extracted_keys(
    sources: SourceTables, key_source: KeySource = KeySource.UPN
) -> DataFrame:
    """Return ``person_id`` and ``UPN`` for each accepted person, without building other fields."""
    accepted = _get_accepted_people(sources.person, sources.address, key_source)
    return accepted.select("person_id", _upn(key_source).alias("UPN"))


def numbered_extract(
    sources: SourceTables, key_source: KeySource = KeySource.UPN
) -> DataFrame:
    """Return ``row_no`` and the twelve fields, numbered by UPN (as a string), then person_id.

    Only the keys are sorted; row numbers are then joined back to the wide rows on person_id.
    """
    keys = extracted_keys(sources, key_source)
    row_numbers = with_global_row_number(keys, ["UPN", "person_id"], "row_no").drop(
        "UPN"
    )
    return (
        build_extract(sources, key_source)
        .join(row_numbers, "person_id")
        .select("row_no", *FIELD_NAMES)
    )


def find_rejects(
    person: DataFrame, address: DataFrame, key_source: KeySource = KeySource.UPN
) -> DataFrame:
    """Return rejected people with their raw names and all applicable reject reasons."""
    reject_rules = {
        f"{name} missing (mandatory)": F.isnull(source)
        for name, source in _mandatory_fields(key_source)
    }
    reason = all_matching_rules(reject_rules).alias("reject_reason")
    rejected = person.join(address, "person_id", "left").filter(
        ~_is_accepted(key_source)
    )
    return rejected.select("person_id", "first_name", "surname", reason)


def find_duplicate_upns(person: DataFrame, address: DataFrame) -> DataFrame:
    """Return the people whose UPN is duplicated within the extract."""
    accepted = _get_accepted_people(person, address, KeySource.UPN).select(
        "person_id", "upn"
    )
    duplicates = with_group_size(accepted, ["upn"], "person_id").filter(
        F.col("group_size") > 1
    )
    return duplicates.select(
        "person_id",
        "upn",
        F.col("group_size").alias("n_sharing"),
        F.col("group_id").alias("first_person_id"),
    )


def _mandatory_fields(key_source: KeySource) -> list[tuple[str, str]]:
    """Return (field name, source column) pairs for the mandatory fields."""
    return [("DOB", "dob"), ("UPN", KeySource(key_source).value)]


def _is_accepted(key_source: KeySource) -> Column:
    return reduce(
        and_, [F.isnotnull(source) for _, source in _mandatory_fields(key_source)]
    )


def _get_accepted_people(
    person: DataFrame, address: DataFrame, key_source: KeySource
) -> DataFrame:
    return person.join(address, "person_id", "left").filter(_is_accepted(key_source))


def _upn(key_source: KeySource) -> Column:
    return F.col(KeySource(key_source).value).cast("string")


def _field_values(key_source: KeySource) -> dict[str, Column]:
    other_address_columns = [
        "address_line_2",
        "address_line_3",
        "address_line_4",
        "postcode",
    ]
    return {
        "UPN": _upn(key_source),
        "FirstName": trimmed("first_name"),
        "MiddleNames": personal.join_middle_names(
            F.col("second_name"), F.col("third_name")
        ),
        "Surname": trimmed("surname"),
        "Address": personal.format_address(
            F.col("address_line_1"), [F.col(name) for name in other_address_columns]
        ),
        "NINO": personal.clean_nino(F.col("nino")),
        "DOB": day_month_year(F.col("dob")),
        "CaseNotes": personal.one_line_note(F.col("case_notes")),
        "Arrears": personal.money(F.col("debt")),
        "Credit": personal.money(F.col("credit")),
        "NumDependents": F.coalesce("n_dependents", F.lit(0)).cast("int"),
        "Gender": personal.gender_code(F.col("gender")),
    }
