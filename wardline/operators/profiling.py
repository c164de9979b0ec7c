"""Data quality reports on the source tables. Values are reported raw, without cleansing."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import notes, personal
from wardline.functions.aggregates import distinct_sketch
from wardline.functions.dates import day_month_year
from wardline.operators.shaping import (
    alias_columns,
    unpivot_entries,
    union_by_name,
    with_columns_evaluated_once,
)
from wardline.operators.skew import salted_left_join
from wardline.sources.schemas import TRACKING_COLUMNS, VALUE_COLUMNS, primary_key
from wardline.sources.tables import SourceTables

# Characters that a legacy code page would corrupt or that are special in a delimited file.
_HAZARD_PATTERNS = {
    "non_ascii": r"\x{80}-\x{10FFFF}",
    "line_break": r"\r\n",
    "has_tab": r"\t",
    "has_pipe": "|",
    "has_quote": '"',
}


def find_quality_issues(
    person: DataFrame, arrears: DataFrame, address: DataFrame
) -> DataFrame:
    """Return one row per ``issue`` and source row, with the relevant raw values.

    Every arrears row is reported, because any of them may have lost pence in whole-pound columns.
    """
    line_1 = F.col("address_line_1")
    gender = F.col("gender")
    nino = F.col("nino")
    name_cols = ["first_name", "surname"]
    is_unmapped_gender = gender.isNotNull() & personal.parse_gender(gender).isNull()
    is_invalid_nino = nino.isNotNull() & personal.valid_nino(nino).isNull()
    is_incomplete_address = (
        line_1.isNull() | F.isnull("postcode") | personal.is_address_placeholder(line_1)
    )
    without_upn = person.join(
        address.filter(F.isnotnull("upn")), "person_id", "left_anti"
    )
    issues = {
        "NULL_DOB": (person.filter(F.isnull("dob")), name_cols),
        "UNMAPPED_GENDER": (person.filter(is_unmapped_gender), ["gender"]),
        "SUSPECT_NINO": (person.filter(is_invalid_nino), ["nino"]),
        "MONEY_SCALE_RISK": (arrears, ["debt", "credit", "pending"]),
        "ADDRESS_QUALITY": (
            address.filter(is_incomplete_address),
            ["address_line_1", "postcode"],
        ),
        "NULL_UPN": (without_upn, name_cols),
    }
    return union_by_name(
        df.select(F.lit(issue).alias("issue"), "person_id", *report_cols)
        for issue, (df, report_cols) in issues.items()
    )


def referential_coverage(
    person: DataFrame, address: DataFrame, arrears: DataFrame, casenotes: DataFrame
) -> DataFrame:
    """Flag each person's missing optional child records; the flag is '' if the record exists."""
    children = {
        "addr": (address, "no_address"),
        "arrears": (arrears, "no_arrears"),
        "casenotes": (casenotes, "no_casenotes"),
    }
    coverage = person.select("person_id")
    for column, (child, flag) in children.items():
        child_keys = child.select("person_id", F.lit("").alias(column))
        coverage = coverage.join(child_keys, "person_id", "left").fillna({column: flag})
    return coverage


def find_constraint_violations(sources: SourceTables) -> DataFrame:
    """Count constraint violations as ``n_rows`` per ``row_key`` and ``rule``.

    Unlike a database, files do not enforce these constraints. The rules are 'not_null' and
    'duplicate_key' for keys, 'no_person' for child rows and 'too_long' for strings.
    """
    person_ids = sources.person.select("person_id").distinct()
    return union_by_name(
        violations.select(
            F.lit(name).alias("table_name"), "row_key", "column_name", "rule", "n_rows"
        )
        for name, table in sources.by_name().items()
        for violations in _check_table_constraints(name, table, person_ids)
    )


def upn_key_overlap(address: DataFrame, person: DataFrame) -> DataFrame:
    """Find addresses whose UPN is another person's person_id and would collide on a key change."""
    candidates = address.filter(F.col("upn") != F.col("person_id")).select(
        "person_id", "upn"
    )
    person_ids = person.select(
        F.col("person_id").alias("upn"), F.lit(True).alias("is_person_id")
    )
    return (
        salted_left_join(candidates, person_ids, ["upn"], "person_id")
        .filter("is_person_id")
        .select(candidates.columns)
    )


def find_dobs_with_time(person: DataFrame) -> DataFrame:
    """Return dates of birth with a non-midnight time, along with the date shown in the extract."""
    dob = F.col("dob")
    non_midnight = person.filter(dob != dob.cast("date").cast("timestamp_ntz"))
    return non_midnight.select(
        "person_id", "dob", day_month_year(dob).alias("dob_text")
    )


def find_postcode_issues(address: DataFrame) -> DataFrame:
    """Return postcodes that are missing the space or are otherwise malformed."""
    issue = personal.postcode_issue(F.col("postcode")).alias("issue")
    return address.select("person_id", "postcode", issue).filter(F.isnotnull("issue"))


def text_hazards(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per string value that risks encoding corruption or breaking a delimited file."""
    values = union_by_name(
        _unpivot_text_columns(name, table) for name, table in tables.items()
    )
    text = F.col("text")
    flags = {
        hazard: text.rlike(f"[{characters}]")
        for hazard, characters in _HAZARD_PATTERNS.items()
    }
    unsafe_values = values.filter(text.rlike(f"[{''.join(_HAZARD_PATTERNS.values())}]"))
    return unsafe_values.select(
        "table_name", "row_key", "column_name", *alias_columns(flags)
    )


def find_contact_details(casenotes: DataFrame) -> DataFrame:
    """Find notes containing e-mail addresses or phone numbers, with a count of each."""
    note = F.col("case_notes")
    counts = {
        "n_emails": notes.count_emails(note),
        "n_phones": notes.count_phones(note),
    }
    with_counts = with_columns_evaluated_once(
        casenotes.filter(note.isNotNull()), counts
    )
    return with_counts.filter(F.col("n_emails") + F.col("n_phones") > 0).select(
        "person_id", *counts
    )


def profile_columns(sources: SourceTables) -> DataFrame:
    """Profile nulls, blanks, max length and approximate cardinality, in one scan per table."""
    return union_by_name(
        _profile_table(name, table) for name, table in sources.by_name().items()
    )


def _check_table_constraints(
    name: str, table: DataFrame, person_ids: DataFrame
) -> Iterator[DataFrame]:
    key = primary_key(name)
    rules = {
        column: F.when(F.isnull(column), "not_null") for column in (key, "person_id")
    }
    for column in VALUE_COLUMNS[name]:
        if column.limit:
            rules[column.name] = F.when(
                F.length(column.name) > column.limit, "too_long"
            )
    keyed = table.withColumn("row_key", F.col(key))
    n_rows = F.count("*").alias("n_rows")
    checks = unpivot_entries(
        "column_name", {column: {"rule": rule} for column, rule in rules.items()}
    )
    violations = keyed.select("row_key", checks).filter(F.isnotnull("rule"))
    yield violations.groupBy(violations.columns).agg(n_rows)

    duplicates = (
        keyed.dropna(subset=key).groupBy("row_key").agg(n_rows).filter("n_rows > 1")
    )
    yield duplicates.withColumns(
        {"column_name": F.lit(key), "rule": F.lit("duplicate_key")}
    )

    if name != "person":
        children = keyed.select("row_key", "person_id").dropna(subset="person_id")
        joined = salted_left_join(
            children,
            person_ids.withColumn("is_found", F.lit(True)),
            ["person_id"],
            "row_key",
        )
        orphans = joined.filter(F.isnull("is_found")).groupBy("row_key").agg(n_rows)
        yield orphans.withColumns(
            {"column_name": F.lit("person_id"), "rule": F.lit("no_person")}
        )


def _unpivot_text_columns(name: str, table: DataFrame) -> DataFrame:
    id_cols = [
        F.lit(name).alias("table_name"),
        F.col(primary_key(name)).alias("row_key"),
    ]
    string_cols = [
        column for column, data_type in table.dtypes if data_type == "string"
    ]
    return table.unpivot(id_cols, string_cols, "column_name", "text")


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    stats = {
        column: _column_statistics(F.col(column), is_text=data_type == "string")
        for column, data_type in table.dtypes
        if column not in TRACKING_COLUMNS
    }
    return table.select(
        F.lit(name).alias("table_name"), unpivot_entries("column_name", stats)
    )


def _column_statistics(value: Column, is_text: bool) -> dict[str, Column]:
    return {
        "n_rows": F.count("*"),
        "n_null": F.count("*") - F.count(value),
        "n_blank": (
            F.count_if(F.trim(value) == "") if is_text else F.lit(None).cast("bigint")
        ),
        "max_length": F.max(F.length(value)) if is_text else F.lit(None).cast("int"),
        "approx_distinct": F.hll_sketch_estimate(distinct_sketch(value)),
    }
