"""Data-quality reports on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import profiling
from wardline.operators.named_people import find_named_third_parties
from wardline.operators.reconciliation import row_counts
from wardline.sources.tables import SourceTables, read_table, read_tables


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six pre-extract data-quality checks and return the issues with their raw values."""
    return profiling.find_quality_issues(
        *read_tables(spark, folder, "person", "arrears", "address")
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: nulls, blanks, maximum length and approximate distinct count."""
    return profiling.profile_columns(SourceTables.read(spark, folder))


def source_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find source rows that violate key or length constraints, which files don't enforce."""
    return profiling.find_constraint_violations(SourceTables.read(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each source table as a quick check that the data was loaded."""
    return row_counts(SourceTables.read(spark, folder))


def referential_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Flag missing address, arrears and case note records for each person."""
    tables = read_tables(spark, folder, "person", "address", "arrears", "casenotes")
    return profiling.referential_coverage(*tables)


def upn_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find UPNs that collide with another person's ID, making an extract key change unsafe."""
    return profiling.upn_key_overlap(*read_tables(spark, folder, "address", "person"))


def dob_time_component(spark: SparkSession, folder: str) -> DataFrame:
    """Find dates of birth with a spurious time component."""
    return profiling.find_dobs_with_time(read_table(spark, folder, "person"))


def text_hazards(spark: SparkSession, folder: str) -> DataFrame:
    """Find text values that could be corrupted in transit or break a delimited file."""
    text_tables = ("person", "casenotes", "address", "dependents")
    return profiling.text_hazards(
        {name: read_table(spark, folder, name) for name in text_tables}
    )


def postcode_format(spark: SparkSession, folder: str) -> DataFrame:
    """Find postcodes that are missing a space or are otherwise malformed."""
    return profiling.find_postcode_issues(read_table(spark, folder, "address"))


def notes_contact_details(spark: SparkSession, folder: str) -> DataFrame:
    """Find case notes that contain email addresses or phone numbers."""
    return profiling.find_contact_details(read_table(spark, folder, "casenotes"))


def notes_named_people(spark: SparkSession, folder: str) -> DataFrame:
    """Find case notes that name a worker or other third party, for review before export."""
    return find_named_third_parties(*read_tables(spark, folder, "casenotes", "person"))
