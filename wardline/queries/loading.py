"""Queries that validate staged inserts and load them into the source tables."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import loading
from wardline.plans import load
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import SourceTables, read_table, read_tables


def source_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the five source tables from staged inserts and return every row as stored."""
    result = load.rebuild_tables(
        read_table(spark, folder, "load_rows"), new_scratch_path(spark, "load")
    )
    return loading.to_staging_format(result.tables)


def source_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append staged inserts to scratch copies of the tables and return each row's load outcome."""
    scratch_path = new_scratch_path(spark, "load")
    load.copy_tables(SourceTables.read(spark, folder), scratch_path)
    result = load.append_to_tables(
        read_table(spark, folder, "load_rows"), scratch_path, "staged"
    )
    return result.outcomes.select(
        "load_seq", "table_name", "person_id", "outcome", "new_id"
    )


def load_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged rows an append would load or reject per table, without modifying data."""
    staged = read_table(spark, folder, "load_rows")
    return loading.count_outcomes(
        loading.validate_staged_rows(staged, SourceTables.read(spark, folder))
    )


def load_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged values that violate not-null key, maximum length or data type constraints."""
    return loading.find_column_violations(read_table(spark, folder, "load_rows"))


def load_primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find null or duplicate primary keys in the staged rows."""
    return loading.find_primary_key_violations(read_table(spark, folder, "load_rows"))


def load_foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged child rows with no staged parent, flagging matches in the live person table."""
    return loading.find_foreign_key_violations(
        *read_tables(spark, folder, "load_rows", "person")
    )


def load_rounding_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Report the precision lost when monetary values are rounded to whole pounds on load."""
    return loading.find_rounding_losses(read_table(spark, folder, "load_rows"))
