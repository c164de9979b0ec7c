"""Entity resolution queries across council and external agency records."""

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import matching, residents
from wardline.plans import linking
from wardline.sources.scratch import new_scratch_path
from wardline.sources.tables import read_table, read_tables

_MATCHED_TABLES = ("agency_records", "person", "address")


def match_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Write the link table that maps each agency record to its matching person, if any."""
    tables = read_tables(spark, folder, *_MATCHED_TABLES)
    return linking.write_links(*tables, new_scratch_path(spark, "matching"))


def single_resident_record(spark: SparkSession, folder: str) -> DataFrame:
    """Write one record per resident, filling missing council values from matched records."""
    tables = read_tables(spark, folder, *_MATCHED_TABLES)
    return linking.write_residents(*tables, new_scratch_path(spark, "matching"))


def resident_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate registrations and their addresses, notes and events; summarize by resident."""
    records, person, address = read_tables(spark, folder, *_MATCHED_TABLES)
    notes, events = read_tables(spark, folder, "casenotes", "care_events")
    output_path = new_scratch_path(spark, "matching")
    resident_records = linking.write_residents(records, person, address, output_path)
    enriched_person = residents.fill_missing_dobs(person, resident_records)
    merged = linking.write_merged(
        enriched_person, address, notes, events, f"{output_path}/merged"
    )
    return residents.summarize_merge(*merged)


def record_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster agency records into connected components based on shared identifiers."""
    return matching.cluster_records(read_table(spark, folder, "agency_records"))


def eda_duplicate_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Find people with duplicate council registrations."""
    return matching.find_duplicate_persons(read_table(spark, folder, "person"))
