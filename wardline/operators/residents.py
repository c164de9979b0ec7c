"""Merge duplicate registrations so that each resident has one canonical id and history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.matching import find_duplicate_persons
from wardline.operators.shaping import count_distinct_ids
from wardline.operators.skew import broadcast_or_salted_join


def fill_missing_dobs(person: DataFrame, resident_records: DataFrame) -> DataFrame:
    """Fill null dates of birth in the person table with values from other agencies."""
    dob_lookup = resident_records.select(
        "person_id", F.col("dob").cast("timestamp_ntz").alias("known")
    )
    filled = person.join(dob_lookup, "person_id").withColumn(
        "dob", F.coalesce("dob", "known")
    )
    return filled.select(person.columns)


def link_registrations(person: DataFrame) -> DataFrame:
    """Map each ``person_id`` to its ``resident_id``, the lowest id among its duplicates."""
    grouped = person.join(find_duplicate_persons(person), "person_id", "left")
    return grouped.select(
        "person_id", F.coalesce("group_id", "person_id").alias("resident_id")
    )


def merge_people(person: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Deduplicate the person table, keeping each resident's row with the lowest person_id."""
    return person.join(_get_changed_ids(id_mapping), "person_id", "anti")


def merge_details(df: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Keep one address or note per resident, by highest ``rv`` and then lowest person_id.

    The selected row is kept intact, with its original person_id in ``registered_as``. Rows with an
    unmapped person_id are unchanged.
    """
    remapped = _remap_person_ids(
        df.withColumn("registered_as", F.col("person_id")), id_mapping, "person_id"
    )
    row_struct = F.struct(remapped.drop("person_id").columns)
    latest = F.max_by(row_struct, F.struct("rv", F.bitwise_not("registered_as"))).alias(
        "kept"
    )
    return remapped.groupBy("person_id").agg(latest).select("person_id", "kept.*")


def merge_events(events: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Remap events to resident ids. Events with a null or unmapped person_id are unchanged."""
    return _remap_person_ids(events, id_mapping, "event_id")


def summarize_merge(
    id_mapping: DataFrame,
    person: DataFrame,
    address: DataFrame,
    casenotes: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Summarize each merged resident's registrations and which supplied the address and note."""
    registrations = F.sort_array(F.collect_list("person_id")).alias("registrations")
    residents = (
        id_mapping.groupBy("resident_id")
        .agg(registrations)
        .toDF("person_id", "registrations")
    )
    return (
        residents.join(
            person.select("person_id", F.col("dob").cast("date")), "person_id"
        )
        .join(
            address.selectExpr("person_id", "registered_as AS address_from"),
            "person_id",
            "left",
        )
        .join(
            casenotes.selectExpr("person_id", "registered_as AS note_from"),
            "person_id",
            "left",
        )
        .join(_count_events(events), "person_id", "left")
        .fillna({"n_events": 0})
    )


def _count_events(events: DataFrame) -> DataFrame:
    return count_distinct_ids(
        events.select("person_id", "event_id"), "event_id", "n_events"
    )


def _get_changed_ids(id_mapping: DataFrame) -> DataFrame:
    return id_mapping.filter(F.col("person_id") != F.col("resident_id"))


def _remap_person_ids(
    df: DataFrame, id_mapping: DataFrame, row_id_col: str
) -> DataFrame:
    """Replace person ids with resident ids. Joining only changed ids usually avoids a shuffle."""
    joined = broadcast_or_salted_join(
        df, _get_changed_ids(id_mapping), ["person_id"], row_id_col
    )
    remapped = joined.withColumn("person_id", F.coalesce("resident_id", "person_id"))
    return remapped.select(df.columns)
