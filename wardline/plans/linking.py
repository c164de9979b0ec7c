"""Record linkage jobs: match agency records to residents and merge duplicate registrations."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardline.operators import matching, residents
from wardline.session import run_concurrently
from wardline.sources import files
from wardline.sources.tables import table_path


class MergedTables(NamedTuple):
    """Tables with one id per resident, plus the registration-to-resident links."""

    links: DataFrame
    person: DataFrame
    address: DataFrame
    casenotes: DataFrame
    care_events: DataFrame


def write_links(
    records_df: DataFrame, person_df: DataFrame, address_df: DataFrame, output: str
) -> DataFrame:
    """Match the agency records and write ``<output>/links``."""
    return files.write_table(
        matching.match_records(records_df, person_df, address_df), f"{output}/links"
    )


def write_residents(
    records_df: DataFrame, person_df: DataFrame, address_df: DataFrame, output: str
) -> DataFrame:
    """Write the links, then use them to build ``<output>/residents``."""
    links_df = write_links(records_df, person_df, address_df, output)
    residents_df = matching.build_resident_records(
        person_df, address_df, records_df, links_df
    )
    return files.write_table(residents_df, f"{output}/residents")


def write_merged(
    person_df: DataFrame,
    address_df: DataFrame,
    casenotes_df: DataFrame,
    events_df: DataFrame,
    output: str,
) -> MergedTables:
    """Merge duplicate registrations into a new directory with the same layout as the input tables.

    Fill missing birth dates in ``person_df`` first, so registrations without one are also matched.
    """
    links_df = files.write_table(
        residents.link_registrations(person_df), f"{output}/registrations"
    )
    merged = {
        "person": residents.merge_people(person_df, links_df),
        "address": residents.merge_details(address_df, links_df),
        "casenotes": residents.merge_details(casenotes_df, links_df),
        "care_events": residents.merge_events(events_df, links_df),
    }
    writes = [
        partial(files.write_table, merged[name], table_path(output, name))
        for name in merged
    ]
    return MergedTables(links_df, *run_concurrently(person_df.sparkSession, *writes))
