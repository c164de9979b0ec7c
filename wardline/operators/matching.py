"""Record linkage: match agency records to the council's person records and to each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.personal import valid_nino
from wardline.functions.text import normalise_code, empty_to_null, normalise_name
from wardline.operators.components import connected_components
from wardline.operators.shaping import alias_columns, unpivot_entries
from wardline.operators.skew import salted_left_join, with_group_size
from wardline.operators.spelling import find_nearest_spellings
from wardline.sources.scratch import materialize

# Two agency records refer to the same person if they match on all columns of any one rule.
LINK_RULES = {
    "nino": ("nino",),
    "case": ("agency", "case_ref"),
    "identity": ("surname", "dob", "postcode"),
}

# Columns filled from matched agency records when the council's value is missing or invalid.
FILLED_COLUMNS = ("nino", "dob", "postcode")


def match_records(
    records: DataFrame, person: DataFrame, address: DataFrame
) -> DataFrame:
    """Return the matched ``person_id`` and ``match_rule`` for each agency record.

    'nino' is an exact match on a valid NINO. The fallback, 'dob_postcode', blocks on date of birth
    and postcode and picks the closest surname within two edits. Ties go to the lowest person_id.
    """
    people = _normalize_people(person, address)
    nino_lookup = (
        people.dropna(subset="nino")
        .groupBy("nino")
        .agg(F.min("person_id").alias("nino_id"))
    )
    normalized = records.select("record_id", *alias_columns(_normalized_identifiers()))
    nino_results = salted_left_join(normalized, nino_lookup, ["nino"], "record_id")
    unmatched_surname = F.when(F.isnull("nino_id"), F.col("surname")).alias("name")
    blocking_keys = ["dob", "postcode"]
    nino_results = materialize(
        nino_results.select("record_id", "nino_id", *blocking_keys, unmatched_surname)
    )

    candidates = people.select(*blocking_keys, "surname", "person_id").toDF(
        *blocking_keys, "name", "known_id"
    )
    matched = salted_left_join(
        nino_results,
        find_nearest_spellings(nino_results, candidates, blocking_keys),
        [*blocking_keys, "name"],
        "record_id",
    )
    rule = F.when(F.isnotnull("nino_id"), "nino").when(
        F.isnotnull("known_id"), "dob_postcode"
    )
    return matched.select(
        "record_id",
        F.coalesce("nino_id", "known_id").alias("person_id"),
        rule.otherwise("none").alias("match_rule"),
        F.col("distance").alias("surname_distance"),
    )


def cluster_records(records: DataFrame) -> DataFrame:
    """Return each agency record's ``cluster_id`` (the lowest record_id) and ``cluster_size``.

    Clusters are the connected components formed by ``LINK_RULES``. Records that share a key get
    one edge to the lowest record_id for that key, rather than pairwise edges.
    """
    exact_keys = {column: empty_to_null(column) for column in ("agency", "case_ref")}
    normalized = records.select(
        "record_id", *alias_columns(_normalized_identifiers() | exact_keys)
    )
    link_keys = {
        rule: {"key": _link_key(columns)} for rule, columns in LINK_RULES.items()
    }
    keyed = normalized.select("record_id", unpivot_entries("rule", link_keys)).filter(
        F.isnotnull("key")
    )
    edges = with_group_size(keyed, ["rule", "key"], "record_id").select(
        "record_id", "group_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "record_id")
    labelled = records.select("record_id").join(components, "record_id", "left")
    return with_group_size(labelled, ["component"], "record_id").select(
        "record_id",
        F.col("group_id").alias("cluster_id"),
        F.col("group_size").alias("cluster_size"),
    )


def build_resident_records(
    person: DataFrame, address: DataFrame, records: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return one row per person, filling nulls with the latest non-null matched agency value.

    ``matches`` is the output of ``match_records``.
    """
    matched = records.select(
        "record_id", "agency", "updated_at", *alias_columns(_normalized_identifiers())
    ).join(matches.select("record_id", "person_id").dropna(), "record_id")
    recency_key = F.struct("updated_at", "record_id")
    agency_values = matched.groupBy("person_id").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("agency").cast("int").alias("n_agencies"),
        *[
            F.max_by(column, F.when(F.isnotnull(column), recency_key)).alias(
                f"offered_{column}"
            )
            for column in FILLED_COLUMNS
        ],
    )
    coalesced = {
        column: F.coalesce(column, f"offered_{column}") for column in FILLED_COLUMNS
    }
    return (
        _normalize_people(person, address)
        .join(agency_values, "person_id", "left")
        .select("person_id", "n_records", "n_agencies", *alias_columns(coalesced))
        .fillna(0, ["n_records", "n_agencies"])
    )


def find_duplicate_persons(person: DataFrame) -> DataFrame:
    """Find duplicate registrations with the same first name, surname and date of birth."""
    match_keys = {
        "first_name": normalise_name("first_name"),
        "surname": normalise_name("surname"),
        "dob": F.col("dob").cast("date"),
    }
    people = person.select("person_id", *alias_columns(match_keys))
    grouped = with_group_size(people, list(match_keys), "person_id")
    return grouped.filter(F.col("group_size") > 1).select(
        "person_id", "group_id", "group_size"
    )


def _normalized_identifiers() -> dict[str, Column]:
    """Return identifier expressions normalized for matching; invalid values become null."""
    return {
        "nino": valid_nino(F.col("nino")),
        "surname": normalise_name("surname"),
        "dob": F.col("dob").cast("date"),
        "postcode": normalise_code("postcode"),
    }


def _normalize_people(person: DataFrame, address: DataFrame) -> DataFrame:
    return person.join(address, "person_id", "left").select(
        "person_id", *alias_columns(_normalized_identifiers())
    )


def _link_key(columns: tuple[str, ...]) -> Column:
    """Build a composite key, null if any part is null. Length prefixes prevent collisions."""
    parts = [F.col(column).cast("string") for column in columns]
    return F.concat(
        *[F.concat(F.length(part).cast("string"), F.lit(":"), part) for part in parts]
    )
