"""Detect third-party names in case notes.

A regex cannot distinguish names from other capitalised words, so the person table is used as a
dictionary of first names and surnames. Workers may not be residents, so a preceding role or title,
or a first.last e-mail address, counts as evidence without a dictionary match. Two capitalised
words next to a contact cue, such as "met" or "rang", count as weaker evidence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import first_matching_rule, normalise_name
from wardline.operators.shaping import alias_columns, unpivot_entries, union_by_name
from wardline.operators.skew import salted_left_join
from wardline.sources.scratch import materialize

# Roles precede a worker's name; titles can precede any name.
ROLES = (
    "councillor",
    "doctor",
    "dr",
    "manager",
    "nurse",
    "officer",
    "therapist",
    "warden",
    "worker",
)
TITLES = ("miss", "mr", "mrs", "ms", "mx")

# Cues suggesting that the next two capitalised words are a contact's name.
CONTACT_CUES = (
    "call",
    "called",
    "contact",
    "met",
    "phone",
    "rang",
    "ring",
    "spoke to",
    "with",
)

# Lower-case particles that can start a surname.
PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "der",
    "di",
    "du",
    "la",
    "le",
    "van",
    "von",
)

# Placeholders that staff enter when a name is unknown. These are not real names.
PLACEHOLDER_NAMES = (
    "anonymous",
    "none",
    "occupier",
    "resident",
    "tenant",
    "test",
    "unknown",
)

# Evidence types, strongest first.
EVIDENCE_TYPES = ("role", "title", "full_name", "email", "contact", "first_name")

_FIRST_NAME_COLUMNS = ("first_name", "second_name", "third_name")

_WORD = r"\p{Lu}[\p{L}\p{M}]*+(?:(?:-|['’](?![sS]\b))[\p{L}\p{M}]++)*+"
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)})\h++)*+"
_CUE = rf"(?=[A-Za-z]++\.?\s++\p{{Lu}})(?i:(?:dr|mr|mrs|ms|mx)\.|{'|'.join(ROLES + TITLES)})\s++"
_SENTENCE_END = r'[.!?\n"]'
_SEPARATOR = rf"[\s\p{{Punct}}\xA0\u2010-\u2026](?:(?<={_SENTENCE_END})\h++)?+"
# A span of capitalised words, including the preceding separator and optional role or title.
_CAPITALISED_SPAN = rf"{_SEPARATOR}(?:{_CUE})?{_WORD}(?:\h++{_PARTICLES}{_WORD})*+"
_TWO_WORDS = rf"{_WORD}\h++{_PARTICLES}{_WORD}"
_PHONE_FOLLOWS = r"(?=(?:\h++on|\h*+[,:(])?\h*+\+?[0-9][0-9 ]{8,})"
_CONTACT_PATTERNS = (
    rf"\b(?i:{'|'.join(CONTACT_CUES)})\h++({_TWO_WORDS})",
    rf"(?<=\p{{Ll}}\h)({_TWO_WORDS}){_PHONE_FOLLOWS}",
)
_EMAIL_NAME = r"(?<![\w.-])[A-Za-z-]{2,}+\.[A-Za-z-]{2,}+(?=[0-9]*+@[A-Za-z0-9])"


def find_named_third_parties(casenotes: DataFrame, person: DataFrame) -> DataFrame:
    """Return one row per case note that names someone other than its resident.

    ``names`` holds the distinct names as written, ``n_mentions`` counts every occurrence and
    ``evidence`` is the strongest type found. A first name alone counts only if the resident is
    known to have a different one.
    """
    residents = person.select(
        "person_id",
        _tokenize_name(F.concat_ws(" ", *_FIRST_NAME_COLUMNS, "surname")).alias(
            "own_parts"
        ),
        (~normalise_name("first_name").isin(*PLACEHOLDER_NAMES)).alias(
            "has_first_name"
        ),
    )
    is_own_name = (
        F.array_size(F.array_except(_tokenize_name(F.col("name")), "own_parts")) == 0
    )
    return (
        union_by_name(
            [
                _extract_names_from_text(casenotes, person),
                _extract_names_from_emails(casenotes),
            ]
        )
        .join(residents, "person_id", "left")
        .filter(~is_own_name.eqNullSafe(True))
        .filter((F.col("evidence") != "first_name") | F.col("has_first_name"))
        .groupBy("person_id")
        .agg(
            F.count("*").cast("int").alias("n_mentions"),
            F.sort_array(F.collect_set("name")).alias("names"),
            _strongest_evidence(),
            F.bool_or(F.col("evidence") == "role").alias("names_worker"),
        )
    )


def _extract_names_from_text(casenotes: DataFrame, person: DataFrame) -> DataFrame:
    """Extract names, each running from a span's first token with evidence to the span's end."""
    spans = materialize(_extract_capitalised_spans(casenotes))
    span_key = ["person_id", "run_no"]
    pos, cue = F.col("place"), F.col("cue")
    bigram = F.array_join(F.slice("words", pos + 1, 2), " ")
    tokens = spans.select("*", F.posexplode("words").alias("place", "word")).select(
        *span_key,
        pos,
        F.lower("word").alias("word"),
        F.lower(F.get("words", pos - 1)).alias("cue"),
        (pos > F.col("first_telling")).alias("follows_capital"),
        (pos < F.array_size("words") - 1).alias("precedes_capital"),
        F.array_contains("contacts", bigram).alias("starts_contact"),
    )
    ends_name = F.col("is_surname") & F.col("follows_capital")
    evidence_rules = {
        "role": cue.isin(*ROLES),
        "title": cue.isin(*TITLES),
        "full_name": ends_name | (F.col("is_first_name") & F.col("precedes_capital")),
        "contact": F.col("starts_contact"),
        "first_name": F.col("is_first_name"),
    }
    start = F.when((F.col("evidence") == "full_name") & ends_name, pos - 1).otherwise(
        pos
    )
    name = F.array_join(
        F.slice("words", F.col("start") + 1, F.array_size("words")), " "
    )
    return (
        salted_left_join(tokens, _build_name_dictionary(person), ["word"], "person_id")
        .withColumn("evidence", first_matching_rule(evidence_rules))
        .filter(F.isnotnull("evidence") & ~F.col("word").isin(*ROLES, *TITLES))
        .groupBy(span_key)
        .agg(F.min(start).alias("start"), _strongest_evidence())
        .join(spans, span_key)
        .select("person_id", name.alias("name"), "evidence")
    )


def _extract_capitalised_spans(casenotes: DataFrame) -> DataFrame:
    """Return each span's ``words``, ``contacts`` and the index of its first mid-sentence token.

    A capital at the start of a sentence, as in "Will call back", is not evidence of a name.
    """
    spans = F.regexp_extract_all(
        F.concat(F.lit("."), "case_notes"), F.lit(_CAPITALISED_SPAN), 0
    )
    tokens = F.regexp_extract_all("run", F.lit(rf"{_PARTICLES}\p{{L}}[^\s\h.]*+"), 0)
    first_candidate_pos = (
        F.col("run").rlike(rf"\A[^\p{{L}}]*?{_SENTENCE_END}").cast("int")
    )
    contact_names = F.concat(
        *[
            F.regexp_extract_all("case_notes", F.lit(pattern), 1)
            for pattern in _CONTACT_PATTERNS
        ]
    )
    span_columns = {
        "words": tokens,
        "contacts": F.filter("contacted", lambda name: F.col("run").contains(name)),
        "first_telling": first_candidate_pos,
    }
    return (
        casenotes.withColumn("contacted", F.array_distinct(contact_names))
        .select("person_id", "contacted", F.posexplode(spans).alias("run_no", "run"))
        .select("person_id", "run_no", *alias_columns(span_columns))
        .filter(F.array_size("words") > F.col("first_telling"))
    )


def _extract_names_from_emails(casenotes: DataFrame) -> DataFrame:
    email_names = F.regexp_extract_all("case_notes", F.lit(_EMAIL_NAME), 0)
    return casenotes.filter(F.col("case_notes").contains("@")).select(
        "person_id",
        F.explode(email_names).alias("name"),
        F.lit("email").alias("evidence"),
    )


def _build_name_dictionary(person: DataFrame) -> DataFrame:
    names = {
        column: {"word": normalise_name(column)}
        for column in (*_FIRST_NAME_COLUMNS, "surname")
    }
    is_surname = F.col("column") == "surname"
    name_flags = {
        "is_first_name": F.bool_or(~is_surname),
        "is_surname": F.bool_or(is_surname),
    }
    return (
        person.select(unpivot_entries("column", names))
        .filter(~F.col("word").isin(*PLACEHOLDER_NAMES))
        .groupBy("word")
        .agg(*alias_columns(name_flags))
    )


def _strongest_evidence() -> Column:
    rank = F.array_position(F.lit(list(EVIDENCE_TYPES)), F.col("evidence"))
    return F.min_by("evidence", rank).alias("evidence")


def _tokenize_name(name: Column) -> Column:
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{M}]++"), 0)
