"""DuckDB SQL queries that match records by comparing all candidate pairs."""

_NORMALIZED_IDENTIFIERS = """
nullif(regexp_extract(upper(replace(nino, ' ', '')), '^[A-Z]{2}[0-9]{6}[A-D]$'), '') AS nino,
nullif(lower(trim(surname, ' ')), '') AS surname,
dob::DATE AS dob,
nullif(upper(replace(postcode, ' ', '')), '') AS postcode
"""

# DuckDB computes Levenshtein distance over bytes, so first map each distinct character in a
# pair of surnames to a unique single-byte character.
_LINK_CTES = f"""
records AS (SELECT record_id, agency, updated_at, {_NORMALIZED_IDENTIFIERS} FROM agency_records),
people AS (SELECT person_id, {_NORMALIZED_IDENTIFIERS} FROM person LEFT JOIN address USING (person_id)),
neighbours AS (
    SELECT record_id, person_id, r.surname AS written, p.surname AS registered,
           array_to_string(list_distinct(string_split(written || registered, '')), '') AS letters,
           array_to_string(list_transform(range(1, 128), lambda n: chr(n::INT)), '') AS bytes
    FROM records r JOIN people p USING (dob, postcode)
), candidates AS (
    SELECT record_id, person_id, 'nino' AS match_rule, NULL::INT AS surname_distance
    FROM records JOIN people USING (nino)
    UNION ALL
    SELECT record_id, person_id, 'dob_postcode',
           levenshtein(translate(written, letters, bytes),
                       translate(registered, letters, bytes))::INT AS distance
    FROM neighbours
    WHERE distance <= 2
), links AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY surname_distance NULLS FIRST, person_id) = 1
)
"""

MATCH_PERSONS = f"""
WITH {_LINK_CTES}
SELECT record_id, person_id, coalesce(match_rule, 'none') AS match_rule, surname_distance
FROM records LEFT JOIN links USING (record_id)
"""

SINGLE_RESIDENT_RECORD = f"""
WITH {_LINK_CTES}, matched AS (
    SELECT *, row_number() OVER (ORDER BY updated_at NULLS FIRST, record_id) AS freshness
    FROM records JOIN links USING (record_id)
)
SELECT person_id,
       count(record_id) AS n_records,
       count(DISTINCT agency)::INT AS n_agencies,
       coalesce(p.nino, arg_max(m.nino, freshness)) AS nino,
       coalesce(p.dob, arg_max(m.dob, freshness)) AS dob,
       coalesce(p.postcode, arg_max(m.postcode, freshness)) AS postcode
FROM people p LEFT JOIN matched m USING (person_id)
GROUP BY person_id, p.nino, p.dob, p.postcode
"""

RECORD_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT record_id, nullif(agency, '') AS agency, nullif(case_ref, '') AS case_ref,
           {_NORMALIZED_IDENTIFIERS}
    FROM agency_records
), links(a, b) AS (
    SELECT a.record_id, b.record_id FROM records a JOIN records b USING (nino)
    UNION
    SELECT a.record_id, b.record_id FROM records a JOIN records b USING (agency, case_ref)
    UNION
    SELECT a.record_id, b.record_id FROM records a JOIN records b USING (surname, dob, postcode)
), reached(record_id, start_id) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT b, start_id FROM reached JOIN links ON a = record_id WHERE b > start_id
)
SELECT record_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT record_id, min(start_id) AS cluster_id FROM reached GROUP BY record_id)
"""

DUPLICATE_PERSONS = """
SELECT person_id, min(person_id) OVER same AS group_id, count(*) OVER same AS group_size
FROM person
WHERE dob IS NOT NULL AND trim(first_name, ' ') <> '' AND trim(surname, ' ') <> ''
WINDOW same AS (PARTITION BY lower(trim(first_name, ' ')), lower(trim(surname, ' ')), dob::DATE)
QUALIFY group_size > 1
"""

MERGED_RESIDENTS = f"""
WITH named AS (
    SELECT person_id, known.dob,
           nullif(lower(trim(first_name, ' ')), '') AS first_name,
           nullif(lower(trim(surname, ' ')), '') AS surname
    FROM person JOIN ({SINGLE_RESIDENT_RECORD}) known USING (person_id)
), registered AS (
    SELECT own.person_id AS registration, own.dob,
           coalesce(min(other.person_id), own.person_id) AS resident
    FROM named own LEFT JOIN named other USING (first_name, surname, dob)
    GROUP BY own.person_id, own.dob
)
SELECT resident AS person_id,
       list(registration ORDER BY registration) AS registrations,
       any_value(dob) AS dob,
       first(a.person_id ORDER BY a.rv DESC NULLS LAST, a.person_id) AS address_from,
       first(n.person_id ORDER BY n.rv DESC NULLS LAST, n.person_id) AS note_from,
       coalesce(sum(e.n_events), 0)::BIGINT AS n_events
FROM registered
LEFT JOIN address a ON a.person_id = registration
LEFT JOIN casenotes n ON n.person_id = registration
LEFT JOIN (SELECT person_id, count(DISTINCT event_id) AS n_events FROM care_events GROUP BY ALL) e
    ON e.person_id = registration
GROUP BY resident
"""
