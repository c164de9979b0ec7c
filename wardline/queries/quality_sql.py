"""DuckDB SQL for the data-quality reports."""

_TEXT_VALUES = """
SELECT 'person' AS table_name, person_id AS row_key, column_name, text
FROM person UNPIVOT (text FOR column_name IN (
    first_name, second_name, third_name, surname, nino, gender, ethnicity))
UNION ALL
SELECT 'address', person_id, column_name, text
FROM address UNPIVOT (text FOR column_name IN (
    address_line_1, address_line_2, address_line_3, address_line_4, postcode))
UNION ALL SELECT 'casenotes', person_id, 'case_notes', case_notes FROM casenotes
UNION ALL SELECT 'dependents', id, 'name', name FROM dependents
"""

SOURCE_PROFILE = """
SELECT 'NULL_DOB' AS issue, person_id, first_name, surname FROM person WHERE dob IS NULL
UNION ALL BY NAME
SELECT 'UNMAPPED_GENDER' AS issue, person_id, gender FROM person
WHERE lower(trim(gender, ' ')) NOT IN ('m', 'male', 'f', 'female', 'o', 'other', 'x', 'unknown')
UNION ALL BY NAME
SELECT 'SUSPECT_NINO' AS issue, person_id, nino FROM person
WHERE NOT regexp_full_match(upper(replace(nino, ' ', '')), '[A-Z]{2}[0-9]{6}[A-D]')
UNION ALL BY NAME
SELECT 'MONEY_SCALE_RISK' AS issue, person_id, debt, credit, pending FROM arrears
UNION ALL BY NAME
SELECT 'ADDRESS_QUALITY' AS issue, person_id, address_line_1, postcode FROM address
WHERE postcode IS NULL OR coalesce(address_line_1 ILIKE 'NO ADDRESS%', true)
UNION ALL BY NAME
SELECT 'NULL_UPN' AS issue, person_id, first_name, surname FROM person
WHERE person_id NOT IN (SELECT person_id FROM address WHERE upn IS NOT NULL)
"""

SOURCE_CONSTRAINT_CHECK = f"""
WITH keys(table_name, key_name, row_key, person_id) AS (
    SELECT 'person', 'person_id', person_id, person_id FROM person
    UNION ALL SELECT 'casenotes', 'person_id', person_id, person_id FROM casenotes
    UNION ALL SELECT 'arrears', 'person_id', person_id, person_id FROM arrears
    UNION ALL SELECT 'address', 'person_id', person_id, person_id FROM address
    UNION ALL SELECT 'dependents', 'id', id, person_id FROM dependents
), breaches AS (
    SELECT table_name, row_key, column_name, 'too_long' AS rule FROM ({_TEXT_VALUES})
    WHERE length(text) > CASE column_name
        WHEN 'nino' THEN 15 WHEN 'gender' THEN 9 WHEN 'postcode' THEN 9
        WHEN 'case_notes' THEN 7000 WHEN 'ethnicity' THEN NULL ELSE 50 END
    UNION ALL
    SELECT table_name, row_key, key_name, 'not_null' FROM keys WHERE row_key IS NULL
    UNION ALL
    SELECT 'dependents', id, 'person_id', 'not_null' FROM dependents WHERE person_id IS NULL
    UNION ALL
    SELECT table_name, row_key, key_name, 'duplicate_key' FROM keys
    QUALIFY count(row_key) OVER (PARTITION BY table_name, row_key) > 1
    UNION ALL
    SELECT table_name, row_key, 'person_id', 'no_person'
    FROM keys ANTI JOIN person USING (person_id)
    WHERE person_id IS NOT NULL
)
SELECT *, count(*) AS n_rows FROM breaches GROUP BY ALL
"""

TABLE_ROW_COUNTS = """
SELECT 'person' AS table_name, count(*) AS n_rows FROM person
UNION ALL SELECT 'casenotes', count(*) FROM casenotes
UNION ALL SELECT 'arrears', count(*) FROM arrears
UNION ALL SELECT 'address', count(*) FROM address
UNION ALL SELECT 'dependents', count(*) FROM dependents
"""

REFERENTIAL_COVERAGE = """
SELECT person_id,
       if(person_id IN (SELECT person_id FROM address), '', 'no_address') AS addr,
       if(person_id IN (SELECT person_id FROM arrears), '', 'no_arrears') AS arrears,
       if(person_id IN (SELECT person_id FROM casenotes), '', 'no_casenotes') AS casenotes
FROM person
"""

UPN_KEY_OVERLAP = """
SELECT person_id, upn FROM address
WHERE upn <> person_id AND upn IN (SELECT person_id FROM person)
"""

DOB_TIME_COMPONENT = """
SELECT person_id, dob, strftime(dob, '%d/%m/%Y') AS dob_text FROM person
WHERE dob::TIME <> TIME '00:00:00'
"""

TEXT_HAZARDS = f"""
SELECT table_name, row_key, column_name,
       strlen(text) > length(text) AS non_ascii,
       contains(text, chr(13)) OR contains(text, chr(10)) AS line_break,
       contains(text, chr(9)) AS has_tab,
       contains(text, '|') AS has_pipe,
       contains(text, '"') AS has_quote
FROM ({_TEXT_VALUES})
WHERE non_ascii OR line_break OR has_tab OR has_pipe OR has_quote
"""

POSTCODE_FORMAT = """
WITH codes AS (SELECT person_id, postcode, trim(postcode, ' ') AS code FROM address)
SELECT person_id, postcode,
       if(regexp_full_match(code, '[A-Za-z]{1,2}[0-9][A-Za-z0-9]?[0-9][A-Za-z]{2}'),
          'missing_space', 'malformed') AS issue
FROM codes
WHERE code <> '' AND NOT regexp_full_match(code, '[A-Za-z]{1,2}[0-9][A-Za-z0-9]? [0-9][A-Za-z]{2}')
"""

# DuckDB regexes don't support lookarounds, so wrap each digit sequence in < and > first.
NOTES_CONTACT_DETAILS = r"""
WITH bracketed AS (
    SELECT person_id, case_notes,
           replace(regexp_replace(translate(case_notes, '<>', '##'), '([0-9]+)', '<\1>', 'g'),
                   '>+', '>#') AS runs
    FROM casenotes
)
SELECT person_id,
       len(regexp_extract_all(
           case_notes, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'))::INT AS n_emails,
       len(regexp_extract_all(runs, '(<0|\+<44)((> <)?[0-9]){10}>'))::INT AS n_phones
FROM bracketed
WHERE n_emails + n_phones > 0
"""
