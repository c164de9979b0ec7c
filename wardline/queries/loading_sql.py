"""DuckDB SQL queries for validating and loading staged inserts."""

# ``cells`` has one row per value for staged rows with the expected column count.
# ``stored`` is the value after type conversion, as text.
_VALIDATION_CTES = r"""
declared(table_name, position, column_name, kind, max_length) AS (VALUES
    ('person', 1, 'first_name', 'text', 50), ('person', 2, 'second_name', 'text', 50),
    ('person', 3, 'third_name', 'text', 50), ('person', 4, 'surname', 'text', 50),
    ('person', 5, 'nino', 'text', 15), ('person', 6, 'gender', 'text', 9),
    ('person', 7, 'dob', 'moment', NULL),
    ('casenotes', 1, 'case_notes', 'text', 7000),
    ('arrears', 1, 'debt', 'money', NULL), ('arrears', 2, 'credit', 'money', NULL),
    ('arrears', 3, 'pending', 'money', NULL),
    ('address', 1, 'address_line_1', 'text', 50), ('address', 2, 'address_line_2', 'text', 50),
    ('address', 3, 'address_line_3', 'text', 50), ('address', 4, 'address_line_4', 'text', 50),
    ('address', 5, 'postcode', 'text', 9), ('address', 6, 'upn', 'bigint', NULL),
    ('dependents', 1, 'name', 'text', 50), ('dependents', 2, 'age', 'int', NULL)
), shaped AS (
    SELECT * FROM load_rows staged
    WHERE len(vals) = (SELECT max(position) FROM declared WHERE table_name = staged.table_name)
), cells AS (
    SELECT *, vals[position] AS raw, trim(raw, ' ') AS text,
           CASE WHEN kind = 'text' THEN raw
                WHEN kind = 'moment' AND text >= '1753' AND regexp_full_match(
                    text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    THEN try_cast(text AS TIMESTAMP)::VARCHAR
                WHEN kind = 'bigint' AND regexp_full_match(text, '-?\d+')
                    THEN try_cast(text AS BIGINT)::VARCHAR
                WHEN kind = 'int' AND regexp_full_match(text, '-?\d+')
                    THEN try_cast(text AS INT)::VARCHAR
                WHEN kind = 'money' AND regexp_full_match(text, '-?\d+(\.\d+)?')
                     AND abs(try_cast(text AS DECIMAL(38, 0))) < 1000000000000000000
                    THEN try_cast(text AS DECIMAL(38, 0))::VARCHAR
           END AS stored
    FROM shaped JOIN declared USING (table_name)
), findings AS (
    SELECT load_seq, 'vals' AS column_name, table_name, 'shape' AS rule
    FROM load_rows ANTI JOIN shaped USING (load_seq)
    UNION ALL
    SELECT load_seq, 'person_id', table_name, 'not_null' FROM shaped WHERE person_id IS NULL
    UNION ALL
    SELECT load_seq, column_name, table_name, 'too_long' FROM cells WHERE length(raw) > max_length
    UNION ALL
    SELECT load_seq, column_name, table_name, 'bad_type' FROM cells
    WHERE raw IS NOT NULL AND stored IS NULL
), sound AS (SELECT * FROM load_rows ANTI JOIN findings USING (load_seq))
"""

LOAD_COLUMN_CHECK = f"WITH {_VALIDATION_CTES} SELECT * FROM findings"

LOAD_PRIMARY_KEY_CHECK = """
SELECT table_name, person_id, count(*) AS n_rows, min(load_seq) AS first_load_seq
FROM load_rows
WHERE table_name IN ('person', 'casenotes', 'arrears', 'address')
GROUP BY ALL
HAVING n_rows > 1 OR person_id IS NULL
"""

LOAD_FOREIGN_KEY_CHECK = """
SELECT load_seq, table_name, person_id,
       person_id IN (SELECT person_id FROM person) AS in_person_table
FROM load_rows ANTI JOIN (FROM load_rows WHERE table_name = 'person') USING (person_id)
WHERE table_name IN ('casenotes', 'arrears', 'address', 'dependents') AND person_id IS NOT NULL
"""

LOAD_ROUNDING_LOSS = f"""
WITH {_VALIDATION_CTES}
SELECT load_seq, column_name, person_id,
       try_cast(text AS DECIMAL(24, 4)) AS raw_amount,
       try_cast(stored AS DECIMAL(18, 0)) AS stored,
       (raw_amount - try_cast(stored AS DECIMAL(18, 0)))::DECIMAL(24, 4) AS lost
FROM cells SEMI JOIN sound USING (load_seq)
WHERE kind = 'money' AND rtrim(split_part(text, '.', 2), '0') <> ''
"""

SOURCE_LOAD = f"""
WITH {_VALIDATION_CTES}, kept AS (
    SELECT * FROM sound
    QUALIFY table_name = 'dependents'
         OR load_seq = min(load_seq) OVER (PARTITION BY table_name, person_id)
)
SELECT table_name,
       if(table_name = 'dependents',
          row_number() OVER (PARTITION BY table_name ORDER BY load_seq), person_id) AS row_key,
       person_id,
       (SELECT list(stored ORDER BY position) FROM cells WHERE load_seq = kept.load_seq)
           AS stored_values
FROM kept
WHERE person_id IN (SELECT person_id FROM kept WHERE table_name = 'person')
"""

SOURCE_APPEND = f"""
WITH {_VALIDATION_CTES}, holders AS (
    SELECT table_name, person_id, load_seq FROM sound WHERE table_name <> 'dependents'
    UNION ALL SELECT 'person', person_id, NULL FROM person
    UNION ALL SELECT 'casenotes', person_id, NULL FROM casenotes
    UNION ALL SELECT 'arrears', person_id, NULL FROM arrears
    UNION ALL SELECT 'address', person_id, NULL FROM address
), judged AS (
    SELECT load_seq, table_name, person_id,
           CASE WHEN load_seq IN (SELECT load_seq FROM findings) THEN 'bad_column'
                WHEN EXISTS (
                    FROM holders h
                    WHERE h.table_name = staged.table_name AND h.person_id = staged.person_id
                      AND coalesce(h.load_seq < staged.load_seq, true)) THEN 'duplicate_key'
                WHEN person_id NOT IN (SELECT person_id FROM holders WHERE table_name = 'person')
                    THEN 'no_person'
                ELSE 'loaded'
           END AS outcome
    FROM load_rows staged
)
SELECT *,
       if(table_name = 'dependents' AND outcome = 'loaded',
          (SELECT coalesce(max(id), 0) FROM dependents)
              + row_number() OVER (PARTITION BY table_name, outcome ORDER BY load_seq),
          NULL) AS new_id
FROM judged
"""

LOAD_DRY_RUN = f"""
SELECT table_name,
       count(*) AS staged,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome <> 'loaded') AS refused,
       count(*) FILTER (outcome = 'bad_column') AS bad_column,
       count(*) FILTER (outcome = 'duplicate_key') AS duplicate_key,
       count(*) FILTER (outcome = 'no_person') AS no_person
FROM ({SOURCE_APPEND})
GROUP BY table_name
"""
