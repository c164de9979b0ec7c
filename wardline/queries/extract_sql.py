"""DuckDB reference SQL for the full extract and its control totals."""

from wardline.queries.quality_sql import SOURCE_PROFILE

FIELDS = (
    "UPN, FirstName, MiddleNames, Surname, Address, NINO, DOB, CaseNotes, Arrears, Credit, "
    "NumDependents, Gender"
)
HEADER = (
    "UPN|First Name|Middle Names|Surname|Address|NINO|DOB|Case Notes|Arrears|Credit|"
    "Number of Dependents|Gender"
)

# Selects person_id and the twelve fields, parameterised by ``key`` column and table ``suffix``.
EXTRACT_TEMPLATE = r"""
SELECT person_id,
       {key}::VARCHAR AS UPN,
       nullif(trim(first_name, ' '), '') AS FirstName,
       nullif(trim(concat_ws(' ', trim(second_name, ' '), trim(third_name, ' ')), ' '), '')
           AS MiddleNames,
       nullif(trim(people.surname, ' '), '') AS Surname,
       nullif(trim(array_to_string(list_filter(
           [if(trim(address_line_1, ' ') ILIKE 'NO ADDRESS%', NULL, address_line_1),
            address_line_2, address_line_3, address_line_4, postcode],
           lambda part: trim(part, ' ') <> ''), ', '), ' '), '') AS Address,
       nullif(nullif(upper(replace(people.nino, ' ', '')), ''), 'UNKNOWN') AS NINO,
       strftime(people.dob, '%d/%m/%Y') AS DOB,
       nullif(trim(regexp_replace(case_notes, '[\r\n\t]', ' ', 'g'), ' '), '') AS CaseNotes,
       debt::DECIMAL(18, 2) AS Arrears,
       money.credit::DECIMAL(18, 2) AS Credit,
       (SELECT count(*) FROM dependents{suffix} d WHERE d.person_id = people.person_id)::INT
           AS NumDependents,
       if(lower(trim(people.gender, ' ')) IN ('m', 'male', 'f', 'female', 'o', 'other'),
          upper(trim(people.gender, ' ')[1]), 'X') AS Gender
FROM person{suffix} people
LEFT JOIN address{suffix} homes USING (person_id)
LEFT JOIN arrears{suffix} money USING (person_id)
LEFT JOIN casenotes{suffix} notes USING (person_id)
WHERE people.dob IS NOT NULL AND {key} IS NOT NULL
"""
EXTRACT_ROWS = EXTRACT_TEMPLATE.format(key="homes.upn", suffix="")
_EXTRACT_ROWS_BY_PERSON_ID = EXTRACT_TEMPLATE.format(key="people.person_id", suffix="")

PERSON_EXTRACT = f"""
SELECT row_number() OVER (ORDER BY UPN, person_id) AS row_no, {FIELDS} FROM ({EXTRACT_ROWS})
"""

PERSON_EXTRACT_BY_PERSON_ID = f"""
SELECT row_number() OVER (ORDER BY UPN) AS row_no, {FIELDS} FROM ({_EXTRACT_ROWS_BY_PERSON_ID})
"""

EXTRACT_REJECTS = """
SELECT person_id, first_name, surname,
       array_to_string([if(dob IS NULL, 'DOB missing (mandatory)', NULL),
                        if(upn IS NULL, 'UPN missing (mandatory)', NULL)], '; ') AS reject_reason
FROM person LEFT JOIN address USING (person_id)
WHERE reject_reason <> ''
"""

EXTRACT_SHARED_UPNS = """
SELECT person_id, upn,
       count(*) OVER (PARTITION BY upn) AS n_sharing,
       min(person_id) OVER (PARTITION BY upn) AS first_person_id
FROM person JOIN address USING (person_id)
WHERE dob IS NOT NULL AND upn IS NOT NULL
QUALIFY n_sharing > 1
"""

EXTRACT_FILE_LINES = rf"""
WITH texts AS (
    SELECT regexp_replace(coalesce(COLUMNS(*)::VARCHAR, ''), '[\r\n]', ' ', 'g') AS "\0"
    FROM ({EXTRACT_ROWS})
), lines AS (
    SELECT UPN, array_to_string(list_transform([{FIELDS}], lambda text:
        if(regexp_matches(text, '[|"]'), '"' || replace(text, '"', '""') || '"', text)
    ), '|') AS line
    FROM texts
)
SELECT 1::BIGINT AS line_no, '{HEADER}' AS csv_line
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY UPN, line), line FROM lines
"""

CONTROL_TOTALS = """
SELECT * FROM (
    SELECT count(*) AS persons_in_source,
           count(dob) AS persons_expected_in_extract,
           count(*) - count(dob) AS persons_rejected
    FROM person
) POSITIONAL JOIN (
    SELECT sum(debt)::DECIMAL(18, 2) AS total_arrears_source,
           sum(credit)::DECIMAL(18, 2) AS total_credit_source
    FROM arrears
) POSITIONAL JOIN (SELECT count(*) AS total_dependents_source FROM dependents)
"""

EXTRACT_RECONCILIATION = f"""
WITH amounts AS (
    SELECT 'persons' AS measure, person_id, 1 AS amount FROM person
    UNION ALL SELECT 'debt', person_id, debt FROM arrears
    UNION ALL SELECT 'credit', person_id, credit FROM arrears
    UNION ALL SELECT 'dependents', person_id, 1 FROM dependents
    UNION ALL SELECT unnest(['persons', 'debt', 'credit', 'dependents']), NULL, 0
), extracted AS (SELECT person_id FROM ({EXTRACT_ROWS})),
rejected AS (SELECT person_id FROM ({EXTRACT_REJECTS}))
SELECT measure,
       sum(amount)::DECIMAL(28, 2) AS source_total,
       sum(if(person_id IN (FROM extracted), amount, 0))::DECIMAL(28, 2) AS extracted_total,
       sum(if(person_id IN (FROM rejected), amount, 0))::DECIMAL(28, 2) AS rejected_total,
       source_total = extracted_total + rejected_total AS balanced
FROM amounts
GROUP BY measure
"""

# With either key source, every person is extracted or rejected, so the same orphaned child rows
# cause reconciliation to fail in both runs.
FULL_EXTRACT_RUNS = f"""
WITH files AS (
    SELECT 'upn' AS key_source, * FROM ({EXTRACT_ROWS})
    UNION ALL SELECT 'person_id', * FROM ({_EXTRACT_ROWS_BY_PERSON_ID})
), lines AS (SELECT *, count(*) OVER (PARTITION BY key_source, UPN) AS n_sharing FROM files)
SELECT key_source,
       DATE '2025-12-31' AS period_date,
       (SELECT count(*) FROM ({SOURCE_PROFILE})) AS profile_findings,
       (SELECT count(*) FROM person) AS persons,
       count(UPN) AS extracted,
       (SELECT count(*) FROM person) - count(UPN) AS rejected,
       coalesce(sum(Arrears), 0)::DECIMAL(28, 2) AS arrears_total,
       coalesce(sum(Credit), 0)::DECIMAL(28, 2) AS credit_total,
       coalesce(sum(NumDependents), 0)::BIGINT AS dependents_total,
       count(DISTINCT UPN) FILTER (n_sharing > 1) AS repeated_upns,
       balanced,
       if(balanced AND repeated_upns = 0 AND count(*) FILTER (length(DOB) <> 10) = 0,
          'delivered', 'failed') AS status
FROM (
    SELECT unnest(['upn', 'person_id']) AS key_source, bool_and(balanced) AS balanced
    FROM ({EXTRACT_RECONCILIATION})
) LEFT JOIN lines USING (key_source)
GROUP BY key_source, balanced
"""
