"""DuckDB reference SQL for validating and loading delivered files."""

from wardline.queries.extract_sql import HEADER

_FIELD_PATTERN = '("([^"]|"")*"|[^|"]*)'
_MONEY_PATTERN = r"(-?\d{1,16}(\.\d\d?)?)?"
_DATE_PATTERN = r"\d\d/\d\d/\d{4}"
_COUNT_PATTERN = r"\d{1,9}"

_LINE_CTES = rf"""
decoded AS (
    SELECT *, try(decode(raw_line)) AS line FROM file_lines
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || '|', '{_FIELD_PATTERN}\|', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM decoded
), structure AS (
    SELECT *,
           CASE WHEN line IS NULL THEN 'encoding'
                WHEN regexp_matches(line, '[\r\n]') THEN 'newline'
                WHEN line_no = 1
                    THEN if(line IN ('{HEADER}', chr(65279) || '{HEADER}'), NULL, 'header')
                WHEN NOT regexp_full_match(line, '{_FIELD_PATTERN}(\|{_FIELD_PATTERN})*') THEN 'quoting'
                WHEN len(fields) = 1 THEN 'delimiter'
                WHEN len(fields) <> 12 THEN 'field_count'
           END AS structure_rule
    FROM split
), readable AS (
    SELECT *, list_filter([
        if(fields[1] = '', 'upn_missing', NULL),
        if(fields[1] <> '' AND count(*) OVER (PARTITION BY file_id, fields[1]) > 1,
           'upn_repeated', NULL),
        if(fields[7] = '', 'dob_missing', NULL),
        if(fields[7] <> '' AND NOT (regexp_full_match(fields[7], '{_DATE_PATTERN}')
               AND coalesce(year(try_strptime(fields[7], '%d/%m/%Y')) > 0, false)),
           'dob_invalid', NULL),
        if(fields[12] NOT IN ('M', 'F', 'O', 'X'), 'gender_invalid', NULL),
        if(NOT regexp_full_match(fields[9], '{_MONEY_PATTERN}'), 'arrears_invalid', NULL),
        if(NOT regexp_full_match(fields[10], '{_MONEY_PATTERN}'), 'credit_invalid', NULL),
        if(NOT regexp_full_match(fields[11], '{_COUNT_PATTERN}'), 'dependents_invalid', NULL)
    ], lambda rule: rule IS NOT NULL) AS field_rules
    FROM structure
    WHERE line_no <> 1 AND structure_rule IS NULL
), good AS (
    SELECT period_date,
           fields[1] AS UPN, nullif(fields[2], '') AS FirstName,
           nullif(fields[3], '') AS MiddleNames, nullif(fields[4], '') AS Surname,
           nullif(fields[5], '') AS Address, nullif(fields[6], '') AS NINO, fields[7] AS DOB,
           nullif(fields[8], '') AS CaseNotes,
           try_cast(fields[9] AS DECIMAL(18, 2)) AS Arrears,
           try_cast(fields[10] AS DECIMAL(18, 2)) AS Credit,
           try_cast(fields[11] AS INT) AS NumDependents, fields[12] AS Gender,
           file_id, sent_at, line_no
    FROM readable
    WHERE len(field_rules) = 0
)
"""

FILE_STRUCTURE_CHECK = f"""
WITH {_LINE_CTES}
SELECT file_id, line_no, structure_rule AS rule,
       if(rule IN ('delimiter', 'field_count'), len(fields), NULL)::INT AS n_fields
FROM structure
WHERE rule IS NOT NULL
"""

FILE_FIELD_CHECK = f"""
WITH {_LINE_CTES}
SELECT file_id, line_no, unnest(field_rules) AS rule, nullif(fields[1], '') AS UPN FROM readable
"""

FILE_VERDICTS = f"""
WITH {_LINE_CTES}
SELECT file_id,
       bool_or(line_no = 1 AND structure_rule IS NULL) AS header_ok,
       count(*) FILTER (line_no <> 1) AS data_lines,
       count(structure_rule) FILTER (line_no <> 1) AS structure_failures,
       data_lines - structure_failures - count(UPN) AS field_failures,
       count(UPN) AS good_lines,
       coalesce(sum(Arrears), 0)::DECIMAL(28, 2) AS arrears_total,
       coalesce(sum(Credit), 0)::DECIMAL(28, 2) AS credit_total,
       coalesce(sum(NumDependents), 0)::BIGINT AS dependents_total,
       header_ok AND good_lines = data_lines AS passed
FROM structure LEFT JOIN good USING (file_id, line_no)
GROUP BY file_id
"""

RECEIVED_ROWS = f"""
WITH {_LINE_CTES}
SELECT * EXCLUDE (line_no) FROM good
QUALIFY row_number() OVER (PARTITION BY UPN, period_date ORDER BY sent_at DESC, file_id DESC) = 1
"""
