"""DuckDB reference SQL for the incremental extracts, computed by comparing two full extracts."""

from wardline.queries.extract_sql import EXTRACT_ROWS, EXTRACT_TEMPLATE, FIELDS

# ``earlier`` is the extract as of the watermark; ``latest`` is the current extract.
_EXTRACT_CTES = f"""
mark AS (
    SELECT coalesce(max(version), 0) FROM change_log WHERE committed_at < DATE '2025-12-25'
), later AS (
    SELECT DISTINCT * FROM change_log WHERE version > (FROM mark)
), first_changes AS (
    SELECT table_name, person_id, if(table_name = 'dependents', dependent_id, NULL) AS id,
           op, old_row.*
    FROM later
    QUALIFY row_number() OVER (PARTITION BY table_name, person_id, id ORDER BY version) = 1
), rows_now AS (
    SELECT 'person' AS table_name, * FROM person
    UNION ALL BY NAME SELECT 'casenotes' AS table_name, * FROM casenotes
    UNION ALL BY NAME SELECT 'arrears' AS table_name, * FROM arrears
    UNION ALL BY NAME SELECT 'address' AS table_name, * FROM address
    UNION ALL BY NAME SELECT 'dependents' AS table_name, * FROM dependents
), rows_then AS (
    SELECT * FROM rows_now n ANTI JOIN first_changes c
        ON n.table_name = c.table_name AND n.person_id = c.person_id
       AND n.id IS NOT DISTINCT FROM c.id
    UNION ALL BY NAME SELECT * FROM first_changes WHERE op <> 'I'
),
person_then AS (
    SELECT person_id, first_name, second_name, third_name, surname, nino, gender, dob
    FROM rows_then WHERE table_name = 'person'
),
casenotes_then AS (SELECT person_id, case_notes FROM rows_then WHERE table_name = 'casenotes'),
arrears_then AS (SELECT person_id, debt, credit FROM rows_then WHERE table_name = 'arrears'),
address_then AS (
    SELECT person_id, COLUMNS('address_line_'), postcode, upn FROM rows_then
    WHERE table_name = 'address'
),
dependents_then AS (SELECT person_id FROM rows_then WHERE table_name = 'dependents'),
earlier AS ({EXTRACT_TEMPLATE.format(key="homes.upn", suffix="_then")}),
latest AS ({EXTRACT_ROWS}),
by_row_version AS (
    SELECT person_id, max_rv, {FIELDS}
    FROM (SELECT person_id, max(rv) AS max_rv FROM rows_now GROUP BY ALL)
    JOIN latest USING (person_id)
    WHERE max_rv > (FROM mark)
), by_lookback AS (
    SELECT person_id, last_modified, last_modified < DATE '2025-12-25' AS overlap_only, {FIELDS}
    FROM (SELECT person_id, max(modified_at) AS last_modified FROM rows_now GROUP BY ALL)
    JOIN latest USING (person_id)
    WHERE last_modified >= DATE '2025-12-22'
)
"""

NET_CHANGES = f"""
WITH {_EXTRACT_CTES}, histories AS (
    SELECT table_name, person_id, dependent_id, list(op ORDER BY version) AS ops,
           max(version) AS last_version
    FROM later
    GROUP BY ALL
)
SELECT table_name, person_id, dependent_id,
       CASE WHEN ops[-1] = 'D' THEN 'D' WHEN ops[1] = 'I' THEN 'I' ELSE 'U' END AS net_op,
       last_version, len(ops) AS n_changes
FROM histories
WHERE NOT (ops[1] = 'I' AND ops[-1] = 'D')
"""

CHANGE_TRACKING_EXTRACT = f"""
WITH {_EXTRACT_CTES}
SELECT person_id, if(UPN IS NULL, 'delete', 'upsert') AS op, previous_upn, {FIELDS}
FROM (SELECT DISTINCT person_id FROM later)
LEFT JOIN (SELECT person_id, UPN AS previous_upn FROM earlier) USING (person_id)
LEFT JOIN latest USING (person_id)
"""

ROW_VERSION_EXTRACT = f"WITH {_EXTRACT_CTES} SELECT * FROM by_row_version"

LOOKBACK_EXTRACT = f"WITH {_EXTRACT_CTES} SELECT * FROM by_lookback"

LOOKBACK_COVERAGE = f"""
WITH {_EXTRACT_CTES}, logged AS (
    SELECT n.table_name, modified_at, committed_at, unnest([0, 1, 3, 7, 14, 30]) AS lookback_days
    FROM rows_now n JOIN (SELECT DISTINCT * FROM change_log) c
        ON c.version = n.rv AND c.table_name = n.table_name AND c.person_id = n.person_id
)
SELECT table_name, lookback_days,
       count(*) AS n_rows,
       count(*) - count(modified_at) AS n_undated,
       count(*) FILTER (modified_at >= committed_at - to_days(lookback_days)) AS n_caught,
       n_caught / n_rows AS caught_share
FROM logged
GROUP BY table_name, lookback_days
"""

SNAPSHOT_DIFF = f"""
WITH {_EXTRACT_CTES}
SELECT UPN,
       if(was IS NULL, 'New', if(now IS NULL, 'Deleted', 'Changed')) AS status,
       coalesce(len(was), 0) AS rows_before,
       coalesce(len(now), 0) AS rows_now
FROM (SELECT UPN, list_sort(list(row({FIELDS}))) AS was FROM earlier GROUP BY UPN)
FULL JOIN (SELECT UPN, list_sort(list(row({FIELDS}))) AS now FROM latest GROUP BY UPN) USING (UPN)
WHERE was IS DISTINCT FROM now
"""

DELTA_METHOD_GAPS = f"""
WITH {_EXTRACT_CTES}
SELECT person_id,
       if(was IS NULL, 'New', if(now IS NULL, 'Deleted', 'Changed')) AS status,
       person_id IN (SELECT person_id FROM by_row_version) AS found_by_row_version,
       person_id IN (SELECT person_id FROM by_lookback) AS found_by_lookback
FROM (SELECT person_id, row({FIELDS}) AS was FROM earlier)
FULL JOIN (SELECT person_id, row({FIELDS}) AS now FROM latest) USING (person_id)
WHERE was IS DISTINCT FROM now
"""

MERGED_EXTRACT = f"""
WITH {_EXTRACT_CTES}
SELECT person_id,
       CASE WHEN person_id NOT IN (SELECT person_id FROM later) THEN 'kept'
            WHEN person_id IN (SELECT person_id FROM earlier) THEN 'replaced'
            ELSE 'inserted'
       END AS action,
       {FIELDS}
FROM latest
"""

DELTA_RUN_LOG = f"""
WITH {_EXTRACT_CTES}, days AS (
    SELECT DATE '2025-12-25' + n::INT AS period_date, n NOT IN (1, 2, 5) AS is_delivered,
           (SELECT coalesce(max(version), 0) FROM change_log
            WHERE committed_at < DATE '2025-12-26' + n::INT) AS to_version
    FROM range(7) week(n)
), runs AS (
    SELECT *,
           coalesce(max(if(is_delivered, to_version, NULL)) OVER (
               ORDER BY period_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), (FROM mark)) AS from_version
    FROM days
)
SELECT period_date, from_version, to_version,
       count(version) AS n_changes,
       count(DISTINCT later.person_id) AS n_persons,
       count(DISTINCT latest.person_id) AS n_upserts,
       if(is_delivered, 'delivered', 'failed') AS status,
       if(is_delivered, to_version, from_version) AS mark_after
FROM runs
LEFT JOIN later ON version > from_version AND version <= to_version
LEFT JOIN latest ON latest.person_id = later.person_id
GROUP BY ALL
"""

# Both extracts for each key source, and the UPNs selected by each delta method.
_SELECTION_CTES = f"""
{_EXTRACT_CTES}, was AS (
    SELECT 'upn' AS key_source, * FROM earlier
    UNION ALL
    SELECT 'person_id', * FROM ({EXTRACT_TEMPLATE.format(key="people.person_id", suffix="_then")})
), now AS (
    SELECT 'upn' AS key_source, * FROM latest
    UNION ALL
    SELECT 'person_id', * FROM ({EXTRACT_TEMPLATE.format(key="people.person_id", suffix="")})
), selected AS (
    SELECT key_source, 'change_tracking' AS method, UPN FROM (FROM was UNION ALL FROM now)
    WHERE person_id IN (SELECT person_id FROM later)
    UNION
    SELECT key_source, 'row_version', UPN FROM now
    WHERE person_id IN (SELECT person_id FROM rows_now WHERE rv > (FROM mark))
    UNION
    SELECT key_source, 'lookback', UPN FROM now
    WHERE person_id IN (SELECT person_id FROM rows_now WHERE modified_at >= DATE '2025-12-22')
    UNION
    SELECT key_source, 'snapshot', UPN
    FROM (SELECT *, -1 AS side FROM was UNION ALL SELECT *, 1 FROM now)
    GROUP BY key_source, {FIELDS}
    HAVING sum(side) <> 0
)
"""

DELTA_DELIVERIES = f"""
WITH {_SELECTION_CTES}, per_upn AS (
    SELECT key_source, method, count(person_id) AS n_rows,
           sum(Arrears) AS arrears, sum(Credit) AS credit, sum(NumDependents) AS dependents,
           bool_or(person_id IN (SELECT person_id FROM rows_now
                                 WHERE modified_at >= DATE '2025-12-29')) AS is_in_overlap
    FROM selected LEFT JOIN now USING (key_source, UPN)
    GROUP BY key_source, method, UPN
), runs AS (
    SELECT key_source, unnest(['change_tracking', 'row_version', 'lookback', 'snapshot']) AS method
    FROM (SELECT unnest(['upn', 'person_id']) AS key_source)
)
SELECT key_source, method,
       coalesce(sum(n_rows), 0)::BIGINT AS n_lines,
       count(*) FILTER (n_rows = 0) AS n_deletes,
       coalesce(sum(arrears), 0)::DECIMAL(28, 2) AS arrears_total,
       coalesce(sum(credit), 0)::DECIMAL(28, 2) AS credit_total,
       coalesce(sum(dependents), 0)::BIGINT AS dependents_total,
       count(*) FILTER (n_rows > 1) AS repeated_upns,
       if(repeated_upns = 0, 'delivered', 'failed') AS status,
       if(repeated_upns > 0, n_lines,
          coalesce(sum(n_rows) FILTER (method = 'lookback' AND is_in_overlap), 0))::BIGINT
           AS next_lines
FROM runs LEFT JOIN per_upn USING (key_source, method)
GROUP BY key_source, method
"""

RECEIVER_COPIES = rf"""
WITH {_SELECTION_CTES}, tracked AS (
    SELECT key_source, UPN FROM selected WHERE method = 'change_tracking'
), good_lines AS (
    FROM (SELECT DATE '2025-12-24' AS period_date, * FROM was
          UNION ALL
          SELECT DATE '2025-12-31', * FROM now SEMI JOIN tracked USING (key_source, UPN))
    QUALIFY count(*) OVER (PARTITION BY period_date, key_source, UPN) = 1
)
SELECT key_source, period_date, UPN,
       regexp_replace(COLUMNS('Name|Surname|Address|NINO|DOB|CaseNotes'), '[\r\n]', ' ', 'g')
           AS "\0",
       Arrears, Credit, NumDependents, Gender
FROM good_lines
ANTI JOIN (FROM tracked ANTI JOIN now USING (key_source, UPN)) USING (key_source, UPN)
QUALIFY row_number() OVER (PARTITION BY key_source, UPN ORDER BY period_date DESC) = 1
"""
