"""DuckDB SQL for the streaming jobs' expected final tables, computed over the full feeds."""

from wardline.queries.extract_sql import EXTRACT_ROWS, FIELDS
from wardline.queries.features_sql import ADVERSE_EVENTS

CHANGED_PEOPLE_EXTRACT = f"""
SELECT person_id, if(UPN IS NULL, 'delete', 'upsert') AS op, last_version, n_changes, {FIELDS}
FROM (
    SELECT person_id, max(version) AS last_version, count(DISTINCT version) AS n_changes
    FROM change_log
    GROUP BY person_id
) LEFT JOIN ({EXTRACT_ROWS}) USING (person_id)
"""

MONTHLY_EVENT_COUNTS = """
SELECT person_id, date_trunc('month', event_date)::DATE AS event_month, kind,
       count(*) AS n_events,
       count(*) FILTER (date_diff('month', event_date, recorded_at) > 0) AS n_late
FROM (SELECT DISTINCT * FROM care_events)
WHERE person_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY ALL
"""

SCORE_OUTCOMES = f"""
SELECT person_id, as_of, score, count(*) AS n_events, min(event_date) AS first_event_date
FROM risk_scores JOIN ({ADVERSE_EVENTS}) USING (person_id)
WHERE score BETWEEN 0 AND 1 AND event_date >= as_of AND event_date < as_of + INTERVAL 12 MONTH
GROUP BY ALL
"""
