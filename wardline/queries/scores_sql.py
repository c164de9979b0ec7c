"""DuckDB SQL for risk bands, worklists and their summaries, using standard window functions."""

from wardline.queries.features_sql import (
    FRAILTY_INDEX,
    LATEST_ASSESSMENTS,
    NEIGHBOURHOODS,
)

_BAND_COUNTS = """
count(*) FILTER (band = 'High') AS n_high,
count(*) FILTER (band = 'Medium') AS n_medium,
count(*) FILTER (band = 'Low') AS n_low
"""

BANDS = """
SELECT person_id, as_of, score, risk_rank,
       CASE WHEN risk_rank <= ceil(n / 20) THEN 'High' WHEN risk_rank <= ceil(n / 5) THEN 'Medium'
            ELSE 'Low'
       END AS band
FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY score DESC, person_id) AS risk_rank,
           count(*) OVER (PARTITION BY as_of) AS n
    FROM risk_scores
    WHERE score BETWEEN 0 AND 1
)
"""

TEAM_WORKLISTS = f"""
SELECT as_of, team,
       row_number() OVER (PARTITION BY as_of, team ORDER BY score DESC, person_id)::INT
           AS list_rank,
       person_id, score, capacity
FROM risk_scores
JOIN ({NEIGHBOURHOODS}) USING (person_id)
JOIN (SELECT team, sum(visit_slots)::BIGINT AS capacity FROM areas GROUP BY team) USING (team)
WHERE score BETWEEN 0 AND 1
QUALIFY list_rank <= capacity
"""

RISING_RISK = f"""
WITH bands AS ({BANDS})
SELECT now.person_id, now.as_of, was.band AS earlier_band, now.band, was.score AS earlier_score,
       now.score
FROM bands now JOIN bands was
    ON was.person_id = now.person_id AND was.as_of = now.as_of - INTERVAL 6 MONTH
WHERE was.band || ' to ' || now.band IN ('Low to Medium', 'Low to High', 'Medium to High')
"""

COMMISSIONER_SUMMARY = f"""
WITH placed AS (
    SELECT as_of, band, score, coalesce(district, 'unknown') AS own_district,
           coalesce(team, 'unknown') AS own_team
    FROM ({BANDS}) LEFT JOIN ({NEIGHBOURHOODS}) USING (person_id)
)
SELECT as_of,
       if(own_district IS NULL, 'council', if(own_team IS NULL, 'district', 'team')) AS level,
       coalesce(own_district, 'all') AS district,
       coalesce(own_team, 'all') AS team,
       {_BAND_COUNTS},
       sum(score) AS expected_events
FROM placed
GROUP BY as_of, ROLLUP (own_district, own_team)
"""

FRAILTY_ANCHOR_CHECK = f"""
SELECT as_of, anchor, grade, {_BAND_COUNTS}, avg(score) AS mean_score
FROM (
    SELECT *, unnest(['frailty_index', 'frailty_scale']) AS anchor,
           unnest([category, coalesce(frailty_scale::VARCHAR, 'unknown')]) AS grade
    FROM ({BANDS})
    JOIN ({FRAILTY_INDEX}) USING (person_id, as_of)
    JOIN ({LATEST_ASSESSMENTS}) USING (person_id, as_of)
)
GROUP BY ALL
"""
