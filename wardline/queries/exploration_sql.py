"""DuckDB reference SQL for the exploratory reports that have exact results."""

from wardline.queries.features_sql import (
    AGE,
    DEMOGRAPHICS,
    FEATURE_STORE,
    FEATURES,
    TEMPORAL_SPLIT,
)

# The feature table unpivoted to one row per person, scoring date and feature.
FEATURE_VALUES = f"""
SELECT * FROM (
    SELECT person_id, as_of, label, deprivation_decile AS decile,
           COLUMNS(* EXCLUDE (person_id, as_of, label))::DOUBLE
    FROM ({FEATURE_STORE})
) UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURES}))
"""

OUTLIERS = f"""
WITH tested(rule, row_id, observed, lowest, highest) AS (
    SELECT 'person_age', person_id, {AGE}, 0, 110
    FROM (SELECT *, DATE '2026-01-01' AS as_of FROM person)
    UNION SELECT 'dependent_age', id, age, 0, 110 FROM dependents
    UNION SELECT 'care_hours', event_id, amount, 0, 168 FROM care_events WHERE kind = 'care_package'
    UNION SELECT 'frailty_scale', event_id, amount, 1, 9 FROM care_events WHERE kind = 'assessment'
    UNION SELECT 'negative_stay', event_id, end_date - event_date, 0, NULL FROM care_events
          WHERE kind IN ('emergency_admission', 'planned_admission')
)
SELECT rule, row_id, observed::INT AS observed FROM tested
WHERE observed < lowest OR observed > highest
"""

MISSINGNESS = f"""
SELECT feature, segment,
       count(*) AS n_rows,
       count(*) - count(value) AS n_missing,
       n_missing / n_rows AS missing_rate,
       if(segment = 'all', nullif(corr((value IS NULL)::INT, decile), 'nan'::DOUBLE), NULL)
           AS decile_correlation
FROM (
    SELECT *, unnest(['all', coalesce(decile::VARCHAR, 'unknown')]) AS segment
    FROM ({FEATURE_VALUES})
)
GROUP BY feature, segment
"""

CORRELATIONS = f"""
WITH cells AS MATERIALIZED ({FEATURE_VALUES}),
names AS (SELECT unnest(string_split('{FEATURES}', ', ')) AS name),
pairs AS (
    SELECT a.name AS feature_a, b.name AS feature_b FROM names a JOIN names b ON a.name < b.name
), measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n_both,
           nullif(corr(a.value, b.value), 'nan'::DOUBLE) AS r
    FROM cells a JOIN cells b USING (person_id, as_of)
    GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(n_both, 0) AS n_rows, r,
       coalesce(abs(r) >= 0.7, false) AS redundant
FROM pairs LEFT JOIN measured USING (feature_a, feature_b)
"""

OUTCOME_BY_SEGMENT = f"""
SELECT dimension, coalesce(member, 'unknown') AS segment,
       count(*) AS n_rows,
       count(DISTINCT person_id) AS n_persons,
       sum(label)::BIGINT AS n_positive,
       avg(label) AS outcome_rate
FROM (
    SELECT *, unnest(['age_band', 'deprivation_decile', 'district', 'all']) AS dimension,
           unnest([age_band, deprivation_decile::VARCHAR, district, 'all']) AS member
    FROM ({TEMPORAL_SPLIT}) JOIN ({DEMOGRAPHICS}) USING (person_id, as_of)
)
WHERE label IS NOT NULL
GROUP BY ALL
"""

CLASS_BALANCE = f"""
SELECT label,
       count(*) AS n_rows,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER () / (2 * count(*)) AS weight
FROM ({TEMPORAL_SPLIT})
WHERE split = 'train'
GROUP BY label
"""
