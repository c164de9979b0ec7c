"""DuckDB SQL queries that build the cohort, labels and features using plain range joins."""

FEATURES = (
    "age, deprivation_decile, lives_alone, admissions_12m, ae_visits_12m, falls_12m, "
    "bed_days_12m, care_hours, care_increases_12m, note_flags, frailty_scale, n_conditions, "
    "n_medicines, anticholinergic_burden, gp_contacts_12m, gp_trend, frailty_index"
)

AGE = "(year(as_of) - year(dob) - (strftime(as_of, '%m%d') < strftime(dob, '%m%d'))::INT)::INT"
AGE_BAND = "if(age >= 85, '85+', if(age >= 75, '75-84', if(age >= 65, '65-74', NULL)))"

ADVERSE_EVENTS = """
SELECT DISTINCT * FROM care_events WHERE kind IN ('emergency_admission', 'fall', 'care_escalation')
"""

NEIGHBOURHOODS = """
SELECT person_id, district, team, deprivation_decile
FROM address JOIN areas USING (area_id) LEFT JOIN (
    SELECT area_id,
           (10 * (row_number() OVER (ORDER BY deprivation_score DESC, area_id) - 1)
               // count(*) OVER () + 1)::INT AS deprivation_decile
    FROM areas
    WHERE deprivation_score IS NOT NULL
) USING (area_id)
"""

RISK_COHORT = f"""
SELECT person_id, as_of, {AGE} AS age
FROM (
    SELECT *, unnest(generate_series(
        DATE '2021-01-01', DATE '2026-01-01', INTERVAL 6 MONTH))::DATE AS as_of
    FROM person
)
WHERE age >= 65
"""

# Point-in-time left join of the cohort to events that occurred and were recorded before as_of.
_KNOWN_EVENTS = f"""(
    SELECT c.person_id, as_of, e.* EXCLUDE (person_id),
           event_date >= as_of - INTERVAL 6 MONTH AS in_6m,
           event_date >= as_of - INTERVAL 12 MONTH AS in_12m
    FROM ({RISK_COHORT}) c LEFT JOIN (SELECT DISTINCT * FROM care_events) e
        ON e.person_id = c.person_id AND event_date < as_of AND recorded_at < as_of
)"""

# Left join of the cohort to adverse events in the 12-month follow-up window.
_FOLLOW_UP_EVENTS = f"""(
    SELECT c.*, event_date, recorded_at
    FROM ({RISK_COHORT}) c LEFT JOIN ({ADVERSE_EVENTS}) e
        ON e.person_id = c.person_id
       AND event_date >= as_of AND event_date < as_of + INTERVAL 12 MONTH
)"""

OUTCOME_LABELS = f"""
SELECT person_id, as_of,
       if(as_of <= DATE '2025-01-01', (count(event_date) > 0)::INT, NULL) AS label,
       if(as_of <= DATE '2025-01-01', min(event_date), NULL) AS first_event_date
FROM {_FOLLOW_UP_EVENTS}
GROUP BY person_id, as_of
"""

TEMPORAL_SPLIT = f"""
SELECT person_id, as_of, label,
       CASE WHEN label IS NULL THEN 'immature'
            WHEN as_of <= DATE '2022-07-01' THEN 'train'
            WHEN as_of = DATE '2023-07-01' THEN 'validation'
            WHEN as_of >= DATE '2024-07-01' THEN 'test'
            ELSE 'gap'
       END AS split
FROM ({RISK_COHORT}) JOIN ({OUTCOME_LABELS}) USING (person_id, as_of)
WHERE age <= 110
"""

LATEST_ASSESSMENTS = f"""
SELECT person_id, as_of, event_id, event_date AS assessed_on, amount AS frailty_scale
FROM ({RISK_COHORT}) LEFT JOIN (
    SELECT * FROM {_KNOWN_EVENTS}
    WHERE kind = 'assessment' AND amount BETWEEN 1 AND 9
    QUALIFY row_number() OVER (
        PARTITION BY person_id, as_of ORDER BY event_date DESC, recorded_at DESC, event_id DESC) = 1
) USING (person_id, as_of)
"""

EVENT_COUNTS = f"""
SELECT person_id, as_of,
       count(*) FILTER (kind = 'emergency_admission' AND in_6m) AS admissions_6m,
       count(*) FILTER (kind = 'emergency_admission' AND in_12m) AS admissions_12m,
       count(*) FILTER (kind = 'ae_visit' AND in_6m) AS ae_visits_6m,
       count(*) FILTER (kind = 'ae_visit' AND in_12m) AS ae_visits_12m,
       count(*) FILTER (kind = 'fall' AND in_6m) AS falls_6m,
       count(*) FILTER (kind = 'fall' AND in_12m) AS falls_12m,
       count(*) FILTER (kind = 'alarm' AND in_12m) AS alarms_12m,
       sum(if(kind IN ('emergency_admission', 'planned_admission') AND in_12m
                  AND end_date >= event_date,
              least(end_date, as_of) - event_date, 0))::BIGINT AS bed_days_12m
FROM {_KNOWN_EVENTS}
GROUP BY person_id, as_of
"""

CONDITIONS = f"""
SELECT person_id, as_of,
       (count(DISTINCT code) FILTER (kind = 'diagnosis'))::INT AS n_conditions,
       n_conditions >= 2 AS multimorbid
FROM {_KNOWN_EVENTS}
GROUP BY person_id, as_of
"""

POLYPHARMACY = f"""
SELECT person_id, as_of,
       count(medicine)::INT AS n_medicines,
       n_medicines >= 5 AS polypharmacy_5,
       n_medicines >= 10 AS polypharmacy_10,
       coalesce(sum(burden) FILTER (medicine IS NOT NULL), 0)::BIGINT AS anticholinergic_burden
FROM (
    SELECT person_id, as_of, if(kind = 'prescription' AND in_12m, code, NULL) AS medicine,
           max(amount) AS burden
    FROM {_KNOWN_EVENTS}
    GROUP BY ALL
)
GROUP BY person_id, as_of
"""

CONTACT_TREND = f"""
WITH contacts AS (
    SELECT person_id, as_of, 13 - date_diff('month', event_date, as_of) AS month, count(*) AS n
    FROM {_KNOWN_EVENTS}
    WHERE kind = 'gp_contact'
    GROUP BY ALL
)
SELECT person_id, as_of,
       sum(coalesce(n, 0))::BIGINT AS gp_contacts_12m,
       round(regr_slope(coalesce(n, 0), month), 6) + 0 AS gp_trend
FROM (SELECT *, unnest(range(1, 13)) AS month FROM ({RISK_COHORT}))
LEFT JOIN contacts USING (person_id, as_of, month)
GROUP BY person_id, as_of
"""

FRAILTY_INDEX = f"""
SELECT person_id, as_of,
       (count(DISTINCT code) FILTER (
           kind = 'deficit' AND regexp_full_match(code, 'D(0[1-9]|[12][0-9]|3[0-6])')
       ))::INT AS n_deficits,
       n_deficits / 36 AS frailty_index,
       CASE WHEN n_deficits <= 4 THEN 'fit' WHEN n_deficits <= 8 THEN 'mild'
            WHEN n_deficits <= 12 THEN 'moderate' ELSE 'severe'
       END AS category
FROM {_KNOWN_EVENTS}
GROUP BY person_id, as_of
"""

CARE_ESCALATION = f"""
WITH packages AS (
    SELECT *, row_number() OVER history AS place, amount - lag(amount) OVER history AS rise
    FROM {_KNOWN_EVENTS}
    WHERE kind = 'care_package' AND amount BETWEEN 0 AND 168
    WINDOW history AS (PARTITION BY person_id, as_of ORDER BY event_date, recorded_at, event_id)
)
SELECT person_id, as_of,
       coalesce(arg_max(amount, place), 0) AS care_hours,
       count(*) FILTER (rise > 0 AND in_12m) AS care_increases_12m,
       sum(if(rise > 0 AND in_12m, rise, 0))::BIGINT AS hours_added_12m
FROM ({RISK_COHORT}) LEFT JOIN packages USING (person_id, as_of)
GROUP BY person_id, as_of
"""

DEMOGRAPHICS = f"""
WITH homes AS (
    SELECT person_id, upper(trim(address_line_1, ' ')) AS street,
           upper(replace(postcode, ' ', '')) AS code
    FROM address
), households AS (
    SELECT person_id, count(*) OVER (PARTITION BY street, code) AS household_size
    FROM homes
    WHERE street <> '' AND code <> '' AND street NOT LIKE 'NO ADDRESS%'
)
SELECT person_id, as_of, {AGE_BAND} AS age_band, district, deprivation_decile, household_size,
       (household_size = 1)::INT AS lives_alone
FROM ({RISK_COHORT})
LEFT JOIN ({NEIGHBOURHOODS}) USING (person_id)
LEFT JOIN households USING (person_id)
"""

# Tokenize notes. Non-whitespace separators become full stops so phrases cannot match across them.
_NOTE_WORDS = r"""
' ' || regexp_replace(regexp_replace(lower(case_notes), '[^\pL\p{Nd}_ \t\r\n]', ' . ', 'g'),
                      '[ \t\r\n]+', ' ', 'g') || ' '
"""

NOTE_FLAGS = f"""
WITH notes AS (SELECT person_id, modified_at, {_NOTE_WORDS} AS all_words FROM casenotes)
SELECT person_id, as_of,
       regexp_matches(words, ' (fall|falls|fell|fallen) ') AS falls,
       regexp_matches(words, ' (confused|confusion|disoriented) ') AS confusion,
       regexp_matches(words, ' (not coping|unable to cope) ') AS not_coping,
       regexp_matches(words, ' carer (strain|stress|exhausted) ') AS carer_strain,
       falls::INT + confusion::INT + not_coping::INT + carer_strain::INT AS note_flags
FROM (
    SELECT person_id, as_of, coalesce(if(modified_at < as_of, all_words, NULL), '') AS words
    FROM ({RISK_COHORT}) LEFT JOIN notes USING (person_id)
)
"""

FEATURE_STORE = f"""
SELECT person_id, as_of, age, deprivation_decile, lives_alone, admissions_12m, ae_visits_12m,
       falls_12m, bed_days_12m, care_hours, care_increases_12m, note_flags, frailty_scale,
       n_conditions, n_medicines, anticholinergic_burden, gp_contacts_12m, gp_trend,
       frailty_index, label
FROM ({RISK_COHORT})
JOIN ({OUTCOME_LABELS}) USING (person_id, as_of)
JOIN ({DEMOGRAPHICS}) USING (person_id, as_of)
JOIN ({EVENT_COUNTS}) USING (person_id, as_of)
JOIN ({CARE_ESCALATION}) USING (person_id, as_of)
JOIN ({NOTE_FLAGS}) USING (person_id, as_of)
JOIN ({LATEST_ASSESSMENTS}) USING (person_id, as_of)
LEFT JOIN (
    SELECT * FROM (SELECT DISTINCT person_id, as_of FROM {_KNOWN_EVENTS} WHERE feed = 'gp')
    JOIN ({CONDITIONS}) USING (person_id, as_of)
    JOIN ({POLYPHARMACY}) USING (person_id, as_of)
    JOIN ({CONTACT_TREND}) USING (person_id, as_of)
    JOIN ({FRAILTY_INDEX}) USING (person_id, as_of)
) USING (person_id, as_of)
WHERE age <= 110
"""

FEATURE_STORE_CHANGES = f"""
WITH labels AS (
    SELECT person_id, as_of,
           if(as_of <= DATE '2024-07-01',
              (count(*) FILTER (recorded_at < DATE '2025-07-01') > 0)::INT, NULL) AS old_label,
           if(as_of <= DATE '2025-01-01', (count(event_date) > 0)::INT, NULL) AS label
    FROM {_FOLLOW_UP_EVENTS}
    WHERE age <= 110
    GROUP BY person_id, as_of
)
SELECT person_id, as_of,
       CASE WHEN as_of > DATE '2025-07-01' THEN 'added'
            WHEN old_label IS NULL THEN 'label_matured'
            ELSE 'label_corrected'
       END AS action,
       old_label, label
FROM labels
WHERE action = 'added' OR old_label IS DISTINCT FROM label
"""

MODEL_INPUTS = rf"""
SELECT person_id, as_of,
       coalesce(
           COLUMNS(* EXCLUDE (person_id, as_of, label))::DOUBLE,
           avg(COLUMNS(* EXCLUDE (person_id, as_of, label)))
               FILTER (as_of <= DATE '2022-07-01') OVER (),
           0) AS "\0",
       (n_conditions IS NULL)::INT AS missing_gp,
       (deprivation_decile IS NULL)::INT AS missing_deprivation,
       (lives_alone IS NULL)::INT AS missing_household,
       (frailty_scale IS NULL)::INT AS missing_assessment
FROM ({FEATURE_STORE})
"""
