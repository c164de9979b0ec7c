"""DuckDB SQL for monitoring the production model's accuracy, fairness and drift."""

from wardline.queries.exploration_sql import FEATURE_VALUES
from wardline.queries.features_sql import ADVERSE_EVENTS, AGE, AGE_BAND, NEIGHBOURHOODS
from wardline.queries.scores_sql import BANDS

LABELLED_SCORES = f"""
SELECT *, EXISTS (
    FROM ({ADVERSE_EVENTS}) e
    WHERE e.person_id = s.person_id
      AND event_date >= as_of AND event_date < as_of + INTERVAL 12 MONTH
)::INT AS label
FROM ({BANDS}) s
WHERE as_of <= DATE '2025-01-01'
"""

PR_AUC = f"""
WITH points AS (
    SELECT DISTINCT as_of, score,
           count(*) OVER month AS n_rows,
           sum(label) OVER month AS n_positive,
           sum(label) OVER flagged / nullif(n_positive, 0) AS recall,
           avg(label) OVER flagged AS precision
    FROM ({LABELLED_SCORES})
    WINDOW month AS (PARTITION BY as_of), flagged AS (PARTITION BY as_of ORDER BY score DESC)
), strips AS (
    SELECT *, (recall - lag(recall, 1, 0) OVER curve)
              * (precision + lag(precision, 1, precision) OVER curve) / 2 AS area
    FROM points
    WINDOW curve AS (PARTITION BY as_of ORDER BY score DESC)
)
SELECT as_of, n_rows, n_positive::BIGINT AS n_positive, sum(area) AS pr_auc FROM strips GROUP BY ALL
"""

METRICS_AT_CAPACITY = f"""
SELECT as_of, capacity,
       count(*) FILTER (is_flagged) AS n_flagged,
       count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (is_flagged AND label = 1) AS n_caught,
       n_caught / n_flagged AS precision_at_k,
       n_caught / nullif(n_positive, 0) AS recall_at_k
FROM (
    SELECT *, unnest(['top_200', 'high_band']) AS capacity,
           unnest([risk_rank <= 200, band = 'High']) AS is_flagged
    FROM ({LABELLED_SCORES})
)
GROUP BY as_of, capacity
"""

CALIBRATION_REPORT = f"""
SELECT bin::INT AS bin, count(*) AS n_rows, avg(score) AS mean_score, avg(label) AS outcome_rate,
       avg((score - label) ** 2) AS brier
FROM (SELECT *, unnest(range(11)) AS bin FROM ({LABELLED_SCORES}))
WHERE bin = 0 OR (score >= (bin - 1) / 10 AND (score < bin / 10 OR bin = 10))
GROUP BY ALL
"""

_SEGMENT_CTES = f"""
people AS (
    SELECT person_id, dob, ethnicity, deprivation_decile,
           if(lower(trim(gender, ' ')) IN ('m', 'male', 'f', 'female', 'o', 'other'),
              upper(trim(gender, ' ')[1]), 'X') AS sex
    FROM person LEFT JOIN ({NEIGHBOURHOODS}) USING (person_id)
), aged AS (
    SELECT *, {AGE} AS age FROM ({LABELLED_SCORES}) LEFT JOIN people USING (person_id)
), members AS (
    SELECT *, unnest(['deprivation_decile', 'age_band', 'ethnicity', 'sex']) AS dimension,
           unnest([deprivation_decile::VARCHAR, {AGE_BAND}, ethnicity, sex]) AS member
    FROM aged
)
"""

FAIRNESS_REPORT = f"""
WITH {_SEGMENT_CTES}
SELECT dimension, coalesce(member, 'unknown') AS segment,
       count(*) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (band = 'High') AS n_flagged,
       avg((band = 'High')::INT) FILTER (label = 1) AS flag_recall,
       avg(label) FILTER (band = 'High') AS flag_precision,
       avg(score) AS mean_score,
       avg(label) AS outcome_rate
FROM members
GROUP BY ALL
"""

FAIRNESS_ALERTS = f"""
WITH {_SEGMENT_CTES}, counts AS (
    SELECT dimension, coalesce(member, 'unknown') AS segment,
           count(*) AS n_positive,
           count(DISTINCT person_id) AS n_persons,
           count(*) FILTER (band = 'High') AS n_caught
    FROM members
    WHERE label = 1
    GROUP BY ALL
), compared AS (
    SELECT own.*,
           own.n_caught / own.n_positive AS flag_recall,
           sum(other.n_caught) / sum(other.n_positive) AS others_recall,
           (own.n_caught + sum(other.n_caught)) / (own.n_positive + sum(other.n_positive)) AS p,
           1 / own.n_persons + 1 / sum(other.n_persons) AS spread,
           least(own.n_positive, sum(other.n_positive)) AS fewest
    FROM counts own LEFT JOIN counts other
        ON other.dimension = own.dimension AND other.segment <> own.segment
    GROUP BY own.dimension, own.segment, own.n_positive, own.n_persons, own.n_caught
)
SELECT * EXCLUDE (p, spread, fewest),
       (flag_recall - others_recall) / nullif(sqrt(p * (1 - p) * spread), 0) AS z,
       coalesce(flag_recall < 0.8 * others_recall AND z < -3
             OR flag_recall < 0.5 * others_recall AND fewest >= 100, false) AS under_flagged
FROM compared
"""

BACKTEST_CONTROL_CHART = f"""
WITH high_band AS (SELECT * FROM ({METRICS_AT_CAPACITY}) WHERE capacity = 'high_band'),
metrics AS (
    SELECT as_of, 'pr_auc' AS metric, pr_auc AS metric_value FROM ({PR_AUC})
    UNION ALL SELECT as_of, 'precision', precision_at_k FROM high_band
    UNION ALL SELECT as_of, 'recall', recall_at_k FROM high_band
)
SELECT *,
       if(count(metric_value) OVER six = 6, avg(metric_value) OVER six, NULL) AS centre,
       centre - 3 * stddev_samp(metric_value) OVER six AS lower_limit,
       centre + 3 * stddev_samp(metric_value) OVER six AS upper_limit,
       coalesce(lower_limit - metric_value > 1e-9, false) AS alert
FROM metrics
WINDOW six AS (PARTITION BY metric ORDER BY as_of ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""

_BINNING_CTES = f"""
cells AS MATERIALIZED (
    SELECT *, as_of <= DATE '2022-07-01' AS is_baseline FROM ({FEATURE_VALUES})
    WHERE feature IN ('age', 'admissions_12m', 'care_hours', 'frailty_scale', 'n_conditions',
                      'n_medicines', 'gp_contacts_12m', 'gp_trend', 'frailty_index')
), cuts AS (
    SELECT feature, list_distinct(list_transform(
        range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])) AS points
    FROM (
        SELECT feature, list(value ORDER BY value) AS sorted FROM cells
        WHERE is_baseline AND value IS NOT NULL
        GROUP BY feature
    )
), binned AS MATERIALIZED (
    SELECT *, if(value IS NULL, -1,
                 coalesce(len(list_filter(points, lambda cut: cut < value)), 0))::INT AS bin
    FROM cells LEFT JOIN cuts USING (feature)
), samples AS (
    SELECT as_of, feature, value, bin, is_baseline FROM binned WHERE NOT is_baseline
    UNION ALL
    SELECT later.as_of, feature, value, bin, is_baseline
    FROM binned JOIN (SELECT DISTINCT as_of, feature FROM cells WHERE NOT is_baseline) later
        USING (feature)
    WHERE is_baseline
)
"""

POPULATION_STABILITY = f"""
WITH {_BINNING_CTES}, shares AS (
    SELECT as_of, feature, bin,
           count_if(is_baseline) / nullif(sum(count_if(is_baseline)) OVER pair, 0) AS expected,
           count_if(NOT is_baseline) / sum(count_if(NOT is_baseline)) OVER pair AS actual,
           greatest(expected, 0.0001) AS e,
           greatest(actual, 0.0001) AS a
    FROM samples
    GROUP BY as_of, feature, bin
    WINDOW pair AS (PARTITION BY as_of, feature)
)
SELECT as_of, feature,
       sum((a - e) * ln(a / e)) AS psi,
       sum(if(bin = -1, expected, 0)) AS baseline_missing_rate,
       sum(if(bin = -1, actual, 0)) AS missing_rate
FROM shares
WHERE expected IS NOT NULL
GROUP BY ALL
"""

KS_DISTANCES = f"""
WITH {_BINNING_CTES}, gaps AS (
    SELECT *,
           count(value) FILTER (is_baseline) OVER pair AS n_baseline,
           count(value) FILTER (NOT is_baseline) OVER pair AS n_current,
           count(value) FILTER (is_baseline) OVER up_to / nullif(n_baseline, 0)
               - count(value) FILTER (NOT is_baseline) OVER up_to / nullif(n_current, 0) AS gap
    FROM samples
    WINDOW pair AS (PARTITION BY as_of, feature),
           up_to AS (PARTITION BY as_of, feature ORDER BY value)
)
SELECT as_of, feature, n_baseline, n_current, max(abs(gap)) AS ks_distance FROM gaps GROUP BY ALL
"""

CONCEPT_DRIFT = f"""
WITH {_BINNING_CTES}
SELECT as_of, feature, bin, count(*) AS n_rows, avg(label) AS outcome_rate, baseline_rate,
       outcome_rate / nullif(baseline_rate, 0) AS rate_ratio
FROM binned LEFT JOIN (
    SELECT feature, bin, avg(label) AS baseline_rate FROM binned WHERE is_baseline GROUP BY ALL
) USING (feature, bin)
WHERE NOT is_baseline AND label IS NOT NULL
GROUP BY as_of, feature, bin, baseline_rate
"""

CODING_SHIFTS = """
WITH coded AS (
    SELECT DISTINCT event_id, kind, code, date_trunc('month', event_date)::DATE AS own_month
    FROM care_events
    WHERE code IS NOT NULL AND event_date IS NOT NULL
), shares AS (
    SELECT kind, event_month,
           count(*) FILTER (own_month = event_month) AS now,
           count(*) - now AS earlier,
           greatest(now / sum(now) OVER mix, 0.0001) AS a,
           greatest(earlier / nullif(sum(earlier) OVER mix, 0), 0.0001) AS e
    FROM (SELECT DISTINCT kind, own_month AS event_month FROM coded) JOIN coded USING (kind)
    WHERE own_month BETWEEN event_month - INTERVAL 12 MONTH AND event_month
    GROUP BY kind, event_month, code
    WINDOW mix AS (PARTITION BY kind, event_month)
)
SELECT kind, event_month,
       sum(now)::BIGINT AS n_events,
       count(*) FILTER (now > 0) AS n_codes,
       count(*) FILTER (earlier = 0) AS n_new_codes,
       if(sum(earlier) > 0, sum((a - e) * ln(a / e)), NULL) AS psi,
       least(n_events, sum(earlier)) >= 25 * count(*) AND psi > 0.2 AS shifted
FROM shares
GROUP BY kind, event_month
"""

RETRAINING_ADVICE = f"""
WITH drift AS (SELECT as_of, max(psi) AS max_psi FROM ({POPULATION_STABILITY}) GROUP BY as_of),
alerts AS (SELECT as_of FROM ({BACKTEST_CONTROL_CHART}) WHERE alert)
SELECT as_of, max_psi,
       concat_ws('; ',
                 if(month(as_of) = 1, 'schedule', NULL),
                 if(max_psi > 0.2, 'drift', NULL),
                 if(has_alert, 'performance', NULL),
                 if(as_of = DATE '2024-10-01', 'change', NULL)) AS reasons,
       reasons <> '' AS retrain
FROM (
    SELECT DISTINCT as_of, (as_of - INTERVAL 12 MONTH)::DATE IN (FROM alerts) AS has_alert
    FROM risk_scores
) ASOF LEFT JOIN drift USING (as_of)
"""
