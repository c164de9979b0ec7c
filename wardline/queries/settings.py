"""Dates and names used by the predefined queries, for the 1 January 2026 snapshot.

The operators and jobs take all of these as arguments.
"""

from datetime import date, datetime, timedelta

from wardline.plans.full_extract import ExtractFile
from wardline.risk.cohort import (
    TEST,
    TRAIN,
    VALIDATION,
    Outcome,
    SplitPeriods,
    generate_scoring_dates,
)
from wardline.risk.retraining import RetrainingPolicy

SNAPSHOT_TIMESTAMP = datetime(2026, 1, 1)
TODAY = SNAPSHOT_TIMESTAMP.date()

EXTRACT_FILE = ExtractFile(prefix="Council", period_date=date(2025, 12, 31))
LAST_DELTA_RUN = datetime(2025, 12, 25)
LOOKBACK = timedelta(days=3)

SCORING_DATES = generate_scoring_dates(date(2021, 1, 1), TODAY, every_months=6)
OUTCOME = Outcome(data_end=TODAY)
PERIODS = SplitPeriods(
    validation_from=date(2023, 7, 1), test_from=date(2024, 7, 1), outcome=OUTCOME
)
TRAINING_DATES = PERIODS.dates_in(SCORING_DATES, TRAIN)
DEVELOPMENT_DATES = PERIODS.dates_in(SCORING_DATES, TRAIN, VALIDATION, TEST)

# Consultations have been coded differently since October 2024.
RETRAINING_POLICY = RetrainingPolicy(declared_changes=(date(2024, 10, 1),))
