"""Frailty risk: cohort, features, models, explanations, bands, evaluation and drift."""
