"""Prediction and feature monitoring: distributions, reports, alerts, drift and retraining.

The functions accept any predictions table, persisted or not, with ``churn_probability`` and
``rule_based_risk_score`` columns.
"""
