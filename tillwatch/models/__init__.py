"""Churn model training, validation, persistence and explainability, built on MLlib."""
