"""DuckDB reference SQL for the training features."""

from tillwatch.plans.features_sql import FEATURES

TRAINING_FEATURES = f"WITH {FEATURES} SELECT * FROM training"
