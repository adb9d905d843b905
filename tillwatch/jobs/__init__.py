"""Batch jobs. Each reads a source, writes under ``output_dir`` and returns its main table.

If an optional ``output_dir`` is omitted, the job creates a run folder under the shared folder.
Each ``<module>_sql`` module holds the reference SQL that tests compare the job results against.
"""

from tillwatch.jobs.merchants import active_merchants_from_csv, merchant_master_upsert
from tillwatch.jobs.profiles import (
    csv_extract_intake,
    profile_export_load,
    profile_validation,
)
from tillwatch.jobs.promotion import model_promotion_job, restore_previous_model
from tillwatch.jobs.scoring import (
    grade_distribution_job,
    monthly_scoring_job,
    score_merchants,
)
from tillwatch.jobs.training import refit_model, training_features, training_job

__all__ = [
    "active_merchants_from_csv",
    "csv_extract_intake",
    "merchant_master_upsert",
    "profile_export_load",
    "profile_validation",
    "refit_model",
    "restore_previous_model",
    "score_merchants",
    "training_features",
    "training_job",
]
