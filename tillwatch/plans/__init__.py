"""Read-only reports. Each takes a SparkSession and a table source, and returns a DataFrame.

A source is a directory of Parquet tables or any :class:`tillwatch.sources.tables.TableSource`.
Each module has a ``<module>_sql`` counterpart with the reference SQL that tests compare against.
"""

from tillwatch.plans.campaigns import (
    campaign_cutoff_value,
    merchant_survival,
    retention_offer_effect,
)
from tillwatch.plans.evaluation import (
    confusion_matrix,
    cutoff_sweep,
    metric_confidence_intervals,
    model_leaderboard,
    monthly_metrics,
    ranking_auc,
    score_calibration,
    score_decile_lift,
)
from tillwatch.plans.features import (
    active_scoring_features,
    feature_correlation,
    feature_summary_by_label,
    feature_vectors,
    scoring_features,
)
from tillwatch.plans.merchants import (
    category_encoding,
    distinct_category_count,
    merchant_directory,
)
from tillwatch.plans.sales import (
    approx_active_merchants,
    approx_frequent_amounts,
    approx_sales_quantiles,
    cohort_retention,
    district_category_sales,
    linked_merchants,
    monthly_sales_growth,
    sales_arrival_completeness,
    sales_gaps,
    two_week_sales_change,
)
from tillwatch.plans.scores import (
    agency_risk_exposure,
    grade_backtest,
    grade_migration,
    grade_shares,
    retention_watchlist,
    risk_grades,
    sales_at_risk,
    score_histogram,
    warning_lead_time,
)
from tillwatch.plans.stages import (
    counted_sales,
    filled_profiles,
    listed_categories,
    monthly_sales,
    operating_days,
    profile_ratios,
    profiles_with_category,
)

__all__ = [
    "active_scoring_features",
    "agency_risk_exposure",
    "approx_active_merchants",
    "approx_frequent_amounts",
    "approx_sales_quantiles",
    "campaign_cutoff_value",
    "category_encoding",
    "cohort_retention",
    "confusion_matrix",
    "counted_sales",
    "cutoff_sweep",
    "distinct_category_count",
    "district_category_sales",
    "feature_correlation",
    "feature_summary_by_label",
    "feature_vectors",
    "filled_profiles",
    "grade_backtest",
    "grade_migration",
    "grade_shares",
    "linked_merchants",
    "listed_categories",
    "merchant_directory",
    "merchant_survival",
    "metric_confidence_intervals",
    "model_leaderboard",
    "monthly_metrics",
    "monthly_sales",
    "monthly_sales_growth",
    "operating_days",
    "profile_ratios",
    "profiles_with_category",
    "ranking_auc",
    "retention_offer_effect",
    "retention_watchlist",
    "risk_grades",
    "sales_arrival_completeness",
    "sales_at_risk",
    "sales_gaps",
    "score_calibration",
    "score_decile_lift",
    "score_histogram",
    "scoring_features",
    "two_week_sales_change",
    "warning_lead_time",
]
