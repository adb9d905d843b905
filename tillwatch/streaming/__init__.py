"""Structured Streaming jobs that incrementally update tables from files in a landing directory.

Sales can arrive months late and must still be counted, so no stream uses a watermark. Each
``start_`` function returns the running query. By default it processes all available data and stops;
with ``every="10 minutes"`` it keeps running on that trigger interval. A restarted query resumes
from its checkpoint.
"""

from tillwatch.streaming.risk import (
    read_profile_scores,
    read_risk_register,
    start_profile_scoring,
    start_risk_register,
)
from tillwatch.streaming.sales import (
    read_distinct_sales,
    read_district_daily_sales,
    read_merchant_activity,
    read_monthly_totals,
    start_distinct_sales,
    start_district_daily_sales,
    start_merchant_activity,
    start_monthly_totals,
)

__all__ = [
    "read_distinct_sales",
    "read_district_daily_sales",
    "read_merchant_activity",
    "read_monthly_totals",
    "read_profile_scores",
    "read_risk_register",
    "start_distinct_sales",
    "start_district_daily_sales",
    "start_merchant_activity",
    "start_monthly_totals",
    "start_profile_scoring",
    "start_risk_register",
]
