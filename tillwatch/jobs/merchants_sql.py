"""DuckDB reference SQL for the merchant master job."""

from tillwatch.plans.inputs_sql import CURRENT_MERCHANTS

MERCHANT_MASTER = f"WITH {CURRENT_MERCHANTS} SELECT * FROM current_merchants"
