"""DuckDB SQL equivalents of the batch jobs' intermediate tables."""

from tillwatch.plans.features_sql import feature_expressions
from tillwatch.plans.inputs_sql import DIRECTORY, SALES, parse_date_sql
from tillwatch.sources.schemas import REAL, WHOLE, get_profile_columns

_FILLED_COLUMNS_SQL = ", ".join(
    f"if(isfinite({c}), {c}, 0) AS {c}" for c in get_profile_columns(WHOLE, REAL)
)
_RATIO_COLUMNS_SQL = ", ".join(
    f"{sql} AS {name}"
    for name, sql in feature_expressions("0").items()
    if name.endswith("_rto") and name != "amt_day_rto"
)

COUNTED_SALES = (
    f"WITH {SALES} SELECT * EXCLUDE (sale_date) FROM sales WHERE xmit_month = '202011'"
)

MONTHLY_SALES = f"""
SELECT xmit_month, reg_no, sum(app_cnt)::BIGINT AS app_cnt, sum(app_amt)::BIGINT AS app_amt
FROM ({COUNTED_SALES})
GROUP BY xmit_month, reg_no
"""

LISTED_CATEGORIES = """
SELECT change_id, reg_no, dbr_new_svr_code, map_cd, cd_lv2_nm
FROM merchants LEFT JOIN category_codes ON map_gubun = 'V' AND map_cd = dbr_new_svr_code
"""

PROFILES_WITH_CATEGORY = f"""
WITH {DIRECTORY}
SELECT profile_score.*, change_id, dbr_cflag, cd_lv2_nm
FROM profile_score LEFT JOIN directory USING (reg_no)
"""

FILLED_PROFILES = f"SELECT * REPLACE ({_FILLED_COLUMNS_SQL}) FROM profile_score"

PROFILE_RATIOS = f"SELECT reg_no, {_RATIO_COLUMNS_SQL} FROM profile_score"

OPERATING_DAYS = f"""
SELECT reg_no, {parse_date_sql("min_xmit_date")} AS first_sale_date,
       {parse_date_sql("mx_xmit_date")} AS last_sale_date,
       (last_sale_date - first_sale_date + 1)::INT AS norm_wrk_day, amt_day_cnt,
       coalesce(amt_day_cnt / nullif(norm_wrk_day, 0), 0) AS amt_day_rto
FROM profile_score
"""
