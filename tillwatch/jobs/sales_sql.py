"""DuckDB reference SQL for the sales jobs."""

from tillwatch.plans.inputs_sql import ALL_SALES, DIRECTORY, SALES, is_valid_month_sql

SALES_HISTORY = f"""
WITH {SALES}, {DIRECTORY},
totals AS (
    SELECT xmit_month, reg_no, sum(app_cnt)::BIGINT AS app_cnt, sum(app_amt)::BIGINT AS app_amt
    FROM year_sales
    GROUP BY ALL
)
SELECT totals.*, map_cd, district_code, cd_lv2_nm, sido_nm, gungu_nm
FROM totals LEFT JOIN directory USING (reg_no)
"""

MONTHLY_SALES_REPORT = f"{SALES_HISTORY} WHERE xmit_month = '202011'"

CLEAN_CHANNEL_SALES = f"""
WITH {SALES}
SELECT channel, xmit_month, xmit_date, sale_date, reg_no, app_cnt, app_amt FROM sales
"""

SALES_EXCLUSION_AUDIT = f"""
WITH {ALL_SALES},
placed AS (
    SELECT *, CASE WHEN {is_valid_month_sql("xmit_date[1:6]")} THEN xmit_date[1:6] END AS xmit_month
    FROM all_sales
)
SELECT channel, xmit_month,
       CASE WHEN xmit_month IS NULL THEN 'no_month'
            WHEN agency_code IS NULL THEN 'no_agency'
            WHEN agency_code LIKE 'X%' THEN 'excluded_agency'
            WHEN channel = 'online' THEN 'kept'
            WHEN app_amt IS NULL THEN 'no_amount'
            WHEN app_amt IN (1004, 999111999) THEN 'dummy_amount'
            ELSE 'kept' END AS outcome,
       count(*) AS n, sum(app_amt)::BIGINT AS app_amt,
       count(*) FILTER (load_dtm >= strptime(xmit_month || '02', '%Y%m%d') + INTERVAL 1 MONTH)
           AS late_rows
FROM placed
GROUP BY 1, 2, 3
"""

TOTALS_WITH_LATE_SALES = f"""
WITH {SALES},
timed AS (SELECT *, load_dtm >= TIMESTAMP '2020-12-02' AS is_late FROM sales)
SELECT xmit_month, reg_no, sum(app_cnt)::BIGINT AS app_cnt, sum(app_amt)::BIGINT AS app_amt,
       (sum(app_amt) FILTER (NOT is_late))::BIGINT AS first_amt,
       count(*) FILTER (is_late) AS late_rows,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated'
            ELSE 'unchanged' END AS status
FROM timed
WHERE xmit_month IS NOT NULL
GROUP BY xmit_month, reg_no
"""
