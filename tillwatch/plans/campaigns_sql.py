"""DuckDB reference SQL for the retention reports."""

from tillwatch.plans.inputs_sql import CURRENT_MERCHANTS, SALES, SCORES, parse_date_sql

_CALLS_CTE = f"""
calls AS (
    SELECT *, strftime(day - INTERVAL 1 MONTH, '%Y%m') AS xmit_month
    FROM (SELECT *, {parse_date_sql("contact_date")} AS day FROM retention_contacts)
    WHERE day IS NOT NULL
)"""

CAMPAIGN_CUTOFF_VALUE = f"""
WITH {SALES}, {SCORES}, {_CALLS_CTE},
cutoffs AS (SELECT cutoff_pct::INT AS cutoff_pct FROM range(30, 90) AS cutoffs(cutoff_pct)),
covered AS (
    SELECT cutoff_pct, calls.*
    FROM calls JOIN current_scores USING (reg_no, xmit_month)
    JOIN cutoffs ON result >= cutoff_pct / 100
),
kept_sales AS (
    SELECT cutoff_pct, sum(app_amt) AS amount
    FROM sales JOIN (
        SELECT DISTINCT cutoff_pct, reg_no, strftime(day + to_months(n::INT), '%Y%m') AS xmit_month
        FROM covered, range(1, 4) AS later(n)
        WHERE outcome = 'retained'
    ) USING (reg_no, xmit_month)
    GROUP BY cutoff_pct
),
totals AS (
    SELECT cutoff_pct, count(contact_id) AS calls, count(DISTINCT reg_no) AS merchants,
           count(DISTINCT reg_no) FILTER (outcome = 'retained') AS retained,
           coalesce(sum(cost), 0)::BIGINT AS cost, coalesce(amount, 0)::BIGINT AS retained_amt
    FROM cutoffs LEFT JOIN covered USING (cutoff_pct) LEFT JOIN kept_sales USING (cutoff_pct)
    GROUP BY cutoff_pct, amount
)
SELECT *, retained_amt - cost AS net_value,
       row_number() OVER (ORDER BY retained_amt - cost DESC, cutoff_pct) = 1 AS is_best
FROM totals
"""

RETENTION_OFFER_EFFECT = f"""
WITH {SCORES}, {_CALLS_CTE},
known AS (SELECT * FROM current_scores WHERE label IS NOT NULL),
cases AS (
    SELECT xmit_month, grade, label, offer, sum(cost) OVER (PARTITION BY score_id) AS all_cost
    FROM known JOIN calls USING (reg_no, xmit_month)
    QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY day, contact_id) = 1
),
controls AS (
    SELECT xmit_month, grade, avg(label) AS rate
    FROM known ANTI JOIN calls USING (reg_no, xmit_month)
    GROUP BY xmit_month, grade
)
SELECT offer, count(*) AS cases, count(rate) AS matched, count(rate) FILTER (label = 1) AS churners,
       coalesce(sum(rate), 0) AS expected_churners,
       churners / nullif(expected_churners, 0) AS churn_ratio,
       coalesce(sum(all_cost) FILTER (rate IS NOT NULL), 0)::BIGINT AS cost
FROM cases LEFT JOIN controls USING (xmit_month, grade)
GROUP BY offer
"""

MERCHANT_SURVIVAL = f"""
WITH {SALES}, {CURRENT_MERCHANTS},
lives AS (
    SELECT reg_no, max(sale_date) < DATE '2020-09-01' AS has_left,
           (if(has_left, max(sale_date), DATE '2020-08-31') - min(sale_date) + 1)::INT AS days
    FROM dated_sales
    WHERE sale_date <= DATE '2020-11-30'
    GROUP BY reg_no
    HAVING min(sale_date) < DATE '2020-09-01'
),
steps AS (
    SELECT cd_lv2_nm, days,
           (sum(count(*)) OVER (PARTITION BY cd_lv2_nm ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (has_left) AS departed, count(*) FILTER (NOT has_left) AS censored
    FROM lives LEFT JOIN current_merchants USING (reg_no)
    GROUP BY cd_lv2_nm, days
)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY cd_lv2_nm ORDER BY days) AS survival
FROM steps
"""
